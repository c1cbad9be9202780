"""Infer regulator activity with a univariate linear model (Badia-i-Mompel et al. 2022)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perturbspark.functions.distributions import t_two_sided
from perturbspark.functions.numbers import exact_mean, is_finite
from perturbspark.operators.grouping import repartition_by_row_count
from perturbspark.operators.joins import broadcast_if_small
from perturbspark.stats.moments import RELATIVE_TOLERANCE

# Cast floating-point keys to strings, because Spark adds another shuffle when grouping by a float.
_KEY_TYPES = {"float": "string", "double": "string"}


def score_activity(
    signatures_df: DataFrame,
    edges_df: DataFrame,
    by: Sequence[str],
    gene_col: str,
    value_col: str,
    min_targets: int = 5,
    average_repeats: bool = False,
) -> DataFrame:
    """Regress every signature on every regulator's edge weights.

    A signature is a group of rows keyed on `by`, with one value per gene. `edges_df` has `target_gene` and
    `weight`; its other columns identify the regulator. The regression covers all genes in the signature,
    with weight 0 for non-targets. Since those do not contribute to the cross product, only existing edges
    are joined, and they are aggregated within the signature's partition without another shuffle. With
    `average_repeats`, a gene may have multiple values, which are averaged within the same partition.

    Returns `by`, the regulator columns, `n_genes`, `n_targets`, `activity` (the slope's t statistic)
    and `pval`, for regulators with at least `min_targets` targets. `activity` and `pval` are null if either
    variable is constant or the fit is perfect.
    """
    regulator_cols = [
        name for name in edges_df.columns if name not in ("target_gene", "weight")
    ]
    # For the large number of edge rows, a single struct key is much cheaper than separate key columns.
    dtypes = dict(signatures_df.dtypes)
    key = F.struct(
        [
            F.col(name).cast(_KEY_TYPES.get(dtypes[name], dtypes[name])).alias(name)
            for name in by
        ]
    )
    keyed_df = signatures_df.filter(is_finite(value_col)).withColumn("signature", key)
    if average_repeats:
        keyed_df = (
            repartition_by_row_count(keyed_df, ["signature"])
            .groupBy("signature", gene_col)
            .agg(exact_mean(value_col).alias(value_col))
        )

    y = F.col(value_col)
    signature_window = Window.partitionBy("signature")
    has_variance = F.min(y).over(signature_window) < F.max(y).over(signature_window)
    centered_df = keyed_df.select(
        "signature",
        F.col(gene_col).alias("target_gene"),
        F.count(y).over(signature_window).alias("n_genes"),
        F.when(has_variance, F.var_pop(y).over(signature_window)).alias("variance"),
        (y - F.avg(y).over(signature_window)).alias("deviation"),
    )

    x, n = F.col("weight"), F.col("n_genes")
    ss_weight = F.sum(x * x) - F.sum(x) * F.sum(x) / n
    correlation = F.try_divide(
        F.sum(x * F.col("deviation")), F.sqrt(ss_weight * n * F.max("variance"))
    )
    fits_df = (
        centered_df.join(broadcast_if_small(edges_df), "target_gene")
        .groupBy("signature", *regulator_cols, n)
        .agg(
            F.count("*").alias("n_targets"),
            F.when(ss_weight > RELATIVE_TOLERANCE * F.sum(x * x), correlation).alias(
                "r"
            ),
        )
        .filter(F.col("n_targets") >= min_targets)
    )

    r = F.col("r")
    activity = F.when(1 - r * r > RELATIVE_TOLERANCE, r * F.sqrt((n - 2) / (1 - r * r)))
    key_cols = [F.col("signature")[name].cast(dtypes[name]).alias(name) for name in by]
    scores_df = fits_df.select(
        *key_cols, *regulator_cols, n, "n_targets", activity.alias("activity")
    )
    return scores_df.withColumn("pval", t_two_sided(F.col("activity"), n - 2))
