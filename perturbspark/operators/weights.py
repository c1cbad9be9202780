"""Aggregate gene weights across cell lines and score regulator activity from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perturbspark.functions.numbers import (
    exact_mean,
    finite_or_null,
    is_finite,
    pearson,
)
from perturbspark.operators.joins import broadcast_if_small
from perturbspark.stats.activity import score_activity


def compute_mean_weights(
    weights: DataFrame, anchor_line: str | None = None, all_genes: bool = False
) -> DataFrame:
    """Compute the mean `weight` per `gene` and `factor` over the `n_lines` cell lines where it is finite.

    Only genes with a row in the anchor cell line are included, unless `all_genes` is set. The anchor defaults
    to the first cell line by name.
    """
    if all_genes:
        is_anchored = F.lit(True)
    else:
        default_anchor = weights.agg(F.min("cell_line")).scalar()
        is_anchored = F.col("cell_line") == (
            default_anchor if anchor_line is None else anchor_line
        )
    weight = finite_or_null("weight")
    grouped = weights.withColumn("anchored", is_anchored).groupBy("gene", "factor")
    mean_weights = grouped.agg(
        exact_mean(weight).alias("weight"),
        F.count(weight).alias("n_lines"),
        F.max("anchored").alias("anchored"),
    )
    return _filter_genes_with_any(mean_weights, F.col("anchored")).drop("anchored")


def get_consensus_weights(mean_weights: DataFrame) -> DataFrame:
    """Filter the output of `compute_mean_weights` to genes with a value for at least one factor."""
    return _filter_genes_with_any(mean_weights, F.col("n_lines") > 0)


def _filter_genes_with_any(
    weights: DataFrame, condition: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep all rows of each gene for which at least one factor meets the condition."""
    has_match = F.bool_or(condition).over(Window.partitionBy(*group_cols, "gene"))
    return weights.withColumn("kept", has_match).filter("kept").drop("kept")


def score_factor_activity(
    weights: DataFrame,
    edges: DataFrame,
    group_cols: Sequence[str] = (),
    min_targets: int = 5,
) -> DataFrame:
    """Score every regulator on every factor, separately for each group defined by `group_cols`.

    Genes with no nonzero weight on any factor are uninformative and are excluded.
    """
    informative = _filter_genes_with_any(
        weights.filter(is_finite("weight")), F.col("weight") != 0, group_cols
    )
    return score_activity(
        informative, edges, [*group_cols, "factor"], "gene", "weight", min_targets
    )


def compute_cell_line_agreement(weights: DataFrame, consensus: DataFrame) -> DataFrame:
    """Compute the RMS weight and the `correlation` with the consensus per `cell_line` and `factor`.

    Both use the `n_genes` genes that have a finite weight in the cell line and a consensus weight.
    """
    consensus_lookup = consensus.select(
        "gene", "factor", F.col("weight").alias("consensus")
    )
    is_paired = is_finite("weight") & F.col("consensus").isNotNull()
    line_weight = F.when(is_paired, F.col("weight"))
    consensus_weight = F.when(is_paired, F.col("consensus"))
    grouped = weights.join(
        broadcast_if_small(consensus_lookup), ["gene", "factor"], "left"
    ).groupBy("cell_line", "factor")
    return grouped.agg(
        F.count(line_weight).alias("n_genes"),
        F.sqrt(F.avg(line_weight * line_weight)).alias("rms_weight"),
        pearson(line_weight, consensus_weight).alias("correlation"),
    )
