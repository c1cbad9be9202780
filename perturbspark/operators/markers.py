"""Scanning a viability screen for the gene dependencies that predict the response to each compound.

The sufficient statistics for all tests are products of two matrices: compounds by cell lines and cell lines by genes.
Block matrix multiplication avoids creating a row per compound, cell line and gene, and neither matrix
has to fit in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perturbspark.operators.reshape import matrix_to_long, quoted, string_array_literal
from perturbspark.runtime import register_module_by_value
from perturbspark.stats.fdr import adjust_bh
from perturbspark.stats.moments import RELATIVE_TOLERANCE
from perturbspark.stats.welch import welch_test

register_module_by_value(__name__)

BLOCK_SIZE = 1000

_MOMENTS_TYPE = "struct<n: long, mean: double, ss: double>"
_COMPARISON_SCHEMA = f"compound_id string, gene_column string, dep {_MOMENTS_TYPE}, nodep {_MOMENTS_TYPE}"


def marker_scan(
    viability: DataFrame,
    dependency: DataFrame,
    threshold: float = 0.5,
    min_lines: int = 15,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Test, for every compound and gene, whether cell lines that depend on the gene respond differently.

    `viability` and `dependency` are wide matrices. Returns Welch's t-test (dependent minus non-dependent) where both
    groups have at least `min_lines` values, with FDR correction per `gene_column`.
    """
    models = viability.drop("compound_id").columns
    n_compound_blocks = math.ceil(viability.count() / block_size) or 1
    n_gene_blocks = math.ceil(len(dependency.columns) / block_size)
    compounds = _mean_responses(viability, models).withColumns(
        {
            "compound_block": _hash_to_block("compound_id", n_compound_blocks),
            "gene_block": _explode_block_ids(n_gene_blocks),
        }
    )
    genes = _lines_by_gene(dependency, models, threshold).withColumns(
        {
            "compound_block": _explode_block_ids(n_compound_blocks),
            "gene_block": _hash_to_block("gene_column", n_gene_blocks),
        }
    )
    blocks = compounds.groupBy("compound_block", "gene_block").cogroup(
        genes.groupBy("compound_block", "gene_block")
    )
    moments = blocks.applyInArrow(
        lambda left, right: _compare_block(left, right, min_lines), _COMPARISON_SCHEMA
    )
    return adjust_bh(welch_test(moments, dep="dep", nodep="nodep"), ["gene_column"])


def _hash_to_block(key: str, n_blocks: int) -> Column:
    return F.pmod(F.hash(key), F.lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _mean_responses(viability: DataFrame, models: Sequence[str]) -> DataFrame:
    """Average each compound's finite values per model into a `responses` array."""
    mean_exprs = ", ".join(
        f"avg(if(abs({name}) < double('infinity'), {name}, NULL))"
        for name in map(quoted, models)
    )
    return viability.groupBy("compound_id").agg(
        F.expr(f"array({mean_exprs})").alias("responses")
    )


def _lines_by_gene(
    dependency: DataFrame, models: Sequence[str], threshold: float
) -> DataFrame:
    """Return the indices in `models` of each gene's dependent (`dep`) and non-dependent (`nodep`) cell lines."""
    long_df = matrix_to_long(dependency, ["model_id"], "gene_column", "probability")
    screened = long_df.withColumn(
        "line", F.array_position(string_array_literal(models), F.col("model_id")) - 1
    ).filter("line >= 0")
    is_dependent = F.col("probability") > threshold
    line_index = F.col("line")
    # There are few genes, but each is replicated to every compound block, so spread that work across tasks.
    repartitioned = screened.repartition(
        dependency.sparkSession.sparkContext.defaultParallelism, "gene_column"
    )
    return repartitioned.groupBy("gene_column").agg(
        F.collect_list(F.when(is_dependent, line_index)).alias("dep"),
        F.collect_list(F.when(~is_dependent, line_index)).alias("nodep"),
    )


def _compare_block(compounds: pa.Table, genes: pa.Table, min_lines: int) -> pa.Table:
    """Compute the moments of the dependent and non-dependent groups for each compound and gene in a block."""
    if not len(compounds) or not len(genes):
        return pa.table({})
    responses = (
        pc.list_flatten(compounds["responses"]).to_numpy().reshape(len(compounds), -1)
    )
    masked_responses = np.ma.masked_invalid(responses)
    # Subtract each compound's median to avoid precision loss in the sum of squares.
    medians = np.ma.median(masked_responses, axis=1, keepdims=True).filled(0)
    deviations = (masked_responses - medians).filled(0)

    def compute_sums(line_indices: pa.ChunkedArray) -> np.ndarray:
        indicator = np.zeros((responses.shape[1], len(genes)))
        indicator[
            pc.list_flatten(line_indices).to_numpy(),
            pc.list_parent_indices(line_indices).to_numpy(),
        ] = 1
        return np.stack([np.isfinite(responses), deviations, deviations**2]) @ indicator

    group_sums = {name: compute_sums(genes[name]) for name in ("dep", "nodep")}
    compound_indices, gene_indices = np.nonzero(
        np.minimum(group_sums["dep"][0], group_sums["nodep"][0]) >= min_lines
    )

    def compute_moments(
        n: np.ndarray, total: np.ndarray, sum_squares: np.ndarray
    ) -> pa.StructArray:
        mean = medians[compound_indices, 0] + total / n
        ss = sum_squares - total**2 / n
        tolerance = (
            RELATIVE_TOLERANCE * sum_squares + n * (RELATIVE_TOLERANCE * mean) ** 2
        )
        fields = [n.astype(np.int64), mean, np.where(ss > tolerance, ss, 0)]
        return pa.StructArray.from_arrays(fields, ["n", "mean", "ss"])

    keys = {
        "compound_id": compounds["compound_id"].take(compound_indices),
        "gene_column": genes["gene_column"].take(gene_indices),
    }
    return pa.table(
        keys
        | {
            name: compute_moments(*sums[:, compound_indices, gene_indices])
            for name, sums in group_sums.items()
        }
    )
