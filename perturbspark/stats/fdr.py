"""False discovery rate (FDR) control (Benjamini and Hochberg 1995)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from perturbspark.functions.numbers import nan_to_null
from perturbspark.operators.joins import join_null_safe, broadcast_if_small
from perturbspark.runtime import (
    ScratchTable,
    register_scratch_table,
    materialize,
    get_max_family_tests,
)

ROWS_PER_SLICE = 1_000_000


def adjust_bh(tests: DataFrame | ScratchTable, by: Sequence[str] = ()) -> DataFrame:
    """Add `padj`, the Benjamini-Hochberg adjustment of `pval` within each `by` family, or over all rows.

    `padj` is the cumulative minimum of `p * m / rank` in descending p-value order. Null and NaN p-values
    become null and are excluded from `m`. If every family fits in a single task, one window is used;
    otherwise the computation is range-partitioned, with the same result. A `ScratchTable` input is not
    materialized again, and this function takes ownership of it.
    """
    scratch_table = register_scratch_table(
        tests if isinstance(tests, ScratchTable) else ScratchTable(tests)
    )
    tests = scratch_table.rows.withColumn("pval", nan_to_null("pval"))
    spark = tests.sparkSession
    n_rows, max_family_size = (
        tests.groupBy(*by).count().agg(F.sum("count"), F.max("count")).first()
    )
    if (max_family_size or 0) <= get_max_family_tests(spark):
        return _adjust_whole_families(tests, by)
    n_partitions = max(
        math.ceil(n_rows / ROWS_PER_SLICE), spark.sparkContext.defaultParallelism
    )
    adjusted_df = _adjust_in_slices(tests, by, n_partitions)
    scratch_table.discard()
    return adjusted_df


def _cumulative_window(window: WindowSpec, end: int = Window.currentRow) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _padj(*bounds: Column) -> Column:
    return F.when(F.col("pval").isNotNull(), F.least(F.lit(1.0), *bounds)).alias("padj")


def _adjust_whole_families(df: DataFrame, by: Sequence[str]) -> DataFrame:
    family_window = Window.partitionBy(*by).orderBy(F.desc("pval"))
    n_tests = F.count("pval").over(
        _cumulative_window(family_window, Window.unboundedFollowing)
    )
    scaled_df = df.withColumn(
        "scaled",
        F.col("pval") * n_tests / (n_tests + 1 - F.row_number().over(family_window)),
    )
    return scaled_df.select(
        *df.columns, _padj(F.min("scaled").over(_cumulative_window(family_window)))
    )


def _adjust_in_slices(df: DataFrame, by: Sequence[str], n_partitions: int) -> DataFrame:
    """Adjust p-values across balanced range partitions (slices), exchanging only their counts and minima.

    Tied p-values get the same `padj` in any order, so a row hash can spread large ties across partitions.
    """
    sort_cols = [*by, F.desc("pval")]
    sorted_df = materialize(
        df.repartitionByRange(n_partitions, *sort_cols, F.xxhash64(*df.columns))
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                "slice": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    keys = [*by, "slice"]
    family_window = Window.partitionBy(*by).orderBy("slice")
    preceding_window = _cumulative_window(family_window, -1)

    sizes_df = sorted_df.groupBy(*keys).agg(
        F.count("pval").alias("size"), F.min("position").alias("start")
    )
    offsets_df = sizes_df.select(
        *keys,
        F.sum("size")
        .over(_cumulative_window(family_window, Window.unboundedFollowing))
        .alias("n_tests"),
        (F.zeroifnull(F.sum("size").over(preceding_window)) - F.col("start")).alias(
            "offset"
        ),
    )
    scaled_pval = (
        F.col("pval")
        * F.col("n_tests")
        / (F.col("n_tests") - F.col("offset") - F.col("position"))
    )

    ranked_df = join_null_safe(sorted_df, broadcast_if_small(offsets_df), keys)
    minima_df = ranked_df.groupBy(*offsets_df.columns).agg(
        F.min(scaled_pval).alias("least")
    )
    slices_df = minima_df.withColumn("inherited", F.min("least").over(preceding_window))
    local_min = F.min(scaled_pval).over(
        _cumulative_window(Window.partitionBy(*keys).orderBy("position"))
    )
    return join_null_safe(sorted_df, broadcast_if_small(slices_df), keys).select(
        *df.columns, _padj(local_min, F.col("inherited"))
    )
