"""Skew-aware aggregation, with separate handling for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perturbspark.operators.joins import broadcast_if_small
from perturbspark.runtime import Workspace, materialize, get_max_group_rows

SummaryFunction = Callable[[DataFrame], DataFrame]


def summarize_by_size(
    df: DataFrame, by: Sequence[str], small: SummaryFunction, large: SummaryFunction
) -> DataFrame:
    """Aggregate each group with one of two equivalent functions, chosen by its row count.

    `small` only receives groups within the `get_max_group_rows` limit, so it may collect a group into
    one task. It returns `by` and the result columns. `large` receives the remaining rows, materialized
    for cheap repeated scans, with a numeric `group` ID in place of `by`. It returns `group` and the same
    result columns.
    """
    key = F.struct(*by).alias("group_key")
    oversized_df = (
        df.groupBy(*by)
        .count()
        .filter(F.col("count") > get_max_group_rows(df.sparkSession))
    )
    ids_df = materialize(
        oversized_df.select(key, F.monotonically_increasing_id().alias("group"))
    )
    if ids_df.isEmpty():
        return small(df)
    keyed_df = df.select("*", key)
    ids_df = broadcast_if_small(ids_df)
    small_summary_df = small(
        keyed_df.join(ids_df, "group_key", "left_anti").drop("group_key")
    )
    with Workspace() as workspace:
        summary_by_id_df = workspace.export(
            large(
                workspace.store(
                    keyed_df.join(ids_df, "group_key").drop("group_key", *by)
                )
            )
        )
    large_summary_df = (
        summary_by_id_df.join(ids_df, "group")
        .select("group_key.*", "*")
        .drop("group_key", "group")
    )
    return small_summary_df.unionByName(large_summary_df)
