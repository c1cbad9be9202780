"""Grouping by high-cardinality, nearly unique keys, such as those of individual measurements.

A plain `groupBy` runs a partial aggregation within each input split. With nearly unique keys, this does not reduce the
data and spills the whole split to disk. Hash partitioning on the full key then separates rows whose long names would
have compressed well together. Instead, rows are first repartitioned by a subset of the key, into enough partitions to
aggregate in memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 1_500_000


def repartition_by_row_count(
    df: DataFrame, by: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition on `by`, so that grouping by keys that include these columns needs no further shuffle.

    The partition count is derived from `n_rows`, which defaults to `df.count()`.
    """
    n_rows = df.count() if n_rows is None else n_rows
    target_parallelism = min(
        n_rows / MIN_ROWS_PER_TASK, 2 * df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(
        math.ceil(max(n_rows / MAX_ROWS_PER_TASK, target_parallelism, 2)), *by
    )


def get_partition_columns(df: DataFrame, key: Sequence[str]) -> list[str]:
    """Return `key` without its last (most granular) column and any float columns, or the full key if none remain.

    Float columns are excluded because Spark would shuffle again before grouping by them.
    """
    dtypes = dict(df.dtypes)
    return [
        name for name in key[:-1] if dtypes.get(name) not in ("float", "double")
    ] or list(key)


def group_by_fine_key(df: DataFrame, key: Sequence[str]) -> GroupedData:
    """Group by `key`, first repartitioning batch DataFrames on the columns from `get_partition_columns`."""
    return (
        df
        if df.isStreaming
        else repartition_by_row_count(df, get_partition_columns(df, key))
    ).groupBy(*key)
