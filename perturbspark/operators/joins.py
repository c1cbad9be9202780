"""Shared join helpers.

No join in this library broadcasts a table without checking or bounding its size. A table that is too large is
shuffled instead, and adaptive query execution handles skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perturbspark.runtime import materialize

# Maximum number of 64-bit words in a Bloom filter: 4 MB including their indices, regardless of the key count.
BLOOM_FILTER_WORDS = 2**18


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Have a join broadcast `table` if it is within `spark.sql.autoBroadcastJoinThreshold`, else shuffle.

    A table that may be too large is stored first, which shows its true size and lets Spark split the hot
    keys of the join. The other side is never broadcast, however small compression makes it look.
    """
    if can_broadcast(df):
        return df.hint("broadcast")
    materialized = materialize(df)
    return materialized.hint("broadcast" if can_broadcast(materialized) else "merge")


def can_broadcast(df: DataFrame) -> bool:
    """Whether the size that Spark knows of `table` is within `spark.sql.autoBroadcastJoinThreshold`."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        size_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe equality, keeping the join keys from `left`."""
    right_keys = {key: f"right_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def keep_listed(rows: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """Keep rows whose `column` is in the single-column DataFrame `listed`. Duplicates in `listed` add no rows."""
    return rows.join(
        listed.toDF("listed"), F.col(column) == F.col("listed"), "left_semi"
    )


def exclude_values(rows: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """Drop rows whose `column` is in the single-column DataFrame `listed`."""
    return rows.join(
        listed.toDF("listed"), F.col(column) == F.col("listed"), "left_anti"
    )


def mark_listed(
    rows: DataFrame, column: str, listed: DataFrame, flag: str
) -> DataFrame:
    """Add a non-null boolean column `flag` indicating whether `column` is in the single-column DataFrame `listed`."""
    joined = rows.join(
        broadcast_if_small(listed.toDF("listed").distinct()),
        F.col(column) == F.col("listed"),
        "left",
    )
    return joined.withColumn(flag, F.col("listed").isNotNull()).drop("listed")


def flag_possible_matches(rows: DataFrame, listed: DataFrame, flag: str) -> DataFrame:
    """Add a boolean column `flag` indicating whether a row may match `listed` on all of that DataFrame's columns.

    Uses a broadcast Bloom filter to avoid shuffling `rows`. Matching is null-safe and has no false negatives, but hash
    collisions can cause false positives.
    """
    key_hash = F.xxhash64(*listed.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BLOOM_FILTER_WORDS))
    bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bloom_filter = listed.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    joined = rows.withColumn("filter_word", word_index).join(
        bloom_filter.hint("broadcast"), "filter_word", "left"
    )
    return joined.withColumn(
        flag, F.zeroifnull("filter_bits").bitwiseAND(mask) != 0
    ).drop(*bloom_filter.columns)


def first_per_key(rows: DataFrame, key: str, order_by: str) -> DataFrame:
    """Deduplicate by `key`, taking all values, including nulls, from the row with the smallest `order_by`."""
    value_columns = [name for name in rows.columns if name not in (key, order_by)]
    return (
        rows.groupBy(key)
        .agg(F.min_by(F.struct(*value_columns), order_by).alias("first"))
        .select(key, "first.*")
    )
