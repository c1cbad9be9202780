"""Salted repartitioning for skewed grouping keys, such as cell lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perturbspark.operators.grouping import repartition_by_row_count
from perturbspark.operators.joins import join_null_safe, broadcast_if_small
from perturbspark.runtime import Workspace, get_max_group_rows

PIECE_COLUMN = "piece"


def repartition_with_salt(df: DataFrame, group_key: str, salt_key: str) -> DataFrame:
    """Repartition by `group_key` and a new salt column, `PIECE_COLUMN`.

    Grouping by keys that include both needs no further shuffle. Groups larger than `get_max_group_rows` are split into
    buckets by hashing `salt_key`, so rows in a group that share a `salt_key` value stay together.
    """
    max_rows = get_max_group_rows(df.sparkSession)
    with Workspace() as workspace:
        group_sizes = workspace.store(df.groupBy(group_key).count())
        n_rows = group_sizes.agg(F.zeroifnull(F.sum("count"))).first()[0]
        bucket_counts = group_sizes.select(
            group_key, F.ceil(F.col("count") / max_rows).alias("n_pieces")
        )
        skewed_groups = workspace.export(bucket_counts.filter(F.col("n_pieces") > 1))
    salt = F.zeroifnull(F.pmod(F.xxhash64(salt_key), F.col("n_pieces")))
    salted_df = join_null_safe(
        df, broadcast_if_small(skewed_groups), [group_key], "left"
    ).select(*df.columns, salt.alias(PIECE_COLUMN))
    return repartition_by_row_count(salted_df, [group_key, PIECE_COLUMN], n_rows)
