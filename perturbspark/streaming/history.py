"""History of a stream's micro-batches, stored as Parquet tables.

When nearly every key is unique, a state store would cost a read and a write per row. Instead, each batch is
written once in columnar format and is rescanned only if a later batch may share a key with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perturbspark.errors import MissingInputError
from perturbspark.operators.grouping import get_partition_columns
from perturbspark.operators.joins import flag_possible_matches
from perturbspark.sources.versions import VersionedFolder


class BatchHistory:
    """Stores one version per batch: its `rows` and an `index` on the columns `get_partition_columns` selects from `key`."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str]):
        self._spark = spark
        self._root = root
        self._key = key
        self._versions = VersionedFolder(spark, root)

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch, replacing any previous attempt, and return it with the earlier rows that may share its keys.

        The result contains the full row history of every key that appears in it.
        """
        latest = self._versions.latest()
        previous_versions = latest.notes["batches"][:batch_id] if latest else []
        if len(previous_versions) < batch_id:
            raise MissingInputError(
                f"{self._root} lacks batches that the stream has finished; start it afresh"
            )
        draft = self._versions.draft()
        batch_df.write.parquet(f"{draft.path}/rows")
        stored_df = self._read("rows", [draft.number], batch_df)
        partition_cols = get_partition_columns(batch_df, self._key)
        index_df = (
            stored_df.select(*partition_cols)
            .distinct()
            .withColumn("version", F.lit(draft.number))
        )
        index_df.write.parquet(f"{draft.path}/index")
        draft.notes["batches"] = [*previous_versions, draft.number]
        self._versions.commit(draft)
        if not previous_versions:
            return stored_df

        batch_keys_df = self._read("index", [draft.number], index_df).select(
            *partition_cols
        )
        key_hash = F.xxhash64(*partition_cols).alias("code")
        matched_index_df = (
            self._read("index", previous_versions, index_df)
            .select(key_hash, "version")
            .join(batch_keys_df.select(key_hash), "code", "left_semi")
        )
        matched_versions = [
            row.version
            for row in matched_index_df.select("version").distinct().collect()
        ]
        if not matched_versions:
            return stored_df
        candidates_df = flag_possible_matches(
            self._read("rows", matched_versions, batch_df), batch_keys_df, "near"
        ).filter("near")
        return stored_df.union(candidates_df.select(stored_df.columns))

    def _read(
        self, table: str, versions: Sequence[int], template_df: DataFrame
    ) -> DataFrame:
        paths = [f"{self._versions.path(version)}/{table}" for version in versions]
        return self._spark.read.schema(template_df.schema).parquet(*paths)
