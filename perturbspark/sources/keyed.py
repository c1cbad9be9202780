"""A merge-on-read table with one row per key, updated by batch upserts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perturbspark import files
from perturbspark.errors import SettingsError
from perturbspark.operators.grouping import group_by_fine_key, get_partition_columns
from perturbspark.operators.joins import flag_possible_matches
from perturbspark.operators.reshape import small_table, union_by_name
from perturbspark.sources.parquet import read_table
from perturbspark.sources.versions import VersionedFolder

MAX_SEGMENTS = 8


class Segment(NamedTuple):
    """A directory of data files in which keys are unique."""

    version: int
    n_bytes: int


class KeyedTable:
    """A table that appends each batch as a new segment, so write cost is proportional to batch size.

    Reads deduplicate by key, keeping the row with the greatest `newest_by` values and breaking ties by latest batch.
    When the count exceeds `max_segments`, the newest segments are compacted, along with each preceding segment
    no larger than their combined size. A large segment is thus rewritten only after as much new data has arrived.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        max_segments: int = MAX_SEGMENTS,
    ):
        if max_segments < 2:
            raise SettingsError(f"max_segments must be at least 2, got {max_segments}")
        self._spark = spark
        self._schema = schema
        self._max_segments = max_segments
        self._keys = list(keys)
        self._newest_by = list(newest_by)
        self._versions = VersionedFolder(spark, root)
        latest = self._versions.latest()
        if latest and latest.notes.get("rule") != [self._keys, self._newest_by]:
            raise SettingsError(
                f"{root} does not hold a table with the keys {self._keys} and the same order"
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._resolve(self._segments())

    def merge(self, batch_df: DataFrame) -> None:
        """Deduplicate a batch by key and upsert it."""
        self._append(self._newest(batch_df.withColumn("segment", F.lit(0))))

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert rows without a shuffle. Their keys must already be unique."""
        self._append(updates_df)

    def compact(self) -> None:
        """Compact all segments into one, which can be read without a shuffle."""
        if len(segments := self._segments()) > 1:
            self._store(self._resolve(segments), after=[])

    def _append(self, df: DataFrame) -> None:
        segments = self._store(df, after=self._segments())
        if len(segments) > self._max_segments:
            start = len(segments) - 2
            while start and segments[start - 1].n_bytes <= sum(
                segment.n_bytes for segment in segments[start:]
            ):
                start -= 1
            self._store(self._resolve(segments[start:]), after=segments[:start])

    def _segments(self) -> list[Segment]:
        latest = self._versions.latest()
        return [Segment(*entry) for entry in latest.notes["segments"]] if latest else []

    def _store(self, df: DataFrame, after: list[Segment]) -> list[Segment]:
        """Commit the `after` segments plus a new segment containing `df` as the current table state.

        Segments written by this instance are deleted one commit after they are superseded.
        """
        previous_segments = self._segments()
        draft = self._versions.draft(rule=[self._keys, self._newest_by])
        df.select(self._schema.names).write.parquet(draft.path)
        segments = draft.notes["segments"] = [
            *after,
            Segment(draft.number, files.total_bytes(self._spark, draft.path)),
        ]
        self._versions.commit(draft)
        self._versions.remove_own_versions(
            keep=[segment.version for segment in (*previous_segments, *segments)]
        )
        return segments

    def _resolve(self, segments: Sequence[Segment]) -> DataFrame:
        dfs = [
            read_table(self._spark, self._versions.path(segment.version), self._schema)
            for segment in segments
        ]
        if len(dfs) < 2:
            return dfs[0] if dfs else small_table(self._spark, [], self._schema)
        base_df, *delta_dfs = (
            df.withColumn("segment", F.lit(i)) for i, df in enumerate(dfs)
        )
        updates_df = union_by_name(*delta_dfs)
        # Most rows in the base segment have no matching update, so they bypass the shuffle.
        flagged_df = flag_possible_matches(
            base_df,
            updates_df.select(get_partition_columns(updates_df, self._keys)),
            "contested",
        )
        candidates_df = flagged_df.filter("contested").select(base_df.columns)
        return self._newest(candidates_df.union(updates_df)).union(
            flagged_df.filter("NOT contested").select(self._schema.names)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [
            name
            for name in self._schema.names
            if name not in (*self._keys, *self._newest_by)
        ]
        sort_key = F.struct(*self._newest_by, "segment", *value_cols)
        latest_df = group_by_fine_key(df, self._keys).agg(
            F.max(sort_key).alias("newest")
        )
        return latest_df.select(*self._keys, "newest.*").select(self._schema.names)
