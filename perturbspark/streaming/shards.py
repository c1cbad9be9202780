"""A streaming source for shard files, and sinks for the results computed from it.

Checkpoints are saved under the output directory, so a restarted stream resumes with the unprocessed
files. There is no watermark, so late data is never dropped.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from perturbspark import files
from perturbspark.runtime import is_local_mode
from perturbspark.sources.conversion import cast_to_schema, widen_schema
from perturbspark.sources.keyed import MAX_SEGMENTS, KeyedTable
from perturbspark.sources.parquet import to_source_schema, required_input
from perturbspark.sources.schemas import SHARD
from perturbspark.streaming.history import BatchHistory

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Aggregation state is never evicted, so store it on executor disk rather than on the heap.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger, state store and compaction settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        poll_seconds: Trigger interval for a long-running query. By default, it stops after processing the available files.
        state_partitions: Number of state store partitions. This is fixed by the first run, so choose it
            for the eventual state size. Defaults to the session's number of shuffle partitions.
        max_segments: Maximum number of per-batch segments in the output table before some are compacted.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None
    state_partitions: int | None = None
    max_segments: int = MAX_SEGMENTS


DEFAULT_STREAM_SETTINGS = Pace()


def stream_shards(
    spark: SparkSession,
    path: str,
    stream_settings: Pace = DEFAULT_STREAM_SETTINGS,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the existing and newly arriving Parquet shards at `path`, which is a directory or a single file."""
    if files.is_file(spark, path):
        # Spark's file source only accepts directories and globs, so use a glob that matches just this file.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    reader = spark.readStream.schema(
        to_source_schema(widen_schema(SHARD), column_mapping)
    )
    if stream_settings.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", stream_settings.files_per_batch)
    with required_input(path):
        return cast_to_schema(reader.parquet(path).toDF(*SHARD.names), SHARD)


def append_stream(
    stream_df: DataFrame,
    path: str,
    checkpoint_dir: str,
    stream_settings: Pace = DEFAULT_STREAM_SETTINGS,
) -> None:
    """Append a stream to a Parquet table exactly once. Files from uncommitted batches are never read."""
    writer = stream_df.writeStream.format("parquet").options(
        path=path, compression="zstd"
    )
    _await_termination(_start_query(writer, checkpoint_dir, stream_settings))


def upsert_aggregates(
    aggregates_df: DataFrame,
    table: KeyedTable,
    checkpoint_dir: str,
    stream_settings: Pace = DEFAULT_STREAM_SETTINGS,
) -> None:
    """Upsert the updated rows of a streaming aggregation after each batch.

    The rows hold running totals rather than increments, so replaying a batch is idempotent.
    """
    spark = aggregates_df.sparkSession
    defaults = dict(ROCKSDB_STATE_STORE_SETTINGS)
    if is_local_mode(spark):
        # Every shuffle partition gets a state store, and streaming queries do not coalesce small partitions.
        defaults[SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    conf_overrides = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if stream_settings.state_partitions:
        conf_overrides[SHUFFLE_PARTITIONS_KEY] = str(stream_settings.state_partitions)
    writer = aggregates_df.writeStream.outputMode("update").foreachBatch(
        lambda updates_df, _: table.upsert(updates_df)
    )
    with _temporary_conf(spark, conf_overrides):
        query = _start_query(writer, checkpoint_dir, stream_settings)
    _await_termination(query)


def recount_and_upsert(
    stream_df: DataFrame,
    key_cols: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    checkpoint_dir: str,
    stream_settings: Pace = DEFAULT_STREAM_SETTINGS,
) -> None:
    """Like `upsert_aggregates`, but for mostly unique keys: re-aggregate each batch's keys from a `BatchHistory`."""
    history = BatchHistory(
        stream_df.sparkSession, f"{checkpoint_dir}/history", key_cols
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.upsert(
            aggregate_fn(history.add(batch_df, batch_id))
        )
    )
    _await_termination(_start_query(writer, checkpoint_dir, stream_settings))


def _start_query(
    writer: DataStreamWriter, checkpoint_dir: str, stream_settings: Pace
) -> StreamingQuery:
    trigger = (
        {"processingTime": f"{stream_settings.poll_seconds} seconds"}
        if stream_settings.poll_seconds
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
