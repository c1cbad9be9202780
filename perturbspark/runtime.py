"""Scratch storage, size limits and concurrency utilities shared by all jobs."""

from __future__ import annotations

import atexit
import shutil
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from perturbspark.errors import SettingsError
from perturbspark.files import OutputFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_GROUP_ROWS_KEY = "spark.perturbspark.maxGroupRows"
MAX_FAMILY_TESTS_KEY = "spark.perturbspark.maxFamilyTests"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group in a single task. Larger groups are split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "500000"))


def get_max_family_tests(spark: SparkSession) -> int:
    """Return the maximum number of results per test family that a single task may sort."""
    return int(spark.conf.get(MAX_FAMILY_TESTS_KEY, "100000"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate tables, which must be accessible to every executor.

    On a cluster, it must be configured with `spark.checkpoint.dir`. Only local mode falls back to
    a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise SettingsError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="perturbspark-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _make_unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a unique path under the shared directory."""
    return str(out_dir).rstrip("/") if out_dir else _make_unique_path(spark, "output")


class ScratchTable:
    """An intermediate result, materialized as Parquet in the shared directory until the application exits.

    Unlike a cache, it survives executor loss, truncates the lineage and gives Spark accurate size statistics.
    """

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        self._folder = OutputFolder(spark, _make_unique_path(spark, "scratch"))
        df.write.parquet(self._folder.path)
        self._folder.remove_at_exit()
        self.rows = spark.read.schema(df.schema).parquet(self._folder.path)

    def discard(self) -> None:
        """Delete the table's files early. `rows` cannot be read afterwards."""
        self._folder.remove()


class Workspace:
    """A context manager that, on exit, deletes every table written by `materialize` within its scope."""

    def __init__(self) -> None:
        self._tables: list[ScratchTable] = []
        self._enclosing = _current_workspace.get()

    def adopt(self, table: ScratchTable) -> ScratchTable:
        """Register `table` for cleanup when this workspace exits."""
        self._tables.append(table)
        return table

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` for the lifetime of this workspace."""
        return self.adopt(ScratchTable(df)).rows

    def export(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in the enclosing scope, so it remains readable after this workspace exits."""
        return self._enclosing.store(df) if self._enclosing else ScratchTable(df).rows

    def __enter__(self) -> Workspace:
        _current_workspace.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _current_workspace.set(self._enclosing)
        while self._tables:
            self._tables.pop().discard()


_current_workspace: ContextVar[Workspace | None] = ContextVar("workspace", default=None)


def register_scratch_table(table: ScratchTable) -> ScratchTable:
    """Register a table for cleanup by the innermost active `Workspace`. Without one, it is kept until application exit."""
    workspace = _current_workspace.get()
    return workspace.adopt(table) if workspace else table


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a registered `ScratchTable` and read it back, to avoid recomputing reused results."""
    return register_scratch_table(ScratchTable(df)).rows


_cleanup_lock = threading.Lock()
_saved_cleanup_settings: dict[SparkSession, list[str]] = {}


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action within this context. Contexts may overlap across threads.

    Otherwise, shuffle files remain until the driver runs garbage collection, and a long loop can fill the disks.
    """
    with _cleanup_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, _saved_cleanup_settings[spark].pop())
            if not _saved_cleanup_settings[spark]:
                del _saved_cleanup_settings[spark]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's workspace and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
