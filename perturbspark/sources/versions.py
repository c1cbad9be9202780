"""Versioned outputs that are updated by committing a new version instead of overwriting in place.

Each version is a numbered directory that becomes visible only once its commit file exists. Readers
therefore never see partial updates or files left by a failed or killed job. Each output supports
only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perturbspark import files
from perturbspark.operators.reshape import small_table, union_by_name
from perturbspark.sources.parquet import read_table

COMMIT_FILE_NAME = "_COMMIT.json"


@dataclass(frozen=True)
class Version:
    """A numbered version directory and its commit metadata (`notes`)."""

    number: int
    path: str
    notes: dict[str, Any]


class VersionedFolder:
    """Manages the version directories (`v000001`, `v000002`, ...) of one output."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._own: dict[int, files.OutputFolder] = {}

    def path(self, version: int) -> str:
        """Return the directory path of a version."""
        return f"{self._root}/v{version:06d}"

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        for version in sorted(self._numbers(), reverse=True):
            commit_path = f"{self.path(version)}/{COMMIT_FILE_NAME}"
            if files.exists(self._spark, commit_path):
                return Version(
                    version,
                    self.path(version),
                    json.loads(files.read_text(self._spark, commit_path)),
                )
        return None

    def draft(self, **metadata: Any) -> Version:
        """Allocate the next version as an uncommitted draft. Write to its path, then `commit` it."""
        version = max([0, *self._numbers(), *self._own]) + 1
        self._own[version] = files.OutputFolder(self._spark, self.path(version))
        return Version(version, self.path(version), metadata)

    def commit(self, draft: Version) -> None:
        """Atomically publish a fully written draft as the latest version."""
        files.write_text_atomically(
            self._spark, f"{draft.path}/{COMMIT_FILE_NAME}", json.dumps(draft.notes)
        )

    def remove_own_versions(self, keep: Iterable[int]) -> None:
        """Delete versions created by this instance, except those in `keep`. Versions from other runs are retained."""
        for version in self._own.keys() - set(keep):
            self._own.pop(version).remove()

    def _numbers(self) -> list[int]:
        names = files.list_names(self._spark, self._root)
        return [int(name[1:]) for name in names if re.fullmatch(r"v\d+", name)]


class PartitionedTable:
    """A Parquet table, partitioned by an integer column, that supports overwriting individual partitions.

    Each version contains only the changed partitions. Its commit file maps the unchanged partitions
    to earlier versions, so their files are not rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, column: str):
        self.versions = VersionedFolder(spark, root)
        self._spark = spark
        self._schema = schema
        self._column = column

    def partitions(self) -> dict[int, dict[str, Any]]:
        """Return the `version` and metadata of each committed partition, including empty ones."""
        latest = self.versions.latest()
        return (
            {int(key): entry for key, entry in latest.notes["partitions"].items()}
            if latest
            else {}
        )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        manifest = self.partitions()
        keys_by_version: dict[int, list[int]] = {}
        for key in (
            manifest if partitions is None else manifest.keys() & set(partitions)
        ):
            keys_by_version.setdefault(manifest[key]["version"], []).append(key)
        if not keys_by_version:
            return small_table(self._spark, [], self._schema)
        version_dfs = [
            read_table(self._spark, self.versions.path(version), self._schema).filter(
                F.col(self._column).isin(keys)
            )
            for version, keys in keys_by_version.items()
        ]
        return union_by_name(*version_dfs).select(self._schema.names)

    def replace(
        self, df: DataFrame, partitions: Iterable[int], **metadata: Any
    ) -> None:
        """Overwrite `partitions` with `df`. Every row must belong to one of those partitions.

        Versions written by this instance are deleted one commit after they are superseded. This limits
        disk usage for long-running writers while letting readers of the previous snapshot finish.
        """
        old_manifest = self.partitions()
        draft = self.versions.draft()
        new_manifest = old_manifest | {
            key: {"version": draft.number, **metadata} for key in partitions
        }
        draft.notes["partitions"] = new_manifest
        df.select(self._schema.names).write.parquet(
            draft.path, partitionBy=self._column, compression="snappy"
        )
        self.versions.commit(draft)
        referenced_versions = [
            entry["version"]
            for entry in (*old_manifest.values(), *new_manifest.values())
        ]
        self.versions.remove_own_versions(keep=[draft.number, *referenced_versions])
