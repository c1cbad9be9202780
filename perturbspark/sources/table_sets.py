"""Save and load multiple Parquet tables as one artifact, such as a model or an annotated bundle."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from perturbspark.runtime import run_concurrently
from perturbspark.sources.parquet import read_table
from perturbspark.sources.versions import Version, VersionedFolder


@dataclass(frozen=True)
class TableSet:
    """A committed set of named tables."""

    spark: SparkSession
    version: Version

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata committed with the tables."""
        return self.version.notes

    def __contains__(self, name: str) -> bool:
        return name in self.notes["schemas"]

    def __getitem__(self, name: str) -> DataFrame:
        schema = StructType.fromJson(self.notes["schemas"][name])
        return read_table(self.spark, f"{self.version.path}/{name}", schema)


def save_tables(
    tables: Mapping[str, DataFrame], root: str, **metadata: Any
) -> TableSet:
    """Write the tables as a new version under `root`, committing atomically once all writes succeed."""
    spark = next(iter(tables.values())).sparkSession
    versions = VersionedFolder(spark, root)
    draft = versions.draft(
        schemas={name: df.schema.jsonValue() for name, df in tables.items()}, **metadata
    )
    writes = [
        partial(df.write.parquet, f"{draft.path}/{name}") for name, df in tables.items()
    ]
    run_concurrently(spark, *writes)
    versions.commit(draft)
    return TableSet(spark, draft)


def load_latest_tables(spark: SparkSession, root: str) -> TableSet | None:
    """Return the latest committed table set under `root`, if any."""
    latest = VersionedFolder(spark, root).latest()
    return TableSet(spark, latest) if latest and "schemas" in latest.notes else None
