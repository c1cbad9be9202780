"""Locate and read a study's input tables, handling different file formats and column names."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perturbspark.functions.numbers import content_digest
from perturbspark.sources.delimited import read_delimited, read_matrix
from perturbspark.sources.parquet import (
    to_source_schema,
    list_files,
    read_and_cast_shards,
    read_shards,
    read_table,
)

SEPARATORS = {"csv": ",", "tsv": "\t", "txt": "\t"}
# Tables whose text files are split on newlines, so that multiple tasks can read one file in parallel.
LARGE_TABLES = (
    "diff_expression",
    "viability_screen",
    "factor_scores",
    "factor_weights",
    "program_lfc",
)


@dataclass(frozen=True)
class Inputs:
    """Input locations for a study. Every job also accepts a plain folder path.

    Tables listed in `tables` or `columns` may use different column types, which are cast on read.

    Attributes:
        folder: Directory containing each input table as `<name>.parquet`, either a file or a directory.
        tables: Path overrides by table name. A path ending in `.csv`, `.tsv` or `.txt`
            is read as delimited text.
        columns: Per-table mapping from library column names to source column names where they differ,
            e.g. `{"diff_expression": {"lfc": "log2_fold_change"}}`.
        tidy: Path to an existing tidy table, used instead of reprocessing the raw shards.
        model: Directory of a saved model or bundle, used instead of the `factor_scores`
            and `factor_weights` tables.
        multiline: Tables in `LARGE_TABLES` that have newlines inside quoted fields. As with small tables,
            each of their files is read by a single task.
    """

    folder: str
    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    tidy: str | None = None
    model: str | None = None
    multiline: Sequence[str] = ()

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return self.tables.get(table, f"{self.folder}/{table}.parquet")

    def version(self, spark: SparkSession, table: str) -> str:
        """Return a fingerprint of the table's file names, sizes, modification times and read settings."""
        files_df = list_files(spark, self.path(table))
        digest = files_df.agg(content_digest(*files_df.columns)).first()[0]
        return f"{digest} {dict(self.columns.get(table, {}))} {table in self.multiline}"

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read a table with exactly the columns of `schema`."""
        path = self.path(table)
        column_map = self.columns.get(table)
        if sep := _infer_separator(path):
            multiline = table not in LARGE_TABLES or table in self.multiline
            return read_delimited(
                spark, path, to_source_schema(schema, column_map), sep, multiline
            ).toDF(*schema.names)
        if table in self.tables or table in self.columns:
            return read_and_cast_shards(spark, path, schema, column_map)
        return read_shards(spark, path, schema)

    def read_matrix(self, spark: SparkSession, table: str, id_col: str) -> DataFrame:
        """Read a wide matrix with the row key `id_col` and all value columns in its header."""
        path = self.path(table)
        if sep := _infer_separator(path):
            return read_matrix(spark, path, id_col, sep)
        return self._renamed(read_table(spark, path), table)

    def read_list(self, spark: SparkSession, table: str) -> DataFrame:
        """Read an ordered list with all of its columns. `entry_no` is optional for single-file inputs."""
        path = self.path(table)
        sep = _infer_separator(path)
        entries_df = self._renamed(
            read_delimited(spark, path, sep=sep) if sep else read_table(spark, path),
            table,
        )
        entry_no = (
            F.col("entry_no")
            if "entry_no" in entries_df.columns
            else F.monotonically_increasing_id()
        )
        return entries_df.withColumn("entry_no", entry_no.cast("long"))

    def _renamed(self, df: DataFrame, table: str) -> DataFrame:
        return df.withColumnsRenamed(
            {source: target for target, source in self.columns.get(table, {}).items()}
        )


def _infer_separator(path: str) -> str | None:
    extension = re.search(r"\.(\w+?)(\.gz)?/?$", path)
    return SEPARATORS.get(extension[1].lower()) if extension else None
