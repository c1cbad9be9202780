"""Helpers for comparing Spark results with reference SQL queries and expected rows."""

from __future__ import annotations

import os
import time
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


def get_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as `sf0.001`."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")
        return connection.sql(query).to_arrow_table()


def to_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-double columns first, so that rounding error cannot reorder rows with different keys."""
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_float64(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray, rtol: float
) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} has its nulls elsewhere"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_values(
            name, pc.list_flatten(actual), pc.list_flatten(expected), rtol
        )
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        # Tiny p-values must match within the relative tolerance, not merely be close to zero.
        atol = 1e-300 if name in ("pval", "padj") else 1e-10
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=rtol, atol=atol, err_msg=name
        )
    else:
        assert actual.equals(expected), f"{name} differs"


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, rtol: float = 1e-7
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name], rtol)


def index_by_key(df: DataFrame, n_key_columns: int = 1) -> dict:
    """Map each row's key (its first `n_key_columns` columns) to its remaining values. Keys must be unique."""
    rows = df.collect()
    values_by_key = {
        row[0] if n_key_columns == 1 else row[:n_key_columns]: row[n_key_columns:]
        for row in rows
    }
    assert len(values_by_key) == len(rows), "a key occurs twice"
    return values_by_key


def get_data_file_mtimes(data_dir: Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of each Parquet file under `data_dir`."""
    return {path: path.stat().st_mtime_ns for path in data_dir.rglob("*.parquet")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_shuffle_files(spark: SparkSession) -> set[str]:
    """Return the names of the shuffle data files currently on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    names = (
        name
        for local_dir in local_dirs
        for _, _, files in os.walk(local_dir.getPath())
        for name in files
    )
    return {
        name for name in names if name.startswith("shuffle_") and name.endswith(".data")
    }


def list_leftover_shuffle_files(
    spark: SparkSession, baseline_files: set[str]
) -> set[str]:
    """Return shuffle files not in `baseline_files`, waiting up to three seconds for Spark's pending cleanup."""
    deadline = time.monotonic() + 3
    while (
        leftover_files := list_shuffle_files(spark) - baseline_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return leftover_files
