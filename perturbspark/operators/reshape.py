"""Helpers for reshaping between long and wide formats and for combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perturbspark.functions.numbers import nan_to_null


def quoted(name: str) -> str:
    """Quote a column name so that any dots, spaces or backticks from a file header are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a string array literal with a constant number of Spark calls, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from in-memory rows. Unlike an RDD-backed DataFrame, it has size statistics."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(*summaries)
    return unioned.agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in unioned.columns]
    )


def matrix_to_long(
    matrix: DataFrame, id_cols: Sequence[str], name: str, value: str
) -> DataFrame:
    """Unpivot a matrix to rows of `id_cols`, the source column's `name` and its `value`, dropping nulls and NaNs.

    Explodes a single array instead of using `unpivot`, which compiles a projection per column and so
    does not scale to thousands of columns.
    """
    value_cols = [column for column in matrix.columns if column not in id_cols]
    value_array = F.expr(
        f"cast(array({', '.join(map(quoted, value_cols))}) AS array<double>)"
    )
    return (
        matrix.select(*id_cols, value_array.alias("cells"))
        .select(*id_cols, F.posexplode_outer("cells").alias("position", value))
        .where(nan_to_null(value).isNotNull())
        .select(
            *id_cols,
            string_array_literal(value_cols)[F.col("position")].alias(name),
            value,
        )
    )


def _pivot_cell(name: str, value: str, label: str) -> Column:
    return F.max(F.when(F.col(name) == label, nan_to_null(value))).alias(label)


def long_to_matrix(
    rows: DataFrame,
    id_cols: Sequence[str],
    name: str,
    value: str,
    labels: Sequence[str],
) -> DataFrame:
    """Pivot to one row per `id_cols` and one column per label of `name`. Missing and NaN values become null."""
    return rows.groupBy(*id_cols).agg(*map(partial(_pivot_cell, name, value), labels))


def long_to_vectors(
    rows: DataFrame,
    id_cols: Sequence[str],
    name: str,
    value: str,
    labels: Sequence[str],
    vector_col: str,
) -> DataFrame:
    """Pivot like `long_to_matrix`, but pack each row's values into the array column `vector_col`."""
    matrix = long_to_matrix(rows, id_cols, name, value, labels)
    return matrix.select(*id_cols, F.array(*map(quoted, labels)).alias(vector_col))
