"""Read shards with schema drift, where columns are not known in advance and vary between files."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from perturbspark.errors import InvalidInputError
from perturbspark.sources.conversion import widen_type
from perturbspark.sources.parquet import list_files, read_table


def read_mixed_shards(
    spark: SparkSession, path: str, base_schema: StructType
) -> DataFrame:
    """Read the columns of `base_schema` plus any additional columns found in the shards.

    Columns are matched by name, case-insensitively. Columns missing from a shard are read as null, and numeric
    types that differ in width are widened.
    """
    sorted_paths_df = (
        list_files(spark, path).orderBy("modificationTime", "path").select("path")
    )
    paths = sorted_paths_df.toArrow()["path"].to_pylist()
    return read_table(
        spark,
        path,
        (
            _merge_schemas(base_schema, _infer_merged_schema(spark, paths))
            if paths
            else base_schema
        ),
    )


def _infer_merged_schema(spark: SparkSession, paths: Sequence[str]) -> StructType:
    """Infer the merged schema of `paths`, recursively splitting them in half on a type conflict.

    Spark merges footers in parallel, but cannot merge numeric types of different widths.
    """
    try:
        return spark.read.parquet(*paths, mergeSchema=True).schema
    except (Py4JJavaError, PySparkException) as error:
        if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
            raise
    middle = len(paths) // 2
    return _merge_schemas(
        _infer_merged_schema(spark, paths[:middle]),
        _infer_merged_schema(spark, paths[middle:]),
    )


def _merge_schemas(left: StructType, right: StructType) -> StructType:
    fields = {field.name.lower(): field for field in left.toNullable()}
    for field in right.toNullable():
        existing = fields.setdefault(field.name.lower(), field)
        if existing.dataType != field.dataType:
            if widen_type(existing.dataType) != widen_type(field.dataType):
                conflicting_types = f"{existing.dataType.simpleString()} and as {field.dataType.simpleString()}"
                raise InvalidInputError(
                    f"the shards store the column {existing.name} as {conflicting_types}"
                )
            fields[field.name.lower()] = StructField(
                existing.name, widen_type(existing.dataType)
            )
    return StructType(list(fields.values()))
