"""Read and write Parquet tables and shards."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from perturbspark.errors import MissingInputError
from perturbspark.files import require_path_absent
from perturbspark.sources.conversion import cast_to_schema, widen_schema, widen_type
from perturbspark.sources.schemas import SHARD


@contextmanager
def required_input(path: str) -> Iterator[None]:
    """Raise `MissingInputError` when a read fails because `path` is missing or empty."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(f"there is no table at {path}") from error
        raise


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file, directory or glob, inferring the schema if none is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    with required_input(path):
        return reader.parquet(path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `path`, `length` and `modificationTime` of a table's data files without opening them."""
    with required_input(path):
        return spark.read.load(path, "binaryFile", recursiveFileLookup=True).drop(
            "content"
        )


def to_source_schema(
    schema: StructType, column_map: Mapping[str, str] | None
) -> StructType:
    """Rename the fields of `schema` from library column names to source column names."""
    source_names = column_map or {}
    return StructType(
        [
            StructField(source_names.get(field.name, field.name), field.dataType)
            for field in schema
        ]
    )


def read_shards(
    spark: SparkSession,
    path: str,
    schema: StructType = SHARD,
    column_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read shards as one table, allowing columns to differ in order, presence, case and numeric width.

    Each file's columns are matched to `schema` by name: missing columns are read as null, extra columns are
    ignored and numeric types may have any width. `column_map` maps library column names to source column
    names where they differ, e.g. `{"lfc": "log2_fold_change"}`.
    """
    return cast_to_schema(
        read_table(
            spark, path, to_source_schema(widen_schema(schema), column_map)
        ).toDF(*schema.names),
        schema,
    )


def read_and_cast_shards(
    spark: SparkSession,
    path: str,
    schema: StructType,
    column_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like `read_shards`, but for sources whose types differ from `schema`, such as plates stored as strings.

    Source types are inferred from one footer. Values that cannot be cast to `schema` fail the job.
    """
    source_types = {
        field.name.lower(): field.dataType for field in read_table(spark, path).schema
    }
    types = [
        source_types.get(field.name.lower(), field.dataType)
        for field in to_source_schema(schema, column_map)
    ]
    read_schema = StructType(
        [
            StructField(name, widen_type(data_type))
            for name, data_type in zip(schema.names, types)
        ]
    )
    return cast_to_schema(read_shards(spark, path, read_schema, column_map), schema)


def write_table(df: DataFrame, path: str, codec: str = "snappy") -> DataFrame:
    """Write `df` as Parquet and return the written table. `path` must not already exist."""
    require_path_absent(df.sparkSession, path)
    df.write.parquet(path, compression=codec)
    return read_table(df.sparkSession, path, df.schema)
