"""Strict type casting for input data. Each value is cast, treated as null or rejected, never silently dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from perturbspark.operators.reshape import quoted

# Tokens that spreadsheets and statistics packages use for missing numbers.
NULL_TOKENS = ("", "NA", "N/A", "#N/A", "null", "NaN")
CONVERSION_ERROR_MESSAGE = "unconvertible value"

_LOWERCASE_NULL_TOKENS = (*(token.lower() for token in NULL_TOKENS), "none", "<na>")
_NUMBER_PATTERN = (
    r"(?i)\A\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity)\s*\z"
)


def widen_type(data_type: DataType) -> DataType:
    """Widen integral types to long and float to double, so Parquet columns of any width can be read."""
    if isinstance(data_type, IntegralType):
        return LongType()
    return DoubleType() if isinstance(data_type, FloatType) else data_type


def widen_schema(schema: StructType) -> StructType:
    """Apply `widen_type` to every field in `schema`."""
    return StructType(
        [StructField(field.name, widen_type(field.dataType)) for field in schema]
    )


def parse_or_fail(text: Column, data_type: DataType, column_name: Column) -> Column:
    """Parse strings as `data_type`. Null tokens become null; invalid values fail the job, reporting `column_name`."""
    return _cast_or_fail(
        text,
        data_type,
        column_name,
        is_given=~F.lower(F.trim(text)).isin(*_LOWERCASE_NULL_TOKENS),
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `schema`. Strings use `parse_or_fail`; numeric overflow also fails the job."""
    source_types = {field.name.lower(): field.dataType for field in df.schema}

    def cast_column(name: str, target_type: DataType) -> Column:
        source_col = F.col(quoted(name))
        source_type = source_types[name.lower()]
        if source_type == target_type or (source_type, target_type) == (
            DoubleType(),
            FloatType(),
        ):
            return source_col.cast(target_type)
        if source_type == StringType():
            return parse_or_fail(source_col, target_type, F.lit(name))
        return _cast_or_fail(
            source_col, target_type, F.lit(name), is_given=source_col.isNotNull()
        )

    return df.select(
        [cast_column(field.name, field.dataType).alias(field.name) for field in schema]
    )


def _cast_or_fail(
    value: Column, data_type: DataType, column_name: Column, is_given: Column
) -> Column:
    prefix = F.format_string(
        f"{CONVERSION_ERROR_MESSAGE} in the {data_type.simpleString()} column %s: ",
        column_name,
    )
    return F.coalesce(
        value.try_cast(data_type),
        F.when(is_given, F.raise_error(F.concat(prefix, value.cast("string")))),
    )


def parse_numbers(df: DataFrame, column: str) -> DataFrame:
    """Parse a string column as doubles without failing on invalid values.

    Adds `status`, which is `valid`, `missing` (an exact match in `NULL_TOKENS`) or `invalid`, and `raw_<column>`,
    which preserves the original text of invalid values.
    """
    text = F.coalesce(column, F.lit(""))
    status = (
        F.when(text.isin(*NULL_TOKENS), "missing")
        .when(text.rlike(_NUMBER_PATTERN), "valid")
        .otherwise("invalid")
    )
    number = F.when(F.col("status") == "valid", text.cast("double"))
    raw = F.when(F.col("status") == "invalid", text)
    return df.withColumn("status", status).withColumns(
        {column: number, f"raw_{column}": raw}
    )
