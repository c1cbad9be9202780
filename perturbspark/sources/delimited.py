"""Read and write CSV and TSV files: catalogues, wide matrices and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from perturbspark.errors import InvalidInputError
from perturbspark.files import require_path_absent
from perturbspark.operators.reshape import quoted, string_array_literal
from perturbspark.sources.conversion import cast_to_schema, parse_or_fail
from perturbspark.sources.parquet import required_input

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The parser preallocates a slot per column, and its default limit is too low for one column per gene.
_MAX_COLUMNS = 1 << 20


def _read_as_text(
    spark: SparkSession, path: str, sep: str, **options: object
) -> DataFrame:
    with required_input(path):
        return spark.read.options(**_CSV_OPTIONS, **options).csv(path, sep=sep)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    sep: str = ",",
    multiline: bool = True,
) -> DataFrame:
    """Read the columns of `schema` by header name, or all columns as strings. Empty fields become null.

    In non-string columns, null tokens such as `NA` also become null, and other invalid values fail the job.
    With `multiline`, quoted fields may contain newlines, but each file is read by a single task. Disable it
    for large files without embedded newlines.
    """
    raw_df = _read_as_text(spark, path, sep, multiLine=multiline, enforceSchema=False)
    if schema is None:
        return raw_df
    header = {name.lower() for name in raw_df.columns}
    missing_cols = [name for name in schema.names if name.lower() not in header]
    if missing_cols:
        raise InvalidInputError(f"{path} lacks the columns {missing_cols}")
    return cast_to_schema(raw_df, schema)


def read_matrix(
    spark: SparkSession, path: str, id_col: str, sep: str = ","
) -> DataFrame:
    """Read a wide matrix, naming the first column `id_col` regardless of its header and parsing the rest as doubles."""
    value_cols = _read_as_text(spark, path, sep, maxColumns=_MAX_COLUMNS).columns[1:]
    schema = StructType(
        [StructField(name, StringType()) for name in (id_col, *value_cols)]
    )
    raw_df = spark.read.options(
        **_CSV_OPTIONS, maxColumns=len(schema) + 1, mode="FAILFAST"
    ).csv(path, schema, sep=sep)
    # Cast the cells as one array, since thousands of separate cast expressions would take minutes to compile.
    fields = F.expr(f"array({', '.join(map(quoted, value_cols))})")
    column_names = string_array_literal(value_cols)
    cells = F.transform(
        fields,
        lambda field, index: parse_or_fail(field, DoubleType(), column_names[index]),
    )
    select_exprs = [
        f"cells[{index}] AS {quoted(name)}" for index, name in enumerate(value_cols)
    ]
    return raw_df.select(id_col, cells.alias("cells")).selectExpr(id_col, *select_exprs)


def write_report(
    df: DataFrame, path: str, by: Sequence[str] = (), sep: str = ","
) -> None:
    """Write `df` as delimited text with a header, partitioned on `by` and preserving row order."""
    require_path_absent(df.sparkSession, path)
    df.write.options(**_CSV_OPTIONS).partitionBy(*by).csv(path, sep=sep)
