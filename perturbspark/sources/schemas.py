"""Explicit schemas for the study's tables, which avoid reading every file's footer for schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_STRING = StringType()

_MEASUREMENT_COLUMNS = {
    "drug": _STRING,
    "gene_name": _STRING,
    "lfc": DoubleType(),
    "cell_line": _STRING,
    "concentration": FloatType(),
    "plate": IntegerType(),
    "n_cells_trt": LongType(),
    "n_cells_ctrl": LongType(),
}

# Composite key that identifies a measurement in the raw data.
MEASUREMENT_KEY = ("drug", "concentration", "plate", "cell_line", "gene_name")

EXPRESSION = _schema(**_MEASUREMENT_COLUMNS)
SHARD = _schema(**_MEASUREMENT_COLUMNS, exported_at=TimestampType())
# For batches in which some shards store `plate` as a 64-bit integer.
WIDE_EXPRESSION = _schema(**_MEASUREMENT_COLUMNS | {"plate": LongType()})
WIDE_SHARD = StructType([*WIDE_EXPRESSION, SHARD["exported_at"]])

TIDY = _schema(
    gene=_STRING,
    lfc=FloatType(),
    cell_line=_STRING,
    sample_key=_STRING,
    plate=_STRING,
    drug=_STRING,
    concentration=FloatType(),
)

PROGRAM_LFC = StructType([TIDY[name] for name in ("drug", "gene", "lfc")])
GENE_ID_MAP = _schema(problematic_id=_STRING, mapped_symbol=_STRING)
GENE_CATALOGUE = _schema(symbol=_STRING, locus_group=_STRING)
CURATED_LISTS = _schema(list_name=_STRING, listed_name=_STRING)
REGULON_EDGES = _schema(
    network=_STRING, regulator=_STRING, target_gene=_STRING, weight=DoubleType()
)
FACTOR_SCORES = _schema(sample_key=_STRING, factor=_STRING, score=DoubleType())
FACTOR_WEIGHTS = _schema(
    cell_line=_STRING, gene=_STRING, factor=_STRING, weight=DoubleType()
)
SCREEN_CELLS = _schema(compound_id=_STRING, model_id=_STRING, lfc=DoubleType())
SCREEN_TEXT = _schema(compound_id=_STRING, model_id=_STRING, lfc=_STRING)
CELL_MODELS = _schema(
    model_id=_STRING,
    lineage=_STRING,
    subtype=_STRING,
    primary_disease=_STRING,
    molecular_subtype=_STRING,
    sub_subtype=_STRING,
    full_name=_STRING,
)
