"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory of the corpus tables. All stages
but the last preserve the input schema, including any extra columns. Empty input produces empty output at every
stage, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perturbspark.llm.curriculum import assign_schedules_round_robin, mix_sources
from perturbspark.llm.jobs import (
    DEFAULT_TOKENIZER,
    read_corpus_table,
    read_training_labels,
)
from perturbspark.llm.minhash import drop_near_duplicates
from perturbspark.llm.packing import pack_documents, piece_manifest
from perturbspark.llm.quality_classifier import drop_low_quality, fit_quality
from perturbspark.llm.tokens import tokenizer_path
from perturbspark.llm.toxicity import drop_toxic, fit_toxicity
from perturbspark.runtime import Workspace, resolve_output_dir
from perturbspark.sources.parquet import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop likely toxic documents. Null and empty texts are kept; duplicate rows are kept or dropped together."""
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, empty or classified as low quality. Duplicate rows are kept or dropped together."""
    positive_labels = read_training_labels(spark, sf_dir).filter(F.col("quality") == 1)
    return drop_low_quality(docs, fit_quality(docs, positive_labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort them into training order.

    A null source is treated as its own source, texts with no words are dropped, and duplicate rows count separately.
    """
    return mix_sources(docs, assign_schedules_round_robin(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences and return each piece with its position and `token_ids`.

    Sorted documents are written to sequentially numbered part files. The part number is used as the sequence `phase`,
    so packing preserves the curriculum order. A null or empty text yields only the end-of-text token.
    """
    file_number = F.regexp_extract(
        F.input_file_name(), r"/part-(\d+)[^/]*$", 1
    ).try_cast("long")
    sequences = pack_documents(
        docs, tokenizer_path(DEFAULT_TOKENIZER), phase=F.coalesce(file_number, F.lit(0))
    )
    return piece_manifest(sequences, with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, write each output under its stage name, and return the final one."""
    output_dir = resolve_output_dir(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with Workspace():
            docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
