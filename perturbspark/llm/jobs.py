"""Job entry points for the corpus operators. Each reads full tables from a directory and returns one row per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perturbspark.llm.archive import ContentArchive, build_page_index
from perturbspark.llm.chat import format_conversations
from perturbspark.llm.curriculum import (
    assign_schedules_round_robin,
    measure_documents,
    plan_mixture,
)
from perturbspark.llm.embedding_dedup import near_duplicate_vectors
from perturbspark.llm.examples import is_held_out
from perturbspark.llm.licenses import scan_licenses
from perturbspark.llm.minhash import near_duplicates
from perturbspark.llm.packing import pack_documents, piece_manifest
from perturbspark.llm.quality_classifier import fit_quality, score_quality
from perturbspark.llm.quality_rules import apply_quality_rules
from perturbspark.llm.tokens import tokenizer_path
from perturbspark.llm.toxicity import fit_toxicity, score_toxicity
from perturbspark.runtime import materialize, resolve_output_dir
from perturbspark.sources.parquet import read_table

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet table `table_name` from the corpus in `data_dir`."""
    return read_table(spark, f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(F.col("doc_id"))
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against quality rules calibrated per language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    return apply_quality_rules(docs, labels).documents


def grade_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. `held_out` rows are excluded from training and can be used for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    return scores.withColumns(
        {"kept": F.col("predicted") == 0, "held_out": is_held_out(F.col("doc_id"))}
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The labels of `held_out` rows are excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality(
        docs, read_training_labels(spark, data_dir).filter(F.col("quality") == 1)
    )
    held_out = is_held_out(F.col("doc_id")).alias("held_out")
    scores = score_quality(docs, model)
    return scores.select(
        "doc_id", held_out, "score", "predicted", F.lit(model.prior).alias("prior")
    )


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def plan_curriculum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how much of each document the default curriculum samples and at which positions, sorted by first use."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_stats = materialize(measure_documents(docs, carry=["doc_id"]))
    plan = plan_mixture(doc_stats, assign_schedules_round_robin(doc_stats))
    sorted_plan = plan.orderBy(F.get("positions", 0).asc_nulls_last(), "draw")
    return sorted_plan.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "positions",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the web pages to a content-addressed archive and return an index of the records read back from it."""
    archive = ContentArchive(spark, f"{resolve_output_dir(spark, out_dir)}/archive")
    archive.store_pages(read_corpus_table(spark, data_dir, "pages"))
    return build_page_index(archive.records())


def pack_corpus(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack the documents into training sequences and return a manifest with the location of each piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return piece_manifest(
        pack_documents(docs, tokenizer_file or tokenizer_path(DEFAULT_TOKENIZER))
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations as training windows with loss masks."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def find_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings and flag the one to keep in each cluster."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))
