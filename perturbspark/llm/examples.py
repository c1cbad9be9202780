"""Holdout splits and bounded document samples for training and evaluating classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_FOLDS = 5

_RANDOM_DRAW_RANGE = 2**52


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout fold. Null ids are never held out."""
    return (F.crc32(doc_id.cast("string")) % N_FOLDS).eqNullSafe(0)


def deduplicate_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one row per non-null `doc_id`, with the maximum non-null value of `column` as its `label`."""
    non_null_labels = labels.select(
        "doc_id", F.col(column).cast("int").alias("label")
    ).dropna()
    return non_null_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_texts(
    docs: DataFrame, eligible: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Deterministically sample up to `max_rows` eligible ids, returning their `text` and the columns of `eligible`.

    `eligible` must have one row per id. The ids with the smallest hashes are selected, widening the hash range only
    until enough are found in `docs`. The sample is bounded, so it is broadcast to avoid shuffling any text.
    """
    id_hash = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_RANDOM_DRAW_RANGE))
    fraction = 2 * max_rows / max(eligible.count(), 1)
    while True:
        candidates = eligible.filter(id_hash < fraction * _RANDOM_DRAW_RANGE).join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        sample = candidates.orderBy(id_hash, "doc_id").limit(max_rows).toArrow()
        if len(sample) == max_rows or fraction >= 1:
            break
        fraction *= 8
    return docs.select("doc_id", "text").join(
        F.broadcast(docs.sparkSession.createDataFrame(sample)), "doc_id"
    )
