"""Tests for the positive-unlabelled (PU) quality classifier, which uses trusted documents as positives."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from perturbspark.llm import jobs
from perturbspark.llm.examples import is_held_out, sample_texts
from perturbspark.llm.quality_classifier import (
    QualitySettings,
    drop_low_quality,
    estimate_prior,
    fit_quality,
    minimise_risk,
    score_quality,
)
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_spam, make_prose
from tests.support import assert_same_table, to_sorted_rows


@pytest.fixture(scope="module")
def docs(table, cluttered):
    return cluttered(
        table(
            [
                (i, make_spam(i) if i % 4 == 0 else make_prose(i, 40 + i % 200))
                for i in range(1600)
            ],
            DOCS_SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def model(docs):
    return fit_quality(docs, docs.filter("doc_id % 4 > 0 AND doc_id < 800"))


def test_classifies_unlabelled_documents_without_negative_labels(docs, model):
    rows = score_quality(docs.filter("doc_id >= 800"), model).collect()
    assert model.prior == approx(0.75, abs=0.06)
    assert np.mean([row.predicted == (row.doc_id % 4 > 0) for row in rows]) > 0.99


def test_learns_rare_low_quality_text_missed_by_sampling(table):
    settings = QualitySettings(max_examples=300)
    clean_docs = table(
        [(i, make_prose(i, 40 + i % 200)) for i in range(1600)], DOCS_SCHEMA
    )
    sampled_ids = {
        row.doc_id
        for row in sample_texts(
            clean_docs, clean_docs.select("doc_id"), 300, settings.seed + 1
        ).collect()
    }
    corrupted_ids = [i for i in range(800, 1600) if i not in sampled_ids][:80]
    # Simulate corrupted text by replacing vowels with digits.
    corrupted_text = F.when(
        F.col("doc_id").isin(corrupted_ids), F.translate("text", "aeiou", "43107")
    ).otherwise(F.col("text"))
    docs = clean_docs.withColumn("text", corrupted_text)
    trusted_docs = sample_texts(
        docs, docs.filter("doc_id < 800").select("doc_id"), 300, settings.seed
    )
    model = fit_quality(docs, trusted_docs, settings)
    baseline_model = fit_quality(docs, trusted_docs)
    retained_ids, expected_ids = (
        {row.doc_id for row in drop_low_quality(docs, fitted).collect()}
        for fitted in (model, baseline_model)
    )
    assert (
        len(retained_ids & set(corrupted_ids))
        == len(expected_ids & set(corrupted_ids))
        < len(corrupted_ids)
    )
    assert (
        retained_ids == expected_ids and len(retained_ids - set(corrupted_ids)) == 1520
    )
    assert model.prior == approx(baseline_model.prior) and model.weights == approx(
        baseline_model.weights, abs=1e-6
    )


def test_scores_edge_case_rows_and_preserves_columns(table, cluttered, model):
    rows = [
        (None, make_prose(1)),
        (1, make_prose(2, 50_000)),
        (1, make_prose(2, 50_000)),
        (2, None),
        (3, ""),
        (4, make_spam(4)),
    ]
    docs = cluttered(table(rows, DOCS_SCHEMA))
    assert to_sorted_rows(drop_low_quality(docs, model)) == to_sorted_rows(
        docs.filter("doc_id IS NULL OR doc_id = 1")
    )
    scores = score_quality(
        table(list(enumerate(EDGE_CASE_TEXTS)), DOCS_SCHEMA), model
    ).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )


def test_keeps_all_documents_when_trusted_set_is_empty(docs, table):
    empty_df = table([], DOCS_SCHEMA)
    assert drop_low_quality(docs, fit_quality(docs, empty_df)).count() == 1600
    assert score_quality(empty_df, fit_quality(empty_df, empty_df)).isEmpty()


@pytest.mark.parametrize("prior", [0.2, 0.7])
def test_estimates_class_prior(prior):
    rng = np.random.default_rng(0)
    means = (np.full(4000, 2.0), np.where(rng.random(4000) < prior, 2.0, -2.0))
    positive, unlabelled = (
        np.column_stack([rng.normal(mean), np.ones(4000)]) for mean in means
    )
    assert estimate_prior(positive, unlabelled) == approx(prior, abs=0.04)


def test_negative_class_risk_is_bounded_below_when_model_can_overfit():
    positive, unlabelled = np.random.default_rng(0).normal(size=(2, 40, 200))
    weights = minimise_risk(positive, unlabelled, 0.8)
    assert (
        np.logaddexp(0, unlabelled @ weights).mean()
        - 0.8 * np.logaddexp(0, positive @ weights).mean()
        > -0.01
    )


def test_sample_is_bounded_and_independent_of_partitioning(docs):
    sample, repartitioned_sample = (
        to_sorted_rows(sample_texts(df, df.select("doc_id"), 50, 1))
        for df in (docs, docs.repartition(5))
    )
    assert sample == repartitioned_sample and len(sample) == 50
    mostly_unmatched_ids = docs.sparkSession.range(100_000).toDF("doc_id")
    assert to_sorted_rows(sample_texts(docs, mostly_unmatched_ids, 50, 1)) == sample


def test_job_ignores_held_out_labels_and_extra_columns(spark, sample_data, tmp_path):
    labels = jobs.read_corpus_table(spark, sample_data, "labels")
    flipped_quality = F.when(
        is_held_out(F.col("doc_id")), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    labels.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = jobs.read_corpus_table(spark, sample_data, "documents")
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores = jobs.classify_quality(spark, sample_data)
    assert_same_table(jobs.classify_quality(spark, tmp_path), scores)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores.collect()
    )
