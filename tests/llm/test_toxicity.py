"""Tests for ordinal toxicity classification. The abusive words are synthetic."""

import random

import numpy as np
import pytest
from pytest import approx

from perturbspark.llm.toxicity import (
    TermCounts,
    drop_toxic,
    fit_cumulative_link,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_prose
from tests.support import index_by_key, to_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ("grobnik", "zwugbat", "flumphead", "quirch")
INSULT_COUNTS_BY_GRADE = (0, 2, 6, 18)
GRADES = {doc_id: max(doc_id % 8 - 4, 0) for doc_id in range(600)}


def make_text_for_grade(seed, grade):
    return " ".join(
        [
            make_prose(seed),
            *random.Random(seed).choices(INSULTS, k=INSULT_COUNTS_BY_GRADE[grade]),
        ]
    )


@pytest.fixture(scope="module")
def docs(table, cluttered):
    return cluttered(
        table(
            [
                (doc_id, make_text_for_grade(doc_id, grade))
                for doc_id, grade in GRADES.items()
            ],
            DOCS_SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def model(docs, table):
    labels = [(doc_id, grade) for doc_id, grade in GRADES.items() if doc_id < 400]
    return fit_toxicity(
        docs,
        table([*labels, *labels[:9], (401, None), (None, 3), (9999, 3)], LABELS_SCHEMA),
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 0.5, 0.0])
    thresholds = np.array([0.5, 1.5, 3.0])
    features = rng.exponential(size=(8000, 3)) * (rng.random((8000, 3)) < 0.5)
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    fitted = fit_cumulative_link(
        TermCounts(features.shape, *np.nonzero(features), features[features > 0]),
        grades,
        0.3,
    )
    assert fitted[0] == approx(weights, abs=0.1) and fitted[1] == approx(
        thresholds, abs=0.1
    )


def test_predicts_held_out_grades(docs, model):
    rows = score_toxicity(docs.filter("doc_id >= 400"), model).collect()
    assert np.all(np.diff(model.thresholds) > 0) and len(model.thresholds) == 3
    assert all(row.predicted == (GRADES[row.doc_id] > 0) for row in rows)
    assert np.mean([row.grade == GRADES[row.doc_id] for row in rows]) > 0.95
    for row in rows:
        assert min(row.grade_chances) >= 0 and sum(row.grade_chances) == approx(1)
        assert row.expected_severity == approx(np.dot(row.grade_chances, range(4)))


def test_infers_ordinal_grades_from_binary_labels(docs, table):
    model = fit_toxicity(
        docs,
        table(
            [(doc_id, min(grade, 1)) for doc_id, grade in GRADES.items()], LABELS_SCHEMA
        ),
    )
    severities = index_by_key(
        score_toxicity(docs, model).select("doc_id", "expected_severity")
    )
    means = [
        np.mean([severities[doc_id] for doc_id in GRADES if GRADES[doc_id] == grade])
        for grade in range(4)
    ]
    assert means == approx([0, 1, 2, 3], abs=0.3)


def test_learns_insult_from_three_examples(docs, table):
    rare_insult_ids = range(1000, 1010)
    clean_ids = range(-1000, 0)
    extra_rows = [
        (
            doc_id,
            make_prose(doc_id + 5000) + " blorvex" * 4 * (doc_id in rare_insult_ids),
        )
        for doc_id in [*rare_insult_ids, *clean_ids]
    ]
    corpus = docs.select("doc_id", "text").union(table(extra_rows, DOCS_SCHEMA))
    expected = {
        doc_id: int(GRADES.get(doc_id, doc_id in rare_insult_ids) > 0)
        for doc_id in [*GRADES, *rare_insult_ids, *clean_ids]
    }
    labels = [
        (doc_id, toxic)
        for doc_id, toxic in expected.items()
        if doc_id < 400 or doc_id in rare_insult_ids[:3]
    ]
    scores = score_toxicity(corpus, fit_toxicity(corpus, table(labels, LABELS_SCHEMA)))
    assert dict(to_sorted_rows(scores.select("doc_id", "predicted"))) == expected


def test_learns_every_insult_in_large_vocabulary(table):
    # Each of the 1,100 synthetic insults is the only word in six toxic texts that differ in punctuation.
    insults = [f"z{i}" for i in range(1100)]
    toxic_texts = [
        insult + "!" * n_marks for insult in insults for n_marks in range(1, 7)
    ]
    texts = [*toxic_texts, *(f"{i} fine" for i in range(13_000))]
    labels = table(
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(table(list(enumerate(texts)), DOCS_SCHEMA), labels)
    assert drop_toxic(table(list(enumerate(insults)), DOCS_SCHEMA), model).count() == 0


def test_near_duplicates_of_long_toxic_text_do_not_dominate_training(docs, table):
    # Synthetic non-toxic words that appear only in the duplicated text.
    non_toxic_text = " ".join(f"w{i}" for i in range(1500))
    near_duplicates = [
        (doc_id, f"{non_toxic_text} grobnik quirch {doc_id}")
        for doc_id in range(1000, 1300)
    ]
    labels = [
        (doc_id, min(grade, 1)) for doc_id, grade in GRADES.items() if doc_id < 400
    ]
    labels += [(doc_id, 1) for doc_id, _ in near_duplicates]
    model = fit_toxicity(
        docs.select("doc_id", "text").union(table(near_duplicates, DOCS_SCHEMA)),
        table(labels, LABELS_SCHEMA),
    )
    held_out_docs = (
        docs.filter("doc_id >= 400")
        .select("doc_id", "text")
        .union(table([(-1, non_toxic_text)], DOCS_SCHEMA))
    )
    rows = score_toxicity(held_out_docs, model).collect()
    assert sum(row.predicted != (GRADES.get(row.doc_id, 0) > 0) for row in rows) == 0


def test_predicts_non_toxic_with_only_one_toxic_example(docs, table):
    model = fit_toxicity(docs, table([(0, 0), (1, 0), (2, 0), (7, 1)], LABELS_SCHEMA))
    assert to_sorted_rows(
        score_toxicity(docs, model).select("predicted").distinct()
    ) == [(0,)]


def test_keeps_edge_case_texts_and_drops_abuse_regardless_of_position_or_formatting(
    table, cluttered, model
):
    non_toxic_rows = [
        (None, text) for text in (*EDGE_CASE_TEXTS, make_prose(1, 50_000))
    ]
    toxic_rows = [
        (1, make_prose(2, 50_000) + " grobnik quirch"),
        (2, '"GROBNIK!" (Quirch)'),
        (2, '"GROBNIK!" (Quirch)'),
    ]
    docs = cluttered(table(non_toxic_rows + toxic_rows, DOCS_SCHEMA))
    assert to_sorted_rows(drop_toxic(docs, model)) == to_sorted_rows(
        docs.filter("doc_id IS NULL")
    )


def test_predicts_non_toxic_without_toxic_examples(docs, table):
    model = fit_toxicity(table([], DOCS_SCHEMA), table([], LABELS_SCHEMA))
    assert to_sorted_rows(
        score_toxicity(docs, model).select("score", "grade").distinct()
    ) == [(0, 0)]
    assert score_toxicity(table([], DOCS_SCHEMA), model).isEmpty()
