"""Tests for quality rules with calibrated cutoffs."""

from math import comb

import numpy as np
import pytest
from pytest import approx

from perturbspark.llm import jobs, jobs_sql
from perturbspark.llm.quality_rules import apply_quality_rules, binomial_upper_bound
from tests.llm.texts import EDGE_CASE_TEXTS, make_spam, make_prose
from tests.support import assert_same_table, index_by_key, to_sorted_rows, run_sql

DOCS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


@pytest.mark.parametrize("k, n", [(0, 1), (0, 59), (3, 40), (17, 500)])
def test_upper_bound_matches_exact_binomial(k, n):
    rate = binomial_upper_bound(k, n, 0.05)
    assert sum(
        comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1)
    ) == approx(0.05)
    assert binomial_upper_bound(n, n, 0.05) == 1


def test_policy_just_above_risk_limit_is_rarely_accepted():
    false_rejection_counts = np.random.default_rng(0).binomial(400, 0.051, 1000)
    assert (
        np.mean(
            [binomial_upper_bound(k, 400, 0.05) <= 0.05 for k in false_rejection_counts]
        )
        <= 0.05
    )


def test_applies_cutoffs_only_to_strata_validated_on_holdout(table, cluttered):
    rows = [(make_prose(i), lang, 1) for lang in ("many", None) for i in range(400)]
    rows += [(make_prose(i), "few", 1) for i in range(30)]
    # In this stratum, every tenth high-quality document looks like spam.
    rows += [
        (make_spam(i) if i % 10 == 0 else make_prose(i), "code", 1) for i in range(200)
    ]
    rows += [
        (make_spam(i), lang, 0)
        for lang in ("many", None, "few", "code")
        for i in range(60)
    ]
    docs = cluttered(
        table([(i, text, lang) for i, (text, lang, _) in enumerate(rows)], DOCS_SCHEMA)
    )
    labels = table(
        [(i, quality) for i, (_, _, quality) in enumerate(rows)], LABELS_SCHEMA
    )
    result = apply_quality_rules(docs, labels)

    strata = {row.stratum: row for row in result.strata.collect()}
    assert strata["few"].policy is None
    for name in ("many", None):
        assert strata[name].risk_bound == approx(
            binomial_upper_bound(0, strata[name].n_good, 0.05 / 4)
        )
        assert 0 < strata[name].cutoffs.symbols < 0.2
    rejected_df = result.documents.filter("NOT kept AND size(failed_rules) > 0")
    rejected_counts = index_by_key(
        rejected_df.join(labels, "doc_id").groupBy("stratum", "quality").count(), 2
    )
    assert rejected_counts[("many", 0)] == rejected_counts[(None, 0)] == (60,)
    assert rejected_counts.keys().isdisjoint(
        {("many", 1), (None, 1), ("few", 0), ("few", 1)}
    )
    assert rejected_counts.get(("code", 1), (0,))[0] <= 0.05 * 200


def test_edge_case_rows_without_usable_labels_fall_back_to_base_rules(table):
    passing_rows = [
        (1, make_prose(1), None),
        (1, make_prose(1), None),
        (None, make_prose(2, 50_000), "en"),
        (2, make_prose(3, 50), "en"),
    ]
    failing_rows = [
        (3, text, "en")
        for text in (*EDGE_CASE_TEXTS, make_prose(4, 49), "again and again " * 30)
    ]
    documents = apply_quality_rules(
        table(passing_rows + failing_rows, DOCS_SCHEMA),
        table([(1, None), (None, 1)], LABELS_SCHEMA),
    ).documents
    expected = [(doc_id, False, True) for doc_id in (None, 1, 1, 2)] + [
        (3, True, False)
    ] * len(failing_rows)
    assert to_sorted_rows(documents.select("doc_id", "base_failed", "kept")) == expected


def test_empty_input_returns_empty_result(table):
    result = apply_quality_rules(table([], DOCS_SCHEMA), table([], LABELS_SCHEMA))
    assert result.documents.isEmpty() and result.strata.isEmpty()


def test_job_counts_match_reference_sql(spark, sample_data):
    expected = run_sql(jobs_sql.BASE_RULE_COUNTS_SQL, sample_data)
    assert_same_table(
        jobs.judge_by_rules(spark, sample_data).select(expected.column_names), expected
    )
