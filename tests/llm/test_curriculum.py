"""Tests for mixing sources with time-varying weights."""

import pytest
from pytest import approx

from perturbspark.errors import InvalidInputError
from perturbspark.llm import jobs, jobs_sql
from perturbspark.llm.curriculum import (
    MixSettings,
    assign_schedules_round_robin,
    measure_documents,
    mix_sources,
    plan_mixture,
)
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import assert_same_table, index_by_key, to_sorted_rows, run_sql

DOCS_SCHEMA = "doc_id long, text string, source string"
SCHEDULES_SCHEMA = "source string, schedule array<double>"


@pytest.fixture(scope="module")
def docs(table, cluttered):
    sources = ["rising"] * 600 + ["fading"] * 600 + [None] * 20 + ["unscheduled"] * 80
    return cluttered(
        table(
            [(i, "word " * (1 + i % 19), source) for i, source in enumerate(sources)],
            DOCS_SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def schedules(table):
    return table(
        [
            ("rising", [0.0, 2.0]),
            ("fading", [4.0, 0.0, 0.0]),
            (None, [5.0]),
            ("absent", [9.0]),
        ],
        SCHEDULES_SCHEMA,
    )


@pytest.fixture(scope="module")
def plan(docs, schedules):
    plan_df = plan_mixture(measure_documents(docs), schedules)
    return (
        plan_df.select("document.doc_id", *plan_df.columns[1:])
        .fillna("null")
        .toPandas()
        .sort_values("doc_id")
    )


def test_small_source_shortfall_is_redistributed(plan):
    source_totals = plan.groupby("source").agg(
        {"size": "sum", "target": "first", "taken": "sum"}
    )
    capped_target = 2 * source_totals["size"]["null"]
    uncapped_target = (1.5 * plan["size"].sum() - capped_target) / 2
    assert source_totals.target.to_dict() == approx(
        {
            "rising": uncapped_target,
            "fading": uncapped_target,
            "null": capped_target,
            "unscheduled": 0,
        }
    )
    assert (source_totals.taken - source_totals.target).abs().max() <= 19 / 2
    assert (plan.taken == plan["size"] * plan.positions.map(len)).all() and (
        plan.taken <= 2 * plan["size"]
    ).all()


@pytest.mark.parametrize("progress", [0.1, 0.3, 0.5, 0.9])
def test_cumulative_source_fraction_matches_schedule_integral(plan, progress):
    samples = plan.explode("positions").dropna()
    cumulative_fraction = (
        samples[samples.positions <= progress].groupby("source")["size"].sum()
        / plan.groupby("source").target.first()
    )
    assert cumulative_fraction["rising"] == approx(progress**2, abs=0.002)
    assert cumulative_fraction["fading"] == approx(
        1 - max(1 - 2 * progress, 0) ** 2, abs=0.002
    )
    assert cumulative_fraction["null"] == approx(progress, abs=0.03)


def test_document_order_matches_plan_regardless_of_partitioning(docs, schedules, plan):
    mixed_df = mix_sources(docs.repartition(7), schedules, MixSettings(slice_rows=1))
    assert mixed_df.dtypes == docs.dtypes
    expected = (
        plan.explode("positions")
        .dropna()
        .sort_values(["positions", "draw"])
        .doc_id.tolist()
    )
    assert [row.doc_id for row in mixed_df.collect()] == expected


def test_handles_edge_case_and_duplicate_rows(table):
    docs_df = table(
        [(None, text, None) for text in (*EDGE_CASE_TEXTS, "one", "long " * 100_000)],
        DOCS_SCHEMA,
    )
    mixed_df = mix_sources(
        docs_df, assign_schedules_round_robin(docs_df), MixSettings(budget_ratio=5)
    )
    assert to_sorted_rows(mixed_df) == sorted(
        2 * to_sorted_rows(docs_df.where(r"text RLIKE '\\S'"))
    )


def test_empty_input_produces_empty_mixture(table):
    empty_df = table([], DOCS_SCHEMA)
    assert mix_sources(empty_df, assign_schedules_round_robin(empty_df)).isEmpty()


def test_assigns_schedules_in_code_point_order_with_nulls_last(table):
    docs_df = table(
        [(1, "", source) for source in (None, "é", "a", "Z", "a")], DOCS_SCHEMA
    )
    assert index_by_key(assign_schedules_round_robin(docs_df, [[3], [1], [2]])) == {
        "Z": ([3],),
        "a": ([1],),
        "é": ([2],),
        None: ([3],),
    }


@pytest.mark.parametrize("given", [[[-1.0]], [[1.0, None]], [[1.0], [2.0]]])
def test_rejects_invalid_schedules(table, given):
    with pytest.raises(InvalidInputError):
        mix_sources(
            table([], DOCS_SCHEMA),
            table([("a", schedule) for schedule in given], SCHEDULES_SCHEMA),
        )


def test_plan_curriculum_targets_match_reference_sql(spark, sample_data):
    expected = run_sql(jobs_sql.MIX_TARGETS_SQL, sample_data)
    assert_same_table(
        jobs.plan_curriculum(spark, sample_data).select(expected.column_names), expected
    )
