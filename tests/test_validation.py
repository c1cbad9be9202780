"""Tests for dependency cohorts and marker scans, with brute-force references for robust viability effects."""

import json
from collections import defaultdict
from math import nan

import pyarrow.parquet as pq
import pytest
from pytest import approx

from perturbspark import Study
from perturbspark.errors import InvalidInputError
from perturbspark.operators import cohorts
from perturbspark.operators.markers import marker_scan
from perturbspark.plans import candidates_sql, validation_sql
from perturbspark.sources.schemas import CELL_MODELS
from tests import brute_force
from tests.support import assert_same_table, index_by_key, to_sorted_rows, run_sql


def fetch_sql_rows(query, data_dir):
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def compute_expected_effects(data_dir, drugs=None):
    """Return status, intercept, coefficient, interval, p-value and adjusted p-value, keyed by disease and drug."""
    groups = defaultdict(list)
    for disease, drug, _, value, dependent in fetch_sql_rows(
        validation_sql.RESPONSES, data_dir
    ):
        if drugs is None or drug in drugs:
            groups[disease, drug].append((value, dependent))
    fits = {key: brute_force.fit_huber(*zip(*values)) for key, values in groups.items()}
    for disease in {disease for disease, _ in fits}:
        family = [key for key in fits if key[0] == disease]
        for key, padj in zip(
            family, brute_force.bh_adjust([fits[key][-1] for key in family])
        ):
            fits[key] += (padj,)
    return fits


def compute_expected_candidate_effects(data_dir):
    """Return the expected effects for candidate drugs only, with their selectivity values appended."""
    fits = compute_expected_effects(
        data_dir,
        {name for (name,) in fetch_sql_rows(candidates_sql.CANDIDATE_NAMES, data_dir)},
    )
    return {
        row[:2]: fits[row[:2]] + row[2:]
        for row in fetch_sql_rows(validation_sql.SELECTIVITY, data_dir)
        if row[:2] in fits
    }


def filter_hits(effects):
    return {
        key: row
        for key, row in effects.items()
        if row[0] == "fitted" and row[6] < 0.05 and row[2] < 0
    }


@pytest.fixture(scope="module")
def of_candidates(odd_data):
    return compute_expected_candidate_effects(odd_data)


def test_marker_scan_is_independent_of_block_size(spark, odd_data):
    study = Study(spark, odd_data)
    scan = marker_scan(study.viability_matrix, study.dependency_matrix, block_size=2)
    assert_same_table(scan, run_sql(validation_sql.MARKER_SCAN, odd_data))


def test_marker_scan_returns_null_statistics_when_both_groups_are_constant(table):
    models = [f"m{i}" for i in range(7)]
    rows = [("steps", 0.1, 0.1, 0.1, 0.7, 0.7, 0.7, 9.0), ("unmeasured", *[None] * 7)]
    viability = table(
        rows,
        ", ".join(["compound_id string", *[f"{model} double" for model in models]]),
    )
    dependency = table(
        list(zip(models, [0.9, 0.9, 0.9, 0.5, 0.1, 0.1, nan])),
        "model_id string, g_1 double",
    )
    scan = marker_scan(viability, dependency, min_lines=3)
    assert to_sorted_rows(scan) == [
        approx(("steps", "g_1", 3, 3, 0.1, 0.7, None, None, None))
    ]


def test_regulator_columns_match_by_prefix():
    columns = ["a1_1", "a12_2", "B1 (3)", "b10_4", "b2_5"]
    assert cohorts.find_regulator_columns(
        columns, ["A1", "B1", "C"], first_only=["A1"]
    ) == ["a1_1", "B1 (3)", "b10_4"]
    with pytest.raises(InvalidInputError, match="no column for C"):
        cohorts.find_regulator_columns(columns, ["A1", "C"], first_only=["C"])


def test_cell_line_is_dependent_only_above_probability_threshold(table):
    rows = [
        ("at", 0.5, 0.1),
        ("above", nan, 0.51),
        ("missing", nan, None),
        ("unlisted", 1.0, 1.0),
    ]
    matrix = table(rows, "model_id string, a double, b double")
    model_ids = ("at", "above", "missing", "no row")
    models = table(
        [(model_id, None, None, "d", None, None, None) for model_id in model_ids],
        CELL_MODELS,
    )
    cell_lines = cohorts.dependency_cohorts(matrix, models, ["a", "b"])
    assert to_sorted_rows(cell_lines.select("model_id", "dependent")) == [
        ("above", True),
        ("at", False),
        ("missing", False),
    ]
    assert index_by_key(cohorts.testable_lines(cell_lines, models, min_lines=1))[
        "no row"
    ] == ("d", False)
    assert cohorts.testable_lines(cell_lines, models, min_lines=2).isEmpty()


def test_disease_is_powered_only_with_min_lines_in_both_cohorts(table):
    sizes = {
        "enough": (15, 15),
        "one short": (15, 14),
        "one cohort": (20, 0),
        None: (20, 20),
    }
    rows = [
        (f"m{i}", i < n_dep, disease)
        for disease, (n_dep, n_indep) in sizes.items()
        for i in range(n_dep + n_indep)
    ]
    diseases = cohorts.disease_cohorts(
        table(rows, "model_id string, dependent boolean, primary_disease string")
    )
    powered = to_sorted_rows(diseases.select("primary_disease", "powered"))
    assert powered == [("enough", True), ("one cohort", False), ("one short", False)]


def test_screen_coverage_includes_empty_cohort(table):
    cell_lines = table([("a", True), ("b", True)], "model_id string, dependent boolean")
    screen = table([("a",), ("a",), ("other",)], "model_id string")
    assert to_sorted_rows(cohorts.screen_coverage(cell_lines, screen)) == [
        ("dependent", 2, 1, 2),
        ("independent", 0, 0, 2),
    ]
