"""Test statistical operators against known values and brute-force results, for small and oversized groups."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from perturbspark.runtime import MAX_FAMILY_TESTS_KEY, MAX_GROUP_ROWS_KEY
from perturbspark.stats.activity import score_activity
from perturbspark.stats.fdr import adjust_bh
from perturbspark.stats.groups import summarize_by_size
from perturbspark.stats.quantiles import (
    compute_box_stats,
    compute_quantiles,
    refine_quantiles,
)
from perturbspark.stats.welch import welch_one_vs_rest
from tests import brute_force
from tests.support import index_by_key

VALUES_SCHEMA = "test string, level string, value double"


def to_long_rows(**tests):
    return [
        (test, level, v)
        for test, levels in tests.items()
        for level, values in levels.items()
        for v in values
    ]


def test_welch_one_vs_rest_matches_known_values(table):
    rows = to_long_rows(
        known={"a": [1.0, 2.0, 3.0, 4.0, nan], "b": [2.0, 4.0], "c": [6.0, 8.0, 10.0]},
        inner={"a": [0.0, 2.0], "b": [3.0, 5.0], "c": [7.0, 11.0]},
        wild={"a": [1e30, 3e30], "b": [1.0, 2.0], "c": [3.0, 4.0]},
        constant={"a": [0.3] * 3, "b": [0.1] * 7, "c": [0.1] * 3},
        single={"a": [1.0], "b": [2.0, 3.0]},
        alone={"a": [1.0, 2.0]},
    )
    results = index_by_key(
        welch_one_vs_rest(
            table(rows, VALUES_SCHEMA), ["test"], "level", "value", "own"
        ),
        2,
    )
    assert results["known", "a"] == approx(
        (4, 5, 2.5, 6, -2.251436, 0.069134), abs=1e-6
    )
    assert results["inner", "b"][:5] == approx((2, 4, 4, 5, -1 / np.sqrt(1 + 74 / 12)))
    assert results["wild", "a"][:5] == approx((2, 4, 2e30, 2.5, 2))
    assert results["constant", "a"] == (3, 10, 0.3, 0.1, None, None)
    assert results["constant", "b"][4] is not None
    assert results["single", "a"][4:] == results["single", "b"][4:] == (None, None)
    assert results["alone", "a"] == (2, 0, 1.5, None, None, None)


def test_activity_gives_non_targets_zero_weight(table):
    signatures = {
        "known": [2, 1.5, 1, -1, -2, 0.5, -0.5, 0.25],
        "flat": [0.1] * 8,
        "perfect": [0.3, 0.3, 0.3, -0.3, -0.3, 0, 0, 0],
    }
    rows = [
        (name, f"g{i}", float(v))
        for name, values in signatures.items()
        for i, v in enumerate([*values, nan])
    ]
    weights = {
        "signed": [1, 1, 1, -1, -1],
        "too_few": [1, 1, 1, 1],
        "uniform": [0.1] * 9,
    }
    edges = [
        (name, f"g{i}", float(w))
        for name, values in weights.items()
        for i, w in enumerate(values)
    ]
    edges = table(edges, "regulator string, target_gene string, weight double")
    scores = index_by_key(
        score_activity(table(rows, VALUES_SCHEMA), edges, ["test"], "level", "value"), 2
    )
    assert scores["known", "signed"] == approx((8, 5, 6.478891, 0.000642292), rel=1e-6)
    assert scores["flat", "signed"] == scores["perfect", "signed"] == (8, 5, None, None)
    assert scores["known", "uniform"] == (8, 8, None, None)
    assert len(scores) == 6


def test_bh_matches_known_values(table):
    pvals_df = table(
        list(enumerate([0.01, 0.04, None, 0.03, 0.005])), "id int, pval double"
    )
    assert [row.padj for row in adjust_bh(pvals_df).orderBy("id").collect()] == approx(
        [0.02, 0.04, None, 0.04, 0.02]
    )


@pytest.mark.parametrize(
    "limit, by", [(10_000, ["family"]), (40, ["family"]), (40, [])]
)
def test_bh_handles_ties_and_nulls_for_any_family_size(table, configure, limit, by):
    configure(MAX_FAMILY_TESTS_KEY, limit)
    rng = np.random.default_rng(1)
    pvals = [
        *(rng.random(250) ** 4).tolist(),
        *[1.0] * 100,
        *[0.02] * 150,
        *[0.0] * 20,
        *[None] * 120,
    ]
    rows = [(i, [None, "a", "a", "a", "b"][i % 5], p) for i, p in enumerate(pvals)]
    result = index_by_key(
        adjust_bh(table(rows, "id int, family string, pval double"), by).select(
            "id", "padj"
        )
    )
    assert len(result) == len(rows)
    for family in (None, "a", "b"):
        ids, _, family_pvals = zip(*[row for row in rows if not by or row[1] == family])
        assert [result[i][0] for i in ids] == approx(
            brute_force.bh_adjust(family_pvals)
        )


def test_summarize_by_size_routes_groups_by_row_limit(table, configure):
    configure(MAX_GROUP_ROWS_KEY, 3)
    input_df = table(
        [(key, 1) for key in ["fits"] * 3 + ["hot"] * 4 + [None] * 5],
        "key string, n int",
    )
    summary_df = summarize_by_size(
        input_df,
        ["key"],
        small=lambda df: df.groupBy("key").agg(F.sum("n"), F.lit("small").alias("way")),
        large=lambda df: df.groupBy("group").agg(
            F.sum("n"), F.lit("large").alias("way")
        ),
    )
    assert index_by_key(summary_df) == {
        "fits": (3, "small"),
        "hot": (4, "large"),
        None: (5, "large"),
    }


@pytest.mark.parametrize("limit", [10_000, 3])
def test_box_stats_are_exact_for_any_group_size(table, configure, limit):
    configure(MAX_GROUP_ROWS_KEY, limit)
    rng = np.random.default_rng(2)
    groups = {
        "heavy tails": [*rng.standard_cauchy(2000).tolist(), 1e308, -1e308],
        "ties": rng.integers(0, 3, 500).astype(float).tolist(),
        "constant": [0.1] * 9,
        "on the whisker": [0.0, 0.1, 0.2, 0.3, 0.6],
        "single": [4.0],
        None: [1.0, 2.0, 4.0, 10.0],
    }
    rows = [
        (key, value)
        for key, values in groups.items()
        for value in [*values, None, nan, inf]
    ]
    box_stats = index_by_key(
        compute_box_stats(
            table([*rows, ("empty", nan)], "key string, lfc double"), ["key"], "lfc"
        )
    )
    assert box_stats == {
        key: approx(brute_force.box_stats(values), rel=1e-12)
        for key, values in groups.items()
    }


def test_quantiles_interpolate(table):
    values = table([("a", v) for v in (1.0, 2.0, 4.0, 10.0)], "key string, lfc double")
    levels = {"min": 0, "q98": 0.98, "max": 1}
    assert index_by_key(compute_quantiles(values, ["key"], "lfc", levels)) == {
        "a": approx((4, 1, 9.64, 10))
    }


def test_quantiles_are_exact_for_any_initial_bounds(table):
    samples = [*np.random.default_rng(4).standard_cauchy(395).tolist(), *[0.0] * 5]
    ranges = [
        (-0.5, 0.5),
        (-9e9, -8e9),
        (50.0, 60.0),
        (0.0, 0.0),
        (1.0, -1.0),
        (-inf, inf),
        (0.0, nan),
    ]
    values = table(
        [(group, v) for group in range(len(ranges)) for v in samples],
        "group long, value double",
    )
    rows = [(group, len(samples), *bounds) for group, bounds in enumerate(ranges)]
    initial_bounds = table(rows, "group long, n_values long, low double, high double")
    result = index_by_key(
        refine_quantiles(values, {"min": 0, "median": 0.5, "q98": 0.98}, initial_bounds)
    )
    assert result == dict.fromkeys(
        range(len(ranges)),
        approx((400, *np.quantile(samples, [0, 0.5, 0.98])), rel=1e-12),
    )


def compute_expected_effects(groups):
    return {
        key: approx(
            brute_force.fit_huber(
                [*controls, *cases], [False] * len(controls) + [True] * len(cases)
            )
        )
        for key, (controls, cases) in groups.items()
    }
