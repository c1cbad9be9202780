"""Tests for nominating candidate drugs and validating them against the literature."""

import pytest
from pytest import approx
from perturbspark.operators import literature, prioritization
from tests.support import index_by_key, to_sorted_rows


@pytest.fixture(scope="module")
def extremes(table):
    ranked_drugs = [
        ("top", 1, "INHIBITOR"),
        ("top", 2, "UNMEASURED"),
        ("bottom", 1, "INERT"),
    ]
    return table(
        [("F", *row) for row in ranked_drugs],
        "factor string, side string, place int, drug string",
    )


def test_nominates_all_drugs_on_same_side_as_synthetic_inhibitor(table, extremes):
    noise = [-0.1, 0.0, 0.05, 0.1]
    effects = {
        ("INHIBITOR", "R1"): -2,
        ("INERT", "R1"): 0,
        ("INHIBITOR", "R2"): 0,
        ("INERT", "R2"): 0,
    }
    effects["INERT", "R3"] = 9
    rows = [
        (*key, effect + error) for key, effect in effects.items() for error in noise
    ]
    pairs = table(
        [("F", "R1"), ("F", "R2"), ("F", "R3")], "factor string, regulator string"
    )
    evidence = prioritization.CandidateEvidence(
        table(rows, "drug string, gene string, lfc float"), pairs, extremes
    )
    contrasts = prioritization.compute_regulator_contrasts(evidence)
    assert index_by_key(contrasts.select("regulator", "diff_mean", "stars")) == {
        "R1": (approx(-2), "***"),
        "R2": (0, None),
    }
    for contrast_df in (
        contrasts,
        prioritization.compute_regulator_gene_contrasts(evidence),
    ):
        hits = prioritization.count_hits(
            prioritization.nominate_candidates(contrast_df, extremes)
        )
        assert index_by_key(hits) == {
            "INHIBITOR": (1, ["F:R1"]),
            "UNMEASURED": (1, ["F:R1"]),
        }


def test_nominates_bottom_side_when_means_are_equal(table, extremes):
    schema = "factor string, regulator string, mean_top double, mean_bottom double, padj double"
    contrasts = table(
        [("F", "tie", 1.0, 1.0, 0.01), ("F", "undefined", 0.0, 1.0, None)], schema
    )
    assert to_sorted_rows(prioritization.nominate_candidates(contrasts, extremes)) == [
        ("INERT", "F", "tie", "bottom", 1)
    ]


def test_enrichment_counts_normalized_names_within_universe(table):
    def make_drugs_df(names):
        return table([(name,) for name in names], "name string")

    universe = make_drugs_df(
        [*(f"DRUG_{i}" for i in range(357)), "DRUG_0_(SODIUM_SALT)", None]
    )
    known_drugs = make_drugs_df(
        [*(f"drug {i} (oral)" for i in range(55, 62)), "drug 55", "never measured"]
    )
    memberships = literature.drug_memberships(
        universe, make_drugs_df(f"DRUG_{i}" for i in range(60)), known_drugs
    )
    expected = (357, 60, 7, 5, 55, 2, 295, 1.176471, 13.409091, 0.001847326)
    assert to_sorted_rows(literature.known_enrichment(memberships)) == [
        approx(expected)
    ]
    overlap = index_by_key(literature.known_overlap(memberships))
    assert (overlap["DRUG 55"], overlap["DRUG 60"]) == ((True, True), (True, False))
    assert overlap["NEVER MEASURED"] == (False, False)
