"""Tests for plate concordance, plate shifts and dose trends."""

from math import nan, sqrt

import numpy as np
import pandas as pd
from pytest import approx

from perturbspark.operators.expression import dose_trends
from perturbspark.operators.replicates import (
    compute_plate_concordance,
    estimate_plate_shifts,
)
from perturbspark.plans import expression, preparation_sql
from perturbspark.sources.schemas import TIDY
from tests.support import assert_same_table, index_by_key, to_sorted_rows, run_sql


def make_row(gene, lfc, plate, drug="d", concentration=0.5):
    return gene, lfc, "line", "sample", str(plate), drug, concentration


def test_plate_concordance_uses_shared_genes(table):
    rows = [
        make_row("a", 0.0, 9),
        make_row("a", 2.0, 9),
        make_row("b", 2.0, 9),
        make_row("c", 3.0, 9),
        make_row("only here", 9.0, 9),
    ]
    rows += [
        make_row("a", 6.0, 10),
        make_row("b", 4.0, 10),
        make_row("c", 2.0, 10),
        make_row("a", 1.0, 2),
        make_row("b", nan, 2),
    ]
    rows += [
        make_row("a", 1.0, plate, *treatment)
        for plate in (1, 2)
        for treatment in [(None, 0.5), ("d", nan)]
    ]
    assert to_sorted_rows(compute_plate_concordance(table(rows, TIDY))) == [
        ("d", 0.5, "line", 2, 9, 1, 0, 0, None),
        ("d", 0.5, "line", 2, 10, 1, 5, 5, None),
        ("d", 0.5, "line", 9, 10, 3, 2, approx(sqrt(10)), approx(-1)),
    ]


def test_plate_shifts_use_only_replicated_treatments(table):
    rows = [
        make_row("g", 1.0, 1, concentration=0.0),
        make_row("g", 5.0, 2, concentration=-0.0),
        make_row("g", 7.0, 3, "alone"),
    ]
    rows += [
        make_row("g", 100.0, 1, None),
        make_row("g", 0.0, 4, None),
        make_row("g", nan, 5),
    ]
    shifts = estimate_plate_shifts(table(rows, TIDY))
    assert to_sorted_rows(shifts) == [
        ("g", "1", approx(-1)),
        ("g", "2", approx(1)),
        ("g", "3", 0),
        ("g", "4", 0),
    ]


def test_plate_corrections_match_full_penalized_regression(spark, odd_data, tmp_path):
    corrected = expression.correct_plate_effects(spark, odd_data, tmp_path)
    finite_rows_sql = f"FROM ({preparation_sql.TIDY_ATLAS}) WHERE isfinite(lfc)"
    assert_same_table(corrected.drop("corrected"), run_sql(finite_rows_sql, odd_data))
    shifts = spark.read.parquet(f"{tmp_path}/plate_shifts")
    assert_same_table(
        shifts.drop("shift"), corrected.select("gene", "plate").distinct()
    )

    corrected_pdf = corrected.selectExpr(
        "*", "concat(drug, '|', concentration + 0, '|', cell_line) AS treatment"
    ).toPandas()
    for _, gene_pdf in list(corrected_pdf.dropna(subset="treatment").groupby("gene"))[
        ::10
    ]:
        plate_dummies, treatment_dummies = (
            pd.get_dummies(gene_pdf[column]).to_numpy(float)
            for column in ("plate", "treatment")
        )
        design = np.hstack([plate_dummies, treatment_dummies])
        penalty = np.eye(plate_dummies.shape[1], design.shape[1])
        coefficients = np.linalg.lstsq(
            np.vstack([design, penalty]), np.r_[gene_pdf.lfc, np.zeros(len(penalty))]
        )[0]
        np.testing.assert_allclose(
            gene_pdf.corrected,
            gene_pdf.lfc - plate_dummies @ coefficients[: len(penalty)],
            atol=1e-8,
            rtol=1e-6,
        )


def test_dose_trends(table):
    dose_responses = {
        "rising": [(1, 0), (1, 2), (100, 4), (100, 6), (0, 9), (None, 9), (100, nan)],
        "perfect": [(1, 1), (10, 2), (100, 3)],
        "flat": [(1, 0.25), (10, 0.25), (10, 0.25)],
        "one dose": [(1, 1), (1, 2)],
    }
    rows = [
        make_row(gene, lfc, 1, concentration=dose)
        for gene, points in dose_responses.items()
        for dose, lfc in points
    ]
    pval = approx(1 - sqrt(0.8))
    assert index_by_key(dose_trends(table(rows, TIDY)).drop("drug")) == {
        "rising": (2, 4, approx(2), approx(1), approx(sqrt(8)), pval, pval),
        "perfect": (3, 3, approx(1), approx(1), None, None, None),
        "flat": (2, 3, 0, 0.25, None, None, None),
    }
