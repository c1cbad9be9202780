"""Tests for the factor model on synthetic factors, including saving, resuming and evaluation."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from perturbspark import FitSettings
from perturbspark.factors.projection import project_samples
from perturbspark.factors.scaling import center_and_scale
from perturbspark.sources.schemas import FACTOR_WEIGHTS

CELLS_SCHEMA = "sample_key string, cell_line string, gene string, observed double"
SETTINGS = FitSettings(n_factors=6)
SHORT_FIT_SETTINGS = replace(SETTINGS, max_iterations=3)
TRUE_SCORES = np.random.default_rng(0).standard_normal((120, 3)) * [3, 2, 1.5]


@pytest.fixture(scope="module")
def cells(table):
    """Simulate three overlapping factors in four cell lines with 20% missing values; the last line lacks factor 3."""
    rng = np.random.default_rng(1)
    rows = [("s000", "flat line", "g00", 2.0), ("s001", "flat line", "g00", 2.0)]
    rows.append(("lone sample", "line0", "lone gene", 1.0))
    for line in range(4):
        weights = (
            rng.standard_normal((30, 3))
            * (rng.random((30, 3)) < 0.6)
            * [1, 1, line < 3]
        )
        values = (TRUE_SCORES @ weights.T + rng.normal(5, 0.7, (120, 30))) * (line + 1)
        for sample, gene in np.argwhere(rng.random(values.shape) > 0.2):
            rows.append(
                (
                    f"s{sample:03d}",
                    f"line{line}",
                    f"g{gene:02d}",
                    float(values[sample, gene]),
                )
            )
    return table(rows, CELLS_SCHEMA)


@pytest.fixture(scope="module")
def scaled(cells):
    return center_and_scale(cells)


def test_projected_scores_match_per_sample_ridge_regression(table, cells, scaled):
    rng = np.random.default_rng(3)
    weights_by_key = {
        (f"line{line}", f"g{gene:02d}"): rng.standard_normal(2)
        for line in (0, 2)
        for gene in range(1, 30)
    }
    weights_by_key["line0", "g01"][1] = 0
    rows = [
        (*key, factor, weight or np.nan)
        for key, weights in weights_by_key.items()
        for factor, weight in zip("ab", weights)
    ]
    rows += [
        ("line0", "g00", "a", None),
        ("line0", "g02", "unused", 0.0),
        ("absent", "g02", "a", 1.0),
    ]
    result = (
        project_samples(cells, table(rows, FACTOR_WEIGHTS))
        .toPandas()
        .set_index(["sample_key", "factor"])
        .sort_index()
    )
    assert len(result) == 120 * 3 and not result.score[:, "unused"].any()

    matched_cells = (
        scaled.toPandas().set_index(["cell_line", "gene"]).loc[list(weights_by_key)]
    )
    for sample, sample_cells in matched_cells.groupby("sample_key"):
        weights = np.array([weights_by_key[key] for key in sample_cells.index])
        scores = np.linalg.solve(
            weights.T @ weights + np.eye(2), weights.T @ sample_cells.scaled
        )
        variance_explained = (
            1
            - ((sample_cells.scaled - weights @ scores) ** 2).sum()
            / (sample_cells.scaled**2).sum()
        )
        expected = [
            [score, len(sample_cells), variance_explained] for score in (*scores, 0)
        ]
        np.testing.assert_allclose(result.loc[sample], expected, atol=1e-12)
