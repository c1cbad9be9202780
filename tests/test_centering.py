"""Centering and scaling when a cell line is too large for one task and has too many genes to broadcast."""

import re

import numpy as np
from pytest import approx

from perturbspark.factors.scaling import center_and_scale, aggregate_observed_cells
from perturbspark.runtime import MAX_GROUP_ROWS_KEY
from tests.support import assert_same_table, get_physical_plan, to_sorted_rows


def test_centers_cells_in_chunks_without_joining_on_gene(table, configure):
    values = np.random.default_rng(0).standard_normal((5, 9))
    rows = [
        (f"s{s}", "line", f"g{g}", float(value))
        for (s, g), value in np.ndenumerate(values)
    ]
    tidy = table(
        rows * 2, "sample_key string, cell_line string, gene string, lfc double"
    )
    configure(MAX_GROUP_ROWS_KEY, 20)
    scaled = center_and_scale(aggregate_observed_cells(tidy))
    assert not re.search(r"Join .*gene#", get_physical_plan(scaled))
    centered = (values - values.mean(axis=0)).ravel()
    assert [row[3:] for row in to_sorted_rows(scaled)] == [
        approx((value, value / centered.std())) for value in centered
    ]

    chunked_cells = aggregate_observed_cells(tidy, store=False)
    assert chunked_cells.select("piece").distinct().count() > 1
    assert_same_table(center_and_scale(chunked_cells), scaled)
