"""Aggregating measurements into cells leaves only the aggregated result on disk."""

from perturbspark.factors.scaling import aggregate_observed_cells
from tests.support import (
    to_sorted_rows,
    list_shuffle_files,
    list_leftover_shuffle_files,
)


def test_removes_shuffle_files_after_materializing_cells(spark, table):
    rows = [("s", "l", "g", 1.0), ("s", "l", "g", 2.0), ("s", "l", "h", None)]
    files_before = list_shuffle_files(spark)
    cells = aggregate_observed_cells(
        table(rows, "sample_key string, cell_line string, gene string, lfc float")
    )
    assert not list_leftover_shuffle_files(spark, files_before)
    assert to_sorted_rows(cells) == [("s", "l", "g", 1.5)]
