"""Plate shift estimation shuffles only treatments replicated across multiple plates."""

from pytest import approx

from perturbspark.operators import replicates
from tests.support import to_sorted_rows

TIDY_SCHEMA = "drug string, concentration float, cell_line string, plate string, gene string, lfc float"


def test_single_plate_treatments_are_not_shuffled(table, monkeypatch):
    rows = [(f"drug{i}", 0.5, "l", "3", "g", 9.0) for i in range(50)]
    tidy = table(
        [
            *rows,
            ("control", 0.0, "l", "1", "g", 1.0),
            ("control", -0.0, "l", "2", "g", 3.0),
        ],
        TIDY_SCHEMA,
    )
    original_repartition = type(tidy).repartition
    shuffled_row_counts = []

    def repartition_spy(df, *args):
        shuffled_row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(tidy), "repartition", repartition_spy)
    assert to_sorted_rows(replicates.estimate_plate_shifts(tidy)) == [
        ("g", "1", approx(-0.5)),
        ("g", "2", approx(0.5)),
        ("g", "3", 0),
    ]
    assert shuffled_row_counts == [2]
