"""Sample projection tiles only the cells that can affect the scores."""

from pytest import approx

from perturbspark.factors import projection
from tests.support import to_sorted_rows


def test_cell_lines_without_finite_weights_are_not_tiled(table, monkeypatch):
    rows = [
        (sample, line, "g", value)
        for line in "abc"
        for sample, value in (("s1", 1.0), ("s2", 5.0))
    ]
    cells = table(
        rows, "sample_key string, cell_line string, gene string, observed double"
    )
    weight_rows = [("a", "g", "F", 1.0), ("b", "g", "F", float("nan"))]
    weights = table(
        weight_rows, "cell_line string, gene string, factor string, weight double"
    )
    tiled_cells_cls = projection.TiledCells
    tiled_row_counts = []
    monkeypatch.setattr(
        projection,
        "TiledCells",
        lambda df: tiled_row_counts.append(df.count()) or tiled_cells_cls(df),
    )
    scores = to_sorted_rows(projection.project_samples(cells, weights))
    assert scores == [
        ("s1", "F", approx(-0.5), 1, approx(0.75)),
        ("s2", "F", approx(0.5), 1, approx(0.75)),
    ]
    assert tiled_row_counts == [2]
