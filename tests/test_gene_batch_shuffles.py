"""Per-gene tests for plate and dose effects need only a single shuffle of the measurements."""

from pytest import approx

from perturbspark.operators import expression
from tests.support import get_physical_plan, to_sorted_rows


def test_aggregates_all_covariate_levels_with_one_shuffle(table, monkeypatch):
    monkeypatch.setattr(expression, "adjust_bh", lambda tests, by: tests)
    rows = [
        ("l", "g", plate, 0.5, lfc)
        for plate, lfc in [(1, 1.0), (1, 3.0), (2, 5.0), (2, 7.0)]
    ]
    schema = (
        "cell_line string, gene_name string, plate int, concentration float, lfc double"
    )
    batch_effects = expression.gene_batch_effects(table(rows, schema))
    assert get_physical_plan(batch_effects).count("Exchange hash") == 1
    assert to_sorted_rows(batch_effects.select("covariate", "f_stat")) == [
        ("concentration", 0),
        ("plate", approx(8)),
    ]
