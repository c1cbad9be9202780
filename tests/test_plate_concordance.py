"""Plate concordance is computed within each treatment's partition."""

from perturbspark.operators.replicates import compute_plate_concordance
from tests.support import get_physical_plan, to_sorted_rows


def test_aggregates_plate_pairs_without_extra_shuffle(table):
    rows = [
        ("d", 0.5, "l", plate, gene, float(plate)) for plate in "12" for gene in "gh"
    ]
    schema = "drug string, concentration float, cell_line string, plate string, gene string, lfc float"
    concordance = compute_plate_concordance(table(rows, schema))
    assert "Exchange" not in get_physical_plan(concordance).split("Generate")[0]
    assert to_sorted_rows(concordance) == [("d", 0.5, "l", 1, 2, 2, 1.0, 1.0, None)]
