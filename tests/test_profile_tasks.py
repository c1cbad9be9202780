"""Profile scoring scales the partition count with the input size to keep task size bounded."""

import re

from perturbspark.operators import grouping
from perturbspark.stats.activity import score_activity
from tests.support import get_physical_plan


def test_partition_count_scales_with_row_count(table, monkeypatch):
    monkeypatch.setattr(grouping, "MAX_ROWS_PER_TASK", 10)
    measurements = table(
        [(i // 5, f"g{i % 5}", float(i)) for i in range(170)],
        "profile int, gene string, lfc double",
    )
    edges = table(
        [("r", "g0", 1.0)], "regulator string, target_gene string, weight double"
    )
    scores = score_activity(
        measurements,
        edges,
        ["profile"],
        "gene",
        "lfc",
        min_targets=1,
        average_repeats=True,
    )
    assert re.findall(
        r"Exchange hashpartitioning\(\S+ (\d+)\)", get_physical_plan(scores)
    ) == ["17"]
    assert scores.count() == 34
