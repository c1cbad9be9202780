"""Audits skip partial aggregation before the shuffle because their keys are nearly unique."""

import re

import pytest

from perturbspark.operators import audit
from tests.support import get_physical_plan, to_sorted_rows


@pytest.mark.parametrize(
    "report, expected",
    [(audit.duplicate_keys, [("s", None, "g", 2)]), (audit.count_duplicates, [(4, 2)])],
)
def test_repartitions_by_profile_before_counting_keys(table, report, expected):
    rows = [("s", None, "g"), ("s", None, "g"), ("s", "", "g"), ("s", None, "h")]
    result = report(
        table(rows, "sample_key string, cell_line string, gene string"), audit.TIDY_KEY
    )
    _, shuffle_plan = get_physical_plan(result).split("Exchange hashpartitioning")
    assert (
        re.match(r"\(sample_key#\d+, cell_line#\d+, \d+\)", shuffle_plan)
        and "Aggregate" not in shuffle_plan
    )
    assert to_sorted_rows(result) == expected
