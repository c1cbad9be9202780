"""Fixtures for the corpus operators."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTERNAL_NAMES = (
    "size kept score row document draw slice count component_id n_words fingerprint shard block phase address payload "
    "stratum evidence licenses position a.b"
).split()


@pytest.fixture(scope="session")
def cluttered() -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds columns whose names collide with the operators' internal and output columns."""
    return lambda df: df.withColumns(
        {name: F.lit("clutter") for name in INTERNAL_NAMES}
    )
