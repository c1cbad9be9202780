"""Spark session and sample data fixtures shared by all tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from perturbspark import build_session
from perturbspark.operators.reshape import small_table
from tests.odd_data import write_edge_case_copy
from tests.support import get_data_dir

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # The suite's hundreds of tiny jobs run faster without the optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    # Use a large UTC offset so that tests fail if a result depends on the time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session("local[*]", TEST_SETTINGS | checkpoint_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a function that builds a DataFrame from a list of tuples and a schema."""
    return partial(small_table, spark)


@pytest.fixture(scope="session")
def sample_data() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_data(sample_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the sample tables with edge-case rows added."""
    return write_edge_case_copy(sample_data, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
