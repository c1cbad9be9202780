"""Tests for restartable plate ingestion and upserts into the latest-measurements table."""

from datetime import UTC, datetime
from math import isnan, nan

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from perturbspark.errors import InvalidInputError
from perturbspark.plans import ingest
from perturbspark.sources.parquet import write_table
from perturbspark.sources.schemas import SHARD
from perturbspark.streaming import jobs
from tests.support import assert_same_table, index_by_key

PLATES = (1, 2, 3, 4)


def make_row(plate, lfc=1.0, day=None, drug="d"):
    return (
        drug,
        "g",
        lfc,
        "l",
        0.5,
        plate,
        1,
        1,
        day and datetime(2025, 3, day, tzinfo=UTC),
    )


@pytest.fixture(scope="module")
def shards(table, tmp_path_factory):
    """Write rows for plates 1 to 3, an unexpected plate and a null plate; plate 4 has no rows."""
    rows = [
        make_row(1),
        make_row(1),
        make_row(2, None),
        make_row(2, nan),
        make_row(3),
        make_row(9),
        make_row(None),
    ]
    return write_table(
        table(rows, SHARD).coalesce(1), f"{tmp_path_factory.mktemp('raw')}/shards"
    )


def test_unreadable_input_fails_fast_with_root_cause(spark, tmp_path):
    pq.write_table(
        pa.table({"plate": [1], "lfc": ["text"]}), tmp_path / "diff_expression.parquet"
    )
    with pytest.raises(InvalidInputError, match="DATA_TYPE_MISMATCH.*lfc"):
        ingest.ingest_plates(spark, tmp_path, tmp_path)
    assert len(list(tmp_path.glob("plates/v*"))) == 1


def test_upsert_keeps_latest_value_regardless_of_batching(spark, table, tmp_path):
    first_batch = [
        make_row(1, 1.0, 5, "newer null"),
        make_row(1, 1.0, 5, "stale"),
        make_row(2, nan, 5, "tie"),
        make_row(None, 1.0, None, None),
    ]
    second_batch = [
        make_row(1, None, 6, "newer null"),
        make_row(1, 2.0, 4, "stale"),
        make_row(2, 9.0, 5, "tie"),
        make_row(None, 0.0, 1, None),
    ]
    second_batch.append(make_row(None, 3.0, None, ""))
    for batch in (first_batch, second_batch, second_batch):
        merged = ingest.merge_measurements(table(batch, SHARD), f"{tmp_path}/in_steps")
    latest = index_by_key(merged.select("drug", "lfc"))
    assert isnan(latest.pop("tie")[0])
    assert latest == {"newer null": (None,), "stale": (1.0,), None: (0.0,), "": (3.0,)}
    write_table(
        table(second_batch + first_batch, SHARD), f"{tmp_path}/diff_expression.parquet"
    )
    assert_same_table(merged, ingest.merge_delivery(spark, tmp_path))
