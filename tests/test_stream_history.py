"""Test that duplicate measurements are detected from stored batches, without per-key state store entries."""

import pyarrow as pa
import pyarrow.parquet as pq

from perturbspark import Inputs
from perturbspark.streaming.jobs import stream_duplicate_keys
from perturbspark.streaming.shards import Pace
from tests.support import to_sorted_rows


def test_counts_duplicates_across_non_consecutive_batches(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    out_dir = tmp_path / "out"
    input_dir.mkdir()
    batches = [
        [("a", "g", 1.0), ("a", "h", 1.0), ("a", "h", 1.0)],
        [("b", "g", 1.0)],
        [("a", "g", 2.0)],
    ]
    for batch_id, batch in enumerate(batches):
        common_fields = {"concentration": 0.5, "plate": 1, "cell_line": "l"}
        rows = [
            {"drug": drug, "gene_name": gene, "lfc": lfc, **common_fields}
            for drug, gene, lfc in batch
        ]
        pq.write_table(pa.Table.from_pylist(rows), input_dir / f"{batch_id}.parquet")
    inputs = Inputs("", tables={"diff_expression": str(input_dir)})
    duplicates = stream_duplicate_keys(spark, inputs, out_dir, Pace(files_per_batch=1))
    assert to_sorted_rows(duplicates) == [
        ("a", 0.5, 1, "l", "g", 2, True),
        ("a", 0.5, 1, "l", "h", 2, False),
    ]
    assert not list(out_dir.glob("progress/*/state/0/[0-9]*"))
