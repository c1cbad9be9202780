"""Test that streaming results match batch results regardless of micro-batch boundaries, restarts and replays."""

import pyarrow.parquet as pq
import pytest

from perturbspark import Inputs
from perturbspark.errors import MissingInputError
from perturbspark.plans import audits_sql, preparation_sql
from perturbspark.streaming import jobs, jobs_sql
from perturbspark.streaming.shards import Pace
from tests.support import assert_same_table, run_sql

SQL_BY_JOB = {
    jobs.stream_prepare_atlas: preparation_sql.TIDY_ATLAS,
    jobs.stream_line_coverage: audits_sql.CELL_LINE_COVERAGE,
    jobs.stream_duplicate_keys: jobs_sql.REPEATED_MEASUREMENTS,
    jobs.stream_drug_gene_means: jobs_sql.RAW_DRUG_GENE_MEANS,
    jobs.stream_plate_progress: jobs_sql.PLATE_PROGRESS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_output_is_exactly_once_after_crash_before_commit(
    spark, odd_data, configure, tmp_path, job
):
    configure("spark.sql.shuffle.partitions", 2)
    input_dir = tmp_path / "arrivals"
    out_dir = tmp_path / "out"
    input_dir.mkdir()
    inputs = Inputs(odd_data, tables={"diff_expression": str(input_dir)})
    rows = pq.read_table(f"{odd_data}/diff_expression.parquet")

    pq.write_table(rows[:9000], input_dir / "first.parquet")
    job(spark, inputs, out_dir)
    # Simulate a crash between writing the batch and committing it to the checkpoint.
    for commit_file in ("0", ".0.crc"):
        next(out_dir.glob("progress/*/commits")).joinpath(commit_file).unlink()

    pq.write_table(rows[9000:12_000], input_dir / "second.parquet")
    pq.write_table(rows[12_000:], input_dir / "third.parquet")
    result = job(spark, inputs, out_dir, pace=Pace(files_per_batch=1))
    assert len(list(out_dir.glob("progress/*/commits/[0-9]"))) == 3
    assert_same_table(result, run_sql(SQL_BY_JOB[job], odd_data))


def test_single_file_stream_uses_configured_state_partitions(
    spark, sample_data, tmp_path
):
    progress = jobs.stream_plate_progress(
        spark, sample_data, tmp_path, pace=Pace(state_partitions=3)
    )
    assert_same_table(progress, run_sql(jobs_sql.PLATE_PROGRESS, sample_data))
    assert len(list(tmp_path.glob("progress/*/state/0/[0-9]"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_empty_input_returns_empty_table_and_missing_input_raises(
    spark, sample_data, tmp_path
):
    with pytest.raises(MissingInputError):
        jobs.stream_plate_progress(spark, tmp_path)
    inputs = Inputs(sample_data, tables={"diff_expression": str(tmp_path)})
    assert jobs.stream_plate_progress(spark, inputs).isEmpty()
    assert jobs.stream_prepare_atlas(spark, inputs).isEmpty()
