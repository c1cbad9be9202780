"""Tests for the corpus jobs' command-line interface."""

from perturbspark.llm import __main__ as command_line
from perturbspark.llm.archive import ContentArchive


def test_job_writes_result_and_archive(spark, sample_data, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(["archive-pages", "--data", sample_data, "--out", str(tmp_path)])
    n_records = ContentArchive(spark, f"{tmp_path}/archive").records().count()
    assert spark.read.parquet(f"{tmp_path}/result").count() == n_records > 0
