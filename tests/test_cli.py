"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from perturbspark import cli
from perturbspark.plans import audits_sql
from tests.support import assert_same_table, run_sql


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_every_job_has_help_and_is_documented(capsys):
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    parser = cli.build_parser()
    for job_name in cli.discover_jobs():
        with pytest.raises(SystemExit):
            parser.parse_args([job_name, "--help"])
        assert "--data" in capsys.readouterr().out
        assert f"`{job_name}`" in readme


def test_passes_options_to_job_and_writes_result(spark, sample_data, tmp_path):
    assert (
        cli.main(
            [
                "factor-extremes",
                "--data",
                sample_data,
                "--n-extreme",
                "2",
                "--result",
                f"{tmp_path}/r",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/r").count() == 30 * 2 * 2


def test_job_reads_upstream_job_output(spark, sample_data, tmp_path):
    assert (
        cli.main(["prepare-atlas", "--data", sample_data, "--out", str(tmp_path)]) == 0
    )
    input_args = ["--data", "unused", "--tidy", f"{tmp_path}/tidy"]
    assert cli.main(["tidy-profile", *input_args, "--result", f"{tmp_path}/r"]) == 0
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/r"),
        run_sql(audits_sql.TIDY_PROFILE, sample_data),
    )


def test_user_errors_log_message_and_return_exit_code_one(
    sample_data, tmp_path, caplog
):
    assert (
        cli.main(
            [
                "line-coverage",
                "--data",
                sample_data,
                "--table",
                f"diff_expression={tmp_path}/absent",
            ]
        )
        == 1
    )
    assert (
        cli.main(
            [
                "fit-factor-model",
                "--data",
                sample_data,
                "--out",
                str(tmp_path),
                "--n-factors",
                "0",
            ]
        )
        == 1
    )
    assert (
        "there is no table at" in caplog.text
        and "n_factors must be at least 1" in caplog.text
    )
