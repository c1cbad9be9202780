"""Run a corpus job from the command line and write its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from perturbspark.llm import jobs
from perturbspark.runtime import Workspace
from perturbspark.session import build_session
from perturbspark.sources.parquet import write_table

JOBS = {
    job.__name__.replace("_", "-"): job
    for job in (
        jobs.find_near_duplicates,
        jobs.judge_by_rules,
        jobs.grade_toxicity,
        jobs.classify_quality,
        jobs.find_licenses,
        jobs.plan_curriculum,
        jobs.archive_pages,
        jobs.pack_corpus,
        jobs.format_chats,
        jobs.find_near_duplicate_vectors,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the job."""
    parser = argparse.ArgumentParser(
        prog="perturbspark.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds each input table as <name>.parquet",
    )
    parser.add_argument(
        "--out",
        required=True,
        metavar="FOLDER",
        help="gets the table `result`, and any archive",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    options = parser.parse_args(argv)
    job = JOBS[options.job]
    job_kwargs = {"out_dir": options.out} if job is jobs.archive_pages else {}
    with Workspace():
        write_table(
            job(build_session(options.master), options.data, **job_kwargs),
            f"{options.out}/result",
        )


if __name__ == "__main__":
    main()
