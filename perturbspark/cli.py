"""Command-line interface with one subcommand per job and options derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from perturbspark.errors import PerturbSparkError
from perturbspark.plans import (
    annotation,
    audits,
    candidates,
    expression,
    full_study,
    ingest,
    interpretation,
    modelling,
    preparation,
    similarity,
    validation,
)
from perturbspark.session import build_session
from perturbspark.settings import FitSettings, StudySettings
from perturbspark.sources.inputs import Inputs
from perturbspark.sources.parquet import write_table
from perturbspark.streaming import jobs as streaming
from perturbspark.streaming.shards import Pace

log = logging.getLogger("perturbspark")

JOB_MODULES = (
    full_study,
    ingest,
    preparation,
    audits,
    expression,
    modelling,
    annotation,
    interpretation,
    similarity,
    candidates,
    validation,
    streaming,
)
SETTINGS_CLASS_BY_PARAMETER = {
    "settings": StudySettings,
    "fit": FitSettings,
    "pace": Pace,
}
PREVIEW_ROWS = 20


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Map command names to jobs. A job is a function with the signature `(spark, data, ...) -> DataFrame`."""
    return {
        name.replace("_", "-"): job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data"]
        and inspect.signature(job).return_annotation == "DataFrame"
    }


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _infer_argument_kwargs(default: object) -> dict[str, object]:
    """Infer `add_argument` kwargs from a default value. Options that default to None are parsed as integers."""
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {"type": type(default[0]), "nargs": "*", "metavar": "X"}
    return {"type": int if default is None else type(default), "metavar": "X"}


def _add_settings_arguments(parser: argparse.ArgumentParser, settings: type) -> None:
    group = parser.add_argument_group(settings.__name__, inspect.getdoc(settings))
    for field in fields(settings):
        option = "--" + field.name.replace("_", "-")
        group.add_argument(
            option,
            default=field.default,
            help="default: %(default)s",
            **_infer_argument_kwargs(field.default),
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="perturbspark", description="Drug-response expression analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        job_params = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.set_defaults(job=job)
        add = subparser.add_argument
        add(
            "--data",
            required=True,
            metavar="FOLDER",
            help="holds each input table as <name>.parquet",
        )
        if "out_dir" in job_params:
            add(
                "--out",
                dest="out_dir",
                required=True,
                metavar="FOLDER",
                help="for the job's tables and reports",
            )
        if "factor_counts" in job_params:
            add(
                "--factor-counts",
                type=int,
                nargs="+",
                default=job_params["factor_counts"].default,
                metavar="N",
            )
        add("--result", metavar="PATH", help="store the job's result here as Parquet")
        repeatable = {"type": _assignment, "action": "append", "default": []}
        add(
            "--table",
            metavar="NAME=PATH",
            help="an input table that lies elsewhere",
            **repeatable,
        )
        add(
            "--column",
            metavar="TABLE.NAME=STORED",
            help="a column stored under another name",
            **repeatable,
        )
        add(
            "--multiline",
            metavar="TABLE",
            nargs="*",
            default=(),
            help="large text tables with line breaks in fields",
        )
        add(
            "--tidy",
            metavar="PATH",
            help="use this stored tidy table instead of the raw shards",
        )
        add("--model", metavar="FOLDER", help="use this saved model or bundle")
        add("--master", help="the Spark master, unless spark-submit sets it")
        for parameter, settings_cls in SETTINGS_CLASS_BY_PARAMETER.items():
            if parameter in job_params:
                _add_settings_arguments(subparser, settings_cls)
    return parser


def _build_job_arguments(options: argparse.Namespace) -> dict[str, object]:
    parsed = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in vars(options).items()
    }
    column_mappings: dict[str, dict[str, str]] = {}
    for qualified_name, source_name in options.column:
        table, _, name = qualified_name.partition(".")
        column_mappings.setdefault(table, {})[name] = source_name
    inputs = Inputs(
        options.data,
        dict(options.table),
        column_mappings,
        options.tidy,
        options.model,
        parsed["multiline"],
    )
    job_kwargs = {"data": inputs}
    for parameter in list(inspect.signature(options.job).parameters)[2:]:
        if settings_cls := SETTINGS_CLASS_BY_PARAMETER.get(parameter):
            job_kwargs[parameter] = settings_cls(
                **{field.name: parsed[field.name] for field in fields(settings_cls)}
            )
        else:
            job_kwargs[parameter] = parsed[parameter]
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job, print a preview of its result, and return the exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        job_kwargs = _build_job_arguments(options)
        result = options.job(build_session(options.master), **job_kwargs)
    except PerturbSparkError as error:
        log.error("%s", error)
        return 1
    if options.result:
        result = write_table(result, options.result)
    result.show(PREVIEW_ROWS, truncate=40)
    return 0
