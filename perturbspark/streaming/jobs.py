"""Streaming jobs. Each incrementally updates one table under `out_dir` and returns it when its query terminates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from perturbspark.operators import audit
from perturbspark.operators.expression import mean_lfc
from perturbspark.plans.study import InputSource, Study
from perturbspark.runtime import resolve_output_dir
from perturbspark.settings import DEFAULT_STUDY_SETTINGS, StudySettings
from perturbspark.sources.keyed import KeyedTable
from perturbspark.sources.parquet import read_table
from perturbspark.sources.schemas import MEASUREMENT_KEY, TIDY
from perturbspark.streaming.shards import (
    DEFAULT_STREAM_SETTINGS,
    Pace,
    append_stream,
    upsert_aggregates,
    recount_and_upsert,
    stream_shards,
)


def stream_prepare_atlas(
    spark: SparkSession,
    data: InputSource,
    out_dir: str | None = None,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
    pace: Pace = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Clean shards as they arrive and append them to the `tidy` table exactly once."""
    study = Study(spark, data, settings)
    out_dir = resolve_output_dir(spark, out_dir)
    append_stream(
        study.prepare(_read_input_stream(study, pace)),
        f"{out_dir}/tidy",
        f"{out_dir}/progress/tidy",
        pace,
    )
    return read_table(spark, f"{out_dir}/tidy", TIDY)


def stream_line_coverage(
    spark: SparkSession,
    data: InputSource,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Maintain row and cell totals per cell line in the `line_coverage` table."""
    study = Study(spark, data)
    coverage_df = audit.line_coverage(
        _read_input_stream(study, pace), study.blocked_lines
    )
    return _upsert_totals(coverage_df, "line_coverage", ["cell_line"], out_dir, pace)


def stream_duplicate_keys(
    spark: SparkSession,
    data: InputSource,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Track resent and re-measured rows in the `duplicate_keys` table, regardless of the time between arrivals."""
    stream_df = _read_input_stream(Study(spark, data), pace).select(
        *MEASUREMENT_KEY, "lfc"
    )
    out_dir = resolve_output_dir(spark, out_dir)
    find_duplicates = audit.repeated_measurements
    name = "duplicate_keys"
    table = KeyedTable(
        spark,
        f"{out_dir}/{name}",
        find_duplicates(stream_df).schema,
        MEASUREMENT_KEY,
        (),
        pace.max_segments,
    )
    recount_and_upsert(
        stream_df,
        MEASUREMENT_KEY,
        find_duplicates,
        table,
        f"{out_dir}/progress/{name}",
        pace,
    )
    return table.read()


def stream_drug_gene_means(
    spark: SparkSession,
    data: InputSource,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Maintain the mean raw fold change per drug and gene in the `drug_gene_means` table."""
    key_cols = ["drug", "gene_name"]
    means_df = mean_lfc(_read_input_stream(Study(spark, data), pace), *key_cols).select(
        *key_cols, "n_values", "mean_lfc"
    )
    return _upsert_totals(means_df, "drug_gene_means", key_cols, out_dir, pace)


def stream_plate_progress(
    spark: SparkSession,
    data: InputSource,
    out_dir: str | None = None,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
    pace: Pace = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Track daily row counts per plate in the `plate_progress` table to surface late and unexpected plates."""
    progress_df = audit.plate_progress(
        _read_input_stream(Study(spark, data), pace), settings.plates
    )
    return _upsert_totals(
        progress_df, "plate_progress", ["plate", "export_day"], out_dir, pace
    )


def _read_input_stream(study: Study, pace: Pace) -> DataFrame:
    inputs = study.inputs
    table_name = "diff_expression"
    return stream_shards(
        study.spark, inputs.path(table_name), pace, inputs.columns.get(table_name)
    )


def _upsert_totals(
    totals_df: DataFrame,
    name: str,
    key_cols: Sequence[str],
    out_dir: str | None,
    pace: Pace,
) -> DataFrame:
    spark = totals_df.sparkSession
    out_dir = resolve_output_dir(spark, out_dir)
    table = KeyedTable(
        spark,
        f"{out_dir}/{name}",
        totals_df.schema,
        key_cols,
        max_segments=pace.max_segments,
    )
    upsert_aggregates(totals_df, table, f"{out_dir}/progress/{name}", pace)
    return table.read()
