"""Jobs that ingest raw data into persisted tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perturbspark.operators.cohorts import dependencies_to_long
from perturbspark.operators.reshape import union_by_name
from perturbspark.plans.reports import Reports
from perturbspark.plans.study import InputSource, Study
from perturbspark.runtime import resolve_output_dir, run_concurrently
from perturbspark.settings import DEFAULT_STUDY_SETTINGS, StudySettings
from perturbspark.sources.conversion import parse_numbers
from perturbspark.sources.keyed import KeyedTable
from perturbspark.sources.parquet import write_table
from perturbspark.sources.plates import PlateStore
from perturbspark.sources.schemas import MEASUREMENT_KEY, SCREEN_TEXT, SHARD


def ingest_plates(
    spark: SparkSession,
    data: InputSource,
    out_dir: str | None = None,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> DataFrame:
    """Write the raw shards by plate, merge the plates and return the merged table.

    Plates are committed in batches, and a rerun on the same `out_dir` only ingests the missing ones. A failed
    plate does not stop the others, but it blocks the merge, and the job raises an error naming that plate.
    """
    store = PlateStore(spark, resolve_output_dir(spark, out_dir), settings.plates)
    store.ingest(Study(spark, data).wide_shards, settings.plates_per_write)
    return store.merge()


def ingest_status(
    spark: SparkSession,
    data: InputSource,
    out_dir: str | None = None,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> DataFrame:
    """Ingest the available plates and return each plate's status, without failing on missing plates."""
    store = PlateStore(spark, resolve_output_dir(spark, out_dir), settings.plates)
    return ingest_and_report(
        store, Study(spark, data).wide_shards, settings.plates_per_write
    )


def ingest_and_report(
    store: PlateStore, shards: DataFrame, plates_per_write: int | None = None
) -> DataFrame:
    """Ingest the pending plates, merge if none failed, and return the store's status."""
    failed_plates = store.ingest(shards, plates_per_write)
    return store.status(None if failed_plates else store.merge())


def refresh_late_plates(
    spark: SparkSession,
    data: InputSource,
    out_dir: str | None = None,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> DataFrame:
    """Rebuild only the plates in `out_dir` that have late-arriving or corrected rows, then merge again.

    Returns each `plate` with its `rows_before` and `rows_after`, and whether it was `rebuilt`.
    """
    store = PlateStore(spark, resolve_output_dir(spark, out_dir), settings.plates)
    counts_before = store.status().select("plate", F.col("n_rows").alias("rows_before"))
    rebuilt_plates = store.refresh(Study(spark, data).wide_shards)
    counts_after = store.status(store.merge()).select(
        "plate", F.col("n_rows").alias("rows_after")
    )
    return counts_before.join(counts_after, "plate").withColumn(
        "rebuilt", F.col("plate").isin(rebuilt_plates)
    )


def merge_measurements(batch_df: DataFrame, table_dir: str) -> DataFrame:
    """Upsert raw rows into the latest-measurements table in `table_dir` and return the table.

    Null timestamps sort as oldest, and ties resolve to the greatest value. The upsert is therefore idempotent,
    and the result does not depend on how the rows are split into batches.
    """
    schema = StructType(
        [SHARD[name] for name in (*MEASUREMENT_KEY, "lfc", "exported_at")]
    )
    table = KeyedTable(
        batch_df.sparkSession,
        table_dir,
        schema,
        MEASUREMENT_KEY,
        newest_by=["exported_at", "lfc"],
    )
    table.merge(batch_df)
    return table.read()


def merge_delivery(
    spark: SparkSession, data: InputSource, out_dir: str | None = None
) -> DataFrame:
    """Upsert the raw shards as a single batch into the latest-measurements table in `out_dir`."""
    return merge_measurements(
        Study(spark, data).shards, f"{resolve_output_dir(spark, out_dir)}/measurements"
    )


def ingest_screen_text(
    spark: SparkSession, data: InputSource, out_dir: str | None = None
) -> DataFrame:
    """Load the long-format `viability_screen` from delimited text, quarantining non-numeric values.

    Valid and missing records are written to `screen`, and invalid ones to `invalid_records` with their raw text.
    Returns the union of both tables with a `status` column, and reports the record count per status.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    raw_df = Study(spark, data).inputs.read(spark, "viability_screen", SCREEN_TEXT)
    parsed_df = parse_numbers(raw_df.fillna(""), "lfc")
    status = F.col("status")
    written_dfs = run_concurrently(
        spark,
        lambda: write_table(
            parsed_df.filter(status != "invalid").drop("raw_lfc"), f"{out_dir}/screen"
        ),
        lambda: write_table(
            parsed_df.filter(status == "invalid").drop("lfc"),
            f"{out_dir}/invalid_records",
        ),
    )
    loaded_df = union_by_name(*written_dfs)
    count_exprs = [
        F.count_if(status == name).alias(f"n_{name}")
        for name in ("valid", "missing", "invalid")
    ]
    with Reports(spark, out_dir) as reports:
        reports.figures("records", loaded_df.agg(*count_exprs))
    return loaded_df


def load_gene_catalogue(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count the gene catalogue entries for each protein-coding symbol."""
    return (
        Study(spark, data)
        .coding_symbols.groupBy("symbol")
        .agg(F.count("*").alias("n_entries"))
    )


def load_dependency_matrix(spark: SparkSession, data: InputSource) -> DataFrame:
    """Unpivot the gene dependency matrix to one row per cell line and gene."""
    return dependencies_to_long(Study(spark, data).dependency_matrix)
