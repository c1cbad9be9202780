"""Jobs that run data quality checks on the expression data and report the rows dropped by cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perturbspark.operators import audit, cleaning
from perturbspark.operators.ranking import sort_report
from perturbspark.plans.study import InputSource, Study
from perturbspark.runtime import resolve_output_dir
from perturbspark.settings import DEFAULT_STUDY_SETTINGS, StudySettings
from perturbspark.sources.parquet import write_table


def line_coverage(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report the row count, cell count and blocklist status of each cell line, sorted by ascending cell count."""
    study = Study(spark, data)
    return sort_report(
        audit.line_coverage(study.shards, study.blocked_lines),
        "total_cells",
        ["cell_line"],
    )


def dataset_report(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count the rows, drugs and cell lines after normalizing names and dropping blocked cell lines."""
    study = Study(spark, data)
    return audit.dataset_report(cleaning.normalize(study.shards, study.blocked_lines))


def duplicate_row_count(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count the raw rows that duplicate a measurement key, whether redelivered or remeasured."""
    return audit.count_duplicates(Study(spark, data).shards)


def duplicate_tidy_keys(
    spark: SparkSession,
    data: InputSource,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> DataFrame:
    """List the duplicate (sample, cell line, gene) keys after cleaning, sorted by descending row count."""
    duplicates = audit.duplicate_keys(Study(spark, data, settings).tidy)
    return sort_report(duplicates, "n_rows", audit.TIDY_KEY, descending=True)


def tidy_profile(
    spark: SparkSession,
    data: InputSource,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> DataFrame:
    """Count the tidy table's rows and its distinct samples, genes, cell lines, plates, drugs and doses."""
    return audit.profile_tidy(Study(spark, data, settings).tidy)


def gene_name_fates(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report the outcome of ID mapping and the protein-coding filter for each raw gene name, to find unmapped IDs."""
    study = Study(spark, data)
    return audit.audit_gene_names(study.shards, study.gene_id_map, study.gene_catalogue)


def cleaning_losses(
    spark: SparkSession,
    data: InputSource,
    out_dir: str | None = None,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> DataFrame:
    """Count all raw rows by plate and cleaning outcome, and write the rejected rows to the `dropped` table."""
    study = Study(spark, data)
    symbols = cleaning.catalogue_symbols(study.gene_catalogue)
    rows = audit.with_cleaning_outcome(
        study.shards, study.gene_id_map, symbols, study.blocked_lines, settings.plates
    )
    dropped = write_table(
        rows.filter(F.col("outcome") != "kept"),
        f"{resolve_output_dir(spark, out_dir)}/dropped",
    )
    return audit.count_outcomes(study.shards, dropped)


def drug_name_forms(spark: SparkSession, data: InputSource) -> DataFrame:
    """Map each raw drug name to the three normalized forms used as join keys, and flag whether it has metadata."""
    study = Study(spark, data)
    return audit.audit_drug_names(study.shards, study.drug_meta)


def approx_plate_profile(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate distinct counts of drugs, genes, cell lines and measurements per plate in a single scan."""
    return audit.approx_plate_profile(Study(spark, data).shards)


def approx_lfc_quantiles(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate fold change quantiles per cell line in a single scan, to identify noisy cell lines."""
    return audit.approx_line_quantiles(Study(spark, data).shards)
