"""Jobs that analyse the expression measurements directly, without requiring a factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perturbspark.operators import expression, replicates
from perturbspark.plans.study import InputSource, Study
from perturbspark.runtime import resolve_output_dir
from perturbspark.settings import DEFAULT_STUDY_SETTINGS, StudySettings
from perturbspark.sources.parquet import write_table


def collapse_replicates(
    spark: SparkSession,
    data: InputSource,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> DataFrame:
    """Average the tidy table over cell lines, doses and plates into one fold change per drug and gene."""
    return expression.mean_lfc(Study(spark, data, settings).tidy, "drug", "gene")


def profile_regulator_activity(
    spark: SparkSession,
    data: InputSource,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> DataFrame:
    """Score transcription factor activity for each raw profile (drug, dose, plate and cell line)."""
    study = Study(spark, data)
    return expression.profile_activity(study.shards, study.edges, settings.min_targets)


def drug_pathway_activity(
    spark: SparkSession,
    data: InputSource,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> DataFrame:
    """Score pathway up- or downregulation for each drug from its mean raw signature."""
    study = Study(spark, data)
    return expression.drug_pathway_activity(
        study.shards, study.edges, settings.min_targets
    )


def gene_batch_anova(spark: SparkSession, data: InputSource) -> DataFrame:
    """Test every gene in every cell line of the raw data for plate and dose effects."""
    return expression.gene_batch_effects(Study(spark, data).shards)


def drug_gene_signatures(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find differentially expressed genes for each drug versus all other drugs in the raw data."""
    return expression.drug_gene_signatures(Study(spark, data).shards)


def drug_lfc_box_stats(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute exact box plot statistics of each drug's raw fold changes, to compare perturbation strength."""
    return expression.drug_boxplot_stats(Study(spark, data).shards)


def dose_response_trends(
    spark: SparkSession,
    data: InputSource,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> DataFrame:
    """Test for every drug and gene whether the fold change increases or decreases with the dose."""
    return expression.dose_trends(Study(spark, data, settings).tidy)


def replicate_concordance(
    spark: SparkSession,
    data: InputSource,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> DataFrame:
    """Measure each treatment's reproducibility across plates, to find unreliable plates, drugs and cell lines."""
    return replicates.compute_plate_concordance(Study(spark, data, settings).tidy)


def correct_plate_effects(
    spark: SparkSession,
    data: InputSource,
    out_dir: str | None = None,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> DataFrame:
    """Estimate each plate's technical shift per gene from treatments replicated across plates, and remove it.

    Writes the `plate_shifts` and `corrected` tables, and returns `corrected`.
    """
    tidy = Study(spark, data, settings).tidy
    out_dir = resolve_output_dir(spark, out_dir)
    shifts = write_table(
        replicates.estimate_plate_shifts(tidy), f"{out_dir}/plate_shifts"
    )
    return write_table(
        replicates.remove_plate_shifts(tidy, shifts), f"{out_dir}/corrected", "zstd"
    )
