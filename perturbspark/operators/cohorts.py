"""Assign cell lines to cohorts by their dependence on the regulator program in a gene-dependency screen."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perturbspark.errors import InvalidInputError
from perturbspark.functions.names import column_gene
from perturbspark.functions.numbers import nan_to_null
from perturbspark.operators.reshape import matrix_to_long, quoted

DISEASE_LABELS = (
    "lineage",
    "subtype",
    "primary_disease",
    "molecular_subtype",
    "sub_subtype",
)


def dependencies_to_long(matrix: DataFrame) -> DataFrame:
    """Unpivot the wide matrix to one row per non-missing value: `model_id`, `gene_column`, `gene` and `probability`."""
    unpivoted = matrix_to_long(matrix, ["model_id"], "gene_column", "probability")
    return unpivoted.select(
        "model_id",
        "gene_column",
        column_gene("gene_column").alias("gene"),
        "probability",
    )


def find_regulator_columns(
    columns: Sequence[str], regulators: Sequence[str], first_only: Collection[str] = ()
) -> list[str]:
    """Return the columns that start with a regulator's name, ignoring case.

    A regulator in `first_only` must match at least one column, and only its first match is used.
    """
    selected = []
    for regulator in regulators:
        matches = [
            name for name in columns if name.lower().startswith(regulator.lower())
        ]
        if regulator in first_only and not matches:
            raise InvalidInputError(
                f"the dependency matrix has no column for {regulator}"
            )
        selected += matches[:1] if regulator in first_only else matches
    if not selected:
        raise InvalidInputError(
            f"the dependency matrix has no column for any of {list(regulators)}"
        )
    return list(dict.fromkeys(selected))


def dependency_cohorts(
    matrix: DataFrame,
    cell_models: DataFrame,
    columns: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Return the `dependent` flag and disease labels for each model present in both tables.

    A model is dependent if any of `columns` exceeds `threshold`. Missing probabilities are ignored, so a model
    with no probabilities is independent.
    """
    max_probability = F.array_max(
        F.array([nan_to_null(quoted(name)) for name in columns])
    )
    flags = matrix.select(
        "model_id",
        F.coalesce(max_probability > threshold, F.lit(False)).alias("dependent"),
    )
    return flags.join(cell_models.select("model_id", *DISEASE_LABELS), "model_id")


def disease_cohorts(cohorts: DataFrame, min_lines: int = 15) -> DataFrame:
    """List each cohort's cell lines per `primary_disease`, flagged `powered` if both have at least `min_lines`."""

    def collect_model_ids(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("model_id"))))

    dependent = F.col("dependent")
    diseases = cohorts.dropna(subset=["primary_disease"]).groupBy("primary_disease")
    diseases = diseases.agg(
        collect_model_ids(dependent).alias("dependent_lines"),
        collect_model_ids(~dependent).alias("independent_lines"),
        F.count_if(dependent).alias("n_dep"),
        F.count_if(~dependent).alias("n_nodep"),
    )
    return diseases.withColumn("powered", F.least("n_dep", "n_nodep") >= min_lines)


def testable_lines(
    cohorts: DataFrame, cell_models: DataFrame, min_lines: int = 15
) -> DataFrame:
    """Return all models of sufficiently powered diseases, labelling those without dependency data as independent."""
    dependent = F.col("dependent")
    window = Window.partitionBy("primary_disease")
    return (
        cell_models.dropna(subset=["primary_disease"])
        .join(cohorts.select("model_id", "dependent"), "model_id", "left")
        .withColumn(
            "n_smaller",
            F.least(
                F.count_if(dependent).over(window), F.count_if(~dependent).over(window)
            ),
        )
        .filter(F.col("n_smaller") >= min_lines)
        .select(
            "model_id",
            "primary_disease",
            F.coalesce("dependent", F.lit(False)).alias("dependent"),
        )
    )


def screen_coverage(cohorts: DataFrame, screen: DataFrame) -> DataFrame:
    """Return one row per `cohort` with its cell line count, its screened count and the screen's total line count."""
    screened_models = screen.select(
        "model_id", F.lit(True).alias("screened")
    ).distinct()
    cell_lines = cohorts.join(screened_models, "model_id", "full")

    def aggregate_coverage(cohort: str, in_cohort: Column) -> Column:
        return F.struct(
            F.lit(cohort).alias("cohort"),
            F.count_if(in_cohort).alias("n_lines"),
            F.count_if(in_cohort & F.col("screened")).alias("n_screened"),
            F.count("screened").alias("n_screen_lines"),
        )

    stats = F.array(
        aggregate_coverage("dependent", F.col("dependent")),
        aggregate_coverage("independent", ~F.col("dependent")),
    )
    return cell_lines.agg(stats.alias("cohorts")).select(F.inline("cohorts"))
