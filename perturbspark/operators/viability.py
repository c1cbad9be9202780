"""Validate drugs against an independent cell line viability screen.

A *response* is one finite screen value in a testable cell line: `primary_disease`, `drug` (a match name,
which pools the salts and batches of one drug), `model_id`, `dependent` and `lfc`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perturbspark.functions.labels import cohort_label, selectivity_index
from perturbspark.functions.names import match_name, short_line_name
from perturbspark.functions.numbers import is_finite
from perturbspark.operators.joins import first_per_key, keep_listed, broadcast_if_small
from perturbspark.operators.reshape import matrix_to_long
from perturbspark.runtime import materialize
from perturbspark.stats.fdr import adjust_bh
from perturbspark.stats.huber import robust_effect
from perturbspark.stats.quantiles import compute_box_stats, compute_quantiles

# Grouping key for comparing dependent and non-dependent cell lines.
COMPARISON_KEY = ("primary_disease", "drug")


def screen_cells(matrix: DataFrame, compounds: DataFrame) -> DataFrame:
    """Unpivot the matrix to distinct, non-missing measurements (`model_id`, `lfc`), inner-joined to `compounds`.

    `compounds` has one row per `compound_id` and is joined before unpivoting. Only compounds with multiple
    matrix rows can produce duplicates, so only their measurements are shuffled for deduplication.
    """
    screened = matrix.groupBy("compound_id").agg((F.count("*") > 1).alias("repeated"))
    screened = materialize(screened.join(compounds, "compound_id"))

    def unpivot_compounds(condition: Column) -> DataFrame:
        rows = matrix.join(
            broadcast_if_small(screened.filter(condition).drop("repeated")),
            "compound_id",
        )
        return matrix_to_long(rows, compounds.columns, "model_id", "lfc")

    return unpivot_compounds(~F.col("repeated")).union(
        unpivot_compounds(F.col("repeated")).distinct()
    )


def deduplicate_compounds(compounds: DataFrame) -> DataFrame:
    """Deduplicate by `compound_id`, keeping the `drug_name` and `moa` of the first entry."""
    return first_per_key(
        compounds.select("compound_id", "entry_no", "drug_name", "moa"),
        "compound_id",
        "entry_no",
    )


def map_compounds_to_drugs(
    compounds: DataFrame, allowlist: DataFrame | None = None
) -> DataFrame:
    """Map each named `compound_id` to its match name `drug`, optionally filtered by a one-column drug `allowlist`."""
    mapping = (
        deduplicate_compounds(compounds)
        .select("compound_id", match_name("drug_name").alias("drug"))
        .dropna()
    )
    return (
        mapping
        if allowlist is None
        else keep_listed(
            mapping, "drug", allowlist.toDF("drug").select(match_name("drug"))
        )
    )


def annotate_screen(measurements: DataFrame, cell_models: DataFrame) -> DataFrame:
    """Build the long screen table by adding `cell_line` to measurements with the `deduplicate_compounds` columns."""
    cell_lines = cell_models.select(
        "model_id", short_line_name("full_name").alias("cell_line")
    )
    annotated = measurements.join(broadcast_if_small(cell_lines), "model_id", "left")
    return annotated.select(
        "compound_id", "model_id", "lfc", "cell_line", "drug_name", "moa"
    )


def _count_distinct_cell_lines() -> Column:
    """Return an aggregate that counts distinct models. The collected set is bounded by the matrix's column count."""
    return F.size(F.collect_set("model_id")).cast("long").alias("n_lines")


def summarize_screen_matches(drugs: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return each `drug` key's `match_name`, matching `compound_ids`, and counts of screen values and cell lines."""
    screen_stats = measurements.groupBy(F.col("drug").alias("match_name")).agg(
        F.sort_array(F.collect_set("compound_id")).alias("compound_ids"),
        F.count("*").alias("n_values"),
        _count_distinct_cell_lines(),
    )
    joined = drugs.withColumn("match_name", match_name("drug")).join(
        screen_stats, "match_name", "left"
    )
    return joined.select(
        "drug",
        "match_name",
        F.coalesce("compound_ids", F.array()).alias("compound_ids"),
        F.zeroifnull("n_values").alias("n_values"),
        F.zeroifnull("n_lines").alias("n_lines"),
    )


def responses(measurements: DataFrame, testable_lines: DataFrame) -> DataFrame:
    """Return the finite measurements in testable cell lines. Expects `drug` from `map_compounds_to_drugs`."""
    finite_rows = measurements.filter(is_finite("lfc"))
    return finite_rows.join(broadcast_if_small(testable_lines), "model_id").select(
        *COMPARISON_KEY, "model_id", "dependent", "lfc"
    )


def compute_selectivity(responses: DataFrame) -> DataFrame:
    """Compute each cohort's cell line count and median response, and the `selectivity_index`, per disease and drug."""
    cohort_stats = compute_quantiles(
        responses,
        [*COMPARISON_KEY, "dependent"],
        "lfc",
        {"median": 0.5},
        _count_distinct_cell_lines(),
    )
    cohort_filters = {"dep": F.col("dependent"), "nodep": ~F.col("dependent")}
    summary = cohort_stats.groupBy(*COMPARISON_KEY).agg(
        *[
            F.max(F.when(in_cohort, F.col("n_lines")).otherwise(0)).alias(f"n_{name}")
            for name, in_cohort in cohort_filters.items()
        ],
        *[
            F.max(F.when(in_cohort, F.col("median"))).alias(f"median_{name}")
            for name, in_cohort in cohort_filters.items()
        ],
    )
    return summary.withColumn(
        "selectivity_index",
        selectivity_index(F.col("median_dep"), F.col("median_nodep")),
    )


def estimate_dependence_effects(responses: DataFrame) -> DataFrame:
    """Estimate the robust effect of dependence per disease and drug, with FDR correction within each disease."""
    return adjust_bh(
        robust_effect(responses, COMPARISON_KEY, "lfc", "dependent"),
        ["primary_disease"],
    )


def is_selective(alpha: float = 0.05) -> Column:
    """Return a predicate for effects where dependent cell lines have significantly lower viability."""
    return (F.col("padj") < alpha) & (F.col("coef") < 0)


def filter_selective_hits(effects: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Return the report columns for selective hits. Expects `effects` joined with `compute_selectivity` output."""
    hits = effects.filter(is_selective(alpha))
    return hits.select(
        *COMPARISON_KEY,
        "coef",
        "padj",
        "median_dep",
        "median_nodep",
        "selectivity_index",
    )


def compute_cohort_box_stats(responses: DataFrame) -> DataFrame:
    """Compute box plot statistics of the responses per disease, drug and `cohort`."""
    labelled = responses.withColumn("cohort", cohort_label(F.col("dependent")))
    return compute_box_stats(
        labelled, [*COMPARISON_KEY, "cohort"], "lfc", _count_distinct_cell_lines()
    )
