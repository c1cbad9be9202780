"""Analyses that run directly on expression measurements, without a factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perturbspark.functions.numbers import exact_mean, is_finite
from perturbspark.operators.pieces import PIECE_COLUMN, repartition_with_salt
from perturbspark.runtime import ScratchTable, Workspace
from perturbspark.stats.activity import score_activity
from perturbspark.stats.anova import anova_oneway
from perturbspark.stats.fdr import adjust_bh
from perturbspark.stats.quantiles import compute_box_stats
from perturbspark.stats.trend import fit_linear_trend
from perturbspark.stats.welch import welch_one_vs_rest

# Key columns of an expression profile: one sample in one cell line.
PROFILE_KEY = ("drug", "concentration", "plate", "cell_line")


def filter_valid_rows(df: DataFrame, *key_columns: str) -> DataFrame:
    """Keep rows with a finite `lfc` and no nulls in `key_columns`."""
    for column in key_columns:
        df = df.filter(F.col(column).isNotNull())
    return df.filter(is_finite("lfc"))


def mean_lfc(df: DataFrame, *by: str) -> DataFrame:
    """Average replicates, returning `mean_lfc` and the valid row count `n_values` for each `by` group."""
    groups = filter_valid_rows(df, *by).groupBy(*by)
    return groups.agg(
        exact_mean("lfc").alias("mean_lfc"), F.count("*").alias("n_values")
    )


def network_edges(edges: DataFrame, network: str) -> DataFrame:
    """Return the edges of the given network."""
    return edges.filter(F.col("network") == network).drop("network")


def profile_activity(
    df: DataFrame, edges: DataFrame, min_targets: int = 5
) -> DataFrame:
    """Score the activity of every transcription factor in every expression profile.

    Duplicates within a profile are rare, so pre-aggregating them would barely reduce the single shuffle.
    """
    valid_df = filter_valid_rows(df, *PROFILE_KEY, "gene_name")
    regulons = network_edges(edges, "tf")
    return score_activity(
        valid_df,
        regulons,
        PROFILE_KEY,
        "gene_name",
        "lfc",
        min_targets,
        average_repeats=True,
    )


def drug_pathway_activity(
    df: DataFrame, edges: DataFrame, min_targets: int = 5
) -> DataFrame:
    """Score the activity of every pathway in each drug's mean signature, with FDR correction per pathway."""
    pathways = network_edges(edges, "pathway").withColumnRenamed("regulator", "pathway")
    signatures = mean_lfc(df, "drug", "gene_name")
    activities = score_activity(
        signatures, pathways, ["drug"], "gene_name", "mean_lfc", min_targets
    )
    return adjust_bh(activities, ["pathway"])


def gene_batch_effects(df: DataFrame) -> DataFrame:
    """Run one-way ANOVAs on plate and dose for each cell line and gene, with FDR correction per covariate."""
    by = ["cell_line", "gene_name"]
    covariates = ["plate", "concentration"]
    salted_df = repartition_with_salt(
        filter_valid_rows(df, *by).select(*by, "lfc", *covariates), *by
    )
    return adjust_bh(
        anova_oneway(salted_df, [*by, PIECE_COLUMN], "lfc", covariates).drop(
            PIECE_COLUMN
        ),
        ["covariate"],
    )


def drug_gene_signatures(df: DataFrame) -> DataFrame:
    """Run Welch's t-test of each drug against all other drugs per gene, with FDR correction across all tests."""
    with Workspace():
        unadjusted = ScratchTable(
            welch_one_vs_rest(df, ["gene_name"], "drug", "lfc", label="drug")
        )
    tests = adjust_bh(unadjusted)
    return tests.select("drug", *[name for name in tests.columns if name != "drug"])


def dose_trends(tidy: DataFrame) -> DataFrame:
    """Regress `lfc` on log10 dose for each drug and gene, with FDR correction per drug."""
    by = ["drug", "gene"]
    dose = F.col("concentration")
    valid_df = filter_valid_rows(tidy, *by).filter(is_finite(dose) & (dose > 0))
    n_doses = F.count_distinct(dose).alias("n_doses")
    return adjust_bh(
        fit_linear_trend(
            valid_df, by, F.log10(dose), F.col("lfc").cast("double"), n_doses
        ),
        ["drug"],
    )


def drug_boxplot_stats(df: DataFrame) -> DataFrame:
    """Compute exact box plot statistics and the 0.98 quantile of each drug's fold changes."""
    return compute_box_stats(
        filter_valid_rows(df.select("drug", "lfc"), "drug"),
        ["drug"],
        "lfc",
        more_levels={"q98": 0.98},
    )
