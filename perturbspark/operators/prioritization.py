"""Candidate drug prioritization from model factors.

A factor is of interest if a regulator is active in its gene weights. If the factor's top and bottom drugs differ in
their effect on that regulator's own expression, the side with the lower mean fold change is nominated.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perturbspark.functions.labels import direction, extreme_label, stars
from perturbspark.functions.names import drug_key
from perturbspark.operators.expression import mean_lfc, filter_valid_rows
from perturbspark.operators.joins import keep_listed, broadcast_if_small
from perturbspark.operators.ranking import SIDES
from perturbspark.runtime import materialize
from perturbspark.stats.fdr import adjust_bh
from perturbspark.stats.moments import aggregate_moments, compute_group_moments, pool
from perturbspark.stats.quantiles import compute_box_stats, compute_quantiles
from perturbspark.stats.welch import welch_test


class CandidateEvidence(NamedTuple):
    """Inputs to candidate selection.

    Holds the results of `get_measurements_by_drug_key` and `get_active_pairs`, and each factor's top and bottom drugs.
    """

    measurements: DataFrame
    pairs: DataFrame
    extremes: DataFrame


def get_active_pairs(activities: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Return the factor-regulator pairs whose unadjusted p-value is below `alpha`, with their `direction`."""
    active = activities.filter(F.col("pval") < alpha).select(
        "factor", "regulator", "activity", "pval"
    )
    return active.withColumn("direction", direction(F.col("activity")))


def get_measurements_by_drug_key(
    tidy: DataFrame, genes: Sequence[str] | None = None
) -> DataFrame:
    """Return finite `lfc` values for `genes` (all by default), with `drug` normalized to the model's join key."""
    filtered = tidy if genes is None else tidy.filter(F.col("gene").isin(*genes))
    return filter_valid_rows(filtered, "drug").select(
        drug_key("drug").alias("drug"), "gene", "lfc"
    )


def _join_extreme_drug_measurements(
    measurements: DataFrame, pairs: DataFrame, extremes: DataFrame
) -> DataFrame:
    """Join each factor-regulator pair to the regulator's measurements for the factor's top and bottom drugs."""
    joined = measurements.withColumnRenamed("gene", "regulator").join(
        broadcast_if_small(extremes), "drug"
    )
    return joined.join(broadcast_if_small(pairs), ["factor", "regulator"])


def _value_for_side(side: str, column: str) -> Column:
    return F.any_value(F.when(F.col("side") == side, F.col(column)), True)


def _contrast_sides(
    side_stats: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Run Welch's t-test of top against bottom from one `moments` row per side, skipping groups missing a side."""
    pivoted = side_stats.groupBy(*by).agg(
        *[_value_for_side(side, "moments").alias(side) for side in SIDES], *extra_aggs
    )
    return welch_test(pivoted.dropna(subset=list(SIDES)), top="top", bottom="bottom")


def compute_regulator_contrasts(evidence: CandidateEvidence) -> DataFrame:
    """Compare the regulator's individual measurements between top and bottom drugs for each factor-regulator pair."""
    by = ["factor", "regulator"]
    values = _join_extreme_drug_measurements(
        evidence.measurements, evidence.pairs.select(*by), evidence.extremes
    )
    moments = aggregate_moments(F.col("lfc").cast("double")).alias("moments")
    side_stats = compute_quantiles(
        values.select(*by, "side", "lfc"),
        [*by, "side"],
        "lfc",
        {"median": 0.5},
        moments,
    )
    tests = _contrast_sides(
        side_stats,
        by,
        *[_value_for_side(side, "median").alias(f"median_{side}") for side in SIDES],
    )
    return adjust_bh(tests).select(
        *by,
        *[
            f"{statistic}_{side}"
            for statistic in ("n", "mean", "median")
            for side in SIDES
        ],
        (F.col("mean_top") - F.col("mean_bottom")).alias("diff_mean"),
        "t_stat",
        "pval",
        "padj",
        stars(F.col("padj")).alias("stars"),
    )


def compute_gene_contrasts(measurements: DataFrame, extremes: DataFrame) -> DataFrame:
    """Compare every gene between each factor's top and bottom drugs, returning unadjusted p-values.

    A drug can rank at the top or bottom of many factors, so its measurements are pre-aggregated per gene before
    the join fans them out.
    """
    drug_moments = compute_group_moments(
        keep_listed(measurements, "drug", extremes.select("drug")),
        ["drug", "gene"],
        F.col("lfc").cast("double"),
    )
    side_stats = pool(
        drug_moments.join(broadcast_if_small(extremes), "drug"),
        ["factor", "gene", "side"],
    )
    return _contrast_sides(side_stats, ["factor", "gene"])


def compute_regulator_gene_contrasts(evidence: CandidateEvidence) -> DataFrame:
    """Run `compute_gene_contrasts` for each pair's regulator, with FDR correction across these pairs only."""
    measurements, pairs, extremes = evidence
    regulator_measurements = keep_listed(
        measurements, "gene", pairs.select("regulator")
    )
    tests = compute_gene_contrasts(regulator_measurements, extremes).withColumnRenamed(
        "gene", "regulator"
    )
    return adjust_bh(tests.join(pairs, ["factor", "regulator"], "left_semi"))


def nominate_candidates(
    contrasts: DataFrame, extremes: DataFrame, alpha: float = 0.05
) -> DataFrame:
    """For each significant pair, nominate the drugs on the side with the lower mean, or the bottom side on a tie."""
    lower_side = F.when(F.col("mean_top") < F.col("mean_bottom"), "top").otherwise(
        "bottom"
    )
    significant = contrasts.filter(F.col("padj") < alpha).select(
        "factor", "regulator", lower_side.alias("side")
    )
    return significant.join(broadcast_if_small(extremes), ["factor", "side"]).select(
        "drug", "factor", "regulator", "side", "place"
    )


def count_hits(nominations: DataFrame) -> DataFrame:
    """Count nominations (`n_hits`) per `drug` and list the supporting `pairs` as `factor:regulator`."""
    pairs = F.sort_array(F.collect_list(F.concat_ws(":", "factor", "regulator")))
    return nominations.groupBy("drug").agg(
        F.count("*").alias("n_hits"), pairs.alias("pairs")
    )


def count_hits_per_regulator(nominations: DataFrame) -> DataFrame:
    """Count nominations (`n_hits`) per `regulator` and `drug` and list the supporting `factors`."""
    factors = F.sort_array(F.collect_list("factor"))
    return nominations.groupBy("regulator", "drug").agg(
        F.count("*").alias("n_hits"), factors.alias("factors")
    )


def get_candidate_samples(samples: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return all samples of the candidate drugs, with their mechanism of action."""
    return keep_listed(samples, "drug", candidates.select("drug")).select(
        "sample_key", "drug", "moa_fine"
    )


def compute_extreme_box_stats(
    evidence: CandidateEvidence, contrasts: DataFrame, alpha: float = 0.05
) -> DataFrame:
    """Compute box plot statistics of mean fold changes for the top and bottom drugs of each significant pair.

    Pairs with the same factor and direction share a plot panel, whose 0.98 quantile is `panel_q98`.
    """
    measurements, pairs, extremes = evidence
    by = ["factor", "regulator"]
    panel_key = ["factor", "direction"]
    significant = pairs.join(
        contrasts.filter(F.col("padj") < alpha), by, "left_semi"
    ).select(*by, "direction")
    values = _join_extreme_drug_measurements(
        mean_lfc(measurements, "drug", "gene"), significant, extremes
    )
    values = materialize(
        values.select(
            *by, extreme_label(F.col("side")).alias("extreme"), "direction", "mean_lfc"
        )
    )
    box_stats = compute_box_stats(
        values, [*by, "extreme", "direction"], "mean_lfc"
    ).withColumnRenamed("n_values", "n_drugs")
    panel_quantiles = compute_quantiles(
        values, panel_key, "mean_lfc", {"panel_q98": 0.98}
    )
    return box_stats.join(panel_quantiles, panel_key).select(
        *box_stats.columns, "panel_q98"
    )
