"""Validation of candidates against drugs already reported to inhibit the program."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perturbspark.functions.names import match_name
from perturbspark.operators.reshape import union_by_name
from perturbspark.stats.fisher import fisher_greater


def drug_memberships(
    universe: DataFrame, selected: DataFrame, known: DataFrame
) -> DataFrame:
    """Return the `in_universe`, `selected` and `known` flags for each normalized drug `name`.

    Each input is a single-column DataFrame of drugs.
    """
    drug_sets = {"in_universe": universe, "selected": selected, "known": known}
    members = [
        drugs.toDF("drug")
        .dropna()
        .distinct()
        .select(match_name("drug").alias("name"), F.lit(flag).alias("set"))
        for flag, drugs in drug_sets.items()
    ]
    return (
        union_by_name(*members)
        .groupBy("name")
        .agg(*[F.bool_or(F.col("set") == flag).alias(flag) for flag in drug_sets])
    )


def known_overlap(memberships: DataFrame) -> DataFrame:
    """Report whether each known `modulator` was measured (`in_universe`) and also selected (`recovered`)."""
    return memberships.filter("known").select(
        F.col("name").alias("modulator"),
        "in_universe",
        (F.col("in_universe") & F.col("selected")).alias("recovered"),
    )


def known_enrichment(memberships: DataFrame) -> DataFrame:
    """Test the selected drugs for enrichment of known drugs with Fisher's exact test.

    Returns one row with the 2x2 contingency table (`a`, `b`, `c`, `d`) and the test result. Known drugs that were never
    measured are excluded because they could not have been selected.
    """
    is_known_and_measured = F.col("known") & F.col("in_universe")
    counts = memberships.agg(
        F.count_if("in_universe").alias("n_universe"),
        F.count_if("selected").alias("n_selected"),
        F.count_if(is_known_and_measured).alias("n_known"),
        F.count_if(is_known_and_measured & F.col("selected")).alias("a"),
    )
    n_universe, n_selected, n_known, a = map(F.col, counts.columns)
    contingency_table = counts.withColumns(
        {
            "b": n_selected - a,
            "c": n_known - a,
            "d": n_universe - n_selected - n_known + a,
            "expected_overlap": F.try_divide(n_known * n_selected, n_universe),
        }
    )
    return fisher_greater(contingency_table, "n_universe", "n_known", "n_selected", "a")
