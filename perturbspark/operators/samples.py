"""Annotate a model's samples with metadata and aggregate their scores by drug."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perturbspark.functions.names import drug_key, sample_drug, split_sample_key
from perturbspark.functions.numbers import exact_mean, is_finite
from perturbspark.operators.joins import first_per_key, broadcast_if_small
from perturbspark.operators.ranking import extremes

log = logging.getLogger(__name__)

UNKNOWN = "unknown"
MECHANISM_COLUMNS = ("moa_fine", "moa_broad")
ANNOTATION_COLUMNS = ("drug", "concentration", "plate", *MECHANISM_COLUMNS)


def add_sample_annotations(df: DataFrame, drug_meta: DataFrame) -> DataFrame:
    """Add the drug key, dose, plate and mechanisms of action for each row's `sample_key`, null where unknown.

    Metadata is deduplicated to the first entry per drug, and is ignored if it has no `moa_fine` column.
    """
    annotated = df.withColumns(
        split_sample_key("sample_key") | {"drug": sample_drug("sample_key")}
    )
    if "moa_fine" in drug_meta.columns:
        moa_cols = [name for name in MECHANISM_COLUMNS if name in drug_meta.columns]
        moa_entries = drug_meta.select(
            drug_key("drug").alias("drug"), "entry_no", *moa_cols
        )
        annotated = annotated.join(
            broadcast_if_small(first_per_key(moa_entries, "drug", "entry_no")),
            "drug",
            "left",
        )
    else:
        log.warning(
            "mechanisms are not annotated: no moa_fine among the columns %s",
            drug_meta.columns,
        )
    missing_cols = {
        name: F.lit(None).cast("string")
        for name in MECHANISM_COLUMNS
        if name not in annotated.columns
    }
    return annotated.withColumns(missing_cols).select(*df.columns, *ANNOTATION_COLUMNS)


def fill_unknown(annotated: DataFrame) -> DataFrame:
    """Fill null annotations with `unknown`, which downstream statistical tests treat as a separate group."""
    return annotated.fillna(UNKNOWN, list(ANNOTATION_COLUMNS))


def compute_drug_mean_scores(scores: DataFrame) -> DataFrame:
    """Compute `mean_score` and `n_samples` per `drug` and `factor` from the finite scores across doses and plates."""
    grouped = scores.filter(is_finite("score")).groupBy(
        sample_drug("sample_key").alias("drug"), "factor"
    )
    return grouped.agg(
        exact_mean("score").alias("mean_score"), F.count("*").alias("n_samples")
    )


def select_extreme_drugs(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` and bottom `k` drugs for each factor, ranked by mean score."""
    return extremes(compute_drug_mean_scores(scores), "factor", "drug", "mean_score", k)
