"""Labels and indices shown in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def verdict(padj: Column, alpha: float = 0.05) -> Column:
    """Return the significance label for a batch-effect test. An undefined p-value is labelled not significant."""
    return F.when(padj < alpha, "Significative").otherwise("No significative")


def stars(padj: Column) -> Column:
    """Return the conventional significance stars, or null if `padj` is 0.05 or above."""
    return F.when(padj < 0.001, "***").when(padj < 0.01, "**").when(padj < 0.05, "*")


def direction(activity: Column) -> Column:
    """Label a regulator's association with a factor as positive or negative."""
    return F.when(activity > 0, "positive").otherwise("negative")


def extreme_label(side: Column) -> Column:
    """Return the label for a factor's top or bottom drugs."""
    return F.when(side == "top", "Positive extreme").otherwise("Negative extreme")


def cohort_label(is_dependent: Column) -> Column:
    """Return the label for a cell line's dependency cohort."""
    return F.when(is_dependent, "dependent").otherwise("independent")


def line_status(is_blocked: Column) -> Column:
    """Label a cell line as removed or accepted according to the blocklist."""
    return F.when(is_blocked, "REMOVED (Manual)").otherwise("ACCEPTED")


def round_stat(statistic: Column, digits: int = 4) -> Column:
    """Round a test statistic for reporting, using half-even rounding."""
    return F.bround(statistic, digits)


def selectivity_index(
    median_dep: Column, median_nodep: Column, floor: float = 0.1
) -> Column:
    """Compute a drug's excess effect on dependent cell lines, relative to its effect on independent ones.

    `floor` prevents division by zero for drugs with no effect on independent cell lines.
    """
    return (median_dep - median_nodep) / (F.abs(median_nodep) + floor)
