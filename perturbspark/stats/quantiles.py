"""Exact quantiles and box plot statistics for groups of any size.

A quantile at level `p` interpolates linearly at position `p * (n - 1)` of the sorted values. Small
groups are simply sorted. Large groups are neither sorted nor shuffled: histograms iteratively narrow
the range containing each target rank until a single value is left.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perturbspark.functions.numbers import is_finite
from perturbspark.operators.joins import broadcast_if_small
from perturbspark.runtime import materialize
from perturbspark.stats.groups import summarize_by_size

QuantileLevels = Mapping[str, float]

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
# Prevents rounding error from turning a value that lies exactly on a fence into an outlier.
WHISKER_TOLERANCE = 1e-9
HISTOGRAM_BINS = 4096


def compute_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    levels: QuantileLevels,
    *extra_aggs: Column,
) -> DataFrame:
    """Return `n_values`, one column per named quantile level, and any `extra_aggs` for each group.

    Non-finite values are ignored; groups with no finite values are omitted.
    """
    return summarize_by_size(
        _filter_finite_values(df, value),
        group_cols,
        small=lambda values_df: _compute_quantiles_by_sorting(
            values_df, group_cols, levels, extra_aggs
        ).drop("sorted"),
        large=lambda values_df: search_quantiles(values_df, levels, *extra_aggs),
    )


def compute_box_stats(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    *extra_aggs: Column,
    more_levels: QuantileLevels | None = None,
) -> DataFrame:
    """Return `compute_quantiles` for `q1`, `median` and `q3`, plus `whisker_low`, `whisker_high` and `n_outliers`.

    The whiskers extend to the most extreme values within 1.5 interquartile ranges of the box.
    """
    levels = {**QUARTILES, **(more_levels or {})}

    def summarize_small_groups(values_df: DataFrame) -> DataFrame:
        inliers = F.col("inside")
        whisker_cols = {
            "whisker_low": F.array_min(inliers),
            "whisker_high": F.array_max(inliers),
            "n_outliers": F.col("n_values") - F.size(inliers),
        }
        quantiles_df = _compute_quantiles_by_sorting(
            values_df, group_cols, levels, extra_aggs
        ).withColumn("inside", F.filter("sorted", _is_within_fences))
        return quantiles_df.withColumns(whisker_cols).drop("sorted", "inside")

    def summarize_large_groups(values_df: DataFrame) -> DataFrame:
        quantiles_df = materialize(search_quantiles(values_df, levels, *extra_aggs))
        inlier = F.when(_is_within_fences(F.col("value")), F.col("value"))
        whiskers = values_df.join(broadcast_if_small(quantiles_df), "group").groupBy(
            "group"
        )
        whiskers = whiskers.agg(
            F.min(inlier).alias("whisker_low"),
            F.max(inlier).alias("whisker_high"),
            F.count_if(inlier.isNull()).alias("n_outliers"),
        )
        return quantiles_df.join(whiskers, "group")

    return summarize_by_size(
        _filter_finite_values(df, value),
        group_cols,
        summarize_small_groups,
        summarize_large_groups,
    )


def search_quantiles(
    values_df: DataFrame, levels: QuantileLevels, *extra_aggs: Column
) -> DataFrame:
    """Compute the quantiles of `value`, which must be finite, for each `group` in a few aggregation passes."""
    bounds_df = values_df.groupBy("group").agg(
        F.count("*").alias("n_values"),
        *extra_aggs,
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return refine_quantiles(values_df, levels, materialize(bounds_df))


def refine_quantiles(
    values_df: DataFrame, levels: QuantileLevels, estimates_df: DataFrame
) -> DataFrame:
    """Replace the bounds `low` and `high` in `estimates_df`, which also has `group` and `n_values`, with the quantiles.

    The result is exact regardless of the estimated bounds. If they are tight and contain the quantiles, one scan suffices.
    """
    ranks = F.array_distinct(
        F.array(
            [
                round_fn(_quantile_position(level))
                for level in levels.values()
                for round_fn in (F.floor, F.ceil)
            ]
        )
    )
    ranges_df = estimates_df.select(
        "group",
        "low",
        "high",
        F.lit(None).cast("long").alias("n_below"),
        ranks.alias("ranks"),
    )
    ranges_df = materialize(_narrow_ranges(values_df, ranges_df))
    is_unresolved = F.col("low") < F.col("high")
    while not ranges_df.filter(is_unresolved).isEmpty():
        ranges_df = materialize(
            ranges_df.filter(~is_unresolved).unionByName(
                _narrow_ranges(values_df, ranges_df.filter(is_unresolved))
            )
        )
    rank_values = ranges_df.withColumn("rank", F.explode("ranks")).groupBy("group")
    rank_values = rank_values.agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "low"))).alias("sorted")
    )
    return (
        estimates_df.join(rank_values, "group")
        .withColumns(_interpolate(levels))
        .drop("low", "high", "sorted")
    )


def _filter_finite_values(df: DataFrame, value: str) -> DataFrame:
    return df.filter(is_finite(value)).withColumn("value", F.col(value).cast("double"))


def _quantile_position(level: float) -> Column:
    return (F.col("n_values") - 1) * float(level)


def _interpolate(levels: QuantileLevels) -> dict[str, Column]:
    """Interpolate each quantile from the `sorted` column: an array of all values or a map of required ranks to values."""

    def interpolate_at(position: Column) -> Column:
        lower = F.col("sorted")[F.floor(position)]
        upper = F.col("sorted")[F.ceil(position)]
        return lower + (upper - lower) * (position - F.floor(position))

    return {
        name: interpolate_at(_quantile_position(level))
        for name, level in levels.items()
    }


def _is_within_fences(value: Column) -> Column:
    fence_offset = (
        WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1")) + WHISKER_TOLERANCE
    )
    return value.between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)


def _compute_quantiles_by_sorting(
    values_df: DataFrame,
    group_cols: Sequence[str],
    levels: QuantileLevels,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    grouped_df = values_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_values"),
        *extra_aggs,
        F.sort_array(F.collect_list("value")).alias("sorted"),
    )
    return grouped_df.withColumns(_interpolate(levels))


def _narrow_ranges(values_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Replace each range `[low, high]`, which has `n_below` values below it, with the histogram bins containing its `ranks`.

    A range with a null `n_below` is only an estimate, so it also gets underflow and overflow bins. A rank that is
    first or last in its bin resolves immediately to the bin's minimum or maximum.
    """
    ranges_df = broadcast_if_small(ranges_df)
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    # Halving avoids numeric overflow; starting a new bin at the upper bound ensures every pass shrinks the range.
    inner_bin = F.floor(
        F.try_divide(value / 2 - low / 2, high / 2 - low / 2) * HISTOGRAM_BINS
    )
    bin_index = (
        F.when(value < low, -1)
        .when(value >= high, HISTOGRAM_BINS + 1)
        .otherwise(F.zeroifnull(inner_bin))
    )
    preceding_bins_window = (
        Window.partitionBy("group", "low")
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bins_df = (
        values_df.join(ranges_df, "group")
        .filter(value.between(low, high) | F.col("n_below").isNull())
        .groupBy("group", "low", bin_index.alias("bin"))
        .agg(
            F.count("*").alias("size"),
            F.min(value).alias("bin_low"),
            F.max(value).alias("bin_high"),
        )
        .join(ranges_df, ["group", "low"])
        .withColumn(
            "n_below",
            F.zeroifnull("n_below")
            + F.zeroifnull(F.sum("size").over(preceding_bins_window)),
        )
    )

    def build_subrange(
        first_offset: Column | int,
        last_offset: Column | int,
        low_col: str,
        high_col: str,
    ) -> Column:
        subrange_ranks = F.filter(
            "ranks",
            lambda rank: (rank - F.col("n_below")).between(first_offset, last_offset),
        )
        return F.struct(
            F.col(low_col).alias("low"),
            F.col(high_col).alias("high"),
            "n_below",
            subrange_ranks.alias("ranks"),
        )

    max_offset = F.col("size") - 1
    subranges = F.array(
        build_subrange(0, 0, "bin_low", "bin_low"),
        build_subrange(1, max_offset - 1, "bin_low", "bin_high"),
        build_subrange(
            F.greatest(max_offset, F.lit(1)), max_offset, "bin_high", "bin_high"
        ),
    )
    return bins_df.select("group", F.inline(subranges)).filter(F.size("ranks") > 0)
