"""Mergeable summary statistics used by the parametric tests.

*Moments* are a struct of `n`, `mean`, `ss` (the sum of squared deviations), `low` and `high`. Constant
values always give an `ss` of exactly zero, so rounding error is never mistaken for variance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perturbspark.operators.joins import join_null_safe, broadcast_if_small
from perturbspark.runtime import materialize

# Variance fractions below this threshold are treated as rounding error.
RELATIVE_TOLERANCE = 1e-12


def _moments_struct(
    n: Column, mean: Column, ss: Column, low: Column, high: Column
) -> Column:
    is_constant = low == high
    return F.struct(
        n.alias("n"),
        F.when(is_constant, low).otherwise(mean).alias("mean"),
        F.when(is_constant, 0.0).otherwise(ss).alias("ss"),
        low.alias("low"),
        high.alias("high"),
    )


def aggregate_moments(value: Column | str) -> Column:
    """Return an aggregate expression for the moments of the non-null values."""
    n = F.count(value)
    return _moments_struct(
        n, F.avg(value), F.var_pop(value) * n, F.min(value), F.max(value)
    )


def compute_group_moments(
    df: DataFrame, by: Sequence[str], value: Column | str
) -> DataFrame:
    """Return one row per group with the `moments` of its values."""
    return df.groupBy(*by).agg(aggregate_moments(value).alias("moments"))


def pool(groups_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge the `moments` of all groups with the same `by` key.

    Also returns `n_groups` (the number of non-empty groups) and the decomposition of `ss` into `ss_within`
    and `ss_between`. Equal-sized groups have equal weight, so they are first combined map-side with Spark's
    numerically stable variance. This leaves one row per distinct size: at most `sqrt(2 * n)` for `n` values.
    """
    moments = F.col("moments")
    by_size_df = groups_df.groupBy(*by, moments.n.alias("size")).agg(
        F.count_if(moments.n > 0).alias("n_groups"),
        F.sum(moments.n).alias("n"),
        F.avg(moments.mean).alias("mean"),
        F.var_pop(moments.mean).alias("spread"),
        F.sum(moments.ss).alias("ss"),
        F.min(moments.low).alias("low"),
        F.max(moments.high).alias("high"),
    )
    n = F.col("n")
    mean = F.col("mean")
    window = Window.partitionBy(*by)
    by_size_df = by_size_df.withColumn(
        "grand", F.try_divide(F.sum(n * mean).over(window), F.sum(n).over(window))
    )
    ss_within = F.sum("ss")
    ss_between = F.sum(n * (F.col("spread") + (mean - F.col("grand")) ** 2))
    return by_size_df.groupBy(*by).agg(
        _moments_struct(
            F.sum(n),
            F.max("grand"),
            ss_within + ss_between,
            F.min("low"),
            F.max("high"),
        ).alias("moments"),
        F.sum("n_groups").alias("n_groups"),
        ss_within.alias("ss_within"),
        ss_between.alias("ss_between"),
    )


def _subtract_moments(total: Column, subset: Column) -> Column:
    """Return the moments of `total` excluding `subset`. Removing `subset` must not change the minimum or maximum."""
    n = total.n - subset.n
    mean_diff = total.mean - subset.mean
    ss = total.ss - subset.ss - mean_diff * mean_diff * subset.n * (total.n / n)
    return _moments_struct(
        n, total.mean + mean_diff * (subset.n / n), ss, total.low, total.high
    )


def with_rest_moments(
    groups_df: DataFrame, by: Sequence[str], group_col: str
) -> DataFrame:
    """Add `rest`, the pooled moments of all other groups with the same `by` key, or null if there are none.

    Subtracting a group from the total is accurate as long as the minimum and maximum remain. For the groups
    containing those extremes, the other groups are pooled from scratch, so that outliers cannot cause
    catastrophic cancellation. Keys must not be null.
    """
    groups_df = materialize(groups_df)
    group_id = F.col(group_col)
    moments = F.col("moments")
    left_out = F.col("left_out")
    extreme_ids = F.array_distinct(
        F.array(F.min_by(group_id, moments.low), F.max_by(group_id, moments.high))
    )
    # Materialize so that both uses below break min_by/max_by ties the same way.
    tagged_df = groups_df.join(
        broadcast_if_small(
            materialize(groups_df.groupBy(*by).agg(extreme_ids.alias("holders")))
        ),
        list(by),
    )

    # Compute leave-one-out moments for each group containing an extreme, plus the total over all groups.
    exploded_df = tagged_df.withColumn(
        "left_out", F.explode(F.array_append("holders", None))
    )
    pooled_df = pool(
        exploded_df.filter(~left_out.eqNullSafe(group_id)), [*by, "left_out"]
    )
    pooled_df = broadcast_if_small(
        pooled_df.select(*by, left_out, moments.alias("pooled"))
    )

    tagged_df = tagged_df.withColumn(
        "left_out", F.when(F.array_contains("holders", group_id), group_id)
    )
    rest = F.when(
        left_out.isNull(), _subtract_moments(F.col("pooled"), moments)
    ).otherwise(F.col("pooled"))
    return join_null_safe(tagged_df, pooled_df, [*by, "left_out"], "left").select(
        *groups_df.columns, rest.alias("rest")
    )
