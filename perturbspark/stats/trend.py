"""Simple linear regression from statistics that are partially aggregated before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perturbspark.functions.distributions import t_two_sided
from perturbspark.stats.moments import aggregate_moments

# A fit is perfect, with no error to test against, if its residual sum of squares is at most this fraction of sum(y^2).
PERFECT_FIT_TOLERANCE = 1e-9


def fit_linear_trend(
    df: DataFrame, group_cols: Sequence[str], x: Column, y: Column, *extra_aggs: Column
) -> DataFrame:
    """Fit a least-squares regression of `y` on `x` in each group where `x` varies. Both must be finite.

    Returns `group_cols`, `extra_aggs`, `n_values`, `slope`, `intercept`, and the slope's `t_stat` and two-sided
    `pval`, which are null for two observations or a perfect fit. A constant `y` has a slope of exactly 0.
    """
    n = F.col("n_values")
    x_moments = F.col("x_moments")
    y_moments = F.col("y_moments")
    moments_df = df.groupBy(*group_cols).agg(
        *extra_aggs,
        F.count("*").alias("n_values"),
        aggregate_moments(x).alias("x_moments"),
        aggregate_moments(y).alias("y_moments"),
        F.covar_pop(x, y).alias("covariance"),
    )
    slope = F.when(y_moments.low == y_moments.high, 0.0).otherwise(
        F.try_divide(F.col("covariance") * n, x_moments.ss)
    )
    residual_ss = y_moments.ss - slope * slope * x_moments.ss
    has_residual_variance = (n > 2) & (
        residual_ss
        > PERFECT_FIT_TOLERANCE * (y_moments.ss + n * y_moments.mean * y_moments.mean)
    )
    t_stat = F.when(
        has_residual_variance, slope * F.sqrt(x_moments.ss * (n - 2) / residual_ss)
    )
    fits_df = moments_df.filter(x_moments.low < x_moments.high).withColumns(
        {
            "slope": slope,
            "intercept": y_moments.mean - slope * x_moments.mean,
            "t_stat": t_stat,
        }
    )
    return fits_df.drop("x_moments", "y_moments", "covariance").withColumn(
        "pval", t_two_sided(F.col("t_stat"), n - 2)
    )
