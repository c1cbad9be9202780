"""Welch's two-sided t-test for two samples of unequal variance (Welch 1947)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perturbspark.functions.distributions import t_two_sided
from perturbspark.functions.numbers import is_finite
from perturbspark.stats.moments import compute_group_moments, with_rest_moments


def welch_test(moments_df: DataFrame, **sample_cols: str) -> DataFrame:
    """Replace two moments columns with a t-test of the difference in means (first minus second).

    `welch_test(moments_df, top="a", bottom="b")` reads the columns `a` and `b` and adds `n_top`, `n_bottom`,
    `mean_top`, `mean_bottom`, `t_stat` and `pval`. The last two are null if either sample has fewer than two
    values or both samples are constant.
    """
    first, second = map(F.col, sample_cols.values())
    first_se_sq, second_se_sq = (
        F.when(sample.n >= 2, sample.ss / (sample.n - 1) / sample.n)
        for sample in (first, second)
    )
    variance_fraction = F.try_divide(first_se_sq, first_se_sq + second_se_sq)
    stats_df = moments_df.select(
        *[name for name in moments_df.columns if name not in sample_cols.values()],
        *[
            F.zeroifnull(F.col(column).n).alias(f"n_{label}")
            for label, column in sample_cols.items()
        ],
        *[
            F.col(column).mean.alias(f"mean_{label}")
            for label, column in sample_cols.items()
        ],
        F.try_divide(
            first.mean - second.mean, F.sqrt(first_se_sq + second_se_sq)
        ).alias("t_stat"),
        (
            1
            / (
                variance_fraction**2 / (first.n - 1)
                + (1 - variance_fraction) ** 2 / (second.n - 1)
            )
        ).alias("df"),
    )
    return stats_df.withColumn("pval", t_two_sided(F.col("t_stat"), F.col("df"))).drop(
        "df"
    )


def welch_one_vs_rest(
    df: DataFrame,
    partition_cols: Sequence[str],
    group_col: str,
    value_col: str,
    label: str,
) -> DataFrame:
    """Test each group's finite values against those of all other groups with the same `partition_cols`.

    Rows are aggregated once, with no pairwise join between groups. The two samples are named `label`
    and `rest`.
    """
    valid_df = df.dropna(subset=[*partition_cols, group_col]).filter(
        is_finite(value_col)
    )
    moments_df = compute_group_moments(
        valid_df, [*partition_cols, group_col], F.col(value_col).cast("double")
    )
    return welch_test(
        with_rest_moments(moments_df, partition_cols, group_col),
        **{label: "moments", "rest": "rest"},
    )
