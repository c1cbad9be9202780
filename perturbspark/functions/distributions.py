"""Tail probabilities of the F, t, normal and hypergeometric distributions.

Spark SQL has no special functions, but Spark bundles Apache Commons Math, which `reflect` calls
without leaving the JVM. Spark allows such calls in `select` and `withColumn`, but not inside aggregates.
Every function returns null if any argument is null. Numerical failures raise an error, because a null p-value
would be silently excluded from multiple-testing correction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"


def _call_special_function(class_name: str, method: str, *arguments: Column) -> Column:
    """Call a static Commons Math method on doubles. Rows with a null argument skip the call, as it would throw."""
    doubles = [argument.cast("double") for argument in arguments]
    result = F.reflect(
        F.lit(f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"), F.lit(method), *doubles
    )
    return F.when(sum(doubles[1:], doubles[0]).isNotNull(), result.cast("double"))


def f_upper_tail(f_stat: Column, df_between: Column, df_within: Column) -> Column:
    """Return P(F >= f_stat) for the given degrees of freedom."""
    x = F.try_divide(df_within, df_within + df_between * f_stat)
    tail = _call_special_function(
        "Beta", "regularizedBeta", x, df_within / 2, df_between / 2
    )
    is_defined = (
        (f_stat >= 0)
        & (df_between > 0)
        & (df_within > 0)
        & ~F.isnan(f_stat + df_between + df_within)
    )
    error_msg = F.concat_ws(
        " ",
        F.lit("no p-value could be computed for F and df of"),
        f_stat,
        df_between,
        df_within,
    )
    return F.nanvl(tail, F.when(is_defined, F.raise_error(error_msg)).cast("double"))


def t_two_sided(t_stat: Column, dof: Column) -> Column:
    """Return P(|T| >= |t_stat|) for Student's t. The degrees of freedom `dof` may be fractional."""
    return f_upper_tail(t_stat * t_stat, F.lit(1.0), dof)


def normal_two_sided(z: Column) -> Column:
    """Return P(|Z| >= |z|) for the standard normal distribution."""
    return _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))


def _log_choose(n: Column, k: Column) -> Column:
    return -F.log(n + 1) - _call_special_function("Beta", "logBeta", n - k + 1, k + 1)


def hypergeometric_upper_tail(
    overlap: Column, total: Column, successes: Column, draws: Column
) -> Column:
    """Return P(X >= overlap) for `draws` draws from a population of `total` items containing `successes` successes.

    Each term is derived from the previous one by a ratio, in log space to avoid underflow.
    """
    failures = total - successes
    log_first_term = (
        _log_choose(successes, overlap)
        + _log_choose(failures, draws - overlap)
        - _log_choose(total, draws)
    )

    def add_term(acc: Column, k: Column) -> Column:
        k = k.cast("double")
        ratio = F.try_divide(
            (successes - k) * (draws - k), (k + 1) * (failures - draws + k + 1)
        )
        return F.struct(
            (acc.tail + F.exp(acc.log_term)).alias("tail"),
            (acc.log_term + F.log(ratio)).alias("log_term"),
        )

    initial = F.struct(F.lit(0.0).alias("tail"), log_first_term.alias("log_term"))
    tail = F.aggregate(
        F.sequence(overlap, F.least(successes, draws)),
        initial.cast("struct<tail: double, log_term: double>"),
        add_term,
        lambda acc: F.when(acc.tail > 1, 1.0).otherwise(acc.tail),
    )
    is_certain = (overlap <= 0) | (overlap <= draws - failures)
    is_impossible = (overlap > successes) | (overlap > draws)
    return F.when(
        (overlap + failures + draws).isNotNull(),
        F.when(is_certain, 1.0).when(is_impossible, 0.0).otherwise(tail),
    )
