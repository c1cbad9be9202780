"""Numeric column helpers for nulls, non-finite values and 32-bit floats."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_finite(number: Column | str) -> Column:
    """Return whether the value is finite, or null for null input. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null, so that aggregates ignore them."""
    return F.when(is_finite(number), as_column(number))


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null. Infinite values are preserved."""
    return F.when(~F.isnan(number), as_column(number))


def exact_mean(number: Column | str) -> Column:
    """Compute the group mean, returning the exact value for constant groups so that rounding cannot break ties."""
    return F.when(
        F.min(number) == F.max(number), F.min(number).cast("double")
    ).otherwise(F.avg(number))


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation, or null if either column is constant. Both must be null in the same rows."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def content_digest(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum that changes when a row is added, removed or modified."""
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(38, 0)")))


def safe_float(number: Column | str) -> Column:
    """Cast to a 32-bit float, returning null for non-numeric strings and for finite values that overflow."""
    as_double = as_column(number).try_cast("double")
    as_float = as_double.cast("float")
    return F.when(is_finite(as_float) | ~is_finite(as_double), as_float)


def decimal_text(number: Column | str) -> Column:
    """Format a 32-bit float as the shortest plain decimal string that round-trips: `0.0005`, `0.05`, `5.0`.

    A string cast does this between 0.001 and ten million. Outside that range it uses scientific notation, so
    the lowest precision that round-trips is selected and expanded to fixed-point notation.
    """
    number = as_column(number)
    magnitude = F.abs(number)
    cast_is_plain = (
        ((magnitude >= 1e-3) & (magnitude < 1e7))
        | (magnitude == 0)
        | ~is_finite(number)
    )
    candidates = [
        F.format_string(f"%.{digits - 1}e", number) for digits in (6, 7, 8, 9)
    ]
    shortest = F.coalesce(
        *[F.when(text.try_cast("float") == number, text) for text in candidates]
    )
    padded = F.format_string("%.54f", shortest.cast("double"))
    return F.when(cast_is_plain, number.cast("string")).when(
        number.isNotNull(), F.regexp_replace(padded, r"(?<=\d)0+$", "")
    )
