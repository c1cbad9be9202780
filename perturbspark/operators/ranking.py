"""Report sorting and top-k/bottom-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIDES = ("top", "bottom")


def sort_report(
    df: DataFrame,
    column: str,
    tiebreakers: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Sort a report by `column`, nulls last, and then by `tiebreakers`."""
    return df.orderBy(
        F.desc_nulls_last(column) if descending else F.asc_nulls_last(column),
        *tiebreakers,
    )


def explode_sides(df: DataFrame) -> DataFrame:
    """Explode each row into two, with `side` set to `top` and `bottom`."""
    return df.withColumn("side", F.explode(F.lit(list(SIDES))))


def extremes(
    df: DataFrame, by: str, id_column: str, value_column: str, k: int = 10
) -> DataFrame:
    """Return the top `k` and bottom `k` rows of each group by `value_column`, ignoring nulls.

    The output columns are `by`, `side`, `place` (1 is the most extreme), `id_column` and `value_column`. Ties are
    broken by ascending `id_column`, and in groups with fewer than `2k` rows a row can appear on both sides. Each task
    keeps only its local top `k` per side before the shuffle.
    """
    sort_key = F.when(F.col("side") == "top", -F.col(value_column)).otherwise(
        F.col(value_column)
    )
    rank = F.row_number().over(
        Window.partitionBy(by, "side").orderBy(sort_key, id_column)
    )
    candidates = explode_sides(df.dropna(subset=[value_column]))
    return candidates.select(
        by, "side", rank.alias("place"), id_column, value_column
    ).filter(F.col("place") <= k)
