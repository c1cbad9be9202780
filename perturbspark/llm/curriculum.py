"""Mix data sources according to target weights that vary during training.

Each source has a piecewise-linear schedule, defined by its weights at evenly spaced points in training. The area under
the schedule determines the source's share of the budget. Scaled to the source's target, the cumulative area at a point
is the number of words the source must have supplied by then. Inverting this CDF at a document's offset in its shuffled
source gives the document's training position, and sorting by position interleaves the sources as scheduled.

Offsets come from a two-level prefix sum over hash buckets (slices) of each source, so no task processes a whole source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perturbspark.errors import InvalidInputError, SettingsError
from perturbspark.llm.words import word_count
from perturbspark.operators.joins import broadcast_if_small
from perturbspark.runtime import materialize

# Increasing, decreasing and peaking at the midpoint, with mean weights 3, 1 and 2 respectively.
DEFAULT_SCHEDULES = ((2.0, 4.0), (1.5, 0.5), (1.5, 2.5, 1.5))
MIN_SLICE_BITS = 9


@dataclass(frozen=True)
class MixSettings:
    """Settings for the data mixture.

    The word budget is `budget_ratio` times the corpus word count, and each source is used at most `max_epochs` times.
    Sources are split into buckets of at most about `slice_rows` documents, which distributes large sources across
    tasks without affecting the result.
    """

    budget_ratio: float = 1.5
    max_epochs: int = 2
    slice_rows: int = 20_000
    seed: int = 2024

    def __post_init__(self) -> None:
        if not (
            0 < self.budget_ratio < math.inf
            and self.max_epochs >= 1
            and self.slice_rows >= 1
        ):
            raise SettingsError(
                "budget_ratio must be above 0, and max_epochs and slice_rows at least 1"
            )


def measure_documents(
    docs: DataFrame,
    carry: Sequence[str] = ("*",),
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Compute the input to `plan_mixture` from `docs` (`doc_id`, `text`, `source`).

    Returns the `source`, the `size` in words, a deterministic pseudorandom `draw`, and a `document` struct holding
    the passthrough columns listed in `carry`.
    """
    return docs.select(
        F.struct(*carry).alias("document"),
        F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(settings.seed), "doc_id", "text").alias("draw"),
    )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = DEFAULT_SCHEDULES
) -> DataFrame:
    """Assign each distinct `source` a `schedule` round-robin, in code-point order with nulls last."""
    schedule_array = F.array(
        *[F.lit([float(weight) for weight in schedule]) for schedule in schedules]
    )
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = docs.select(F.col("source").cast("string")).distinct()
    return sources.select(
        "source", F.get(schedule_array, source_index % len(schedules)).alias("schedule")
    )


def plan_mixture(
    measured: DataFrame, schedules: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add `source_size`, `target`, `taken` and `positions` to the output of `measure_documents`.

    `schedules` has one row per source: `source` and `schedule`, an array of finite, non-negative weights. The budget
    is allocated by mean weight; whatever a source cannot supply within `max_epochs` is redistributed to the others.
    Documents are never split, so a source misses its `target` by at most half a document. `positions` has one value
    from 0 to 1 per occurrence of a document, and `taken` is the document's size times its number of occurrences.

    A null source is treated like any other, and sources without a schedule get no budget. Null or empty texts have
    size 0 and are not sampled. Ids may be null, and duplicate rows count as separate documents. Empty input produces
    an empty plan.
    """
    bucket_bits = max(
        (measured.count() // settings.slice_rows).bit_length(), MIN_SLICE_BITS
    )
    bucket_id = F.shiftright("draw", 64 - bucket_bits)
    bucketed = measured.withColumn("slice", F.struct("source", bucket_id.alias("no")))
    buckets = materialize(
        bucketed.groupBy("slice").agg(F.sum("size").alias("slice_size"))
    )
    source_sizes = buckets.groupBy(F.struct("slice.source").alias("key")).agg(
        F.sum("slice_size").alias("source_size")
    )
    sources = materialize(
        _allocate_budget(
            source_sizes.join(_integrate_schedules(schedules), "key", "left"), settings
        )
    )

    source_window = Window.partitionBy("slice.source").orderBy("slice.no")
    bucket_offsets = buckets.select(
        "slice", _exclusive_prefix_sum("slice_size", source_window).alias("slice_start")
    )
    bucket_info = bucket_offsets.join(
        broadcast_if_small(sources), F.struct("slice.source") == F.col("key")
    )
    offset = F.col("slice_start") + _exclusive_prefix_sum(
        "size", Window.partitionBy("slice").orderBy("draw")
    )
    joined = bucketed.join(broadcast_if_small(bucket_info), "slice").withColumn(
        "middle", offset + F.col("size") / 2
    )

    midpoints = F.array(
        *[
            F.col("middle") + epoch * F.col("source_size")
            for epoch in range(settings.max_epochs)
        ]
    )
    selected_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        selected_midpoints,
        lambda midpoint: _inverse_schedule_cdf(midpoint / F.col("target")),
    )
    n_words = F.col("size") * F.size(selected_midpoints)
    return joined.select(
        *measured.columns,
        "source_size",
        "target",
        n_words.alias("taken"),
        positions.alias("positions"),
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Return `position`, `epoch` and the `document` struct for each document occurrence, sorted by position."""
    occurrences = plan.select(
        "document", "draw", F.posexplode("positions").alias("epoch", "position")
    )
    return occurrences.orderBy("position", "draw").select(
        "position", "epoch", "document"
    )


def mix_sources(
    docs: DataFrame, schedules: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Resample and order `docs` according to `plan_mixture`, preserving all columns."""
    plan = plan_mixture(measure_documents(docs, settings=settings), schedules, settings)
    return build_training_order(plan).select("document.*")


def _exclusive_prefix_sum(column: str, window: Window) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(column)


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return the `schedule`, its cumulative `areas` at each point, and its mean `weight` for each source `key`."""
    keyed = schedules.select(
        F.struct(F.col("source").cast("string").alias("source")).alias("key"),
        F.col("schedule").cast("array<double>").alias("points"),
    )
    is_valid = (F.size("points") > 0) & F.forall(
        "points", lambda weight: (weight >= 0) & (weight < math.inf)
    )
    validation = keyed.groupBy("key").agg(
        ((F.count("*") == 1) & (F.count_if(is_valid) == 1)).alias("is_valid")
    )
    if not validation.filter(~F.col("is_valid")).isEmpty():
        raise InvalidInputError(
            "each source needs one schedule of finite weights that are not negative"
        )

    points = F.col("points")
    schedule = F.col("schedule")
    padded_points = F.when(F.size(points) > 1, points).otherwise(
        F.concat(points, points)
    )
    padded = keyed.select("key", padded_points.alias("schedule"))

    def add_trapezoid(areas: Column, end: Column) -> Column:
        return F.array_append(
            areas, F.element_at(areas, -1) + (schedule[end - 1] + schedule[end]) / 2
        )

    areas = F.aggregate(
        F.sequence(F.lit(1), F.size(schedule) - 1), F.array(F.lit(0.0)), add_trapezoid
    )
    return padded.withColumn("areas", areas).withColumn(
        "weight", F.element_at("areas", -1) / (F.size(schedule) - 1)
    )


def _allocate_budget(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute `target` by water-filling: a common level of words per unit weight, capped at each source's limit.

    Sources saturate in order of limit / weight. For any set of sources assumed saturated, distributing the remaining
    budget among the others gives a lower bound on the true level, so the true level is the maximum of these bounds.
    """
    weight = F.col("weight")
    limit = F.when(weight > 0, settings.max_epochs * F.col("source_size")).otherwise(0)
    capped = sources.fillna({"weight": 0.0}).withColumn("limit", limit)
    global_window = Window.partitionBy()
    saturation_order = F.struct(F.try_divide("limit", weight), "key")
    budget = settings.budget_ratio * F.sum("source_size").over(global_window)
    remaining_weight = F.sum(weight).over(Window.orderBy(saturation_order.desc()))
    level = F.try_divide(
        budget - _exclusive_prefix_sum("limit", Window.orderBy(saturation_order)),
        remaining_weight,
    )
    target = F.least(
        F.col("limit").cast("double"), weight * F.max("level").over(global_window)
    )
    return capped.withColumn("level", level).select(
        "key", "source_size", "schedule", "areas", target.alias("target")
    )


def _inverse_schedule_cdf(quantile: Column) -> Column:
    """Return the training position at which the normalized cumulative area under `schedule` reaches `quantile`."""
    areas = F.col("areas")
    schedule = F.col("schedule")
    n_segments = F.size(schedule) - 1
    target_area = quantile * F.element_at(areas, -1)
    segment = (
        F.least(F.size(F.filter(areas, lambda area: area <= target_area)), n_segments)
        - 1
    )
    residual = target_area - areas[segment]
    height = schedule[segment]
    slope = schedule[segment + 1] - schedule[segment]
    # Solve height * x + slope * x^2 / 2 = residual, using the form that stays exact when the slope is zero.
    offset = F.try_divide(
        2 * residual,
        height + F.sqrt(F.greatest(height * height + 2 * slope * residual, F.lit(0.0))),
    )
    return (segment + F.coalesce(offset, F.lit(0.0))) / n_segments
