"""Quality rules calibrated with Learn-then-Test (Angelopoulos et al. 2021) to bound the false rejection rate.

Two base rules always apply. The cutoffs of the other rules are calibrated on two disjoint splits of labelled data:

1. A third of the labels is used to build candidate policies, ordered from lenient to strict, by trading off true
   rejections against false rejections at decreasing false rejection costs.
2. The rest is a holdout that tests the candidates in each stratum, such as a language. A policy is certified if the
   exact binomial (Clopper-Pearson) upper bound on its false rejection rate is within the limit. Fixed-sequence testing
   stops at the first failure and a Bonferroni correction is applied across strata, so all guarantees hold at once.

Each stratum uses its strictest certified policy. A stratum with too few labels to certify any uses only the base rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perturbspark.errors import SettingsError
from perturbspark.llm.examples import deduplicate_labels
from perturbspark.llm.signals import BASE_COUNTS, EXTRA_COUNTS, text_counts
from perturbspark.operators.joins import join_null_safe, broadcast_if_small
from perturbspark.runtime import Workspace, materialize, register_module_by_value

register_module_by_value(__name__)

GRID_STEPS = 200
FALSE_REJECTION_COSTS = (1000, 100, 30, 10, 3, 1)


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose ratio of `count` to `out_of` exceeds a cutoff between 0 and `highest`."""

    name: str
    count: str
    out_of: str
    highest: float = 1.0

    def step(self) -> Column:
        """Return the lowest step of the cutoff grid at which a document passes, or `GRID_STEPS + 1` if none."""
        scaled_ratio = (
            F.col(self.count) / F.greatest(self.out_of, F.lit(1)) / self.highest
        )
        return F.least(F.ceil(scaled_ratio * GRID_STEPS), F.lit(GRID_STEPS + 1))

    def cutoff(self, step: int) -> float:
        """Return the cutoff for a grid step, or infinity if the step is beyond the grid."""
        return step * self.highest / GRID_STEPS if step <= GRID_STEPS else float("inf")


RULES = (
    Rule("symbols", "n_symbols", "word_chars"),
    Rule("capitals", "n_capitals", "word_chars"),
    Rule("duplicate_lines", "n_dup_lines", "n_lines"),
    Rule("repeated_words", "n_repeat_words", "n_words"),
    Rule("short_lines", "n_lines", "n_words"),
    Rule("word_length", "word_chars", "n_words", highest=40.0),
)


@dataclass(frozen=True)
class RiskSettings:
    """Settings for the base rules and the false rejection guarantee.

    With probability `confidence`, in all strata simultaneously, the calibrated rules reject at most a fraction
    `max_false_rejection` of the good documents that pass the base rules. This assumes that the labelled documents
    are sampled independently from their stratum.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[Rule] = RULES
    seed: int = 2024

    def __post_init__(self) -> None:
        if not (
            0 < self.max_false_rejection < 1 and 0 < self.confidence < 1 and self.rules
        ):
            raise SettingsError(
                "max_false_rejection and confidence must lie between 0 and 1, with at least one rule"
            )


@dataclass(frozen=True)
class RuleResults:
    """Results per input row (`documents`) and per stratum with good documents in the holdout (`strata`).

    `documents`: `doc_id`, the counts from `signals.text_counts`, `base_failed`, `kept`, `stratum`, `failed_rules`.
    `strata`: `stratum`, `n_good`, and the certified `policy` with its per-rule `cutoffs` and `risk_bound`. The last
    three are null if no policy was certified.
    """

    documents: DataFrame
    strata: DataFrame


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    settings: RiskSettings = RiskSettings(),
) -> RuleResults:
    """Calibrate the rules on all `labels` (`doc_id`, `quality`; 1 is good) and apply them to `docs` (`doc_id`, `text`).

    Counts cover the full text. A null or empty text has no words and fails the base rules. Null is treated as its own
    stratum. Null labels are ignored, conflicting labels resolve to the highest, and documents are deduplicated for
    calibration. Without labels only the base rules apply, and empty input produces empty results.
    """
    counts_df = docs.select(
        "doc_id",
        F.col(stratum).alias("stratum"),
        text_counts(F.col("text")).alias("counts"),
    )
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > settings.max_repeat_percent * F.col("n_words")
    metrics_df = materialize(
        counts_df.select("doc_id", "stratum", "counts.*")
    ).withColumn(
        "base_failed", (F.col("n_words") < settings.min_words) | too_repetitive
    )
    with Workspace() as workspace:
        base_passed_df = metrics_df.filter(~F.col("base_failed"))
        labelled_df = workspace.store(
            base_passed_df.join(
                deduplicate_labels(labels, "quality"), "doc_id"
            ).distinct()
        )
        is_train = F.pmod(F.xxhash64("doc_id", F.lit(settings.seed)), 3) == 0
        policies = _build_candidate_policies(
            labelled_df.filter(is_train), settings.rules
        )
        holdout_df = labelled_df.filter(~is_train & (F.col("label") > 0))
        false_rejections_df = workspace.store(
            _count_false_rejections(holdout_df, policies, settings.rules)
        )
        strata_df = workspace.export(
            _certify_policies(false_rejections_df, policies, settings)
        )

    failed_rules = F.get(
        F.array(*[_failed_rules(policy, settings.rules) for policy in policies]),
        "policy",
    )
    evaluated_df = join_null_safe(
        metrics_df,
        broadcast_if_small(strata_df.select("stratum", "policy")),
        ["stratum"],
        "left",
    ).withColumn("failed_rules", F.coalesce(failed_rules, F.array()))
    passes_all_rules = (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias(
        "kept"
    )
    documents_df = evaluated_df.select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        passes_all_rules,
        *EXTRA_COUNTS,
        "stratum",
        "failed_rules",
    )
    return RuleResults(documents_df, strata_df)


def binomial_upper_bound(n_events: int, n_trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound: the rate at which P(X <= `n_events`) equals `alpha`."""
    if n_events >= n_trials:
        return 1.0
    events = np.arange(n_events + 1)
    log_binom_coeffs = np.concatenate(
        [[0.0], np.cumsum(np.log((n_trials - events[:-1]) / events[1:]))]
    )
    low, high = 0.0, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        cdf = np.exp(
            log_binom_coeffs
            + events * np.log(rate)
            + (n_trials - events) * np.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > alpha else (low, rate)
    return high


def _failed_rules(policy: Sequence[int], rules: Sequence[Rule]) -> Column:
    return F.array_compact(
        F.array(
            *[
                F.when(rule.step() > step, rule.name)
                for rule, step in zip(rules, policy)
            ]
        )
    )


def _build_candidate_policies(
    labelled_df: DataFrame, rules: Sequence[Rule]
) -> list[list[int]]:
    """Build one policy (a grid step per rule) per false rejection cost, each at least as strict as the previous."""
    steps = F.posexplode(F.array(*[rule.step() for rule in rules])).alias(
        "rule", "step"
    )
    is_good = (F.col("label") > 0).cast("int").alias("good")
    histogram_df = (
        labelled_df.select(is_good, steps).groupBy("good", "rule", "step").count()
    )
    histogram = np.zeros((2, len(rules), GRID_STEPS + 2), np.int64)
    for good, rule, step, n in histogram_df.collect():
        histogram[good, rule, step] = n
    true_rejections, false_rejections = histogram.sum(
        axis=2, keepdims=True
    ) - histogram.cumsum(axis=2)
    # Unseen good documents can fall slightly beyond the observed range, so smooth the counts to decay by at most half
    # per step. Policies with a higher false rejection cost then keep a wider margin.
    decay_scale = 2.0 ** np.arange(GRID_STEPS + 2)
    smoothed_false_rejections = (
        np.maximum.accumulate(false_rejections * decay_scale, axis=1) / decay_scale
    )
    policies = [
        list(
            map(
                _best_step, true_rejections - np.floor(cost * smoothed_false_rejections)
            )
        )
        for cost in FALSE_REJECTION_COSTS
    ]
    return np.minimum.accumulate(policies).tolist()


def _best_step(gains: np.ndarray) -> int:
    """Return the middle step among those with the highest gain, or `GRID_STEPS + 1` if no gain is positive."""
    best_steps = np.flatnonzero(gains == gains.max())
    return int(best_steps[len(best_steps) // 2]) if gains.max() > 0 else GRID_STEPS + 1


def _count_false_rejections(
    good_df: DataFrame, policies: list[list[int]], rules: Sequence[Rule]
) -> DataFrame:
    rejection_counts = [
        F.count_if(F.size(_failed_rules(policy, rules)) > 0) for policy in policies
    ]
    return good_df.groupBy("stratum").agg(
        F.count("*").alias("n_good"), F.array(*rejection_counts).alias("losses")
    )


def _certify_policies(
    false_rejections_df: DataFrame, policies: list[list[int]], settings: RiskSettings
) -> DataFrame:
    alpha = (1 - settings.confidence) / max(false_rejections_df.count(), 1)

    def compute_upper_bounds(false_rejections: pa.Array, n_good: pa.Array) -> pa.Array:
        rows = zip(false_rejections.to_pylist(), n_good.to_pylist())
        return pa.array(
            [[binomial_upper_bound(k, n, alpha) for k in counts] for counts, n in rows],
            pa.list_(pa.float64()),
        )

    bounds_df = false_rejections_df.withColumn(
        "bounds", F.arrow_udf(compute_upper_bounds, "array<double>")("losses", "n_good")
    )
    # Bounds never decrease as policies get stricter, so the policies within the limit all precede the first failure.
    n_certified = F.size(
        F.filter("bounds", lambda bound: bound <= settings.max_false_rejection)
    )
    cutoffs = [
        F.struct(
            *[
                F.lit(rule.cutoff(step)).alias(rule.name)
                for rule, step in zip(settings.rules, policy)
            ]
        )
        for policy in policies
    ]
    return bounds_df.withColumn(
        "policy", F.when(n_certified > 0, n_certified - 1)
    ).select(
        "stratum",
        "n_good",
        "policy",
        F.get(F.array(*cutoffs), "policy").alias("cutoffs"),
        F.get("bounds", "policy").alias("risk_bound"),
    )
