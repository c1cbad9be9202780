"""A positive-unlabelled (PU) quality classifier trained on trusted documents and unlabelled web text.

Unlabelled text is a mixture of positives (high quality) and negatives (low quality). Given the class prior, the
negative risk is the unlabelled risk minus the prior-weighted risk of labelling trusted text as negative. The model
minimises the total risk while constraining that difference to be non-negative (Kiryo et al. 2017). The prior is the
best-bin estimate of Garg et al. (2021).

Only the trusted documents are sampled. Features for all documents are materialized once, and each training iteration
aggregates over them in Spark. Newton's method is used so that a few dozen passes are enough.

The model is additive in piecewise-linear functions of the text features, and the score depends only on the text.
"""

from __future__ import annotations

import math
import string
import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perturbspark.errors import SettingsError
from perturbspark.llm.descent import sigmoid
from perturbspark.llm.examples import sample_texts
from perturbspark.llm.signals import count_shapes
from perturbspark.llm.words import TokenizedTexts, apply_text_udf
from perturbspark.runtime import Workspace, run_concurrently, register_module_by_value

register_module_by_value(__name__)

DEFAULT_SCORE_THRESHOLD = 0.3
CHARACTER_CLASSES = (string.digits, string.punctuation, ".", ",", "!?")
WORD_LENGTH_BINS = (2, 4, 7, 11, 16, 25)
KNOTS = np.array([0.0, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 1.0])

# Training has converged when the next step would change the mean loss by less than this.
_CONVERGENCE_TOLERANCE_NATS = 1e-6
_MAX_PASSES = 200


@dataclass(frozen=True)
class QualitySettings:
    """Training settings. The model uses at most `max_examples` trusted documents and all unlabelled documents.

    `prior` is the fraction of high-quality documents in the corpus; it is estimated if not given.
    """

    max_examples: int = 20_000
    prior: float | None = None
    seed: int = 2024

    def __post_init__(self) -> None:
        if self.max_examples < 1 or not (self.prior is None or 0 < self.prior <= 1):
            raise SettingsError(
                "max_examples must be at least 1, and prior above 0 and at most 1"
            )


@dataclass(frozen=True)
class QualityModel:
    """Fitted weights and the class prior used in training. `weights` is None if there was too little training data."""

    weights: np.ndarray | None
    prior: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality.

        Texts without words score 0. If the model has no weights, all other texts score 1.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            words = TokenizedTexts.of(texts)
            probs = (
                1.0
                if self.weights is None
                else sigmoid(
                    _expand_ramp_basis(_extract_features(words)) @ self.weights
                )
            )
            return pa.array(np.where(words.counts > 0, probs, 0.0))

        return apply_text_udf(score_texts, "double", text)


def fit_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a classifier with `trusted` (`doc_id`) as positives and all `docs` (`doc_id`, `text`) as unlabelled data.

    Null ids are ignored and trusted ids are deduplicated. With fewer than two trusted documents there is too little
    data to train on, so the model accepts every text that contains a word.
    """
    fold = F.pmod(F.xxhash64("doc_id", F.lit(settings.seed + 1)), F.lit(2)).alias(
        "half"
    )
    features_df = docs.filter(F.col("doc_id").isNotNull()).select(
        _features_column(F.col("text")).alias("shape"), fold
    )

    def collect_trusted_features() -> np.ndarray:
        sample_df = sample_texts(
            docs,
            trusted.select("doc_id").distinct(),
            settings.max_examples,
            settings.seed,
        )
        return _collect_features(sample_df, settings.max_examples)

    with Workspace() as workspace:
        positive, unlabelled = run_concurrently(
            docs.sparkSession,
            collect_trusted_features,
            lambda: workspace.store(features_df),
        )
        if len(positive) < 2:
            return QualityModel(None, 1.0)
        positive = _expand_ramp_basis(positive)
        prior = settings.prior or estimate_prior(positive, unlabelled)
        return QualityModel(minimise_risk(positive, unlabelled, prior), prior)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score >= threshold`, else 0) for each row of `docs`.

    Null and empty texts score 0. Null and duplicate ids are passed through unchanged.
    """
    scored_df = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Filter `docs` to the rows that `score_quality` predicts to be high quality, preserving all columns."""
    return docs.filter(model.score(F.col("text")) >= threshold)


def estimate_prior(
    positive: np.ndarray, unlabelled: np.ndarray | DataFrame, confidence: float = 0.9
) -> float:
    """Estimate the fraction of positives in `unlabelled`, a feature matrix or a DataFrame (`shape`, `half`).

    Uses two-fold cross-fitting: each fold trains a positive-vs-unlabelled model that scores the other fold. Above a
    high enough threshold there are only positives, so the ratio of the two sets' tail fractions is the prior. The
    threshold with the lowest upper confidence bound on that ratio is used. The estimate is then lowered by two
    standard errors, because overestimating the prior lets low-quality text pass, while underestimating it only
    slightly lowers the scores of high-quality text. This is a two-sample standard error, so the positive sample's
    contribution remains however large the corpus is.
    """
    n_features = positive.shape[1]

    def compute_joint_loss(weights: np.ndarray) -> tuple[_Loss, None]:
        fold_weights = weights.reshape(2, n_features)

        def sum_fold_losses(features: np.ndarray, folds: np.ndarray) -> np.ndarray:
            return 2 * np.concatenate(
                [
                    _loss_sums(features[folds == fold], fold_weights[fold])
                    for fold in (0, 1)
                ]
            )

        means = (
            _aggregate_mean(unlabelled, sum_fold_losses)[0]
            + _aggregate_mean(-positive, sum_fold_losses)[0]
        ).reshape(2, -1)
        loss_0, loss_1 = (_Loss.of(mean, n_features) for mean in means)
        zero_block = np.zeros((n_features, n_features))
        hessian = np.block(
            [[loss_0.curvature, zero_block], [zero_block, loss_1.curvature]]
        )
        return (
            _Loss(
                loss_0.value + loss_1.value,
                np.append(loss_0.slope, loss_1.slope),
                hessian,
            ),
            None,
        )

    fold_weights = _minimise_with_newton(
        compute_joint_loss, np.tile(_ridge_penalty(n_features, len(positive) / 2), 2)
    ).reshape(2, n_features)

    def score_out_of_fold(features: np.ndarray, folds: np.ndarray) -> np.ndarray:
        # Round so that identical rows get identical scores regardless of batch.
        return np.where(
            folds == 0, features @ fold_weights[1], features @ fold_weights[0]
        ).round(8)

    thresholds = np.sort(score_out_of_fold(positive, np.arange(len(positive)) % 2))

    def compute_histogram(features: np.ndarray, folds: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.searchsorted(
                thresholds, score_out_of_fold(features, folds), side="right"
            ),
            minlength=len(thresholds) + 1,
        )

    bin_fractions, n_unlabelled = _aggregate_mean(unlabelled, compute_histogram)
    positive_tail = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    unlabelled_tail = np.maximum(1 - np.cumsum(bin_fractions)[:-1], 0)
    margin = sum(
        math.sqrt(math.log(4 / (1 - confidence)) / (2 * n))
        for n in (len(thresholds), n_unlabelled)
    )
    best_idx = np.argmin((unlabelled_tail + margin) / positive_tail)
    fraction = unlabelled_tail[best_idx]
    lower_bound = fraction - 2 * math.sqrt(
        fraction * (1 - fraction) * (1 / n_unlabelled + 1 / len(thresholds))
    )
    return float(np.clip(lower_bound / positive_tail[best_idx], 1 / n_unlabelled, 1.0))


def minimise_risk(
    positive: np.ndarray, unlabelled: np.ndarray | DataFrame, prior: float
) -> np.ndarray:
    """Fit linear weights that minimise the non-negative PU risk under the logistic loss.

    The estimated negative risk can only fall below zero through overfitting, so the total risk is constrained to be
    at least the positive risk. See `estimate_prior` for the format of `unlabelled`.
    """
    n_features = positive.shape[1]
    weighted_positive_mean = prior * positive.mean(axis=0)

    def compute_risks(weights: np.ndarray) -> tuple[_Loss, _Loss]:
        unlabelled_risk = _Loss.of(
            _aggregate_mean(
                unlabelled, lambda features, _: _loss_sums(features, weights)
            )[0],
            n_features,
        )
        total_risk = _Loss(
            unlabelled_risk.value - weighted_positive_mean @ weights,
            unlabelled_risk.slope - weighted_positive_mean,
            unlabelled_risk.curvature,
        )
        return total_risk, _Loss.of(
            prior * _loss_sums(-positive, weights) / len(positive), n_features
        )

    return _minimise_with_newton(
        compute_risks, _ridge_penalty(n_features, len(positive))
    )


class _Loss(NamedTuple):
    """A loss value with its gradient (`slope`) and Hessian (`curvature`)."""

    value: float
    slope: np.ndarray
    curvature: np.ndarray

    @classmethod
    def of(cls, packed: np.ndarray, n_features: int) -> _Loss:
        """Unpack a flat array in the layout returned by `_loss_sums`."""
        return cls(
            packed[0],
            packed[1 : n_features + 1],
            packed[n_features + 1 :].reshape(n_features, n_features),
        )


def _loss_sums(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the summed logistic loss, gradient and Hessian as one flat array, treating all rows as negatives."""
    logits = features @ weights
    probs = sigmoid(logits)
    scaled = features * np.sqrt(probs * (1 - probs))[:, None]
    return np.concatenate(
        [[np.logaddexp(0, logits).sum()], probs @ features, (scaled.T @ scaled).ravel()]
    )


def _aggregate_mean(
    data: np.ndarray | DataFrame, sum_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, int]:
    """Aggregate the per-batch sums from `sum_fn(features, folds)` and return the per-row mean and the row count."""
    if isinstance(data, np.ndarray):
        return sum_fn(data, np.arange(len(data)) % 2) / len(data), len(data)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in filter(len, batches):
            features = _expand_ramp_basis(
                batch["shape"].flatten().to_numpy().reshape(len(batch), -1)
            )
            batch_sums = np.append(
                sum_fn(features, batch["half"].to_numpy()), float(len(batch))
            )
            sums = batch_sums if sums is None else sums + batch_sums
        if sums is not None:
            yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

    coalesced_df = data.coalesce(data.sparkSession.sparkContext.defaultParallelism)
    grouped_sums = coalesced_df.mapInArrow(
        sum_partition, "place long, part double"
    ).groupBy("place")
    totals = (
        grouped_sums.agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("place")["total"]
        .to_numpy()
    )
    return totals[:-1] / totals[-1], int(totals[-1])


def _minimise_with_newton(
    loss_fn: Callable[[np.ndarray], tuple[_Loss, _Loss | None]], l2_penalty: np.ndarray
) -> np.ndarray:
    """Minimise a convex loss plus a ridge penalty using damped Newton steps.

    `loss_fn` returns the loss and an optional lower bound on it. A step that would violate the bound is projected
    onto it, and `multiplier` is the Lagrange multiplier of that constraint.
    """

    def compute_merit(
        weights: np.ndarray, loss: _Loss, lower_bound: _Loss | None
    ) -> float:
        return (
            loss.value
            + l2_penalty @ weights**2 / 2
            - (multiplier * (loss.value - lower_bound.value) if lower_bound else 0)
        )

    weights, multiplier, step = np.zeros(len(l2_penalty)), 0.0, None
    loss, lower_bound = loss_fn(weights)
    for _ in range(_MAX_PASSES):
        if step is None:
            hessian = max(1 - multiplier, 0) * loss.curvature + (
                multiplier * lower_bound.curvature if lower_bound else 0
            )
            hessian = hessian + np.diag(l2_penalty + 1e-9)
            step = -np.linalg.solve(hessian, loss.slope + l2_penalty * weights)
            if lower_bound:
                constraint_grad = loss.slope - lower_bound.slope
                correction = np.linalg.solve(hessian, constraint_grad)
                multiplier = max(
                    lower_bound.value - loss.value - constraint_grad @ step, 0
                ) / (constraint_grad @ correction + 1e-12)
                step = step + multiplier * correction
        if step @ hessian @ step < _CONVERGENCE_TOLERANCE_NATS:
            return weights + step
        trial_losses = loss_fn(weights + step)
        if compute_merit(weights + step, *trial_losses) < compute_merit(
            weights, loss, lower_bound
        ):
            weights, (loss, lower_bound), step = weights + step, trial_losses, None
        else:
            step = step / 2
    warnings.warn(
        f"the quality model has not settled after {_MAX_PASSES} passes",
        RuntimeWarning,
        stacklevel=2,
    )
    return weights


def _ridge_penalty(n_features: int, n_rows: float) -> np.ndarray:
    """Return L2 coefficients equivalent to a standard normal prior on every weight except the last (the intercept)."""
    return np.append(np.ones(n_features - 1), 0.0) / n_rows


def _extract_features(words: TokenizedTexts) -> np.ndarray:
    """Return one row of features in [0, 1] per text. A square-root transform spreads out small ratios."""
    counts = count_shapes(words)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    n_bins = len(WORD_LENGTH_BINS) + 1
    bin_indices = words.owners() * n_bins + np.searchsorted(
        WORD_LENGTH_BINS, words.lengths, side="right"
    )
    length_histogram = np.bincount(
        bin_indices, minlength=words.n_texts * n_bins
    ).reshape(-1, n_bins)
    ratios = [
        1 / n_words,
        counts["n_repeat_words"] / n_words,
        counts["n_lines"] / n_words,
        counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
        counts["n_symbols"] / n_chars,
        counts["n_capitals"] / n_chars,
        *(
            words.count_bytes(characters.encode()) / n_chars
            for characters in CHARACTER_CLASSES
        ),
        *(length_histogram.T / n_words),
    ]
    return np.sqrt(np.column_stack(ratios))


def _expand_ramp_basis(features: np.ndarray) -> np.ndarray:
    """Expand each feature into ramp functions rising from 0 to 1 between adjacent `KNOTS`, and append an intercept."""
    ramps = np.clip((features[:, :, None] - KNOTS[:-1]) / np.diff(KNOTS), 0, 1)
    return np.column_stack([ramps.reshape(len(features), -1), np.ones(len(features))])


def _features_column(text: Column) -> Column:
    def extract_batch_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(_extract_features(TokenizedTexts.of(texts))), pa.list_(pa.float64())
        )

    return apply_text_udf(extract_batch_features, "array<double>", text)


def _collect_features(sample_df: DataFrame, max_rows: int) -> np.ndarray:
    keyed_df = sample_df.select(
        _features_column(F.col("text")).alias("shape"),
        F.xxhash64("doc_id", "text").alias("key"),
    )
    return np.array(
        keyed_df.orderBy("key").limit(max_rows).toArrow()["shape"].to_numpy().tolist()
    )
