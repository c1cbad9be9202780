"""Toxicity grading with cumulative-link ordinal regression (McCullagh 1980) on sparse word features.

A text's evidence (the linear predictor) is a weighted sum of its term features, and
`P(grade > k) = sigmoid(evidence - threshold[k])`. All grades share the weights and the thresholds are ordered, so the
expected severity is the sum of those probabilities.

A term is a word normalised for ASCII case and punctuation, or its prefix, which matches unseen inflections. Weights
are sparse and non-negative, so padding an abusive text with non-toxic words cannot lower its score.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perturbspark.errors import SettingsError
from perturbspark.llm.descent import minimise_with_adam, sigmoid, sigmoid_column
from perturbspark.llm.examples import deduplicate_labels, sample_texts
from perturbspark.llm.minhash import near_duplicates
from perturbspark.llm.words import (
    ASCII_LOWER_CASE,
    TokenizedTexts,
    apply_text_udf,
    span_hashes,
)
from perturbspark.runtime import Workspace, register_module_by_value

register_module_by_value(__name__)

STEM_BYTES = 5
# Log-likelihood ratio thresholds for a term's association with toxic texts. About 1 in 100,000 and 1 in 4,000 terms,
# respectively, reach them by chance.
STRONG_TERM_NATS, WEAK_TERM_NATS = 9.0, 6.0

# The sample weights of a near-duplicate group sum to 1 only up to floating-point error.
_ROUNDING_MARGIN = 1e-6
_NORMALISATION_TABLE = bytes(
    ord(" ") if chr(byte) in string.punctuation else byte for byte in ASCII_LOWER_CASE
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    Training uses at most `max_examples` labelled documents and every term associated with the toxic ones.
    `sparsity` is the L1 penalty, in nats per unit of weight. Binary labels are refined into `n_toxic_grades`
    grades above 0; labels that are already graded are used unchanged.
    """

    max_examples: int = 20_000
    n_toxic_grades: int = 3
    sparsity: float = 0.3
    seed: int = 2024

    def __post_init__(self) -> None:
        if min(self.max_examples, self.n_toxic_grades) < 1 or self.sparsity < 0:
            raise SettingsError(
                "the bounds of the toxicity model must be at least 1, and sparsity not negative"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted term hashes, their weights, and increasing thresholds between adjacent grades."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def evidence(self, text: Column) -> Column:
        """Return the linear predictor: the sum of `weight * log(1 + count)` over the terms of the full text."""

        def compute_evidence(texts: pa.Array) -> pa.Array:
            return pa.array(
                TermCounts.of(*_extract_terms(texts), len(texts), self.terms).times(
                    self.weights
                )
            )

        return apply_text_udf(compute_evidence, "double", text)

    def chances_above(self, evidence: Column) -> list[Column]:
        """Return `P(grade > k)` for every grade `k` except the highest."""
        return [
            sigmoid_column(evidence - threshold)
            for threshold in self.thresholds.tolist()
        ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on `docs` (`doc_id`, `text`) and `labels` (`doc_id` and `grade_column`, where 0 is non-toxic).

    Null and negative labels are ignored, duplicate labels resolve to the highest, and identical texts are
    deduplicated. Near-duplicates with the same label have a combined sample weight of 1. With no toxic examples, the
    model predicts non-toxic for every text.
    """
    valid_labels = deduplicate_labels(labels, grade_column).filter(F.col("label") >= 0)
    sample = sample_texts(docs, valid_labels, settings.max_examples, settings.seed)
    with Workspace() as workspace:
        examples = _build_weighted_examples(sample, workspace)
        groups = examples.select("component_id", "label").distinct()
        n_groups, n_toxic = groups.agg(
            F.count("*"), F.count_if(F.col("label") > 0)
        ).first()
        if not n_toxic:
            return ToxicityModel(
                np.empty(0, np.int64), np.empty(0), np.array([math.inf])
            )
        terms, is_strong = _select_toxic_terms(examples, n_groups, n_toxic)
        features, grades, sample_weights = _collect_features(
            examples, terms, settings.max_examples
        )
    features = _prune_weak_terms(features, grades, sample_weights, is_strong)
    weights, thresholds = fit_cumulative_link(
        features, grades, settings.sparsity, sample_weights
    )
    if grades.max() == 1 and settings.n_toxic_grades > 1:
        grades = _grade_by_term_frequency(
            features, weights, grades, sample_weights, settings.n_toxic_grades
        )
        weights, thresholds = fit_cumulative_link(
            features, grades, settings.sparsity, sample_weights
        )
    return ToxicityModel(terms[weights > 0], weights[weights > 0], thresholds)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score`, `predicted`, `grade`, `expected_severity` and `grade_chances` for each input row.

    `score` is `P(grade > 0)`, `predicted` is 1 if the score is at least 0.5, and `grade` is the median grade. Null and
    empty texts have zero evidence. Null and duplicate IDs pass through unchanged.
    """
    probs_above = model.chances_above(F.col("evidence"))
    bounds = [F.lit(1.0), *probs_above, F.lit(0.0)]
    return docs.select(
        "doc_id", model.evidence(F.col("text")).alias("evidence")
    ).select(
        "doc_id",
        probs_above[0].alias("score"),
        (probs_above[0] >= 0.5).cast("int").alias("predicted"),
        sum((prob >= 0.5).cast("int") for prob in probs_above).alias("grade"),
        sum(probs_above).alias("expected_severity"),
        F.array(*[upper - lower for upper, lower in zip(bounds, bounds[1:])]).alias(
            "grade_chances"
        ),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter `docs` to the rows that `score_toxicity` predicts as non-toxic, preserving all columns."""
    return docs.filter(model.chances_above(model.evidence(F.col("text")))[0] < 0.5)


@dataclass(frozen=True)
class TermCounts:
    """A sparse document-term matrix of `log(1 + count)` values in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, text_ids: np.ndarray, hashes: np.ndarray, n_texts: int, terms: np.ndarray
    ) -> TermCounts:
        """Build the matrix from parallel `text_ids` and `hashes`, restricted to the sorted vocabulary `terms`."""
        hits = _find_known_term_positions(hashes, terms)
        keys, counts = np.unique(
            text_ids[hits] * len(terms) + np.searchsorted(terms, hashes[hits]),
            return_counts=True,
        )
        return cls(
            (n_texts, len(terms)),
            *np.divmod(keys, max(len(terms), 1)),
            np.log1p(counts),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X @ weights`, with one value per text."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        ).astype(np.float64)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X.T @ row_weights`, with one value per term."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every term occurrence, ordered by text."""
    words = TokenizedTexts.of(texts, _NORMALISATION_TABLE)
    stem_hashes = ~span_hashes(
        words.data, words.starts, np.minimum(words.lengths, STEM_BYTES)
    )
    is_valid = np.column_stack([words.lengths > 0, words.lengths >= STEM_BYTES])
    hashes = np.column_stack([words.hashes(), stem_hashes])[is_valid]
    return np.repeat(words.owners(), 2)[is_valid.ravel()], hashes.view(np.int64)


def _find_known_term_positions(hashes: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return the indices of `hashes` that occur in `terms`. A low-bit lookup table cheaply prefilters most misses."""
    low_bits_mask = 0xFFFFF
    prefilter = np.zeros(low_bits_mask + 1, np.bool_)
    prefilter[terms & low_bits_mask] = True
    candidates = np.flatnonzero(prefilter[hashes & low_bits_mask])
    return candidates[np.isin(hashes[candidates], terms)]


def _term_lists(text: Column) -> Column:
    return apply_text_udf(
        lambda texts: _group_values_by_text(*_extract_terms(texts), len(texts)),
        "array<long>",
        text,
    )


def _group_values_by_text(
    text_ids: np.ndarray, values: np.ndarray | pa.Array, n_texts: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(n_texts + 1)).astype(np.int32), values
    )


def _build_weighted_examples(sample: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each distinct `text` with its `label`, near-duplicate group (`component_id`) and sample weight (`share`).

    Near-duplicates with different labels stay separate examples, because the few words that differ are the most
    informative features.
    """
    deduplicated = sample.groupBy("text").agg(F.max("label").alias("label"))
    texts = workspace.store(deduplicated.withColumn("doc_id", F.xxhash64("text")))
    members = near_duplicates(texts).join(texts.select("doc_id", "label"), "doc_id")
    groups = members.groupBy("component_id", "label").agg(
        (1 / F.count("*")).alias("share")
    )
    # The sample size is capped, so both tables are small enough to broadcast.
    weights = members.join(F.broadcast(groups), ["component_id", "label"]).select(
        "doc_id", "component_id", "share"
    )
    return texts.join(F.broadcast(workspace.store(weights)), "doc_id")


def _select_toxic_terms(
    examples: DataFrame, n_groups: int, n_toxic: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select toxic terms by likelihood-ratio test, returning sorted hashes and a mask of the strong associations."""
    doc_terms = examples.select(
        "label",
        "share",
        F.explode(F.array_distinct(_term_lists(F.col("text")))).alias("term"),
    )
    toxic_weight = F.when(F.col("label") > 0, F.col("share")).otherwise(0.0)
    counts = doc_terms.groupBy("term").agg(
        F.sum("share").alias("n"), F.sum(toxic_weight).alias("toxic")
    )
    n = F.col("n")
    toxic = F.col("toxic")
    base_rate = n_toxic / (n_groups + 1)

    def llr_component(observed: Column, rate: float) -> Column:
        return F.when(observed > 0, observed * F.log(observed / (n * rate))).otherwise(
            0.0
        )

    scored = counts.withColumn(
        "nats",
        llr_component(toxic, base_rate) + llr_component(n - toxic, 1 - base_rate),
    )
    selected = (
        scored.filter((toxic > n * base_rate) & (F.col("nats") >= WEAK_TERM_NATS))
        .toArrow()
        .sort_by("term")
    )
    return selected["term"].to_numpy(), selected["nats"].to_numpy() >= STRONG_TERM_NATS


def _prune_weak_terms(
    features: TermCounts,
    grades: np.ndarray,
    sample_weights: np.ndarray,
    is_strong: np.ndarray,
) -> TermCounts:
    """Drop weak terms unless they occur in multiple toxic examples that contain no strong term.

    This retains abusive terms from languages with few labels, but drops words that co-occur with known abuse by chance.
    """
    is_unexplained = (grades > 0) & (features.times(is_strong) == 0)
    support = np.bincount(
        features.columns,
        (sample_weights * is_unexplained)[features.rows],
        len(is_strong),
    )
    keep_mask = (is_strong | (support > 1 + _ROUNDING_MARGIN))[features.columns]
    return TermCounts(
        features.shape,
        features.rows[keep_mask],
        features.columns[keep_mask],
        features.values[keep_mask],
    )


def _collect_features(
    examples: DataFrame, terms: np.ndarray, max_rows: int
) -> tuple[TermCounts, np.ndarray, np.ndarray]:
    """Collect the sparse features for `terms`, the grades and the sample weights to the driver."""

    def count_terms(texts: pa.Array) -> pa.Array:
        counts = TermCounts.of(*_extract_terms(texts), len(texts), terms)
        entries = pa.StructArray.from_arrays(
            [counts.columns, counts.values], ["term", "value"]
        )
        return _group_values_by_text(counts.rows, entries, len(texts))

    features = apply_text_udf(
        count_terms, "array<struct<term long, value double>>", F.col("text")
    ).alias("cells")
    table = (
        examples.select("label", "share", features, "doc_id")
        .orderBy("doc_id")
        .limit(max_rows)
        .toArrow()
    )
    sparse_rows = table["cells"].combine_chunks()
    coo_arrays = [
        array.to_numpy()
        for array in (
            sparse_rows.value_parent_indices(),
            *sparse_rows.flatten().flatten(),
        )
    ]
    return (
        TermCounts((len(table), len(terms)), *coo_arrays),
        table["label"].to_numpy(),
        table["share"].to_numpy(),
    )


def _grade_by_term_frequency(
    features: TermCounts,
    weights: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    n_grades: int,
) -> np.ndarray:
    """Bin the toxic examples into grades by weighted quantiles of their toxic term counts."""
    term_counts = np.rint(np.expm1(features.values)) * (weights[features.columns] > 0)
    text_totals = np.bincount(features.rows, term_counts, features.shape[0])
    toxic_rows = np.flatnonzero(labels > 0)
    sorted_rows = toxic_rows[np.argsort(text_totals[toxic_rows])]
    cumulative_weights = np.cumsum(sample_weights[sorted_rows])
    ranks = np.arange(1, n_grades) / n_grades * (cumulative_weights[-1] - 1)
    bin_edges = np.unique(
        text_totals[
            sorted_rows[np.searchsorted(cumulative_weights, ranks + _ROUNDING_MARGIN)]
        ]
    )
    return np.where(labels > 0, 1 + np.searchsorted(bin_edges, text_totals), 0)


def fit_cumulative_link(
    features: TermCounts,
    grades: np.ndarray,
    l1_penalty: float,
    sample_weights: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and increasing thresholds by maximising the L1-penalised likelihood of the grades.

    `sample_weights` scales each row's contribution to the log-likelihood.
    """
    n_terms = features.shape[1]
    n_thresholds = int(grades.max())

    def get_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(params[n_terms:])

    def gradient(params: np.ndarray) -> np.ndarray:
        edges = np.concatenate([[-np.inf], get_thresholds(params), [np.inf]])
        evidence = features.times(params[:n_terms])
        p_below = sigmoid(edges[grades] - evidence)
        p_above = sigmoid(evidence - edges[grades + 1])
        gap_term = (1 / np.expm1(np.minimum(np.diff(edges), 500)))[grades]
        edge_grad = np.bincount(
            grades, sample_weights * (p_below + gap_term), len(edges)
        )
        edge_grad -= np.bincount(
            grades + 1, sample_weights * (p_above + gap_term), len(edges)
        )
        gap_grad = np.cumsum(edge_grad[-2:0:-1])[::-1]
        return np.concatenate(
            [
                features.transposed_times(sample_weights * (p_above - p_below))
                + l1_penalty,
                gap_grad,
            ]
        )

    # The parameter vector holds the weights, the first threshold and the gaps between thresholds, so the ordering
    # constraint reduces to a lower bound on each gap.
    lower_bounds = np.concatenate(
        [np.zeros(n_terms), [-np.inf], np.full(n_thresholds - 1, 0.01)]
    )
    initial = np.concatenate([np.zeros(n_terms), np.ones(n_thresholds)])
    best = minimise_with_adam(
        gradient,
        initial,
        n_steps=800,
        rate=0.2,
        constrain=lambda x: np.maximum(x, lower_bounds),
    )
    return best[:n_terms], get_thresholds(best)
