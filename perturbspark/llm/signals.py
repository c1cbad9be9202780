"""Structural text statistics that are independent of language and topic."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from perturbspark.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    byte_mask,
    apply_text_udf,
    ngram_hashes,
    splitmix64,
    span_hashes,
)
from perturbspark.runtime import register_module_by_value

register_module_by_value(__name__)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXTRA_COUNTS = ("n_lines", "n_capitals")
COUNTS = BASE_COUNTS + EXTRA_COUNTS

_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


def text_counts(text: Column) -> Column:
    """Return a struct column of the `COUNTS` for the full text. All counts are 0 for a null or empty text.

    `word_chars` counts the code points in words, `n_symbols` the `SYMBOLS` and `n_capitals` the letters A-Z.
    `n_lines` counts the non-blank lines, and `n_dup_lines` those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by a word trigram that occurs more than once.
    """

    def compute_batch_counts(texts: pa.Array) -> pa.Array:
        counts = count_shapes(TokenizedTexts.of(texts))
        return pa.StructArray.from_arrays(
            [pa.array(counts[name], pa.int64()) for name in COUNTS], COUNTS
        )

    return apply_text_udf(
        compute_batch_counts, ", ".join(f"{name} long" for name in COUNTS), text
    )


def count_shapes(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the `COUNTS` for each text."""
    n_lines, n_dup_lines = _count_lines(words)
    return {
        "n_words": words.counts,
        "word_chars": np.diff(words.text_offsets)
        - words.count_bytes(WHITE_SPACE + _UTF8_CONTINUATIONS),
        "n_symbols": words.count_bytes(SYMBOLS),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": n_lines,
        "n_capitals": words.count_bytes(string.ascii_uppercase.encode()),
    }


def _find_duplicate_pairs(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs linking duplicate hashes within each text. A group of `k` equal hashes gives `k - 1` pairs."""
    keys = hashes ^ splitmix64(text_indices.astype(np.uint64))
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicate_positions], order[duplicate_positions + 1]


def _count_lines(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    newline_offsets = np.flatnonzero(byte_mask(words.data, b"\n"))
    starts = np.sort(np.concatenate([words.text_offsets[:-1], newline_offsets + 1]))
    ends = np.sort(np.concatenate([words.text_offsets[1:], newline_offsets]))
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    text_indices = np.searchsorted(words.text_offsets, starts, side="right") - 1
    duplicate_indices, _ = _find_duplicate_pairs(
        span_hashes(words.data, starts, ends - starts), text_indices
    )
    return np.bincount(text_indices, minlength=words.n_texts), np.bincount(
        text_indices[duplicate_indices], minlength=words.n_texts
    )


def _count_repeat_words(words: TokenizedTexts) -> np.ndarray:
    text_indices = words.owners()
    ngrams = ngram_hashes(words.hashes(), REPEAT_WINDOW)
    valid_starts = np.flatnonzero(
        text_indices[: len(ngrams)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    duplicate_starts = valid_starts[
        np.concatenate(
            _find_duplicate_pairs(ngrams[valid_starts], text_indices[valid_starts])
        )
    ]
    is_repeated = np.zeros(len(text_indices), np.bool_)
    for offset in range(REPEAT_WINDOW):
        is_repeated[duplicate_starts + offset] = True
    return np.bincount(text_indices[is_repeated], minlength=words.n_texts)
