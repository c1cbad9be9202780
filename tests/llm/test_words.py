"""Tests for word tokenization and text statistics."""

from collections import Counter

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from perturbspark.llm import words as word_arrays
from perturbspark.llm.signals import COUNTS, count_shapes
from perturbspark.llm.words import TokenizedTexts, text_slices
from tests.llm.texts import EDGE_CASE_TEXTS, split_words

TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from(["a", "B", "é#", "x" * 40, " ", " ", "\n", "\r"])).map(
        "".join
    )
)


def compute_reference_counts(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, n_uppercase = sum(c in "#*$%&|<>" for c in text), sum(
        "A" <= c <= "Z" for c in text
    )
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        len(lines),
        n_uppercase,
    )


@given(TEXTS)
@example(list(EDGE_CASE_TEXTS))
@settings(deadline=None)
def test_counts_match_reference_implementation(texts):
    counts = count_shapes(
        TokenizedTexts.of(pa.array(["cut off", *texts], pa.string()).slice(1))
    )
    assert list(zip(*[counts[name] for name in COUNTS])) == [
        compute_reference_counts(text) for text in texts
    ]


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_are_consistent_and_do_not_collide(texts):
    words = [word for text in texts for word in split_words(text)]
    hashes = TokenizedTexts.of(pa.array(texts, pa.string())).hashes().tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_slices_preserve_text_boundaries(monkeypatch):
    monkeypatch.setattr(word_arrays, "SLICE_BYTES", 10)
    slices = list(text_slices(pa.array(EDGE_CASE_TEXTS)))
    assert (
        len(slices) > 3
        and tuple(pa.concat_arrays(slices).to_pylist()) == EDGE_CASE_TEXTS
    )
