"""Tests for MinHash document deduplication, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from perturbspark.errors import SettingsError
from perturbspark.llm import shared_shingles
from perturbspark.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicates,
)
from perturbspark.llm.shingles import CirculantMinHash
from perturbspark.runtime import Workspace
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_random_words,
    make_prose,
    compute_reference_components,
    split_words,
)
from tests.support import to_sorted_rows


def get_shingles(text):
    words = split_words((text or "").encode().lower().decode())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_similar_pairs(sets):
    return [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(sets.items(), 2)
        if shingles_a
        and 100 * len(shingles_a & shingles_b) >= 75 * len(shingles_a | shingles_b)
    ]


def make_edge_case_texts():
    base = make_random_words(1, 200)
    passage = make_random_words(2, 60)
    long_doc = make_random_words(3, 30_000)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Three short WORDS",
        "three\tshort  words",
        "É only differs by case",
        "é only differs by case",
        "a b c d e f g",  # Shares three of the next text's four shingles: exactly at the Jaccard threshold.
        "a b c d e f g h",
        *(
            " ".join(base[start : start + 100]) for start in range(0, 60, 10)
        ),  # Transitive matches with dissimilar endpoints.
        *(
            " ".join(passage + make_random_words(100 + i, i)) for i in range(0, 60, 2)
        ),  # Shared prefix, growing unique suffix.
        " ".join(long_doc),
        " ".join(long_doc[:28_000]),
        " ".join(long_doc[:15_000] + make_random_words(4, 15_000)),
        *(make_prose(seed) for seed in range(5, 25)),
    ]


def test_components_match_brute_force(table, cluttered):
    texts = make_edge_case_texts()
    docs = dict(zip(random.Random(0).sample(range(-50, 500), len(texts)), texts))
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in docs.items()}
    roots = compute_reference_components(docs, find_similar_pairs(shingle_sets))
    expected = sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )
    assert (
        to_sorted_rows(
            near_duplicates(cluttered(table(list(docs.items()), DOCS_SCHEMA)))
        )
        == expected
    )


def test_keeps_one_row_per_component_and_preserves_schema(table, cluttered):
    rows = [
        (1, make_prose(1)),
        (1, make_prose(1)),
        (2, make_prose(1)),
        (2, make_prose(1)),
        (None, make_prose(1)),
        (3, None),
        (4, None),
    ]
    docs = cluttered(table(rows, DOCS_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (None, make_prose(1)),
        (1, make_prose(1)),
        (3, None),
        (4, None),
    ]


def test_empty_input_returns_empty_result(table):
    result = near_duplicates(table([], DOCS_SCHEMA))
    assert (
        result.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and result.isEmpty()
    )


def test_exact_search_finds_all_links_and_prunes_boilerplate_pairs(table, monkeypatch):
    monkeypatch.setattr(shared_shingles, "PIVOT_GROWTH", 5)
    rng = random.Random(0)
    shingle_sets = {
        i: set(rng.sample(range(14), rng.randint(5, 11))) for i in range(70)
    }
    shingle_sets |= {
        i: {*range(100, 150), *range(20 * i, 20 * i + 12)} for i in range(100, 300)
    }
    links = set(find_similar_pairs(shingle_sets))
    candidate_batches = []

    def verify_candidates(candidates_df):
        candidate_batches.append(set(to_sorted_rows(candidates_df)))
        return table(list(candidate_batches[-1] & links), "a long, b long")

    shingles_df = table(
        [(i, sorted(shingles)) for i, shingles in shingle_sets.items()],
        "doc_id long, shingles array<long>",
    )
    with Workspace() as workspace:
        roots = shared_shingles.complete_components(
            shingles_df,
            table([], "node long, root long"),
            75,
            verify_candidates,
            workspace,
        )
        assert to_sorted_rows(roots) == sorted(
            (i, root)
            for i, root in compute_reference_components(shingle_sets, links).items()
            if i != root
        )
    assert len(links) > 10 and len(candidate_batches) > 1
    assert all(b < 100 for pairs in candidate_batches for _, b in pairs)


def test_signature_values_are_minima_of_shifted_permutations():
    hasher = CirculantMinHash(20, 8, seed=1)
    elements = np.array([3, 77, 255], np.uint64)
    expected = [
        np.roll(hasher.ranks, -shift)[hasher.scatter[elements]].min()
        for shift in range(20)
    ]
    assert hasher.signature(elements << np.uint64(56)).tolist() == expected
    assert sorted(hasher.ranks) == sorted(hasher.scatter) == list(range(256))


def test_signature_agreement_estimates_jaccard_similarity():
    hasher = CirculantMinHash(200, 18, seed=1)
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**64, (100, 1600), np.uint64)
    agreement = [
        np.mean(hasher.signature(union[:1400]) == hasher.signature(union[200:]))
        for union in unions
    ]
    assert np.mean(agreement) == approx(0.75, abs=0.01) and np.std(agreement) < 0.04


def test_rejects_invalid_settings():
    with pytest.raises(SettingsError):
        MinHashSettings(min_similarity_percent=0)
