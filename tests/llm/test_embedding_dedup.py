"""Tests for embedding deduplication, checked against a brute-force pairwise comparison."""

from math import inf, nan

import numpy as np
import pytest

from perturbspark.llm.embedding_dedup import EmbeddingSettings, near_duplicate_vectors
from perturbspark.llm.hnsw import NO_NODE, SmallWorldGraph
from tests.llm.texts import compute_reference_components
from tests.support import to_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_vectors_with_near_duplicates(n_random):
    """Return shuffled unit vectors: random ones, pairs above and below the threshold, and a dense cluster."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=(n_random, 32))
    neighbors = base[:100] + 0.38 * rng.normal(size=(100, 32))
    cluster = base[-1] + 0.1 * rng.normal(size=(150, 32))
    vectors = rng.permutation(np.vstack([base, neighbors, cluster]))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_hnsw_builds_layers_and_finds_more_matches_than_beam_width():
    vectors = make_vectors_with_near_duplicates(2000)
    graph = SmallWorldGraph.build(vectors, degree=8, beam=40)
    assert [layer.shape for layer in graph.layers] == [
        (2250, 16),
        (281, 8),
        (35, 8),
        (4, 8),
    ]
    assert all(
        (layer[:, 0] != NO_NODE).all() and layer.max() < len(layer)
        for layer in graph.layers
    )
    expected = vectors @ vectors.T >= 0.9
    found = np.zeros((2250, 2250), int)
    for rows, nodes in graph.within(vectors, 0.9, beam=32):
        np.add.at(found, (rows, nodes), 1)
    assert (found <= expected).all() and found.sum(axis=1).max() == 151
    assert np.mean(found.sum(axis=1) / expected.sum(axis=1)) > 0.97


@pytest.mark.parametrize("shard_size", [10_000, 200])
def test_links_and_components_match_brute_force(table, cluttered, shard_size):
    vectors = make_vectors_with_near_duplicates(500)
    vectors = np.vstack([vectors, vectors[:40], vectors[:20]])
    labels = (np.arange(len(vectors)) % 5 == 0).astype(int)
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    roots = compute_reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    embeddings_df = table(
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
        EMBEDDINGS_SCHEMA,
    )
    settings = EmbeddingSettings(
        shard_size=shard_size, first_beam=1, min_recall=1, audit_size=1000
    )
    result = near_duplicate_vectors(cluttered(embeddings_df), settings)
    expected = [
        (i, adjacency[i].sum(), root, i == root) for i, root in sorted(roots.items())
    ]
    assert to_sorted_rows(result.select(*RESULT_COLUMNS)) == expected
    max_beam, min_recall = result.selectExpr("max(beam)", "min(audited_recall)").first()
    assert max_beam > 1 and min_recall == 1


def make_vectors_with_rare_pairs(n_random, n_pairs):
    """Return random unit vectors, then a neighbor at cosine similarity 0.935 for each of the first `n_pairs`."""
    rng = np.random.default_rng(1)
    base = rng.normal(size=(n_random, 32))
    orthogonal = rng.normal(size=(n_pairs, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base[:n_pairs] * np.sum(
        orthogonal * base[:n_pairs], axis=1, keepdims=True
    )
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return np.vstack(
        [base, 0.935 * base[:n_pairs] + np.sqrt(1 - 0.935**2) * orthogonal]
    ).tolist()


@pytest.mark.parametrize("shard_size", [10_000, 500])
def test_links_pairs_found_from_either_endpoint(table, shard_size):
    low_recall_settings = EmbeddingSettings(
        shard_size=shard_size, degree=4, build_beam=8, first_beam=2, min_recall=0.01
    )

    def find_linked_ids(sign):
        embeddings_df = table(
            [
                (sign * i, vector, 1)
                for i, vector in enumerate(make_vectors_with_rare_pairs(800, 200))
            ],
            EMBEDDINGS_SCHEMA,
        )
        result = near_duplicate_vectors(embeddings_df, low_recall_settings).collect()
        assert (
            sum(row.n_links for row in result)
            == 2 * sum(not row.kept for row in result)
            > 0
        )
        return {abs(row.vec_id) for row in result if row.n_links}

    assert len(find_linked_ids(1) ^ find_linked_ids(-1)) == 0


def test_audit_measures_rare_link_recall_separately_from_self_recall(table):
    embeddings_df = table(
        [
            (i, vector, 1)
            for i, vector in enumerate(make_vectors_with_rare_pairs(3000, 30))
        ],
        EMBEDDINGS_SCHEMA,
    )
    low_recall_settings = EmbeddingSettings(
        degree=4, build_beam=8, first_beam=4, min_recall=0.01, audit_size=61
    )
    result = near_duplicate_vectors(embeddings_df, low_recall_settings)
    n_links, recall = result.selectExpr("sum(n_links)", "min(audited_recall)").first()
    # All 60 pair endpoints are audit queries, and each linked pair was found from one or both endpoints.
    n_endpoints_found = 60 * recall
    assert (
        n_endpoints_found == pytest.approx(round(n_endpoints_found))
        and n_links / 2 <= round(n_endpoints_found) <= n_links
    )
    assert recall < 1 and 0 < result.selectExpr("min(self_recall)").first()[0] <= 1


def test_invalid_or_incomparable_vectors_have_no_links(table):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (120, [1.0, 1.0], None),
        (121, [1.0, 1.0], None),
        (122, [1.0, 1.0], 2),
        (123, [1.0, 1.0, 0.0], 1),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (i, [scale, scale], 1)
        for i, scale in [(1, 1.0), (1, 1.0), (2, 1e300), (3, 1e-300), (None, 1.0)]
    ]
    expected_linked = [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
    ]
    result = near_duplicate_vectors(table(rows, EMBEDDINGS_SCHEMA))
    assert to_sorted_rows(result.select(*RESULT_COLUMNS)) == [
        (None, 0, None, True),
        *expected_linked,
        *expected_singletons,
    ]


def test_empty_input_returns_empty_result(table):
    assert near_duplicate_vectors(table([], EMBEDDINGS_SCHEMA)).isEmpty()
