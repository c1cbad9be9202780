"""Cluster merging needs few Spark iterations, regardless of the number of sequential merges."""

import random

from perturbspark.operators import communities


def test_star_graph_merges_in_one_iteration(table, monkeypatch):
    original_renamed = communities._renamed
    relabeled_columns = []
    monkeypatch.setattr(communities, "MOVE_ROUNDS", 0)
    monkeypatch.setattr(
        communities,
        "_renamed",
        lambda *args: relabeled_columns.append(args[1]) or original_renamed(*args),
    )
    nodes = [(name,) for name in "abcde"]
    edges = [("a", leaf) for leaf in "bcde"]
    clusters, _ = communities.cluster_by_modularity(
        table(nodes, "name string"), table(edges, "a string, b string")
    )
    assert dict(clusters.collect()) == dict.fromkeys("abcde", "a")
    assert relabeled_columns.count("other") == 1


def test_single_task_merges_match_iterative_merges(table):
    rng = random.Random(0)
    schema = "cluster long, other long, count long"
    edges = [rng.sample(range(12), 2) for _ in range(24)]
    directed_edges = [*edges, *(edge[::-1] for edge in edges)]

    def build_cluster_graph(cluster_by_node):
        pairs = [
            (cluster_by_node[src], cluster_by_node[dst]) for src, dst in directed_edges
        ]
        return table([(*pair, pairs.count(pair)) for pair in set(pairs)], schema)

    clusters = list(range(12))
    single_task_merges = dict(
        communities._find_next_merges(
            build_cluster_graph(clusters), len(directed_edges)
        ).collect()
    )
    while merges := dict(
        communities._find_mutual_merges(
            build_cluster_graph(clusters), len(directed_edges)
        ).collect()
    ):
        clusters = [merges.get(cluster, cluster) for cluster in clusters]
    assert (
        single_task_merges
        == {old: new for old, new in enumerate(clusters) if old != new}
        != {}
    )
