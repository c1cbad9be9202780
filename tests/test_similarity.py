"""Tests for drug nearest-neighbour search, clustering and connected components."""

import random
from collections import Counter
from itertools import combinations

from pytest import approx

from perturbspark.operators.communities import cluster_by_modularity
from perturbspark.operators.components import connected_components
from perturbspark.operators.neighbours import nearest_drugs
from perturbspark.plans import similarity, similarity_sql
from perturbspark.runtime import MAX_GROUP_ROWS_KEY, Workspace
from tests.support import assert_same_table, get_data_dir, to_sorted_rows, run_sql

MEAN_SCORES_SCHEMA = "drug string, factor string, mean_score double"


def test_nearest_drugs_handles_ties_missing_scores_and_zero_vectors_across_block_sizes(
    table,
):
    rows = [
        ("a", "x", 3.0),
        ("a", "y", 4.0),
        ("b", "x", 0.1),
        ("B", "x", 7.0),
        ("c", "x", -1.0),
        ("zero", "x", 0.0),
    ]
    neighbours = nearest_drugs(table(rows, MEAN_SCORES_SCHEMA))
    assert to_sorted_rows(neighbours.filter("drug = 'a'")) == [
        ("a", 1, "B", approx(0.6)),
        ("a", 2, "b", approx(0.6)),
        ("a", 3, "c", approx(-0.6)),
    ]
    assert_same_table(
        nearest_drugs(table(rows, MEAN_SCORES_SCHEMA), k=2, block_drugs=1),
        neighbours.filter("place <= 2"),
    )
    assert nearest_drugs(table([], MEAN_SCORES_SCHEMA)).isEmpty()


def test_clustering_separates_bridged_cliques_and_isolated_node(table):
    nodes = table([(name,) for name in "abcdwxyzq"], "name string")
    edges = [
        *combinations("abcd", 2),
        *combinations("wxyz", 2),
        ("d", "w"),
        ("w", "d"),
        ("q", "q"),
    ]
    clusters, modularity = cluster_by_modularity(
        nodes, table(edges, "a string, b string")
    )
    assert dict(clusters.collect()) == dict(zip("abcdwxyzq", "aaaawwwwq"))
    assert modularity == approx(12 / 13 - 1 / 2)
    clusters, modularity = cluster_by_modularity(nodes, table([], "a string, b string"))
    assert modularity is None and clusters.filter("node = cluster").count() == 9


def test_drug_clusters_are_connected_and_match_reported_modularity(spark):
    data_dir = get_data_dir("sf0.01")
    rows = similarity.cluster_drugs(spark, data_dir).collect()
    neighbour_pairs = run_sql(similarity_sql.NEAREST_DRUGS, data_dir).to_pylist()
    edges = {frozenset((pair["drug"], pair["neighbour"])) for pair in neighbour_pairs}
    modularity = 0
    assert sorted((row.drug, row.moa_fine) for row in rows) == sorted(
        {(p["drug"], p["moa_fine"]) for p in neighbour_pairs}
    )
    for cluster_id in {row.cluster for row in rows}:
        cluster_rows = [row for row in rows if row.cluster == cluster_id]
        members, reachable = {row.drug for row in cluster_rows}, {cluster_id}
        internal_edges = [edge for edge in edges if edge <= members]
        for _ in members:
            reachable = reachable.union(
                *[edge for edge in internal_edges if edge & reachable]
            )
        moa_counts = Counter(
            row.moa_fine
            for row in cluster_rows
            if row.moa_fine not in ("unknown", "unresolved")
        )
        most_common_moa = min(
            moa_counts, key=lambda moa: (-moa_counts[moa], moa), default=None
        )
        assert reachable == members and cluster_id == min(members)
        assert {(row.cluster_size, row.cluster_moa) for row in cluster_rows} == {
            (len(cluster_rows), most_common_moa)
        }
        modularity += (
            len(internal_edges) / len(edges)
            - (sum(len(edge & members) for edge in edges) / 2 / len(edges)) ** 2
        )
    assert modularity >= 0.4 and [row.modularity for row in rows] == approx(
        [modularity] * len(rows)
    )


def test_connected_components_when_edges_exceed_single_task_limit(table, configure):
    path_nodes = random.Random(0).sample(range(25), 25)
    star_edges = [(230, leaf) for leaf in range(200, 230)]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *star_edges,
        (500, 501),
        (501, 500),
        (7, 7),
        (None, 1),
    ]
    configure(MAX_GROUP_ROWS_KEY, 20)
    with Workspace() as workspace:
        roots = to_sorted_rows(
            connected_components(table(edges, "x long, y long"), workspace)
        )
    assert roots == [
        *((node, 0) for node in range(1, 25)),
        *((node, 200) for node in range(201, 231)),
        (501, 500),
    ]
