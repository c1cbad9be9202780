"""Modularity-based community detection (Newman and Girvan 2004) using joins and aggregations.

First, nodes move simultaneously to the neighbouring cluster with the largest modularity gain, as in a parallel Louvain
pass (Blondel et al. 2008). Disconnected clusters are then split into their connected components. Finally, mutually best
pairs of clusters are merged until no merge has a positive gain, which guarantees non-negative modularity. A cluster
merges at most once per round, so convergence takes many rounds; once the cluster graph has at most
`get_max_group_rows` rows, the remaining rounds run in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perturbspark.operators.components import connected_components, with_component
from perturbspark.operators.joins import broadcast_if_small
from perturbspark.runtime import (
    ScratchTable,
    Workspace,
    register_scratch_table,
    get_max_group_rows,
    register_module_by_value,
)

register_module_by_value(__name__)

MOVE_ROUNDS = 8
# Each round skips about one in this many nodes, so that two neighbours cannot swap clusters indefinitely.
MOVE_SKIP_MODULUS = 6


def cluster_by_modularity(
    nodes: DataFrame, edge_list: DataFrame
) -> tuple[DataFrame, float | None]:
    """Return the `cluster` of each `node` and the overall modularity. Clusters are labelled by their smallest node.

    `nodes` has one column and `edge_list` has two; edge direction, duplicate edges and self-loops are ignored. With no
    edges, every node is its own cluster and the modularity is None. The result is independent of row order.
    """
    with Workspace() as workspace:
        # IDs follow name order, but the gaps between them can vary, so pseudo-random choices hash the name instead.
        node_ids = (
            nodes.toDF("name")
            .distinct()
            .orderBy("name")
            .withColumn("node", F.monotonically_increasing_id())
        )
        node_ids = workspace.store(node_ids)
        edges = workspace.store(_build_symmetric_edges(edge_list, node_ids))
        n_ends = edges.count()
        if not n_ends:
            return (
                workspace.export(
                    node_ids.select("name", "name").toDF("node", "cluster")
                ),
                None,
            )

        degrees = (
            edges.groupBy("node")
            .agg(F.count("*").alias("degree"))
            .join(node_ids, "node")
        )
        assignments = workspace.store(degrees.withColumn("cluster", F.col("node")))
        for round_no in range(MOVE_ROUNDS):
            assignments = workspace.store(
                _move_nodes(edges, assignments, n_ends, round_no)
            )
        internal_edges = _join_endpoint_clusters(edges, assignments).filter(
            F.col("cluster") == F.col("other")
        )
        components = connected_components(
            internal_edges.select("node", "neighbour"), workspace
        )
        assignments = workspace.store(
            with_component(node_ids, "node", components).withColumnRenamed(
                "component_id", "cluster"
            )
        )

        graph = register_scratch_table(
            ScratchTable(
                _join_endpoint_clusters(edges, assignments)
                .groupBy("cluster", "other")
                .count()
            )
        )
        while not (
            merges := workspace.store(_find_next_merges(graph.rows, n_ends))
        ).isEmpty():
            assignments = workspace.store(_renamed(assignments, "cluster", merges))
            merged = _renamed(
                _renamed(graph.rows, "cluster", merges), "other", merges
            ).groupBy("cluster", "other")
            previous_graph, graph = graph, register_scratch_table(
                ScratchTable(merged.agg(F.sum("count").alias("count")))
            )
            previous_graph.discard()

        labels = assignments.groupBy("cluster").agg(F.min("name").alias("first"))
        result = (
            assignments.join(broadcast_if_small(labels), "cluster")
            .select("name", "first")
            .toDF("node", "cluster")
        )
        return workspace.export(result), _modularity(graph.rows, n_ends)


def _build_symmetric_edges(edge_list: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Return each distinct edge in both directions as node IDs, excluding self-loops."""
    endpoints = (
        edge_list.toDF("a", "b")
        .join(node_ids.toDF("a", "node"), "a")
        .join(node_ids.toDF("b", "neighbour"), "b")
    )
    edges = endpoints.filter(F.col("a") != F.col("b"))
    return (
        edges.select("node", "neighbour")
        .union(edges.select("neighbour", "node"))
        .distinct()
    )


def _join_endpoint_clusters(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    clusters = assignments.select("node", "cluster")
    return edges.join(clusters, "node").join(
        clusters.toDF("neighbour", "other"), "neighbour"
    )


def _move_nodes(
    edges: DataFrame, assignments: DataFrame, n_ends: int, round_no: int
) -> DataFrame:
    clusters = assignments.select("node", "cluster")
    adjacent = edges.join(clusters.toDF("neighbour", "option"), "neighbour").selectExpr(
        "node", "option", "1 AS n"
    )
    candidates = (
        adjacent.union(clusters.withColumn("n", F.lit(0)))
        .groupBy("node", "option")
        .agg(F.sum("n").alias("n"))
    )
    volumes = assignments.groupBy(F.col("cluster").alias("option")).agg(
        F.sum("degree").alias("volume")
    )
    is_current = F.col("option") == F.col("cluster")
    degree = F.col("degree")
    gain = F.col("n") - degree * (
        (F.col("volume") - F.when(is_current, degree).otherwise(0)) / n_ends
    )
    by_node = (
        candidates.join(broadcast_if_small(volumes), "option")
        .join(assignments, "node")
        .groupBy(*assignments.columns)
    )
    best = by_node.agg(
        F.max(F.struct(gain, is_current, "option"))["option"].alias("best")
    )
    skip_move = F.pmod(F.xxhash64("name", F.lit(round_no)), MOVE_SKIP_MODULUS) == 0
    return best.withColumn(
        "cluster", F.when(skip_move, F.col("cluster")).otherwise(F.col("best"))
    ).drop("best")


def _find_next_merges(graph: DataFrame, n_ends: int) -> DataFrame:
    """Run one round of `_find_mutual_merges`, or all remaining rounds if the cluster graph fits in one task."""
    if graph.count() > get_max_group_rows(graph.sparkSession):
        return _find_mutual_merges(graph, n_ends)
    edges = graph.select("cluster", "other", "count").coalesce(1)
    return edges.mapInArrow(
        partial(_merge_until_converged, n_ends), "old long, new long"
    )


def _merge_until_converged(
    n_ends: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    *endpoints, counts = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    ids, endpoint_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
    (cluster, other), indices = endpoint_indices.reshape(2, -1), np.arange(len(ids))
    merged_into = indices
    while True:
        volumes = np.bincount(cluster, counts, len(ids))
        gains = np.where(
            cluster != other, counts - volumes[cluster] * volumes[other] / n_ends, 0
        )
        max_gain = np.zeros(len(ids))
        partner = np.full(len(ids), -1)
        np.maximum.at(max_gain, cluster, gains)
        is_best = (gains > 0) & (gains == max_gain[cluster])
        if not is_best.any():
            break
        np.maximum.at(partner, cluster[is_best], other[is_best])
        labels = np.where(
            (partner >= 0) & (partner[partner] == indices),
            np.minimum(partner, indices),
            indices,
        )
        pairs, pair_indices = np.unique(
            labels[cluster] * len(ids) + labels[other], return_inverse=True
        )
        (cluster, other), counts = np.divmod(pairs, len(ids)), np.bincount(
            pair_indices, counts
        )
        merged_into = labels[merged_into]
    is_merged = merged_into != indices
    yield pa.record_batch({"old": ids[is_merged], "new": ids[merged_into[is_merged]]})


def _find_mutual_merges(graph: DataFrame, n_ends: int) -> DataFrame:
    """Return the `old` and `new` IDs for pairs of clusters that are each other's highest-gain merge."""
    volumes = graph.groupBy("cluster").agg(
        F.sum("count").cast("double").alias("volume")
    )
    pairs = graph.join(volumes, "cluster").join(
        volumes.toDF("other", "other_volume"), "other"
    )
    gain = F.col("count") - F.col("volume") * F.col("other_volume") / n_ends
    merge = F.struct(
        gain,
        F.greatest("cluster", "other").alias("old"),
        F.least("cluster", "other").alias("new"),
    )
    candidates = pairs.filter((F.col("cluster") != F.col("other")) & (gain > 0))
    best_merges = candidates.groupBy("cluster").agg(F.max(merge).alias("wish"))
    return (
        best_merges.groupBy("wish.old", "wish.new")
        .count()
        .filter(F.col("count") == 2)
        .drop("count")
    )


def _renamed(rows: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = rows.join(merges.toDF(column, "new"), column, "left")
    return joined.withColumn(column, F.coalesce("new", column)).drop("new")


def _modularity(graph: DataFrame, n_ends: int) -> float:
    internal_degree = F.sum(
        F.when(F.col("cluster") == F.col("other"), F.col("count")).otherwise(0)
    )
    clusters = graph.groupBy("cluster").agg(
        (internal_degree / n_ends - (F.sum("count") / n_ends) ** 2).alias("term")
    )
    return max(clusters.agg(F.sum("term")).first()[0], 0.0)
