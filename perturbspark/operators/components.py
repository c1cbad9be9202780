"""Distributed connected components.

Each iteration contracts the edges within each partition, then merges the partial components with the large-star
and small-star steps of Kiveris et al. (2014). Each step is an aggregation and a join, so the edges of a
high-degree node are never collected in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perturbspark.runtime import (
    ScratchTable,
    Workspace,
    materialize,
    get_max_group_rows,
    register_module_by_value,
)

register_module_by_value(__name__)


def connected_components(edge_list: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edge_list` has two columns of 64-bit IDs, in either order. Duplicate edges, self-loops and edges with a null
    endpoint are ignored. The result is stored in `workspace`.
    """
    edges_per_task = get_max_group_rows(edge_list.sparkSession)
    endpoints = edge_list.toDF("a", "b").filter(F.col("a") != F.col("b"))
    edges = ScratchTable(
        endpoints.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        )
    )
    try:
        while (n_tasks := math.ceil(edges.rows.count() / edges_per_task)) > 1:
            if _is_star_forest(edges.rows):
                return workspace.store(edges.rows)
            with Workspace() as step_workspace:
                contracted = step_workspace.store(
                    _contract_partitions(
                        edges.rows.repartitionByRange(n_tasks, "node", "root")
                    )
                )
                previous_edges, edges = edges, ScratchTable(
                    _small_star(step_workspace.store(_large_star(contracted)))
                )
            previous_edges.discard()
        return workspace.store(_contract_partitions(edges.rows.coalesce(1)))
    finally:
        edges.discard()


def with_component(df: DataFrame, id_column: str, roots: DataFrame) -> DataFrame:
    """Add `component_id`: the `connected_components` root of `id_column`, falling back to the ID itself."""
    joined = df.drop("component_id").join(
        roots.toDF(id_column, "component_id"), id_column, "left"
    )
    return joined.withColumn("component_id", F.coalesce("component_id", id_column))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each node's smallest reachable node after adding `left`-`right` edges to a graph with these `roots`."""
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_partitions(edges: DataFrame) -> DataFrame:
    return edges.mapInArrow(_find_local_roots, "node long, root long")


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    ids, endpoint_indices = np.unique(
        np.hstack(endpoints).astype(np.int64), return_inverse=True
    )
    roots = ids[merge_roots(np.arange(len(ids)), *endpoint_indices.reshape(2, -1))]
    yield pa.record_batch({"node": ids[ids != roots], "root": roots[ids != roots]})


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour, materialized so Spark can split joins skewed by high-degree nodes."""
    return materialize(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).toDF("root", "lowest")
    return edges.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False)).alias(
            "id", "is_leaf"
        )
    )
    degrees = endpoints.groupBy("id").agg(
        F.bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return degrees.filter(F.col("is_leaf") & (F.col("degree") > 1)).isEmpty()
