"""A Hierarchical Navigable Small World (HNSW) index (Malkov and Yashunin 2018) over one shard's unit vectors.

Searches are batched, with each NumPy call expanding one node per query, and inserts are vectorised the same way.
Nodes are numbered in random order, so each layer is simply a prefix of the one below and node 0 is the entry point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from perturbspark.llm.words import concat_ranges
from perturbspark.runtime import register_module_by_value

register_module_by_value(__name__)

NO_NODE = -1
SEARCH_BATCH_SIZE = 256

_PAIRS_PER_BATCH = 1 << 14


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each given pair of rows, in batches to bound memory use."""
    products = np.empty(len(left_rows), left.dtype)
    for start in range(0, len(products), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        products[batch] = np.einsum(
            "ij,ij->i", left.take(left_rows[batch], 0), right.take(right_rows[batch], 0)
        )
    return products


class SmallWorldGraph:
    """An HNSW graph. `layers[k][node]` is the node's adjacency list in layer `k`, padded with `NO_NODE`."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> SmallWorldGraph:
        """Build an index from pre-shuffled unit vectors. The bottom layer has twice the `degree` of the others."""
        layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
        while len(layers[-1]) >= 2 * degree:
            layers.append(
                np.full((len(layers[-1]) // degree, degree), NO_NODE, np.int32)
            )
        graph, n_inserted = cls(vectors, layers), 1
        while n_inserted < len(vectors):
            batch = np.arange(
                n_inserted,
                min(n_inserted + min(n_inserted, SEARCH_BATCH_SIZE), len(vectors)),
            )
            graph._insert(batch, degree, beam)
            n_inserted += len(batch)
        return graph

    def within(
        self, queries: np.ndarray, min_similarity: float, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a range search, yielding batches of (query, node) pairs with a dot product of at least `min_similarity`.

        The search expands from every match in the final beam, following edges in both directions until it finds no
        new matches. The number of matches is therefore not limited by the beam width.
        """
        offsets, adjacency = self._undirected_links()
        for start in range(0, len(queries), SEARCH_BATCH_SIZE):
            batch = queries[start : start + SEARCH_BATCH_SIZE].astype(np.float32)
            nearest = np.zeros((len(batch), 1), np.int32)
            for layer in self.layers[:0:-1]:
                nearest, _ = self._search_layer(batch, nearest, layer, 1)
            nearest, scores = self._search_layer(batch, nearest, self.layers[0], beam)
            visited = np.zeros((len(batch), len(self.vectors)), np.bool_)
            frontier = [
                (
                    np.nonzero(scores >= min_similarity)[0],
                    nearest[scores >= min_similarity],
                )
            ]
            visited[frontier[0]] = True
            while frontier:
                rows, nodes = frontier.pop()
                if len(rows) > _PAIRS_PER_BATCH:
                    frontier.append((rows[_PAIRS_PER_BATCH:], nodes[_PAIRS_PER_BATCH:]))
                    rows = rows[:_PAIRS_PER_BATCH]
                    nodes = nodes[:_PAIRS_PER_BATCH]
                yield start + rows, nodes
                degrees = offsets[nodes + 1] - offsets[nodes]
                flat_idx = (
                    np.repeat(rows, degrees) * len(self.vectors)
                    + adjacency[concat_ranges(offsets[nodes], degrees)]
                )
                rows, nodes = np.divmod(
                    np.unique(flat_idx[~visited.ravel()[flat_idx]]), len(self.vectors)
                )
                visited[rows, nodes] = True
                if (
                    matches := paired_dot_products(batch, rows, self.vectors, nodes)
                    >= min_similarity
                ).any():
                    frontier.append((rows[matches], nodes[matches]))

    def _undirected_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bottom layer's undirected adjacency lists in CSR format, as (offsets, neighbours)."""
        n_nodes = len(self.vectors)
        sources, slots = np.nonzero(self.layers[0] != NO_NODE)
        targets = self.layers[0][sources, slots].astype(np.int64)
        sources, targets = np.divmod(
            np.union1d(sources * n_nodes + targets, targets * n_nodes + sources),
            n_nodes,
        )
        return np.searchsorted(sources, np.arange(n_nodes + 1)), targets

    def _products(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the dot product of each query with its row of `nodes`, using -inf for `NO_NODE`."""
        products = np.matmul(self.vectors.take(nodes, 0), queries[:, :, None])[:, :, 0]
        products[nodes == NO_NODE] = -np.inf
        return products

    def _search_layer(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        layer: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search and return each query's nearest nodes and their dot products, nearest first."""
        visited = np.zeros((len(queries), len(layer) + 1), np.bool_)
        visited[:, NO_NODE] = True
        active = np.arange(len(queries))
        visited[active[:, None], entry_points] = True
        nodes = np.pad(entry_points, ((0, 0), (0, beam)), constant_values=NO_NODE)[
            :, :beam
        ]
        scores = self._products(queries, nodes)
        in_frontier = nodes != NO_NODE
        while len(active := active[in_frontier[active].any(axis=1)]):
            best = in_frontier[active].argmax(axis=1)
            in_frontier[active, best] = False
            neighbours = layer[nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = NO_NODE
            visited[active[:, None], neighbours] = True
            merged_scores = np.hstack(
                [scores[active], self._products(queries[active], neighbours)]
            )
            top_k = (
                np.arange(len(active))[:, None],
                np.argsort(-merged_scores, axis=1, kind="stable")[:, :beam],
            )
            scores[active] = merged_scores[top_k]
            nodes[active] = np.hstack([nodes[active], neighbours])[top_k]
            in_frontier[active] = np.hstack(
                [in_frontier[active], neighbours != NO_NODE]
            )[top_k]
        return nodes, scores

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        """Insert a batch of nodes. They are not yet reachable in the graph, so they are also compared pairwise."""
        nearest = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(self.layers):
            new_nodes = batch[batch < len(layer)]
            nearest, _ = self._search_layer(
                self.vectors[batch], nearest, layer, beam if len(new_nodes) else 1
            )
            if len(new_nodes):
                pairwise_scores = self.vectors[new_nodes] @ self.vectors[new_nodes].T
                np.fill_diagonal(pairwise_scores, -np.inf)
                peers = new_nodes[
                    np.argsort(-pairwise_scores, axis=1)[
                        :, : min(degree, len(new_nodes) - 1)
                    ]
                ]
                neighbours = self._diverse_neighbours(
                    new_nodes, np.hstack([nearest[: len(new_nodes)], peers]), degree
                )
                layer[new_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(layer, new_nodes, neighbours)

    def _diverse_neighbours(
        self, nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select up to `limit` neighbours per node, nearest first, pruning any closer to a selected one than to it."""
        scores = self._products(self.vectors[nodes], candidates)
        sort_order = np.arange(len(nodes))[:, None], np.argsort(
            -scores, axis=1, kind="stable"
        )
        candidates = candidates[sort_order]
        scores = scores[sort_order]
        vectors = self.vectors.take(candidates, 0)
        dominates = np.matmul(vectors, vectors.transpose(0, 2, 1)) > scores[:, None, :]
        is_selected = candidates != NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_selected[:, rank + 1 :] &= ~(
                is_selected[:, rank, None] & dominates[:, rank, rank + 1 :]
            )
        selected_first = np.argsort(~is_selected, axis=1, kind="stable")[:, :limit]
        return np.take_along_axis(
            np.where(is_selected, candidates, NO_NODE), selected_first, axis=1
        )

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges for the new nodes, and prune any adjacency list that then exceeds its capacity."""
        capacity = layer.shape[1]
        rows, slots = np.nonzero(neighbours.T != NO_NODE)[::-1]
        sources = nodes[rows]
        targets = neighbours[rows, slots]
        is_new = ~(layer[targets] == sources[:, None]).any(axis=1)
        by_target = np.argsort(targets[is_new], kind="stable")
        sources = sources[is_new][by_target]
        targets = targets[is_new][by_target]
        affected, first_edge, row = np.unique(
            targets, return_index=True, return_inverse=True
        )
        adjacency = np.pad(
            layer[affected], ((0, 0), (0, capacity)), constant_values=NO_NODE
        )
        slot = (
            (adjacency != NO_NODE).sum(axis=1)[row]
            + np.arange(len(targets))
            - first_edge[row]
        )
        in_bounds = slot < adjacency.shape[1]
        adjacency[row[in_bounds], slot[in_bounds]] = sources[in_bounds]
        layer[affected] = adjacency[:, :capacity]
        overflow_rows = np.flatnonzero(adjacency[:, capacity] != NO_NODE)
        for start in range(0, len(overflow_rows), SEARCH_BATCH_SIZE):
            batch = overflow_rows[start : start + SEARCH_BATCH_SIZE]
            width = (adjacency[batch] != NO_NODE).sum(axis=1).max()
            layer[affected[batch]] = self._diverse_neighbours(
                affected[batch], adjacency[batch, :width], capacity
            )
