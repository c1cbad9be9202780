"""Near-duplicate vector detection using per-shard HNSW indexes, with recall audits and exact cosine verification.

Identical vectors are deduplicated first. Each label's distinct vectors are hash-partitioned into shards of bounded
size, so a skewed label is spread across many tasks. Each shard is indexed once, and every vector queries every shard of
its label. A task searches a pair of shards in both directions, so a match counts if either vector retrieves the other.
Before searching, the task measures recall against brute force and increases the beam width until the audit passes. It
returns only edge counts and a spanning forest, never all pairs; the forests are then merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perturbspark.errors import SettingsError
from perturbspark.llm.hnsw import (
    NO_NODE,
    SEARCH_BATCH_SIZE,
    SmallWorldGraph,
    paired_dot_products,
)
from perturbspark.operators.components import (
    connected_components,
    merge_roots,
    with_component,
)
from perturbspark.operators.joins import broadcast_if_small
from perturbspark.runtime import Workspace, register_module_by_value

register_module_by_value(__name__)

# The index uses single precision, so candidate search uses a slightly lower threshold than the exact check.
_ROUNDING_MARGIN = 1e-3
_RECALL_COLUMNS = ("audited_recall", "self_recall")
_SEARCH_RESULT_SCHEMA = "vec_id long, root long, n_links long, beam int, audited_recall double, self_recall double"


@dataclass(frozen=True)
class EmbeddingSettings:
    """Settings for the near-duplicate threshold, index construction and search.

    A shard holds about `shard_size` vectors. A label with `s` shards costs `s` searches per vector, so `shard_size`
    should be as large as task memory allows. The recall audit uses `audit_size` queries that have true matches with
    other vectors, plus the same number of indexed vectors, which must retrieve themselves.
    """

    min_cosine: float = 0.93
    shard_size: int = 32_768
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 16
    min_recall: float = 0.999
    audit_size: int = 256

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine <= 1 and 0 < self.min_recall <= 1):
            raise SettingsError(
                "min_cosine and min_recall must be above 0 and at most 1"
            )
        if (
            self.degree < 2
            or min(self.shard_size, self.build_beam, self.first_beam, self.audit_size)
            < 1
        ):
            raise SettingsError(
                "degree must be at least 2, and the other sizes at least 1"
            )


def near_duplicate_vectors(
    embeddings: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Find near duplicates in `embeddings` (`vec_id`, `embedding`, `label`).

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each input row. Vectors with the same label and
    dimension match if their double-precision cosine similarity meets the threshold. `n_links` counts direct matches
    with other vectors. `component_id` is the smallest id in the connected component, and only that vector is `kept`.
    Across a vector's searches, `beam` is the maximum beam width, `audited_recall` the minimum recall of matches between
    distinct vectors (null if there were none), and `self_recall` the minimum fraction that retrieved themselves.

    A row has no matches if its label or id is null, or its vector is null, empty, zero or contains a null or
    non-finite value. Rows with a null id have no component and are kept. Duplicate rows count as one vector, and an id
    with several vectors gets the matches of all of them. Empty input produces an empty result.
    """
    df = embeddings.select(F.col("vec_id").cast("long"), "embedding", "label")
    valid = df.filter(
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & _is_finite_nonzero(F.col("embedding"))
    )
    fingerprint = F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    with Workspace() as workspace:
        vectors = workspace.store(valid.withColumn("fingerprint", fingerprint))
        fingerprints = vectors.select("fingerprint", "vec_id").distinct()
        duplicate_groups = workspace.store(
            fingerprints.groupBy("fingerprint").agg(
                F.min("vec_id").alias("class_id"), F.count("*").alias("n_copies")
            )
        )
        index = workspace.store(
            _build_index(
                _assign_shards(vectors, duplicate_groups, settings, workspace), settings
            )
        )
        results = workspace.store(_search_all_shards(index, settings))

        members = fingerprints.join(duplicate_groups, "fingerprint")
        edges = results.select("vec_id", "root").union(
            members.select("vec_id", "class_id")
        )
        metrics = [
            F.max("beam").alias("beam"),
            *(F.min(name).alias(name) for name in _RECALL_COLUMNS),
        ]
        per_group = results.groupBy(F.col("vec_id").alias("class_id")).agg(
            F.sum("n_links").alias("n_links"), *metrics
        )
        n_links = F.sum(F.col("n_links") + F.col("n_copies") - 1).alias("n_links")
        per_id = (
            members.join(workspace.store(per_group), "class_id")
            .groupBy("vec_id")
            .agg(n_links, *metrics)
        )
        components = with_component(
            df.select("vec_id"), "vec_id", connected_components(edges, workspace)
        )
        return workspace.export(
            components.join(per_id, "vec_id", "left").select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                "component_id",
                F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
                "beam",
                *_RECALL_COLUMNS,
            )
        )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _assign_shards(
    vectors: DataFrame,
    duplicate_groups: DataFrame,
    settings: EmbeddingSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return one vector per duplicate group with its `space` (label, dimension), `shard` and the space's `n_shards`."""
    space = F.struct("label", F.size("embedding").alias("length"))
    representatives = vectors.join(
        duplicate_groups.withColumnRenamed("class_id", "vec_id"),
        ["vec_id", "fingerprint"],
    )
    deduplicated = representatives.dropDuplicates(["vec_id", "fingerprint"]).withColumn(
        "space", space
    )
    n_shards = F.ceil(F.count_distinct("fingerprint") / settings.shard_size).cast("int")
    shard_counts = workspace.store(
        vectors.groupBy(space.alias("space")).agg(n_shards.alias("n_shards"))
    )
    shard = F.pmod(F.xxhash64("fingerprint"), "n_shards").cast("int")
    return (
        deduplicated.join(broadcast_if_small(shard_counts), "space")
        .withColumn("shard", shard)
        .drop("label")
    )


def _repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` without AQE coalescing, since these groups cost far more than their size suggests."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _build_index(sharded: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Build an HNSW graph per shard, adding each vector's `node` id and its `neighbours` in each of its layers."""

    def index_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("fingerprint")
        layers = SmallWorldGraph.build(
            _ScaledVectors(shard).unit, settings.degree, settings.build_beam
        ).layers
        neighbours = [
            [layer[node] for layer in layers if node < len(layer)]
            for node in range(len(shard))
        ]
        with_node_ids = shard.append_column(
            "node", pa.array(range(len(shard)), pa.int32())
        )
        return with_node_ids.append_column(
            "neighbours", pa.array(neighbours, pa.list_(pa.list_(pa.int32())))
        )

    index_columns = {
        "node": F.lit(None).cast("int"),
        "neighbours": F.lit(None).cast("array<array<int>>"),
    }
    by_shard = _repartition_without_coalescing(sharded, "space", "shard").groupBy(
        "space", "shard"
    )
    return by_shard.applyInArrow(index_shard, sharded.withColumns(index_columns).schema)


def _search_all_shards(index: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
    shard_pair = {
        "low": F.least("shard", "other"),
        "high": F.greatest("shard", "other"),
    }
    keys = ("space", *shard_pair)
    vector_columns = ("shard", "node", "vec_id", "n_copies", "embedding", "neighbours")
    replicated = (
        index.withColumn("other", shard_ids)
        .withColumns(shard_pair)
        .select(*keys, *vector_columns)
    )
    by_shard_pair = _repartition_without_coalescing(replicated, *keys).groupBy(*keys)
    return by_shard_pair.applyInArrow(
        lambda shards: _search_shards(shards, settings), _SEARCH_RESULT_SCHEMA
    )


class _ScaledVectors:
    """A table's vectors in double precision, scaled by powers of two to prevent overflow in products."""

    def __init__(self, table: pa.Table):
        values = (
            pc.list_flatten(table["embedding"])
            .to_numpy()
            .astype(np.float64)
            .reshape(len(table), -1)
        )
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.squares = np.einsum("ij,ij->i", self.values, self.values)
        self.unit = (self.values / np.sqrt(self.squares)[:, None]).astype(np.float32)


class _ShardSearcher:
    """Searches an indexed shard for vectors whose exact cosine similarity to a query meets the threshold."""

    def __init__(self, shard: pa.Table, min_cosine: float):
        self._vectors = _ScaledVectors(shard)
        self._min_cosine = min_cosine
        n_layers = pc.list_value_length(shard["neighbours"]).to_numpy()
        sizes = [int((n_layers > level).sum()) for level in range(n_layers[0])]
        adjacency = [
            pc.list_element(shard["neighbours"].slice(0, size), level)
            for level, size in enumerate(sizes)
        ]
        layers = [
            pc.list_flatten(layer).to_numpy().reshape(len(layer), -1)
            for layer in adjacency
        ]
        self._graph = SmallWorldGraph(self._vectors.unit, layers)

    def links(
        self, queries: _ScaledVectors, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching query and node indexes, using brute force if the beam covers the whole shard."""
        threshold = self._min_cosine - _ROUNDING_MARGIN
        shard = self._vectors
        use_index = beam < len(shard.unit)
        candidates = (
            self._graph.within(queries.unit, threshold, beam)
            if use_index
            else self._scan(queries, threshold)
        )
        for rows, nodes in candidates:
            dot_products = paired_dot_products(
                queries.values, rows, shard.values, nodes
            )
            is_match = (
                dot_products / np.sqrt(queries.squares[rows] * shard.squares[nodes])
                >= self._min_cosine
            )
            yield rows[is_match], nodes[is_match]

    def count_links(
        self, queries: _ScaledVectors, self_nodes: np.ndarray, beam: int
    ) -> np.ndarray:
        """Count the matching nodes for each query, excluding its self-match in `self_nodes`."""
        matched_rows = (
            rows[nodes != self_nodes[rows]] for rows, nodes in self.links(queries, beam)
        )
        return sum(
            np.bincount(rows, minlength=len(self_nodes)) for rows in matched_rows
        )

    def _scan(
        self, queries: _ScaledVectors, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(queries.unit), SEARCH_BATCH_SIZE):
            rows, nodes = np.nonzero(
                queries.unit[start : start + SEARCH_BATCH_SIZE] @ self._vectors.unit.T
                >= threshold
            )
            yield start + rows, nodes


def _select_audit_queries(
    searcher: _ShardSearcher,
    queries: pa.Table,
    self_nodes: np.ndarray,
    shard_size: int,
    sample_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indexes and brute-force match counts for up to the first `sample_size` queries with non-self matches."""
    true_counts = np.zeros(len(queries), np.int64)
    for start in range(0, len(queries), SEARCH_BATCH_SIZE):
        batch = slice(start, start + SEARCH_BATCH_SIZE)
        true_counts[batch] = searcher.count_links(
            _ScaledVectors(queries[batch]), self_nodes[batch], shard_size
        )
        if np.count_nonzero(true_counts) >= sample_size:
            break
    sample = np.flatnonzero(true_counts)[:sample_size]
    return sample, true_counts[sample]


def _tune_beam_width(
    searcher: _ShardSearcher,
    shard: pa.Table,
    queries: pa.Table,
    settings: EmbeddingSettings,
) -> tuple[int, float, float]:
    """Double the beam width until the audit passes, and return the width, match recall and self-match recall.

    Match recall is NaN if no query has a true match. Self-match recall still validates the graph in that case.
    """
    self_nodes = (
        np.arange(len(queries)) if queries is shard else np.full(len(queries), NO_NODE)
    )
    sample, true_counts = _select_audit_queries(
        searcher, queries, self_nodes, len(shard), settings.audit_size
    )
    # Node ids are random, and the last nodes inserted have had the fewest chances to gain incoming edges.
    last_nodes = np.arange(len(shard))[-settings.audit_size :]
    beam, recall = settings.first_beam, np.nan
    while True:
        matches = searcher.links(_ScaledVectors(shard.take(last_nodes)), beam)
        self_recall = sum(
            np.count_nonzero(nodes == last_nodes[rows]) for rows, nodes in matches
        ) / len(last_nodes)
        if len(sample):
            recall = float(
                np.mean(
                    searcher.count_links(
                        _ScaledVectors(queries.take(sample)), self_nodes[sample], beam
                    )
                    / true_counts
                )
            )
        if np.fmin(recall, self_recall) >= settings.min_recall or beam >= len(shard):
            return beam, recall, self_recall
        beam *= 2


class _PairBitmap:
    """A bitmap with one bit per node pair across two shards, so its size is independent of the number of matches."""

    def __init__(self, n_left: int, n_right: int):
        self._row_bytes = n_right // 8 + 1
        self._bits = np.zeros(n_left * self._row_bytes, np.uint8)

    def add(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Add the given pairs, which must be distinct, and return a mask of those not seen before."""
        offsets = left.astype(np.int64) * self._row_bytes + (right >> 3)
        masks = (1 << (right & 7)).astype(np.uint8)
        is_new = (self._bits[offsets] & masks) == 0
        np.add.at(self._bits, offsets[is_new], masks[is_new])
        return is_new


def _search_shards(vectors: pa.Table, settings: EmbeddingSettings) -> pa.Table:
    """Find matches between two shards, or within one, and return one `_SEARCH_RESULT_SCHEMA` row per id.

    Each pair is searched in both directions and counted once, regardless of which direction finds it.
    """
    vectors = vectors.sort_by([("shard", "ascending"), ("node", "ascending")])
    _, starts, sizes = np.unique(
        vectors["shard"].to_numpy(), return_index=True, return_counts=True
    )
    shards = [(start, vectors.slice(start, size)) for start, size in zip(starts, sizes)]
    ids, id_index = np.unique(vectors["vec_id"].to_numpy(), return_inverse=True)
    n_copies = vectors["n_copies"].to_numpy()
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    beams = np.zeros(len(ids), np.int32)
    recalls = np.full((len(ids), len(_RECALL_COLUMNS)), np.nan)
    seen_pairs = _PairBitmap(sizes[0], sizes[-1])
    for (node_offset, shard), (query_offset, queries) in zip(shards, reversed(shards)):
        searcher = _ShardSearcher(shard, settings.min_cosine)
        beam, *audit_recalls = _tune_beam_width(searcher, shard, queries, settings)
        query_idx = id_index[query_offset : query_offset + len(queries)]
        beams[query_idx], recalls[query_idx] = np.maximum(
            beams[query_idx], beam
        ), np.fmin(recalls[query_idx], audit_recalls)
        for rows, nodes in searcher.links(_ScaledVectors(queries), beam):
            rows = rows + query_offset
            nodes = nodes + node_offset
            for low, high in ((rows, nodes), (nodes, rows)):
                is_canonical_pair = (low < high) & (id_index[low] != id_index[high])
                low = low[is_canonical_pair]
                high = high[is_canonical_pair]
                is_new = seen_pairs.add(low, high - starts[-1])
                low, high = low[is_new], high[is_new]
                np.add.at(n_links, id_index[low], n_copies[high])
                np.add.at(n_links, id_index[high], n_copies[low])
                roots = merge_roots(roots, id_index[low], id_index[high])
    recall_columns = {
        name: pa.array(values, mask=np.isnan(values))
        for name, values in zip(_RECALL_COLUMNS, recalls.T)
    }
    return pa.table(
        {
            "vec_id": ids,
            "root": ids[roots],
            "n_links": n_links,
            "beam": beams,
            **recall_columns,
        }
    )
