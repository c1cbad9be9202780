"""Exact nearest neighbours of drugs in factor space."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from perturbspark.runtime import materialize, register_module_by_value

register_module_by_value(__name__)

# Each drug is replicated once per block, so use only enough blocks to occupy all cores and fit in task memory.
MIN_BLOCK_DRUGS = 2048
BLOCK_DRUGS = 131_072
# Chunk sizes, in drugs, for multiplying a task's query block and reference block, respectively.
PIECE_ASKING, PIECE_ASKED = 128, 4096
# Similarities equal to this many decimal places are ties, regardless of floating-point summation order.
TIE_DECIMALS = 12

_CANDIDATE_SCHEMA = pa.schema(
    {
        "drug": pa.string(),
        "neighbour": pa.string(),
        "similarity": pa.float64(),
        "rank_by": pa.float64(),
    }
)


def nearest_drugs(
    mean_scores: DataFrame, k: int = 10, block_drugs: int = BLOCK_DRUGS
) -> DataFrame:
    """Return the `k` nearest neighbours of each `drug`, ranked (`place`) by cosine `similarity` of mean scores.

    Missing factor scores count as 0, and drugs with all-zero scores are excluded. Ties are broken by ascending name.
    Each pair of drug blocks is multiplied in its own task, which emits only its local top `k` per drug.
    """
    nonzero_scores = mean_scores.filter(F.col("mean_score") != 0).groupBy("drug")
    profiles = materialize(
        nonzero_scores.agg(
            F.collect_list(F.struct("factor", "mean_score")).alias("profile")
        )
    )
    n_drugs = profiles.count()
    n_cores = profiles.sparkSession.sparkContext.defaultParallelism
    blocks_for_parallelism = min(n_drugs / MIN_BLOCK_DRUGS, math.sqrt(2 * n_cores))
    n_blocks = math.ceil(max(n_drugs / block_drugs, blocks_for_parallelism, 1))

    def replicate_to_block_pairs(
        block_column: str, other_block_column: str
    ) -> GroupedData:
        assigned = profiles.withColumn(
            block_column, F.pmod(F.xxhash64("drug"), F.lit(n_blocks)).cast("int")
        )
        replicated = assigned.withColumn(
            other_block_column, F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )
        with_pair_id = replicated.select(
            "drug", "profile", F.col("asking") * n_blocks + F.col("asked")
        )
        return (
            with_pair_id.toDF("drug", "profile", "meeting")
            .repartitionById(n_blocks**2, "meeting")
            .groupBy("meeting")
        )

    block_pairs = replicate_to_block_pairs("asking", "asked").cogroup(
        replicate_to_block_pairs("asked", "asking")
    )
    schema = "drug string, neighbour string, similarity double, rank_by double"
    candidates = block_pairs.applyInArrow(
        lambda queries, references: _top_k_in_block(queries, references, k), schema
    )
    rank = F.row_number().over(
        Window.partitionBy("drug").orderBy(F.desc("rank_by"), "neighbour")
    )
    return candidates.select(
        "drug", rank.alias("place"), "neighbour", "similarity"
    ).filter(F.col("place") <= k)


def _top_k_in_block(queries: pa.Table, references: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(references):
        return _CANDIDATE_SCHEMA.empty_table()
    references = references.sort_by("drug")
    vectors = _unit_vectors(
        pa.concat_arrays([*queries["profile"].chunks, *references["profile"].chunks])
    )
    query_vectors, reference_vectors = np.split(vectors, [len(queries)])
    chunk_results = [
        _top_k_by_cosine(query_vectors[i : i + PIECE_ASKING], reference_vectors, k + 1)
        for i in range(0, len(query_vectors), PIECE_ASKING)
    ]
    top_indices, similarities = map(np.concatenate, zip(*chunk_results))
    drugs = queries["drug"].take(
        np.arange(len(queries)).repeat(len(top_indices) // len(queries))
    )
    neighbours = references["drug"].take(top_indices)
    candidates = pa.table(
        [drugs, neighbours, similarities, similarities.round(TIE_DECIMALS)],
        schema=_CANDIDATE_SCHEMA,
    )
    return candidates.filter(pc.not_equal(drugs, neighbours))


def _top_k_by_cosine(
    queries: np.ndarray, references: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of the top `k` references per query, flattened in query order.

    Ties are broken by lowest index. All similarities are computed, but only those that improve on a query's current
    top `k` are sorted.
    """
    k = min(k, len(references))
    tolerance = 10.0**-TIE_DECIMALS
    chunk_size = max(PIECE_ASKED, k)
    rows = np.empty(0, int)
    columns = np.empty(0, int)
    values = np.empty(0)
    for start in range(0, len(references), chunk_size):
        similarities = queries @ references[start : start + chunk_size].T
        if start:
            thresholds = values[k - 1 :: k].round(TIE_DECIMALS) + 0.49 * tolerance
        else:
            thresholds = np.partition(similarities, -k, axis=1)[:, -k] - 2 * tolerance
        new_rows, new_columns = np.divmod(
            np.flatnonzero(similarities > thresholds[:, None]), similarities.shape[1]
        )
        rows = np.append(rows, new_rows)
        columns = np.append(columns, start + new_columns)
        values = np.append(values, np.clip(similarities[new_rows, new_columns], -1, 1))
        order = np.lexsort((-values.round(TIE_DECIMALS), rows))
        top_indices = order[
            (
                np.searchsorted(rows[order], np.arange(len(queries)))[:, None]
                + np.arange(k)
            ).ravel()
        ]
        rows = rows[top_indices]
        columns = columns[top_indices]
        values = values[top_indices]
    return columns, values


def _unit_vectors(profiles: pa.Array) -> np.ndarray:
    factors, scores = profiles.flatten().flatten()
    columns = pc.index_in(factors, pc.unique(factors).sort()).to_numpy()
    matrix = np.zeros((len(profiles), columns.max() + 1))
    matrix[profiles.value_parent_indices().to_numpy(), columns] = scores.to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
