"""The nearest-neighbour search replicates each drug only a few times and returns exact results."""

import math
import re

import numpy as np
from pyspark.sql import functions as F

from perturbspark.operators import neighbours
from tests.support import to_sorted_rows


def test_drug_replication_factor_is_bounded_by_parallelism(spark):
    drug_col = F.col("id").cast("string").alias("drug")
    mean_scores = spark.range(100_000).select(
        drug_col, F.lit("x").alias("factor"), F.lit(1.0).alias("mean_score")
    )
    plan = (
        neighbours.nearest_drugs(mean_scores)
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    replication_factor = 1 + int(re.search(r"sequence\(0, (\d+)", plan)[1])
    assert replication_factor <= math.ceil(
        math.sqrt(2 * spark.sparkContext.defaultParallelism)
    )


def test_neighbours_and_ties_are_exact_across_block_chunks(table, monkeypatch):
    monkeypatch.setattr(neighbours, "PIECE_ASKING", 7)
    monkeypatch.setattr(neighbours, "PIECE_ASKED", 9)
    vectors = np.random.default_rng(0).choice([-1.0, 1.0, 3.0], (90, 3))
    rows = [
        (f"d{drug:02d}", f"f{factor}", float(score))
        for (drug, factor), score in np.ndenumerate(vectors)
    ]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    top_k_indices = np.argsort(
        3 * np.eye(90) - (unit_vectors @ unit_vectors.T).round(9), axis=1, kind="stable"
    )[:, :5]
    result = neighbours.nearest_drugs(
        table(rows, "drug string, factor string, mean_score double"), 5, block_drugs=50
    )
    expected = [
        (f"d{drug:02d}", rank + 1, f"d{neighbour:02d}")
        for (drug, rank), neighbour in np.ndenumerate(top_k_indices)
    ]
    assert to_sorted_rows(result.drop("similarity")) == expected
