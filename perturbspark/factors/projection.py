"""Project samples onto the factors of a fitted model without refitting it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perturbspark.factors.messages import GENE
from perturbspark.factors.scaling import GENE_KEY
from perturbspark.factors.steps import normal_equations, solve_ridge
from perturbspark.factors.tiles import TiledCells
from perturbspark.functions.numbers import is_finite
from perturbspark.operators.joins import keep_listed, broadcast_if_small
from perturbspark.operators.reshape import (
    long_to_vectors,
    small_table,
    string_array_literal,
)
from perturbspark.runtime import Workspace

PROJECTION_SCHEMA = (
    "sample_key string, factor string, score double, n_cells long, explained double"
)


def project_samples(cells: DataFrame, weights: DataFrame) -> DataFrame:
    """Ridge-regress each sample's centred, scaled `observed` values on fixed weights; return `PROJECTION_SCHEMA` rows.

    A value is used if its cell line and gene have at least one finite weight; their other weights default to 0. As in
    training, each sample's normal equations are accumulated per tile, which avoids joining weights to every value.
    Cell lines are scaled independently, so those with no finite weight cannot affect scores and are not tiled.
    """
    factors = sorted(
        weights.select("factor").distinct().toArrow()["factor"].to_pylist()
    )
    weights = weights.filter(is_finite("weight"))
    cells = keep_listed(
        cells, "cell_line", broadcast_if_small(weights.select("cell_line").distinct())
    )
    if not factors or cells.isEmpty():
        return small_table(cells.sparkSession, [], PROJECTION_SCHEMA)
    weight_vectors = long_to_vectors(
        weights, GENE_KEY, "factor", "weight", factors, "weights"
    )
    flagged_weights = F.array_prepend(
        F.transform("weights", lambda weight: F.zeroifnull(weight)), 1.0
    )
    gene_params = F.coalesce(flagged_weights, F.lit([0.0] * (1 + len(factors))))
    with Workspace() as workspace, TiledCells(cells) as tiles:
        genes = tiles.gene_homes.join(
            weight_vectors, GENE_KEY, "left"
        ).withColumnRenamed("gene", "member")
        model = genes.withColumns({"kind": F.lit(GENE), "numbers": gene_params}).drop(
            "weights"
        )
        equations = tiles.consult(model, normal_equations)
        samples = workspace.export(
            tiles.pool(equations, partial(solve_ridge, len(factors)))
        )

    n_cells, total_ss, explained_ss = (F.col("numbers")[i] for i in range(3))
    scores = F.map_from_arrays(
        string_array_literal(factors), F.slice("numbers", 4, len(factors))
    )
    return samples.filter(n_cells > 0).select(
        F.col("member").alias("sample_key"),
        F.explode(scores).alias("factor", "score"),
        n_cells.cast("long").alias("n_cells"),
        F.try_divide(explained_ss, total_ss).alias("explained"),
    )
