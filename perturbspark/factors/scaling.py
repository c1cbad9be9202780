"""Aggregate, centre and scale the tidy table into the input matrix of the factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perturbspark.operators.audit import TIDY_KEY
from perturbspark.operators.expression import filter_valid_rows
from perturbspark.operators.joins import broadcast_if_small
from perturbspark.operators.pieces import PIECE_COLUMN, repartition_with_salt
from perturbspark.runtime import materialize, transient_shuffles

GENE_KEY = ["cell_line", "gene"]


def aggregate_observed_cells(tidy: DataFrame, store: bool = True) -> DataFrame:
    """Compute `observed`, the mean of the finite fold changes, per sample, cell line and gene.

    With `store=False`, the result keeps `PIECE_COLUMN` and its partitioning, avoiding a shuffle in `center_and_scale`.
    """
    with transient_shuffles(tidy.sparkSession):
        salted = repartition_with_salt(
            filter_valid_rows(tidy, *TIDY_KEY).select(*TIDY_KEY, "lfc"), *GENE_KEY
        )
        cells = salted.groupBy(*TIDY_KEY, PIECE_COLUMN).agg(
            F.avg("lfc").alias("observed")
        )
        return materialize(cells.drop(PIECE_COLUMN)) if store else cells


def compute_scaling_params(
    gene_moments: DataFrame, scale_lines: bool = True
) -> DataFrame:
    """Compute each gene's `center` and its cell line's `scale` from the `moments` per cell line and gene."""
    moments = F.col("moments")
    window = Window.partitionBy("cell_line")
    scale = (
        F.sqrt(F.sum(moments.ss).over(window) / F.sum(moments.n).over(window))
        if scale_lines
        else F.lit(1.0)
    )
    return materialize(
        gene_moments.select(
            *GENE_KEY, moments.mean.alias("center"), scale.alias("scale")
        )
    )


def center_and_scale(cells: DataFrame, scale_lines: bool = True) -> DataFrame:
    """Return each observed value `centered` on its gene's mean and `scaled` to unit variance within its cell line.

    Scaling prevents noisy cell lines from dominating the fit; disable it with `scale_lines=False`. Cell lines with
    zero variance remain zero. Training applies the same transformation to its tiles, which is much cheaper.
    """
    if PIECE_COLUMN not in cells.columns:
        cells = repartition_with_salt(cells.dropna(subset=GENE_KEY), *GENE_KEY)
    observed = F.col("observed")
    gene_window = Window.partitionBy("gene", "cell_line", PIECE_COLUMN)
    gene_min = F.min(observed).over(gene_window)
    gene_max = F.max(observed).over(gene_window)
    center = F.when(gene_min == gene_max, gene_min).otherwise(
        F.avg(observed).over(gene_window)
    )
    centered = materialize(
        cells.select(*TIDY_KEY, (observed - center).alias("centered"))
    )
    scale = F.stddev_pop("centered") if scale_lines else F.lit(1.0)
    scales = broadcast_if_small(centered.groupBy("cell_line").agg(scale.alias("scale")))
    scaled = F.zeroifnull(F.try_divide("centered", "scale"))
    return centered.join(scales, "cell_line").select(
        *TIDY_KEY, "centered", scaled.alias("scaled")
    )
