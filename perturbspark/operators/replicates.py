"""Plate concordance and batch effect correction from treatments replicated across plates.

A *treatment* is a drug at one concentration in one cell line. Its measurements of each gene are aggregated to one entry
per plate. There are few plates, so all pairwise plate comparisons are built from a small array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perturbspark.functions.numbers import exact_mean, is_finite, pearson
from perturbspark.operators.expression import filter_valid_rows
from perturbspark.operators.grouping import repartition_by_row_count
from perturbspark.operators.joins import broadcast_if_small, flag_possible_matches
from perturbspark.runtime import materialize, register_module_by_value

register_module_by_value(__name__)

TREATMENT_KEY = ("drug", "concentration", "cell_line")

_SHIFTS_ARROW_TYPE = pa.list_(pa.struct({"plate": pa.string(), "shift": pa.float64()}))


def compute_plate_concordance(tidy: DataFrame) -> DataFrame:
    """Compare each treatment's profiles for every pair of plates, over the `n_genes` measured on both.

    Returns the treatment key, `plate_a` < `plate_b`, the `mean_difference` and `rms_difference` of b minus a,
    and their `correlation`, which is null with fewer than three genes or a constant profile.
    """
    measurements = tidy.filter(is_finite("concentration")).withColumn(
        "plate", F.col("plate").cast("int")
    )
    pairs = _build_plate_pairs(measurements).filter(F.col("a.plate") < F.col("b.plate"))
    a, b = F.col("a.mean"), F.col("b.mean")
    concordance = pairs.groupBy(
        *TREATMENT_KEY,
        F.col("a.plate").alias("plate_a"),
        F.col("b.plate").alias("plate_b"),
    ).agg(
        F.count("*").alias("n_genes"),
        F.avg(b - a).alias("mean_difference"),
        F.sqrt(F.avg((b - a) * (b - a))).alias("rms_difference"),
        F.when(F.count("*") >= 3, pearson(a, b)).alias("correlation"),
    )
    return concordance.withColumn("concentration", F.col("concentration").cast("float"))


def estimate_plate_shifts(tidy: DataFrame) -> DataFrame:
    """Estimate the technical `shift` of each `gene` on each `plate` where it was measured.

    Fits each gene's shifts and one intercept per treatment by minimising the squared residuals plus the squared shifts
    (a ridge penalty). Eliminating the intercepts leaves one equation per plate, whose coefficients Spark sums over
    treatments, so only a plates-by-plates system is solved per gene. A plate with no replicated treatment has shift 0.
    """
    same_plate = F.col("a.plate") == F.col("b.plate")
    n = F.col("a.n")
    terms = _build_plate_pairs(tidy).groupBy(
        "gene", F.col("a.plate").alias("row"), F.col("b.plate").alias("column")
    )
    equations = terms.agg(
        F.sum(n * (same_plate.cast("double") - F.col("b.n") / F.col("n_values"))).alias(
            "coefficient"
        ),
        F.sum(
            F.when(same_plate, n * (F.col("a.mean") - F.col("level"))).otherwise(0.0)
        ).alias("excess"),
    )
    systems = equations.groupBy("gene").agg(
        F.collect_list(F.struct(*equations.columns[1:])).alias("terms")
    )
    shifts = systems.select(
        "gene",
        F.inline(
            F.arrow_udf(
                _solve_shift_systems, "array<struct<plate string, shift double>>"
            )("terms")
        ),
    )
    gene_plates = filter_valid_rows(tidy).select("gene", "plate").distinct()
    return gene_plates.join(shifts, ["gene", "plate"], "left").fillna({"shift": 0.0})


def remove_plate_shifts(tidy: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return the rows with a finite `lfc`, adding `corrected`: `lfc` minus the shift from `estimate_plate_shifts`."""
    joined = filter_valid_rows(tidy).join(
        broadcast_if_small(shifts), ["gene", "plate"], "left"
    )
    return joined.select(
        *tidy.columns,
        (F.col("lfc").cast("double") - F.zeroifnull("shift")).alias("corrected"),
    )


def _build_plate_pairs(tidy: DataFrame) -> DataFrame:
    """Build all ordered pairs `a`, `b` of (`plate`, `n`, `mean`) for each gene and treatment on multiple plates.

    `n_values` and `level` are the count and the mean across all its plates. Single-plate treatments have no pairs,
    so they are filtered out before the one shuffle, which partitions by treatment. The dose is cast to a string because
    grouping by a float would trigger another shuffle.
    """
    key = ("gene", *TREATMENT_KEY)
    dose = F.col("concentration")
    dose_str = F.when(dose == 0, "0").otherwise(dose.cast("string"))
    rows = filter_valid_rows(tidy, *key, "plate")
    treatment_stats = rows.groupBy(*TREATMENT_KEY).agg(
        F.count("*").alias("n"), (F.min("plate") < F.max("plate")).alias("wide")
    )
    multi_plate_treatments = materialize(
        treatment_stats.filter("wide").withColumn("concentration", dose_str)
    )
    n_rows = multi_plate_treatments.agg(F.zeroifnull(F.sum("n"))).first()[0]
    rows = flag_possible_matches(
        rows.withColumn("concentration", dose_str),
        multi_plate_treatments.select(*TREATMENT_KEY),
        "wanted",
    )
    rows = repartition_by_row_count(rows.filter("wanted"), TREATMENT_KEY, n_rows)
    plate_stats = rows.groupBy(*key, "plate").agg(
        F.count("*").alias("n"), exact_mean("lfc").alias("mean")
    )
    treatments = plate_stats.groupBy(*key).agg(
        F.collect_list(F.struct("plate", "n", "mean")).alias("plates"),
        F.sum("n").alias("n_values"),
        _weighted_mean("mean", "n").alias("level"),
    )
    replicated = treatments.filter(F.size("plates") > 1)
    return replicated.withColumn("a", F.explode("plates")).withColumn(
        "b", F.explode("plates")
    )


def _weighted_mean(value_col: str, weight_col: str) -> Column:
    return F.sum(F.col(value_col) * F.col(weight_col)) / F.sum(weight_col)


def _solve_shift_systems(systems: pa.Array) -> pa.Array:
    solutions = []
    for terms in systems:
        rows, columns, coefficients, rhs_terms = (
            field.to_numpy(zero_copy_only=False) for field in terms.values.flatten()
        )
        plates, row_indices = np.unique(rows, return_inverse=True)
        matrix = np.eye(len(plates))
        matrix[row_indices, np.searchsorted(plates, columns)] += coefficients
        solutions.append(
            list(
                zip(
                    plates, np.linalg.solve(matrix, np.bincount(row_indices, rhs_terms))
                )
            )
        )
    return pa.array(solutions, _SHIFTS_ARROW_TYPE)
