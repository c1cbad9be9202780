"""The fitted factor model and helpers to save and load it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from perturbspark.errors import MissingInputError
from perturbspark.operators.reshape import long_to_matrix, long_to_vectors
from perturbspark.sources.table_sets import TableSet, load_latest_tables, save_tables


def factor_names(n_factors: int) -> list[str]:
    """Return the names `Factor1`, `Factor2`, ... in numeric order."""
    return [f"Factor{number}" for number in range(1, n_factors + 1)]


def pivot_factors(
    df: DataFrame, row_key: str, value_column: str, n_factors: int
) -> DataFrame:
    """Pivot a long table to one row per `row_key`, with columns `factor1`, `factor2`, ..."""
    names = factor_names(n_factors)
    return long_to_matrix(df, [row_key], "factor", value_column, names).toDF(
        row_key, *map(str.lower, names)
    )


@dataclass(frozen=True)
class FactorModel:
    """Fitted `scores` (`sample_key`, `factor`, `score`) and `weights` (`cell_line`, `gene`, `factor`, `weight`)."""

    scores: DataFrame
    weights: DataFrame

    def factors(self) -> DataFrame:
        """Return the distinct factor names."""
        return (
            self.scores.select("factor").union(self.weights.select("factor")).distinct()
        )

    def cell_lines(self) -> DataFrame:
        """Return the distinct cell lines."""
        return self.weights.select("cell_line").distinct()

    def score_vectors(self, n_factors: int) -> DataFrame:
        """Return a `scores` array per `sample_key`, in factor order, with nulls for missing scores."""
        return long_to_vectors(
            self.scores,
            ["sample_key"],
            "factor",
            "score",
            factor_names(n_factors),
            "scores",
        )

    def weight_vectors(self, n_factors: int) -> DataFrame:
        """Return a `weights` array per `cell_line` and `gene`, in factor order, with nulls for missing weights."""
        key_columns = ["cell_line", "gene"]
        return long_to_vectors(
            self.weights,
            key_columns,
            "factor",
            "weight",
            factor_names(n_factors),
            "weights",
        )


def save_model(
    model: FactorModel,
    folder: str,
    extra_tables: Mapping[str, DataFrame] | None = None,
    **metadata: Any,
) -> TableSet:
    """Save the scores, weights, factor names and cell line names as a new version in `folder`."""
    tables = {
        "scores": model.scores,
        "weights": model.weights,
        "factors": model.factors(),
        "cell_lines": model.cell_lines(),
    }
    return save_tables({**tables, **(extra_tables or {})}, folder, **metadata)


def load_model(spark: SparkSession, folder: str) -> FactorModel:
    """Load the latest model version from `folder`."""
    tables = load_latest_tables(spark, folder)
    if tables is None or "scores" not in tables or "weights" not in tables:
        raise MissingInputError(f"there is no factor model in {folder}")
    return FactorModel(tables["scores"], tables["weights"])
