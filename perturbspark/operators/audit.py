"""Profiling and data quality reports for the expression data and its cleaning steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perturbspark.functions import names
from perturbspark.functions.labels import line_status
from perturbspark.functions.numbers import finite_or_null, is_finite, nan_to_null
from perturbspark.operators.cleaning import catalogue_symbols, is_on_plates, remap_ids
from perturbspark.operators.grouping import group_by_fine_key
from perturbspark.operators.joins import mark_listed
from perturbspark.settings import EXPECTED_PLATES
from perturbspark.sources.schemas import MEASUREMENT_KEY

TIDY_KEY = ("sample_key", "cell_line", "gene")
SECONDS_PER_DAY = 86_400
# 2**15 HyperLogLog registers give a standard error of 0.6%, so a 5% error is extremely unlikely.
SKETCH_BITS = 15
QUANTILE_LEVELS = {"q02": 0.02, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q98": 0.98}


def line_totals(rows: DataFrame) -> DataFrame:
    """Return `n_rows` and `total_cells` per normalized `cell_line`, summing only rows that have both cell counts."""
    return rows.groupBy(names.clean_cell_line("cell_line").alias("cell_line")).agg(
        F.count("*").alias("n_rows"),
        F.sum(F.col("n_cells_trt") + F.col("n_cells_ctrl")).alias("total_cells"),
    )


def line_coverage(rows: DataFrame, blocked_lines: DataFrame) -> DataFrame:
    """Return `line_totals` with a `status` column indicating whether the cell line is on the blocklist."""
    totals = mark_listed(line_totals(rows), "cell_line", blocked_lines, "blocked")
    return totals.withColumn("status", line_status(F.col("blocked"))).drop("blocked")


def dataset_report(rows: DataFrame) -> DataFrame:
    """Return a single-row summary: `n_rows`, `n_cell_lines`, `n_drugs` and the sorted `cell_lines` names."""
    pair_counts = rows.groupBy("cell_line", "drug").count()
    cell_lines = F.sort_array(F.collect_set("cell_line"))
    return pair_counts.agg(
        F.zeroifnull(F.sum("count")).alias("n_rows"),
        F.size(cell_lines).cast("long").alias("n_cell_lines"),
        F.count_distinct("drug").alias("n_drugs"),
        cell_lines.alias("cell_lines"),
    )


def count_duplicates(
    rows: DataFrame, key: Sequence[str] = MEASUREMENT_KEY
) -> DataFrame:
    """Return a single row with `n_rows` and `n_duplicates`, the number of rows beyond the first for each key.

    Null and empty strings in the key are treated as equal.
    """
    key_counts = group_by_fine_key(rows.select(*key).fillna(""), key).count()
    n_rows = F.zeroifnull(F.sum("count"))
    return key_counts.agg(
        n_rows.alias("n_rows"), (n_rows - F.count("*")).alias("n_duplicates")
    )


def duplicate_keys(
    rows: DataFrame, key: Sequence[str] = TIDY_KEY, *also: Column
) -> DataFrame:
    """Return the keys that occur more than once, with `n_rows` and any extra aggregates given in `also`."""
    return (
        group_by_fine_key(rows, key)
        .agg(F.count("*").alias("n_rows"), *also)
        .filter(F.col("n_rows") > 1)
    )


def repeated_measurements(rows: DataFrame) -> DataFrame:
    """Return duplicate measurement keys that contain no nulls, flagged `conflicting` if their finite values differ."""
    keyed_rows = rows
    for column in MEASUREMENT_KEY:
        keyed_rows = keyed_rows.filter(F.col(column).isNotNull())
    finite_lfc = finite_or_null("lfc")
    has_conflict = F.coalesce(F.min(finite_lfc) < F.max(finite_lfc), F.lit(False))
    return duplicate_keys(
        keyed_rows, MEASUREMENT_KEY, has_conflict.alias("conflicting")
    )


def profile_tidy(tidy: DataFrame) -> DataFrame:
    """Return a single row with `n_rows` and the exact distinct count of each of the six key columns.

    Grouping sets pre-aggregate the table by sample, cell line and gene in one scan, so the measurement
    rows are not replicated for each of the six distinct counts.
    """
    sample_columns = ["sample_key", "plate", "drug", "concentration"]
    marginals = tidy.groupingSets(
        [sample_columns, ["cell_line"], ["gene"]], *sample_columns, "cell_line", "gene"
    ).agg((F.count("*") * (1 - F.grouping("gene"))).alias("n_rows"))
    metrics = {
        "n_samples": "sample_key",
        "n_genes": "gene",
        "n_cell_lines": "cell_line",
        "n_plates": "plate",
        "n_drugs": "drug",
        "n_concentrations": "concentration",
    }
    return marginals.agg(
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *[F.count_distinct(column).alias(name) for name, column in metrics.items()],
    )


def audit_gene_names(
    rows: DataFrame, id_map: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return the `remapped` flag, `symbol`, filter outcome (`fate`) and `n_rows` for each raw `gene_name`."""
    genes = (
        rows.groupBy("gene_name")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("symbol", F.col("gene_name"))
        .transform(remap_ids, id_map, "symbol")
        .transform(
            mark_listed, "gene_name", id_map.select("problematic_id"), "remapped"
        )
        .transform(mark_listed, "symbol", catalogue_symbols(catalogue), "coding")
        .transform(mark_listed, "symbol", catalogue.select("symbol"), "catalogued")
    )
    outcome = (
        F.when(F.col("symbol").isNull() | (F.col("symbol") == ""), "blank")
        .when(F.col("coding"), "kept")
        .when(F.col("catalogued"), "not_coding")
        .otherwise("uncatalogued")
    )
    return genes.select(
        "gene_name", "remapped", "symbol", outcome.alias("fate"), "n_rows"
    )


def with_cleaning_outcome(
    rows: DataFrame,
    id_map: DataFrame,
    symbols: DataFrame,
    blocked_lines: DataFrame,
    plates: Sequence[int] = EXPECTED_PLATES,
) -> DataFrame:
    """Add an `outcome` column to the otherwise unchanged raw rows: `kept`, or the first applicable drop reason."""
    flagged = (
        rows.withColumns(
            {
                "symbol": F.col("gene_name"),
                "clean_line": names.clean_cell_line("cell_line"),
            }
        )
        .transform(remap_ids, id_map, "symbol")
        .transform(mark_listed, "symbol", symbols, "coding")
        .transform(mark_listed, "clean_line", blocked_lines, "blocked")
    )
    outcome = (
        F.when(~is_on_plates(plates), "unexpected_plate")
        .when(~F.col("coding"), "gene_not_coding")
        .when(F.col("cell_line").isNull(), "no_cell_line")
        .when(F.col("blocked"), "blocked_line")
        .when(F.col("lfc").isNull(), "no_value")
        .otherwise("kept")
    )
    return flagged.select(*rows.columns, outcome.alias("outcome"))


def count_outcomes(rows: DataFrame, dropped_rows: DataFrame) -> DataFrame:
    """Return `n_rows` per `plate` and `outcome`. The kept count is total minus dropped, which avoids revalidation."""
    kept_label = F.lit("kept")
    count_deltas = (
        dropped_rows.select("plate", "outcome", F.lit(1).alias("n_rows"))
        .union(dropped_rows.select("plate", kept_label, F.lit(-1)))
        .union(rows.select("plate", kept_label, F.lit(1)))
    )
    return (
        count_deltas.groupBy("plate", "outcome")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter("n_rows > 0")
    )


def audit_drug_names(rows: DataFrame, drug_meta: DataFrame) -> DataFrame:
    """Return `n_rows`, three normalized names and a metadata match flag (`has_meta`) for each raw `drug`."""
    return (
        rows.dropna(subset=["drug"])
        .groupBy("drug")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("clean_name", names.clean_drug("drug"))
        .withColumn("drug_key", names.drug_key("clean_name"))
        .withColumn("match_name", names.match_name("drug_key"))
        .transform(
            mark_listed,
            "drug_key",
            drug_meta.select(names.drug_key("drug")),
            "has_meta",
        )
    )


def approx_plate_profile(rows: DataFrame) -> DataFrame:
    """Return exact `n_rows` and approximate distinct counts per `plate`, using fixed-size HyperLogLog sketches."""

    def approx_distinct(value_hash: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, SKETCH_BITS))

    # Hash the names because the sketch skips empty strings. xxhash64 skips nulls, so handle those explicitly.
    metrics = {"n_drugs": "drug", "n_genes": "gene_name", "n_cell_lines": "cell_line"}
    measurement_hash = F.xxhash64(
        *[part for name in MEASUREMENT_KEY for part in (F.isnull(name), F.col(name))]
    )
    return rows.groupBy("plate").agg(
        F.count("*").alias("n_rows"),
        *[
            approx_distinct(F.when(F.isnotnull(name), F.xxhash64(name))).alias(alias)
            for alias, name in metrics.items()
        ],
        approx_distinct(measurement_hash).alias("n_measurements"),
    )


def approx_line_quantiles(rows: DataFrame) -> DataFrame:
    """Return `n_values` and five approximate quantiles of finite `lfc` per raw `cell_line` (0.01% rank error)."""
    valid_rows = rows.filter(F.col("cell_line").isNotNull() & is_finite("lfc"))
    quantiles = F.percentile_approx(
        "lfc", list(QUANTILE_LEVELS.values()), accuracy=10_000
    )
    return valid_rows.groupBy("cell_line").agg(
        F.count("*").alias("n_values"),
        *[quantiles[i].alias(name) for i, name in enumerate(QUANTILE_LEVELS)],
    )


def plate_progress(
    rows: DataFrame, plates: Sequence[int] = EXPECTED_PLATES
) -> DataFrame:
    """Return the row count, missing value count and latest export time per `plate` and UTC `export_day`."""
    export_day = F.date_from_unix_date(
        F.floor(F.unix_seconds("exported_at") / SECONDS_PER_DAY).cast("int")
    )
    daily_stats = rows.groupBy("plate", export_day.alias("export_day")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(nan_to_null("lfc").isNull()).alias("n_missing"),
        F.max("exported_at").alias("last_exported_at"),
    )
    return daily_stats.withColumn("expected", is_on_plates(plates))
