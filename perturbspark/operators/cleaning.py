"""Clean raw expression rows and convert them to the tidy table.

Every step is a row-level transformation or a lookup join, so the pipeline does not shuffle measurements
and supports both batch and streaming input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perturbspark.errors import InvalidInputError
from perturbspark.functions import names
from perturbspark.functions.numbers import safe_float
from perturbspark.operators.joins import exclude_values, keep_listed, broadcast_if_small
from perturbspark.settings import DEFAULT_STUDY_SETTINGS, EXPECTED_PLATES, StudySettings
from perturbspark.sources.schemas import EXPRESSION

PROTEIN_CODING = "protein-coding gene"


def get_curated_list(curated_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the entries of the named curated list as a single-column DataFrame."""
    return curated_lists.filter(F.col("list_name") == list_name).select("listed_name")


def is_on_plates(plates: Sequence[int]) -> Column:
    """Return a non-null boolean column indicating whether `plate` is in `plates`."""
    return F.col("plate").isNotNull() & F.col("plate").isin(*plates)


def select_plates(
    shards: DataFrame, plates: Sequence[int] = EXPECTED_PLATES
) -> DataFrame:
    """Filter to the given plates and select the eight expression columns.

    A 64-bit `plate` is cast to int only after filtering, to preserve predicate pushdown.
    """
    return (
        shards.filter(is_on_plates(plates))
        .withColumn("plate", F.col("plate").cast("int"))
        .select(EXPRESSION.names)
    )


def catalogue_symbols(
    catalogue: DataFrame, locus_group: str = PROTEIN_CODING
) -> DataFrame:
    """Return the catalogue's non-empty `symbol` values for a locus group. The result may contain duplicates."""
    return catalogue.filter(
        (F.col("locus_group") == locus_group) & (F.col("symbol") != "")
    ).select("symbol")


def require_symbols(symbols: DataFrame) -> DataFrame:
    """Validate that `symbols` is not empty, since an empty list would silently drop every measurement."""
    if symbols.isEmpty():
        raise InvalidInputError("the gene catalogue has no protein-coding symbol")
    return symbols


def remap_ids(
    rows: DataFrame, id_map: DataFrame, column: str = "gene_name"
) -> DataFrame:
    """Replace each `problematic_id` with its `mapped_symbol`, non-recursively. Unmatched names are unchanged."""
    joined = rows.join(id_map, F.col(column) == F.col("problematic_id"), "left")
    return joined.withColumn(column, F.coalesce("mapped_symbol", column)).select(
        rows.columns
    )


def normalize_names(
    rows: DataFrame, settings: StudySettings = DEFAULT_STUDY_SETTINGS
) -> DataFrame:
    """Normalize the `drug`, `gene_name` and `cell_line` values."""
    return rows.withColumns(
        {
            "drug": names.clean_drug("drug", settings.all_gaps, settings.all_greek),
            "gene_name": names.clean_gene("gene_name", settings.all_gaps),
            "cell_line": names.clean_cell_line("cell_line", settings.all_gaps),
        }
    )


def normalize(
    rows: DataFrame,
    blocked_lines: DataFrame,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> DataFrame:
    """Normalize names and drop rows with a null `lfc` or a null or blocked `cell_line`.

    NaN values are retained. The blocklist must contain normalized names.
    """
    valid_rows = rows.filter(F.col("lfc").isNotNull() & F.col("cell_line").isNotNull())
    return exclude_values(
        normalize_names(valid_rows, settings), "cell_line", blocked_lines
    )


def clean_preserving_columns(
    rows: DataFrame,
    id_map: DataFrame,
    symbols: DataFrame,
    blocked_lines: DataFrame,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> DataFrame:
    """Apply `remap_ids`, the `symbols` filter and `normalize`, preserving extra columns without name collisions."""
    required = ("drug", "gene_name", "cell_line", "lfc")
    packed = rows.select(*required, F.struct("*").alias("row"))
    cleaned = normalize(
        keep_listed(remap_ids(packed, id_map), "gene_name", symbols),
        blocked_lines,
        settings,
    )
    return cleaned.select(
        [
            name if name in required else F.col("row")[name].alias(name)
            for name in rows.columns
        ]
    )


def to_tidy(rows: DataFrame) -> DataFrame:
    """Convert expression rows with a non-empty gene name and non-null `lfc` to the factor model's input schema."""
    valid_rows = rows.filter((F.col("gene_name") != "") & F.col("lfc").isNotNull())
    formatted = valid_rows.withColumns(
        {"gene": F.col("gene_name"), "cell_line": names.replace_slashes("cell_line")}
    )
    return _select_tidy_columns(formatted)


def _select_tidy_columns(rows: DataFrame) -> DataFrame:
    if dict(rows.dtypes)["concentration"] != "float":
        rows = rows.withColumn("concentration", safe_float("concentration"))
    return rows.select(
        "gene",
        safe_float("lfc").alias("lfc"),
        "cell_line",
        names.sample_key("drug", "concentration", "plate").alias("sample_key"),
        F.col("plate").cast("string"),
        "drug",
        "concentration",
    )


def build_gene_lookup(
    id_map: DataFrame, symbols: DataFrame, all_gaps: bool = False
) -> DataFrame:
    """Build a lookup from raw `gene_name` to normalized `gene` for names that are in `symbols` after remapping.

    Names are matched before they are upper-cased, since real symbols can be mixed-case.
    """
    symbol = F.col("symbol")
    direct = exclude_values(symbols, "symbol", id_map.select("problematic_id")).select(
        symbol.alias("gene_name"), symbol
    )
    remapped = keep_listed(id_map, "mapped_symbol", symbols).select(
        "problematic_id", "mapped_symbol"
    )
    lookup = direct.union(remapped).filter(F.trim(symbol) != "").distinct()
    return lookup.select("gene_name", names.clean_gene(symbol, all_gaps).alias("gene"))


def prepare(
    shards: DataFrame,
    gene_lookup: DataFrame,
    blocked_lines: DataFrame,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> DataFrame:
    """Transform raw shards into the tidy table, using the lookup from `build_gene_lookup`.

    Equivalent to applying `select_plates`, `remap_ids`, the protein-coding filter, `normalize` and `to_tidy`
    in order, but the gene logic is precomputed per name, so each row needs only one gene lookup.
    """
    measurements = select_plates(shards, settings.plates).join(
        broadcast_if_small(gene_lookup), "gene_name"
    )
    return _select_tidy_columns(normalize(measurements, blocked_lines, settings))
