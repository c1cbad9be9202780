"""DuckDB reference queries for the preparation jobs."""

from perturbspark.plans.common_sql import (
    BLOCKED_LINES,
    CODING_SYMBOLS,
    EXPRESSION_COLUMNS,
    clean_cell_line,
    clean_drug,
    clean_gene,
)

MAPPED_SYMBOL = "coalesce((SELECT mapped_symbol FROM gene_id_map WHERE problematic_id = gene_name), gene_name)"


def normalize_rows(source_sql: str) -> str:
    """Build a query that cleans names, keeps all columns, and drops blocked lines and rows missing `lfc` or `cell_line`."""
    return f"""
        SELECT * FROM (
            SELECT * REPLACE ({clean_drug("drug")} AS drug, {clean_gene("gene_name")} AS gene_name,
                {clean_cell_line("cell_line")} AS cell_line)
            FROM ({source_sql}))
        WHERE lfc IS NOT NULL AND cell_line IS NOT NULL AND cell_line NOT IN ({BLOCKED_LINES})"""


def _to_tidy(source_sql: str) -> str:
    decimal_expr = r"regexp_replace(concentration::VARCHAR::DECIMAL(38, 20)::VARCHAR, '(\.\d+?)0*$', '\1')"
    dose_expr = f"if(contains(concentration::VARCHAR, 'e'), {decimal_expr}, concentration::VARCHAR)"
    return f"""
        SELECT gene_name AS gene, try_cast(lfc AS FLOAT) AS lfc, replace(cell_line, '/', '_') AS cell_line,
            concat(drug, '_', {dose_expr}, '_', plate) AS sample_key,
            plate::VARCHAR AS plate, drug, concentration
        FROM ({source_sql}) AS raw WHERE gene_name <> '' AND raw.lfc IS NOT NULL"""


PROTEIN_CODING_ROWS = f"""
    SELECT {EXPRESSION_COLUMNS}
    FROM (SELECT * REPLACE ({MAPPED_SYMBOL} AS gene_name) FROM diff_expression)
    WHERE gene_name IN ({CODING_SYMBOLS})"""

NORMALIZED_ROWS = normalize_rows(f"SELECT {EXPRESSION_COLUMNS} FROM diff_expression")

TIDY_RAW_ROWS = _to_tidy("FROM diff_expression")

TIDY_ATLAS = _to_tidy(
    normalize_rows(f"FROM ({PROTEIN_CODING_ROWS}) WHERE plate BETWEEN 1 AND 14")
)
