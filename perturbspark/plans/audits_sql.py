"""DuckDB reference queries for the exact (non-approximate) audit jobs."""

from perturbspark.plans.common_sql import (
    BLOCKED_LINES,
    CODING_SYMBOLS,
    clean_cell_line,
    clean_drug,
    drug_key,
    match_name,
)
from perturbspark.plans.preparation_sql import (
    MAPPED_SYMBOL,
    NORMALIZED_ROWS,
    TIDY_ATLAS,
)

CELL_LINE_COVERAGE = f"""
    SELECT cell_line, count(*) AS n_rows, sum(n_cells_trt + n_cells_ctrl)::BIGINT AS total_cells,
        if(cell_line IN ({BLOCKED_LINES}), 'REMOVED (Manual)', 'ACCEPTED') AS status
    FROM (SELECT * REPLACE ({clean_cell_line("cell_line")} AS cell_line) FROM diff_expression)
    GROUP BY cell_line"""

DATASET_REPORT = f"""
    SELECT count(*) AS n_rows, count(DISTINCT cell_line) AS n_cell_lines, count(DISTINCT drug) AS n_drugs,
        coalesce(list(DISTINCT cell_line ORDER BY cell_line), []) AS cell_lines
    FROM ({NORMALIZED_ROWS})"""

DUPLICATE_ROW_COUNT = """
    SELECT count(*) AS n_rows, count(*) FILTER (copy_no > 1) AS n_duplicates
    FROM (
        SELECT row_number() OVER (
            PARTITION BY coalesce(gene_name, ''), coalesce(cell_line, ''), coalesce(drug, ''), concentration, plate
        ) AS copy_no
        FROM diff_expression)"""

DUPLICATE_TIDY_KEYS = f"""
    SELECT sample_key, cell_line, gene, count(*) AS n_rows FROM ({TIDY_ATLAS}) GROUP BY ALL HAVING n_rows > 1"""

TIDY_PROFILE = f"""
    SELECT count(*) AS n_rows, count(DISTINCT sample_key) AS n_samples, count(DISTINCT gene) AS n_genes,
        count(DISTINCT cell_line) AS n_cell_lines, count(DISTINCT plate) AS n_plates,
        count(DISTINCT drug) AS n_drugs, count(DISTINCT concentration) AS n_concentrations
    FROM ({TIDY_ATLAS})"""

GENE_NAME_OUTCOMES = f"""
    SELECT gene_name, mapped_symbol IS NOT NULL AS remapped, coalesce(mapped_symbol, gene_name) AS symbol,
        CASE WHEN coalesce(symbol, '') = '' THEN 'blank'
            WHEN symbol IN ({CODING_SYMBOLS}) THEN 'kept'
            WHEN symbol IN (SELECT symbol FROM gene_catalogue) THEN 'not_coding'
            ELSE 'uncatalogued' END AS fate,
        n_rows
    FROM (SELECT gene_name, count(*) AS n_rows FROM diff_expression GROUP BY ALL)
    LEFT JOIN gene_id_map ON gene_name = problematic_id"""

CLEANING_LOSSES = f"""
    SELECT plate, outcome, count(*) AS n_rows
    FROM (
        SELECT plate, CASE
            WHEN (plate BETWEEN 1 AND 14) IS NOT TRUE THEN 'unexpected_plate'
            WHEN ({MAPPED_SYMBOL} IN ({CODING_SYMBOLS})) IS NOT TRUE THEN 'gene_not_coding'
            WHEN cell_line IS NULL THEN 'no_cell_line'
            WHEN {clean_cell_line("cell_line")} IN ({BLOCKED_LINES}) THEN 'blocked_line'
            WHEN lfc IS NULL THEN 'no_value'
            ELSE 'kept' END AS outcome
        FROM diff_expression)
    GROUP BY ALL"""

DRUG_NAME_FORMS = f"""
    SELECT drug, n_rows, {clean_drug("drug")} AS clean_name, {drug_key("clean_name")} AS drug_key,
        {match_name("drug_key")} AS match_name,
        (drug_key IN (SELECT {drug_key("drug")} FROM drug_meta)) IS TRUE AS has_meta
    FROM (SELECT drug, count(*) AS n_rows FROM diff_expression WHERE drug IS NOT NULL GROUP BY ALL)"""
