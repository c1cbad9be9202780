"""DuckDB reference queries for the final output of the streaming jobs that have no batch counterpart."""

REPEATED_MEASUREMENTS = """
    SELECT drug, concentration, plate, cell_line, gene_name, count(*) AS n_rows,
        count(DISTINCT lfc) FILTER (isfinite(lfc)) > 1 AS conflicting
    FROM diff_expression
    WHERE COLUMNS(['drug', 'concentration', 'plate', 'cell_line', 'gene_name']) IS NOT NULL
    GROUP BY ALL HAVING n_rows > 1"""

RAW_DRUG_GENE_MEANS = """
    SELECT drug, gene_name, count(*) AS n_values, avg(lfc) AS mean_lfc
    FROM diff_expression WHERE drug IS NOT NULL AND gene_name IS NOT NULL AND isfinite(lfc) GROUP BY ALL"""

PLATE_PROGRESS = """
    SELECT plate, make_timestamp(epoch_us(exported_at))::DATE AS export_day, count(*) AS n_rows,
        count(*) FILTER (lfc IS NULL OR isnan(lfc)) AS n_missing, max(exported_at) AS last_exported_at,
        (plate BETWEEN 1 AND 14) IS TRUE AS expected
    FROM diff_expression GROUP BY ALL"""
