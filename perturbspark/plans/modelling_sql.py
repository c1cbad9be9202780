"""DuckDB reference queries for the factor model input."""

from perturbspark.plans.preparation_sql import TIDY_ATLAS

OBSERVED_CELLS = f"""
    SELECT sample_key, cell_line, gene, avg(lfc::DOUBLE) AS observed
    FROM ({TIDY_ATLAS}) WHERE isfinite(lfc) GROUP BY ALL"""

SCALED_CELLS = f"""
    SELECT *, coalesce(centered / nullif(stddev_pop(centered) OVER (PARTITION BY cell_line), 0), 0) AS scaled
    FROM (
        SELECT sample_key, cell_line, gene,
            if(min(observed) OVER own = max(observed) OVER own, 0, observed - avg(observed) OVER own) AS centered
        FROM ({OBSERVED_CELLS}) WINDOW own AS (PARTITION BY cell_line, gene))"""
