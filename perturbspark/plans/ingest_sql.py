"""DuckDB reference query for plate ingestion."""

from perturbspark.plans.common_sql import EXPRESSION_COLUMNS

MERGED_PLATES = (
    f"SELECT {EXPRESSION_COLUMNS} FROM diff_expression WHERE plate BETWEEN 1 AND 14"
)
