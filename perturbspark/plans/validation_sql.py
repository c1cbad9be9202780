"""DuckDB reference queries for the validation jobs, excluding results that require an iterative fit."""

from perturbspark.plans.annotation_sql import SCORES_BY_DRUG
from perturbspark.plans.common_sql import box_stats, match_name, welch, with_padj

DEPENDENCY_COHORTS = """
    SELECT model_id, len([p FOR p IN [kovr[1], wexl[1]] || tuld IF p > 0.5 AND NOT isnan(p)]) > 0 AS dependent,
        lineage, subtype, primary_disease, molecular_subtype, sub_subtype
    FROM (
        SELECT model_id, [*COLUMNS('^kovr1')] AS kovr, [*COLUMNS('^wexl1')] AS wexl, [*COLUMNS('^tuld[124]')] AS tuld
        FROM gene_dependency)
    JOIN cell_models USING (model_id)"""

DISEASE_COHORTS = f"""
    SELECT primary_disease,
        coalesce(list(model_id ORDER BY model_id) FILTER (dependent), []) AS dependent_lines,
        coalesce(list(model_id ORDER BY model_id) FILTER (NOT dependent), []) AS independent_lines,
        count(*) FILTER (dependent) AS n_dep, count(*) FILTER (NOT dependent) AS n_nodep,
        n_dep >= 15 AND n_nodep >= 15 AS powered
    FROM ({DEPENDENCY_COHORTS}) WHERE primary_disease IS NOT NULL GROUP BY primary_disease"""

_SCREEN_CELLS = """
    SELECT * FROM viability_matrix UNPIVOT (lfc FOR model_id IN (COLUMNS(* EXCLUDE (compound_id))))
    WHERE NOT isnan(lfc)"""

_DEPENDENCY_CELLS = """
    SELECT * FROM gene_dependency UNPIVOT (probability FOR gene_column IN (COLUMNS(* EXCLUDE (model_id))))
    WHERE NOT isnan(probability)"""

VIABILITY_SCREEN = f"""
    SELECT DISTINCT compound_id, model_id, lfc, split(full_name, '_')[1] AS cell_line, drug_name, moa
    FROM ({_SCREEN_CELLS})
    JOIN (SELECT DISTINCT ON (compound_id) * FROM compounds ORDER BY entry_no) USING (compound_id)
    LEFT JOIN cell_models USING (model_id)"""

COHORT_SCREEN_COVERAGE = f"""
    WITH screened AS (SELECT DISTINCT model_id FROM ({VIABILITY_SCREEN}))
    SELECT cohort, count(model_id) AS n_lines, count(*) FILTER (model_id IN (FROM screened)) AS n_screened,
        (SELECT count(*) FROM screened) AS n_screen_lines
    FROM (VALUES ('dependent', true), ('independent', false)) AS cohorts (cohort, dependent)
    LEFT JOIN ({DEPENDENCY_COHORTS}) USING (dependent)
    GROUP BY cohort"""

DRUG_SCREEN_MATCHES = f"""
    SELECT drug, match_name, list_sort(list_distinct(list(compound_id))) AS compound_ids,
        count(lfc) AS n_values, count(DISTINCT model_id) AS n_lines
    FROM (SELECT DISTINCT drug, {match_name("drug")} AS match_name FROM ({SCORES_BY_DRUG}))
    LEFT JOIN (SELECT *, {match_name("drug_name")} AS match_name FROM ({VIABILITY_SCREEN})) USING (match_name)
    GROUP BY ALL"""

RESPONSES = f"""
    SELECT primary_disease, {match_name("drug_name")} AS drug, model_id, lfc AS value,
        model_id IN (SELECT model_id FROM ({DEPENDENCY_COHORTS}) WHERE dependent) AS dependent
    FROM ({VIABILITY_SCREEN}) JOIN cell_models USING (model_id)
    WHERE isfinite(lfc) AND drug_name IS NOT NULL
        AND primary_disease IN (SELECT primary_disease FROM ({DISEASE_COHORTS}) WHERE powered)"""

SELECTIVITY = f"""
    SELECT primary_disease, drug,
        count(DISTINCT model_id) FILTER (dependent) AS n_dep,
        count(DISTINCT model_id) FILTER (NOT dependent) AS n_nodep,
        median(value) FILTER (dependent) AS median_dep, median(value) FILTER (NOT dependent) AS median_nodep,
        (median_dep - median_nodep) / (abs(median_nodep) + 0.1) AS selectivity_index
    FROM ({RESPONSES}) GROUP BY primary_disease, drug"""

VIABILITY_BOX_STATS = box_stats(
    f"SELECT *, if(dependent, 'dependent', 'independent') AS cohort FROM ({RESPONSES})",
    "primary_disease, drug, cohort",
    "count(DISTINCT model_id) AS n_lines,",
)

_MARKER_VALUES = f"""
    SELECT compound_id, gene_column, value, probability > 0.5 AS is_first
    FROM (SELECT compound_id, model_id, avg(lfc) AS value FROM ({_SCREEN_CELLS}) WHERE isfinite(lfc) GROUP BY ALL)
    JOIN ({_DEPENDENCY_CELLS}) USING (model_id)"""
MARKER_SCAN = with_padj(
    welch(
        _MARKER_VALUES,
        "compound_id, gene_column",
        "dep",
        "nodep",
        "n_dep >= 15 AND n_nodep >= 15",
    ),
    "gene_column",
)
