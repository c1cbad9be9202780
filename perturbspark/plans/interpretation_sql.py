"""DuckDB reference queries for the interpretation jobs."""

from perturbspark.plans.annotation_sql import (
    ANNOTATED_SCORES,
    CONSENSUS_WEIGHTS,
    EXTREME_DRUGS,
)
from perturbspark.plans.common_sql import activity, anova, fisher, welch, with_padj

_FINITE_SCORES = f"SELECT * FROM ({ANNOTATED_SCORES}) WHERE isfinite(score)"

_COVARIATE_LEVELS = f"""
    SELECT unnest(['plate', 'drug', 'moa_fine', 'concentration']) AS covariate, factor,
        unnest([plate, drug, moa_fine, concentration]) AS level, score AS value
    FROM ({ANNOTATED_SCORES})"""
BATCH_EFFECTS = f"""
    SELECT covariate, factor, round_even(f_stat, 4) AS f_stat, pval, padj,
        if(padj < 0.05, 'Significative', 'No significative') AS verdict
    FROM ({with_padj(anova(_COVARIATE_LEVELS, "covariate, factor"), "covariate")})"""

_MECHANISM_VS_REST = f"""
    SELECT factor, tested.moa_fine, score AS value, tested.moa_fine = scored.moa_fine AS is_first
    FROM (SELECT DISTINCT factor, moa_fine FROM ({_FINITE_SCORES}) WHERE moa_fine <> 'unknown') AS tested
    JOIN ({_FINITE_SCORES}) AS scored USING (factor)"""
MECHANISM_ASSOCIATION = with_padj(
    welch(_MECHANISM_VS_REST, "factor, moa_fine", "moa", "rest")
)

MECHANISM_ENRICHMENT = with_padj(f"""
    WITH drugs AS (SELECT DISTINCT factor, drug, moa_fine FROM ({_FINITE_SCORES})), ends AS ({EXTREME_DRUGS})
    SELECT *, {fisher("n_universe", "n_moa", "n_selected", "n_overlap")}
    FROM (
        SELECT factor, side, moa_fine, n_universe, n_moa, n_selected, coalesce(n_both, 0) AS n_overlap
        FROM (SELECT factor, moa_fine, count(*) AS n_moa FROM drugs WHERE moa_fine <> 'unknown' GROUP BY ALL)
        JOIN (SELECT factor, count(*) AS n_universe FROM drugs GROUP BY ALL) USING (factor)
        JOIN (SELECT factor, side, count(*) AS n_selected FROM ends GROUP BY ALL) USING (factor)
        LEFT JOIN (
            SELECT factor, side, moa_fine, count(*) AS n_both FROM ends JOIN drugs USING (factor, drug) GROUP BY ALL
        ) USING (factor, side, moa_fine))""")

_CONSENSUS_SIGNATURES = f"""
    SELECT factor, gene, weight AS value FROM ({CONSENSUS_WEIGHTS}) WHERE weight IS NOT NULL
    QUALIFY bool_or(weight <> 0) OVER (PARTITION BY gene)"""
REGULATOR_ACTIVITY = with_padj(activity(_CONSENSUS_SIGNATURES, "factor"), "network")

_LINE_SIGNATURES = """
    SELECT cell_line, factor, gene, weight AS value FROM factor_weights WHERE isfinite(weight)
    QUALIFY bool_or(weight <> 0) OVER (PARTITION BY cell_line, gene)"""
REGULATOR_ACTIVITY_BY_LINE = with_padj(
    activity(_LINE_SIGNATURES, "cell_line, factor"), "cell_line, network"
)

FACTOR_PROFILES = f"""
    SELECT factor, coalesce(n_pathways, 0) AS n_pathways, coalesce(n_regulators, 0) AS n_regulators,
        top_pathway, top_regulator, coalesce(found, []) AS mechanisms,
        CASE len(mechanisms) WHEN 0 THEN 'none' WHEN 1 THEN 'single' ELSE 'multiple' END AS moa_class
    FROM (SELECT factor FROM factor_scores UNION SELECT factor FROM factor_weights)
    LEFT JOIN (
        SELECT factor,
            count(*) FILTER (network = 'pathway') AS n_pathways, count(*) FILTER (network = 'tf') AS n_regulators,
            first(regulator ORDER BY abs(activity) DESC, regulator) FILTER (network = 'pathway') AS top_pathway,
            first(regulator ORDER BY abs(activity) DESC, regulator) FILTER (network = 'tf') AS top_regulator
        FROM ({REGULATOR_ACTIVITY}) WHERE padj < 0.05 GROUP BY ALL
    ) USING (factor)
    LEFT JOIN (
        SELECT factor, list(moa_fine ORDER BY moa_fine) AS found
        FROM ({MECHANISM_ASSOCIATION}) WHERE padj < 0.05 GROUP BY ALL
    ) USING (factor)"""
