"""DuckDB reference queries for the annotation jobs."""

from perturbspark.plans.common_sql import drug_key, extremes

_FACTOR_NUMBERS = range(1, 31)


def _pivot_cell(value_col: str, factor_number: int) -> str:
    return f"max({value_col}) FILTER (factor = 'Factor{factor_number}' AND NOT isnan({value_col}))"


def _pivot_factors(relation: str, row_key: str, value_col: str) -> str:
    columns = ", ".join(
        f"{_pivot_cell(value_col, number)} AS factor{number}"
        for number in _FACTOR_NUMBERS
    )
    return f"SELECT {row_key}, {columns} FROM {relation} GROUP BY ALL"


WEIGHT_VECTORS = f"""
    SELECT cell_line, gene, [{", ".join(_pivot_cell("weight", number) for number in _FACTOR_NUMBERS)}] AS weights
    FROM factor_weights GROUP BY ALL"""

SCORES_BY_DRUG = f"""
    SELECT sample_key, factor, if(isnan(score), NULL, score) AS score, {drug_key("head")} AS drug,
        suffixes[2] AS concentration, suffixes[3] AS plate
    FROM (
        SELECT *, regexp_replace(sample_key, '(_[^_]*){{1,2}}$', '') AS head,
            split(substr(sample_key, length(head) + 1), '_') AS suffixes
        FROM factor_scores)"""

_SCORES_WITH_METADATA = f"""
    SELECT * FROM ({SCORES_BY_DRUG})
    LEFT JOIN (
        SELECT DISTINCT ON (drug) drug, moa_fine, moa_broad
        FROM (SELECT * REPLACE ({drug_key("drug")} AS drug) FROM drug_meta) ORDER BY entry_no
    ) USING (drug)"""

ANNOTATED_SCORES = f"""
    SELECT sample_key, factor, score, drug,
        coalesce(concentration, 'unknown') AS concentration, coalesce(plate, 'unknown') AS plate,
        coalesce(moa_fine, 'unknown') AS moa_fine, coalesce(moa_broad, 'unknown') AS moa_broad
    FROM ({_SCORES_WITH_METADATA})"""

_MEAN_WEIGHTS = """
    SELECT gene, factor, avg(w.weight) FILTER (isfinite(w.weight)) AS weight,
        count(*) FILTER (isfinite(w.weight)) AS n_lines
    FROM factor_weights AS w
    WHERE gene IN (SELECT gene FROM factor_weights WHERE cell_line = (SELECT min(cell_line) FROM factor_weights))
    GROUP BY ALL"""

CONSENSUS_WEIGHTS = (
    f"SELECT * FROM ({_MEAN_WEIGHTS}) QUALIFY sum(n_lines) OVER (PARTITION BY gene) > 0"
)

CONSENSUS_MATRIX = _pivot_factors(f"({CONSENSUS_WEIGHTS})", "gene", "weight")

SCORE_MATRIX = _pivot_factors("factor_scores", "sample_key", "score")

BUNDLE_QUALITY = f"""
    SELECT (SELECT count(DISTINCT sample_key) FROM factor_scores) AS n_samples,
        (SELECT count(DISTINCT factor) FROM factor_scores) AS n_factors,
        (SELECT count(DISTINCT cell_line) FROM factor_weights) AS n_cell_lines,
        (SELECT count(DISTINCT sample_key) FROM ({_SCORES_WITH_METADATA}) WHERE moa_fine IS NULL) AS n_samples_without_moa,
        count(*) FILTER (n_weights = 0) AS n_genes_without_data,
        count(*) FILTER (n_weights > 0) AS n_genes,
        count(*) FILTER (n_zeros = (SELECT count(DISTINCT factor) FROM factor_weights)) AS n_genes_all_zero
    FROM (
        SELECT sum(n_lines) AS n_weights, count(*) FILTER (weight = 0) AS n_zeros
        FROM ({_MEAN_WEIGHTS}) GROUP BY gene)"""

DRUG_MEAN_SCORES = f"""
    SELECT drug, factor, avg(score) AS mean_score, count(*) AS n_samples
    FROM ({SCORES_BY_DRUG}) WHERE isfinite(score) GROUP BY ALL"""

EXTREME_DRUGS = extremes(DRUG_MEAN_SCORES, "drug", "mean_score")

EXTREME_GENES = extremes(CONSENSUS_WEIGHTS, "gene", "weight")

CELL_LINE_AGREEMENT = f"""
    SELECT cell_line, factor, count(own) AS n_genes, sqrt(avg(own * own)) AS rms_weight,
        if(min(own) < max(own) AND min(shared) < max(shared), corr(own, shared), NULL) AS correlation
    FROM (
        SELECT cell_line, factor, if(isfinite(line.weight + mean.weight), line.weight, NULL) AS own,
            if(own IS NULL, NULL, mean.weight) AS shared
        FROM factor_weights AS line LEFT JOIN ({CONSENSUS_WEIGHTS}) AS mean USING (gene, factor))
    GROUP BY ALL"""
