"""DuckDB reference queries for the prioritisation jobs."""

from perturbspark.plans.annotation_sql import ANNOTATED_SCORES, EXTREME_DRUGS
from perturbspark.plans.common_sql import (
    box_stats,
    drug_key,
    fisher,
    match_name,
    welch,
    with_padj,
)
from perturbspark.plans.interpretation_sql import REGULATOR_ACTIVITY
from perturbspark.plans.preparation_sql import TIDY_ATLAS

_PROGRAM_GENES = "('KOVR1', 'WEXL1', 'TULD1', 'TULD2', 'TULD4')"


def _welch_top_vs_bottom(query: str, group_cols: str) -> str:
    return welch(
        f"SELECT *, side = 'top' AS is_first FROM ({query})",
        group_cols,
        "top",
        "bottom",
        "n_top * n_bottom > 0",
    )


def _nominate_candidates(contrasts_query: str) -> str:
    return f"""
        SELECT drug, factor, regulator, side, place
        FROM ({contrasts_query}) JOIN ({EXTREME_DRUGS}) USING (factor)
        WHERE padj < 0.05 AND (side = 'top') = (mean_top < mean_bottom)"""


_ACTIVE_PAIRS = f"""
    SELECT factor, regulator, activity, pval, if(activity > 0, 'positive', 'negative') AS direction
    FROM ({REGULATOR_ACTIVITY}) WHERE network = 'tf' AND pval < 0.05"""
PROGRAM_FACTORS = f"{_ACTIVE_PAIRS} AND regulator IN {_PROGRAM_GENES}"

_KEYED_LFC = f"""
    SELECT {drug_key("tidy.drug")} AS drug, gene, lfc
    FROM ({TIDY_ATLAS}) AS tidy WHERE tidy.drug IS NOT NULL AND isfinite(lfc)"""
PROGRAM_LFC = f"{_KEYED_LFC} AND gene IN {_PROGRAM_GENES}"

_PAIR_VALUES = f"""
    SELECT factor, regulator, direction, side, drug, lfc::DOUBLE AS value
    FROM ({PROGRAM_FACTORS}) JOIN ({EXTREME_DRUGS}) USING (factor) JOIN ({PROGRAM_LFC}) USING (drug)
    WHERE gene = regulator"""

EXTREME_CONTRASTS = f"""
    WITH pair_values AS ({_PAIR_VALUES})
    SELECT factor, regulator, n_top, n_bottom, mean_top, mean_bottom, median_top, median_bottom,
        mean_top - mean_bottom AS diff_mean, t_stat, pval, padj,
        CASE WHEN padj < 0.001 THEN '***' WHEN padj < 0.01 THEN '**' WHEN padj < 0.05 THEN '*' END AS stars
    FROM ({with_padj(_welch_top_vs_bottom("FROM pair_values", "factor, regulator"))})
    JOIN (
        SELECT factor, regulator, median(value) FILTER (side = 'top') AS median_top,
            median(value) FILTER (side = 'bottom') AS median_bottom
        FROM pair_values GROUP BY ALL
    ) USING (factor, regulator)"""

EXTREME_BOX_STATS = f"""
    WITH drug_means AS (
        SELECT factor, regulator, if(side = 'top', 'Positive extreme', 'Negative extreme') AS extreme,
            direction, drug, avg(value) AS value
        FROM ({_PAIR_VALUES})
        SEMI JOIN (FROM ({EXTREME_CONTRASTS}) WHERE padj < 0.05) USING (factor, regulator)
        GROUP BY ALL)
    SELECT * RENAME (n_values AS n_drugs)
    FROM ({box_stats("FROM drug_means", "factor, regulator, extreme, direction")})
    JOIN (SELECT factor, direction, quantile_cont(value, 0.98) AS panel_q98 FROM drug_means GROUP BY ALL)
    USING (factor, direction)"""

NOMINATIONS = _nominate_candidates(EXTREME_CONTRASTS)

CANDIDATES = f"""
    SELECT drug, count(*) AS n_hits, list_sort(list(factor || ':' || regulator)) AS pairs
    FROM ({NOMINATIONS}) GROUP BY ALL"""

CANDIDATE_SAMPLES = f"""
    SELECT DISTINCT sample_key, drug, moa_fine FROM ({ANNOTATED_SCORES}) SEMI JOIN ({NOMINATIONS}) USING (drug)"""

CANDIDATE_NAMES = f"SELECT DISTINCT {match_name('drug')} FROM ({NOMINATIONS})"

_ENRICHMENT_CTES = f"""
    WITH universe AS (SELECT DISTINCT {match_name("drug")} FROM ({PROGRAM_LFC})),
    selected AS ({CANDIDATE_NAMES}),
    known AS (
        SELECT modulator, modulator IN (FROM universe) AS in_universe,
            modulator IN (FROM universe INTERSECT FROM selected) AS recovered
        FROM (
            SELECT DISTINCT {match_name("listed_name")} AS modulator
            FROM curated_lists WHERE list_name = 'known_modulator'))"""

KNOWN_MODULATOR_OVERLAP = f"{_ENRICHMENT_CTES} SELECT * FROM known"

LITERATURE_ENRICHMENT = f"""
    {_ENRICHMENT_CTES}
    SELECT *, n_selected - a AS b, n_known - a AS c, n_universe - n_selected - c AS d,
        n_known * n_selected / nullif(n_universe, 0) AS expected_overlap,
        {fisher("n_universe", "n_known", "n_selected", "a")}
    FROM (
        SELECT (SELECT count(*) FROM universe) AS n_universe, (SELECT count(*) FROM selected) AS n_selected,
            count(*) FILTER (in_universe) AS n_known, count(*) FILTER (recovered) AS a
        FROM known)"""

_GENE_TESTS = _welch_top_vs_bottom(
    f"SELECT factor, gene, side, lfc::DOUBLE AS value FROM ({_KEYED_LFC}) JOIN ({EXTREME_DRUGS}) USING (drug)",
    "factor, gene",
)
GENE_CONTRASTS = with_padj(_GENE_TESTS)

_REGULATOR_GENE_TESTS = f"""
    SELECT * FROM (SELECT * RENAME (gene AS regulator) FROM ({_GENE_TESTS}))
    SEMI JOIN ({_ACTIVE_PAIRS}) USING (factor, regulator)"""
CANDIDATES_PER_REGULATOR = f"""
    SELECT regulator, drug, count(*) AS n_hits, list_sort(list(factor)) AS factors
    FROM ({_nominate_candidates(with_padj(_REGULATOR_GENE_TESTS))}) GROUP BY ALL"""
