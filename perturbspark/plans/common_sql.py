"""DuckDB SQL builders for name normalization and statistics, shared by the reference queries.

These follow the textbook definitions directly and are not designed to scale.
"""

from __future__ import annotations

UNICODE_SPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

BLOCKED_LINES = "SELECT listed_name FROM curated_lists WHERE list_name = 'blocked_line'"
CODING_SYMBOLS = "SELECT symbol FROM gene_catalogue WHERE locus_group = 'protein-coding gene' AND symbol <> ''"
EXPRESSION_COLUMNS = (
    "drug, gene_name, lfc, cell_line, concentration, plate, n_cells_trt, n_cells_ctrl"
)


def _strip(text: str) -> str:
    return f"regexp_replace({text}, '^{UNICODE_SPACE_PATTERN}+|{UNICODE_SPACE_PATTERN}+$', '', 'g')"


def clean_drug(name: str) -> str:
    """Return a SQL expression that normalizes a drug name."""
    return rf"""
        upper({name}).replace('Α', 'ALPHA').replace('Β', 'BETA').replace('Γ', 'GAMMA')
            .replace('Δ', 'DELTA').replace('Λ', 'LAMBDA').replace('Ω', 'OMEGA')
            .regexp_replace('\s+', '_').replace(',', '_')"""


def clean_gene(name: str) -> str:
    """Return a SQL expression that normalizes a gene name."""
    return rf"upper(trim({name}, ' ')).regexp_replace('\s+', ' ')"


def clean_cell_line(name: str) -> str:
    """Return a SQL expression that normalizes a cell line name."""
    return f"{clean_gene(name)}.replace('/', '_')"


def drug_key(name: str) -> str:
    """Return a SQL expression for a drug's join key."""
    return f"trim(regexp_replace(replace(upper({_strip(name)}), ' ', '_'), '_+', '_', 'g'), '_')"


def match_name(name: str) -> str:
    """Return a SQL expression for a drug's match name."""
    base_name = rf"regexp_replace({name}, '{UNICODE_SPACE_PATTERN}*\(.*?\)', '', 'g').replace('_', ' ')"
    return f"upper({_strip(base_name)})"


def with_f_test_pval(query: str, f_stat: str, df_between: str, df_within: str) -> str:
    """Add `pval`, the F distribution's upper tail, using the continued fraction of the incomplete beta function."""
    return f"""
        SELECT * EXCLUDE (odds, flip, x, a, b, tail), if(flip, 1 - tail, tail) AS pval
        FROM (
            SELECT *, CASE WHEN x = 0 THEN 0 WHEN x > 0 THEN
                exp(lgamma(a + b) - lgamma(a) - lgamma(b) + a * ln(x) + b * ln(1 - x)) / a / list_reduce(
                    [CASE WHEN j % 2 = 0 THEN j // 2 * (b - j // 2) ELSE -(a + j // 2) * (a + b + j // 2) END
                        * x / (a + j - 1) / (a + j) FOR j IN range(200, 0, -1)],
                    lambda rest, term: 1 + term / rest, 1::DOUBLE)
                END AS tail
            FROM (
                SELECT *,
                    if({df_between} > 0 AND {df_within} > 0, ({f_stat}) * ({df_between}) / ({df_within}), NULL) AS odds,
                    odds < ({df_between} + 2) / ({df_within} + 2) AS flip,
                    if(flip, odds, 1) / (1 + odds) AS x,
                    if(flip, {df_between}, {df_within}) / 2 AS a,
                    if(flip, {df_within}, {df_between}) / 2 AS b
                FROM ({query})))"""


def with_padj(query: str, family: str = "NULL") -> str:
    """Add `padj`, the Benjamini-Hochberg adjustment of `pval`."""
    return f"""
        SELECT * EXCLUDE (scaled),
            if(pval IS NULL, NULL, min(scaled) OVER (PARTITION BY {family} ORDER BY pval DESC)) AS padj
        FROM (
            SELECT *, pval * count(pval) OVER (PARTITION BY {family})
                / count(pval) OVER (PARTITION BY {family} ORDER BY pval) AS scaled
            FROM ({query}))"""


def anova(query: str, group_cols: str) -> str:
    """Build a one-way ANOVA of `value` by `level`, returning `n_groups`, `n_values`, `f_stat` and `pval` per group."""
    stats_query = f"""
        SELECT {group_cols}, count(DISTINCT level) FILTER (value IS NOT NULL) AS n_groups, count(value) AS n_values,
            CASE WHEN n_groups < 2 THEN 0 WHEN bool_or(varies) THEN
                sum((level_mean - grand_mean) ^ 2) FILTER (value IS NOT NULL) / (n_groups - 1)
                / (sum((value - level_mean) ^ 2) / (n_values - n_groups))
            END AS f_stat
        FROM (
            SELECT *, avg(value) OVER (PARTITION BY {group_cols}) AS grand_mean, avg(value) OVER own AS level_mean,
                min(value) OVER own < max(value) OVER own AS varies
            FROM (SELECT {group_cols}, level, if(level IS NOT NULL AND isfinite(value), value, NULL) AS value FROM ({query}))
            WINDOW own AS (PARTITION BY {group_cols}, level))
        GROUP BY {group_cols}"""
    pval_query = with_f_test_pval(
        stats_query, "f_stat", "n_groups - 1", "n_values - n_groups"
    )
    return f"SELECT * REPLACE (if(n_groups < 2, 1, pval) AS pval) FROM ({pval_query})"


def welch(
    query: str, group_cols: str, label_a: str, label_b: str, having: str = "true"
) -> str:
    """Build Welch's t-test of `value` split by `is_first`, returning counts, means, `t_stat` and `pval` per group."""
    stats_query = f"""
        SELECT {group_cols},
            count(*) FILTER (is_first) AS n_{label_a}, count(*) FILTER (NOT is_first) AS n_{label_b},
            avg(value) FILTER (is_first) AS mean_{label_a}, avg(value) FILTER (NOT is_first) AS mean_{label_b},
            var_samp(value) FILTER (is_first) / n_{label_a} AS u,
            var_samp(value) FILTER (NOT is_first) / n_{label_b} AS v,
            CASE WHEN min(value) FILTER (is_first) < max(value) FILTER (is_first)
                OR min(value) FILTER (NOT is_first) < max(value) FILTER (NOT is_first)
            THEN (mean_{label_a} - mean_{label_b}) / sqrt(u + v) END AS t_stat
        FROM ({query}) GROUP BY {group_cols} HAVING {having}"""
    dof = f"(u + v) ^ 2 / (u ^ 2 / (n_{label_a} - 1) + v ^ 2 / (n_{label_b} - 1))"
    return f"SELECT * EXCLUDE (u, v) FROM ({with_f_test_pval(stats_query, 't_stat ^ 2', '1', dof)})"


def activity(signatures_query: str, group_cols: str) -> str:
    """Build a query for each regulator's `activity` and `pval` per group, from rows with a `gene` and a `value`.

    Every gene is paired with every regulator. Sorting first prevents this cross product from exhausting memory.
    """
    regulators_query = "SELECT list(DISTINCT {network: network, regulator: regulator}) FROM regulon_edges"
    stats_query = f"""
        WITH dense_network AS (
            SELECT target_gene AS gene, list({{network: network, regulator: regulator, weight: weight}}) AS edges
            FROM (
                SELECT target_gene, unnest(({regulators_query}), recursive := true)
                FROM (SELECT DISTINCT gene AS target_gene FROM ({signatures_query})))
            LEFT JOIN regulon_edges USING (network, regulator, target_gene)
            GROUP BY target_gene)
        SELECT {group_cols}, network, regulator, count(*) AS n_genes, count(weight) AS n_targets,
            if(min(value) < max(value) AND min(coalesce(weight, 0)) < max(coalesce(weight, 0)),
                corr(value, coalesce(weight, 0)), NULL) AS r,
            CASE WHEN r * r < 1 - 1e-12 THEN r * sqrt((n_genes - 2) / (1 - r * r)) END AS activity
        FROM (
            SELECT {group_cols}, value, unnest(edges, recursive := true)
            FROM (FROM ({signatures_query}) JOIN dense_network USING (gene) ORDER BY {group_cols}))
        GROUP BY {group_cols}, network, regulator HAVING n_targets >= 5"""
    return f"SELECT * EXCLUDE (r) FROM ({with_f_test_pval(stats_query, 'activity ^ 2', '1', 'n_genes - 2')})"


def fisher(total: str, successes: str, draws: str, overlap: str) -> str:
    """Return SELECT expressions for the `odds_ratio` and `pval` of a one-sided Fisher's exact test."""

    def log_choose(n: str, k: str) -> str:
        return f"(lgamma({n} + 1) - lgamma({k} + 1) - lgamma({n} - ({k}) + 1))"

    log_combinations = (
        log_choose(successes, "i")
        + " + "
        + log_choose(f"{total} - {successes}", f"{draws} - i")
    )
    n_neither = f"({total} - {successes} - {draws} + {overlap})"
    off_diagonal_product = f"(({draws} - {overlap}) * ({successes} - {overlap}))"
    return f"""
        CASE WHEN {n_neither} < 0 THEN NULL
            WHEN {off_diagonal_product} > 0 THEN {overlap} * {n_neither} / {off_diagonal_product}
            WHEN {overlap} * {n_neither} > 0 THEN 'infinity'::DOUBLE END AS odds_ratio,
        CASE WHEN {n_neither} >= 0 THEN least(1, list_sum([
            exp({log_combinations} - {log_choose(total, draws)})
            FOR i IN range({overlap}, least({successes}, {draws}) + 1)])) END AS pval"""


def box_stats(query: str, group_cols: str, extra_aggs: str = "") -> str:
    """Build a query for `n_values`, any `extra_aggs` and the box plot statistics of `value` per group."""
    return f"""
        SELECT {group_cols}, count(*) AS n_values, {extra_aggs} q1, median, q3,
            min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
            count(*) FILTER (NOT inside) AS n_outliers
        FROM (
            SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
            FROM (
                SELECT *, quantile_cont(value, 0.25) OVER own AS q1, quantile_cont(value, 0.5) OVER own AS median,
                    quantile_cont(value, 0.75) OVER own AS q3
                FROM ({query}) WINDOW own AS (PARTITION BY {group_cols})))
        GROUP BY {group_cols}, q1, median, q3"""


def extremes(query: str, id_col: str, value_col: str) -> str:
    """Build a query for the top ten and bottom ten rows per factor, ranked by `value_col`."""
    return f"""
        SELECT factor, side, (row_number() OVER inwards)::INT AS place, {id_col}, {value_col}
        FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM ({query}) WHERE {value_col} IS NOT NULL)
        WINDOW inwards AS (PARTITION BY factor, side ORDER BY if(side = 'top', -{value_col}, {value_col}), {id_col})
        QUALIFY place <= 10"""
