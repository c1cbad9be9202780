"""DuckDB reference queries for the expression jobs."""

from perturbspark.plans.common_sql import (
    activity,
    anova,
    box_stats,
    welch,
    with_f_test_pval,
    with_padj,
)
from perturbspark.plans.preparation_sql import TIDY_ATLAS

_DRUG_VALUES = "SELECT *, gene_name AS gene, lfc AS value FROM diff_expression WHERE isfinite(lfc) AND drug IS NOT NULL"
_DRUG_GENE_VALUES = f"{_DRUG_VALUES} AND gene_name IS NOT NULL"

DRUG_GENE_MEANS = f"""
    SELECT drug, gene, avg(lfc::DOUBLE) AS mean_lfc, count(*) AS n_values
    FROM ({TIDY_ATLAS}) WHERE drug IS NOT NULL AND isfinite(lfc) GROUP BY ALL"""

_PROFILE = "drug, concentration, plate, cell_line"
_PROFILES = f"""
    SELECT {_PROFILE}, gene, avg(value) AS value FROM ({_DRUG_GENE_VALUES})
    WHERE concentration IS NOT NULL AND plate IS NOT NULL AND cell_line IS NOT NULL GROUP BY ALL"""
PROFILE_REGULATOR_ACTIVITY = f"SELECT * EXCLUDE (network) FROM ({activity(_PROFILES, _PROFILE)}) WHERE network = 'tf'"

_SIGNATURES = (
    f"SELECT drug, gene, avg(value) AS value FROM ({_DRUG_GENE_VALUES}) GROUP BY ALL"
)
DRUG_PATHWAY_ACTIVITY = with_padj(
    f"""SELECT drug, regulator AS pathway, n_genes, n_targets, activity, pval
        FROM ({activity(_SIGNATURES, "drug")}) WHERE network = 'pathway'""",
    "pathway",
)

_COVARIATE_LEVELS = """
    SELECT cell_line, gene_name, unnest(['plate', 'concentration']) AS covariate,
        unnest([plate::DOUBLE, concentration::DOUBLE]) AS level, lfc AS value
    FROM diff_expression WHERE cell_line IS NOT NULL AND gene_name IS NOT NULL AND isfinite(lfc)"""
GENE_BATCH_ANOVA = with_padj(
    anova(_COVARIATE_LEVELS, "cell_line, gene_name, covariate"), "covariate"
)

_DRUG_VS_REST = f"""
    SELECT tested.drug, gene_name, value, tested.drug = measured.drug AS is_first
    FROM (SELECT DISTINCT drug, gene_name FROM ({_DRUG_GENE_VALUES})) AS tested
    JOIN ({_DRUG_GENE_VALUES}) AS measured USING (gene_name)"""
DRUG_GENE_SIGNATURES = with_padj(
    welch(_DRUG_VS_REST, "drug, gene_name", "drug", "rest")
)

DRUG_LFC_BOX_STATS = f"""
    SELECT drug, n_values, q1, median, q3, q98, whisker_low, whisker_high, n_outliers
    FROM ({box_stats(_DRUG_VALUES, "drug", "quantile_cont(value, 0.98) AS q98,")})"""

_DOSE_REGRESSIONS = f"""
    SELECT drug, gene, count(DISTINCT x) AS n_doses, count(*) AS n_values,
        if(min(y) = max(y), 0, regr_slope(y, x)) AS slope, avg(y) - slope * avg(x) AS intercept,
        regr_syy(y, x) - slope * regr_sxy(y, x) AS residual,
        CASE WHEN n_values > 2 AND residual > 1e-9 * sum(y * y)
            THEN slope / sqrt(residual / (n_values - 2) / regr_sxx(y, x)) END AS t_stat
    FROM (
        SELECT drug, gene, log10(concentration::DOUBLE) AS x, lfc::DOUBLE AS y FROM ({TIDY_ATLAS})
        WHERE drug IS NOT NULL AND isfinite(lfc) AND isfinite(concentration) AND concentration > 0)
    GROUP BY drug, gene HAVING n_doses > 1"""

DOSE_TRENDS = with_padj(
    f"SELECT * EXCLUDE (residual) FROM ({with_f_test_pval(_DOSE_REGRESSIONS, 't_stat ^ 2', '1', 'n_values - 2')})",
    "drug",
)

PLATE_CONCORDANCE = f"""
    WITH profiles AS (
        SELECT drug, concentration, cell_line, plate::INT AS plate, gene, avg(lfc::DOUBLE) AS value
        FROM ({TIDY_ATLAS}) WHERE drug IS NOT NULL AND isfinite(concentration) AND isfinite(lfc) GROUP BY ALL)
    SELECT drug, concentration, cell_line, a.plate AS plate_a, b.plate AS plate_b, count(*) AS n_genes,
        avg(b.value - a.value) AS mean_difference, sqrt(avg((b.value - a.value) ^ 2)) AS rms_difference,
        if(n_genes > 2 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
            AS correlation
    FROM profiles AS a JOIN profiles AS b USING (drug, concentration, cell_line, gene)
    WHERE a.plate < b.plate GROUP BY drug, concentration, cell_line, plate_a, plate_b"""
