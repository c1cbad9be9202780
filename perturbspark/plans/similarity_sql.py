"""DuckDB reference query for the drug similarity job."""

from perturbspark.plans.annotation_sql import ANNOTATED_SCORES, DRUG_MEAN_SCORES

NEAREST_DRUGS = f"""
    WITH units AS (
        SELECT drug, factor, mean_score / sqrt(sum(mean_score ^ 2) OVER (PARTITION BY drug)) AS unit
        FROM ({DRUG_MEAN_SCORES}) WHERE mean_score <> 0),
    drugs AS (SELECT DISTINCT drug, moa_fine FROM ({ANNOTATED_SCORES}) WHERE drug IN (SELECT drug FROM units)),
    products AS (
        SELECT a.drug, b.drug AS neighbour, sum(a.unit * b.unit) AS cosine
        FROM units AS a JOIN units AS b USING (factor) GROUP BY ALL)
    SELECT drug, (row_number() OVER (PARTITION BY drug ORDER BY round(similarity, 12) DESC, neighbour))::INT AS place,
        neighbour, similarity, moa_fine, neighbour_moa
    FROM (
        SELECT *, coalesce(cosine, 0) AS similarity
        FROM drugs JOIN drugs AS others(neighbour, neighbour_moa) ON drug <> neighbour
        LEFT JOIN products USING (drug, neighbour))
    QUALIFY place <= 10"""
