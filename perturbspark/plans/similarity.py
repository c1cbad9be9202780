"""Jobs that compare drugs by their mean scores on all factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perturbspark.operators.communities import cluster_by_modularity
from perturbspark.operators.joins import broadcast_if_small
from perturbspark.operators.neighbours import nearest_drugs
from perturbspark.operators.samples import UNKNOWN, compute_drug_mean_scores
from perturbspark.plans.study import InputSource, Study
from perturbspark.runtime import materialize
from perturbspark.settings import DEFAULT_STUDY_SETTINGS, StudySettings

UNINFORMATIVE_MECHANISMS = (UNKNOWN, "unresolved")


def similar_drugs(
    spark: SparkSession,
    data: InputSource,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> DataFrame:
    """Return each drug's nearest neighbours in factor space, with both drugs' mechanisms, as repurposing leads."""
    study = Study(spark, data)
    neighbours = nearest_drugs(
        compute_drug_mean_scores(study.scores), settings.n_neighbours
    )
    mechanisms = broadcast_if_small(materialize(study.drug_mechanisms))
    annotated_df = neighbours.join(mechanisms, "drug").join(
        mechanisms.toDF("neighbour", "neighbour_moa"), "neighbour"
    )
    return annotated_df.select(*neighbours.columns, "moa_fine", "neighbour_moa")


def cluster_drugs(
    spark: SparkSession,
    data: InputSource,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> DataFrame:
    """Cluster drugs by response similarity and label each cluster with its most frequent known mechanism.

    Two drugs share an edge if either is a nearest neighbour of the other. Every row includes the overall `modularity`.
    """
    study = Study(spark, data)
    mean_scores = materialize(compute_drug_mean_scores(study.scores)).filter(
        F.col("mean_score") != 0
    )
    edges = materialize(
        nearest_drugs(mean_scores, settings.n_neighbours).select("drug", "neighbour")
    )
    clusters, modularity = cluster_by_modularity(mean_scores.select("drug"), edges)

    members = materialize(
        study.drug_mechanisms.join(clusters.toDF("drug", "cluster"), "drug")
    )
    informative_moa = F.when(
        ~F.col("moa_fine").isin(*UNINFORMATIVE_MECHANISMS), F.col("moa_fine")
    )
    summaries = members.groupBy("cluster").agg(
        F.count("*").alias("cluster_size"),
        F.mode(informative_moa, deterministic=True).alias("cluster_moa"),
    )
    result_df = members.join(broadcast_if_small(summaries), "cluster").withColumn(
        "modularity", F.lit(modularity).cast("double")
    )
    return result_df.select(
        "drug", "moa_fine", "cluster", "cluster_size", "cluster_moa", "modularity"
    )
