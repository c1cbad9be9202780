"""An exact set similarity join that finds the remaining edges between known connected components.

Uses prefix and positional filtering (Xiao et al. 2008). With shingles sorted by ascending frequency, two similar
sets must share a shingle in their prefixes. A passage quoted by many texts sorts last, so it generates no candidate
pairs unless it makes up nearly all of their content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perturbspark.operators.components import connected_components, with_component
from perturbspark.runtime import Workspace, materialize

PIVOT_GROWTH = 16


def complete_components(
    sets: DataFrame,
    roots: DataFrame,
    percent: int,
    verify: Callable[[DataFrame], DataFrame],
    workspace: Workspace,
) -> DataFrame:
    """Return `roots` after merging all components connected by a similar pair in `sets` (`doc_id`, `shingles`).

    `verify` filters id pairs to those with a Jaccard similarity of at least `percent`. Each iteration picks a few
    pivot documents per prefix shingle, compares them with that shingle's documents in other components, and removes
    them from its posting list. A shingle is dropped once its documents form one component, so a large cluster of
    similar texts needs a linear number of comparisons. The pivot count grows each time to limit the iterations.
    """
    postings_df = _select_prefix_shingles(
        workspace.store(_prune_unmatchable_sets(sets, roots, percent)), percent
    )
    n_pivots = 1
    while not (postings_df := workspace.store(postings_df)).isEmpty():
        n_pivots *= PIVOT_GROWTH
        candidates_df = workspace.store(_choose_pivots(postings_df, percent, n_pivots))
        roots = connected_components(
            roots.union(verify(_generate_candidate_pairs(candidates_df, percent))),
            workspace,
        )
        pending_df = candidates_df.filter(
            ~F.col("is_pivot") & (F.col("n_outsiders") > n_pivots)
        )
        postings_df = with_component(
            pending_df.select(postings_df.columns), "doc_id", roots
        )
    return roots


def _explode_shingles(sets: DataFrame) -> DataFrame:
    return sets.withColumn("shingle", F.explode("shingles")).drop("shingles")


def _prune_unmatchable_sets(
    sets: DataFrame, roots: DataFrame, percent: int
) -> DataFrame:
    """Drop sets that share too few shingles with other sets to reach the similarity threshold."""
    sets = sets.withColumns(
        {
            "set_id": F.xxhash64("doc_id", "shingles"),
            "size": F.size("shingles").cast("long"),
        }
    )
    shingle_counts_df = (
        _explode_shingles(sets)
        .groupBy("shingle")
        .agg(F.count("*").alias("n"), F.min("set_id").alias("set_id"))
    )
    singleton_counts_df = (
        shingle_counts_df.filter(F.col("n") == 1)
        .groupBy("set_id")
        .agg(F.count("*").alias("n_private"))
    )
    n_shared = F.col("size") - F.coalesce("n_private", F.lit(0))
    matchable_df = sets.join(singleton_counts_df, "set_id", "left").filter(
        100 * n_shared >= percent * F.col("size")
    )
    return with_component(matchable_df.drop("n_private"), "doc_id", roots)


def _select_prefix_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix: the shingles that could be its rarest match with a similar set in another component.

    `rest` is the number of shingles from the current one onwards, and `skipped` is the number before it. Shingles
    that occur in only one component are ordered first and omitted from the output.
    """
    exploded_df = _explode_shingles(sets)
    spans_components = F.min("component_id") != F.max("component_id")
    shingle_stats_df = exploded_df.groupBy("shingle").agg(
        F.count("*").alias("frequency"), spans_components.alias("crosses")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("frequency"), "shingle"
    )
    ranked_df = exploded_df.join(
        materialize(shingle_stats_df.filter("crosses")), "shingle"
    ).withColumn("rest", F.row_number().over(frequency_window).cast("long"))
    prefix_df = ranked_df.filter(100 * F.col("rest") >= percent * F.col("size"))
    return prefix_df.select(
        "shingle",
        "doc_id",
        "component_id",
        "rest",
        (F.col("size") - F.col("rest")).alias("skipped"),
    )


def _choose_pivots(postings_df: DataFrame, percent: int, n_pivots: int) -> DataFrame:
    """Flag the pivot documents for each shingle.

    The pivots are the document with the lowest `skipped` and about `n_pivots` documents sampled from outside the
    shingle's largest component.
    """
    component_stats_df = postings_df.groupBy("shingle", "component_id").agg(
        F.count("*").alias("n"), F.min(F.struct("skipped", "doc_id")).alias("best")
    )
    shingle_stats_df = component_stats_df.groupBy("shingle").agg(
        F.max(F.struct("n", "component_id"))["component_id"].alias("largest"),
        (F.sum("n") - F.max("n")).alias("n_outsiders"),
        F.min("best").alias("best"),
    )
    min_union_size = F.col("rest") + F.col("skipped") + F.col("best.skipped")
    candidates_df = postings_df.join(
        materialize(shingle_stats_df.filter(F.col("n_outsiders") > 0)), "shingle"
    ).filter(100 * F.col("rest") >= percent * min_union_size)
    is_sampled = (F.col("component_id") != F.col("largest")) & (
        F.pmod(F.xxhash64("doc_id"), "n_outsiders") < n_pivots
    )
    is_pivot = is_sampled | (F.col("doc_id") == F.col("best.doc_id"))
    return candidates_df.select(
        *postings_df.columns, "n_outsiders", is_pivot.alias("is_pivot")
    )


def _generate_candidate_pairs(candidates_df: DataFrame, percent: int) -> DataFrame:
    """Join pivots to documents in other components on `shingle` and apply the positional filter.

    The filter's similarity bound assumes that the join key is the pair's rarest shared shingle.
    """
    pivots_df = candidates_df.filter("is_pivot").select(
        "shingle", F.struct("*").alias("pivot")
    )
    pairs_df = candidates_df.join(pivots_df, "shingle").filter(
        F.col("component_id") != F.col("pivot.component_id")
    )
    max_overlap = F.least("rest", "pivot.rest")
    min_union_size = (
        F.greatest("rest", "pivot.rest") + F.col("skipped") + F.col("pivot.skipped")
    )
    id_cols = ("doc_id", "pivot.doc_id")
    return pairs_df.filter(100 * max_overlap >= percent * min_union_size).select(
        F.least(*id_cols), F.greatest(*id_cols)
    )
