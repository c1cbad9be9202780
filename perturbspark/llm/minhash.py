"""Near-duplicate document detection using circulant MinHash, LSH banding and exact Jaccard verification.

1. Sketch every text in one pass. Documents with identical shingle sets form a class, represented by its smallest id.
2. Compare each member of an LSH bucket with the member that has the smallest id, using the full shingle sets. This is
   linear in the bucket size, and resolves every bucket whose members end up in one connected component.
3. Pass the unresolved buckets, typically texts that only share a passage, to `shared_shingles`, which finds the
   remaining edges among their members without an all-pairs comparison.

Texts are read twice, and only documents that share a bucket are compared. Aggregates are materialized before they are
joined back, because Spark splits a skewed join key only if no aggregation shares the join's shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perturbspark.errors import SettingsError
from perturbspark.llm.shared_shingles import complete_components
from perturbspark.llm.shingles import shingle_set, minhash_sketch
from perturbspark.operators.components import connected_components, with_component
from perturbspark.operators.joins import broadcast_if_small
from perturbspark.runtime import Workspace, materialize


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is about 2e-5 at exactly the threshold, and 1e-7 at
    a similarity of 0.8. The size of the hash space, `2 ** universe_bits`, should be well above the word count of the
    longest text.
    """

    shingle_words: int = 5
    min_similarity_percent: int = 75
    n_bands: int = 40
    band_rows: int = 5
    universe_bits: int = 21
    seed: int = 2024

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.n_bands, self.band_rows) < 1:
            raise SettingsError(
                "shingle_words, n_bands and band_rows must be at least 1"
            )
        if (
            not 0 < self.min_similarity_percent <= 100
            or not 8 <= self.universe_bits <= 28
        ):
            raise SettingsError(
                "min_similarity_percent must be 1 to 100, and universe_bits 8 to 28"
            )


def near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs` (`doc_id`, `text`).

    Two documents match if the Jaccard similarity of their shingle sets meets the threshold. `component_id` is the
    smallest id in each connected component of matches, and only that document is `kept`.

    Null or empty text has no shingles and matches nothing. Texts are never truncated. Rows that share an id count as
    one document, which has the matches of all its texts. A row with a null id matches nothing, has no component and
    is kept. Empty input returns an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with Workspace() as workspace:
        sketches = workspace.store(_compute_sketches(docs, settings))
        classes = workspace.store(_group_exact_duplicates(sketches))
        roots = _cluster_classes(docs, classes, settings, workspace)
        return workspace.export(
            _build_dedup_results(sketches, classes, roots, workspace)
        )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Deduplicate `docs`, returning all columns of the documents that `near_duplicates` marks as kept.

    If several rows share a kept id, only one is returned: the one whose text sorts last.
    """
    id_counts = (
        near_duplicates(docs, settings)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = materialize(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1)).select("doc_id", "kept")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = rows.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        rows_by_id = rows.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        ).groupBy("doc_id")
        deduplicated = deduplicated.unionByName(
            rows_by_id.agg(F.max_by("row", F.struct("row.text")).alias("row"))
        )
    return deduplicated.select("row.*")


def _compute_sketches(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    params = (
        settings.shingle_words,
        settings.n_bands,
        settings.band_rows,
        settings.universe_bits,
        settings.seed,
    )
    return docs.select(
        "doc_id", minhash_sketch(F.col("text"), *params).alias("sketch")
    ).select("doc_id", "sketch.*")


def _filter_valid_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))


def _group_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with its smallest `doc_id` as the representative."""
    by_fingerprint = _filter_valid_sketches(sketches).groupBy(
        "fingerprint", "n_shingles", "buckets"
    )
    return by_fingerprint.agg(F.min("doc_id").alias("doc_id"))


def _cluster_classes(
    docs: DataFrame, classes: DataFrame, settings: MinHashSettings, workspace: Workspace
) -> DataFrame:
    """Return the connected component roots of the classes that match another class."""
    percent = settings.min_similarity_percent
    members = workspace.store(_bucket_members(classes))
    candidate_docs = docs.join(
        broadcast_if_small(workspace.store(_candidate_doc_ids(members))),
        "doc_id",
        "left_semi",
    )
    shingles = shingle_set(F.col("text"), settings.shingle_words)
    shingle_sets = workspace.store(
        candidate_docs.distinct().select("doc_id", shingles.alias("shingles"))
    )
    verify = partial(_verify_candidate_pairs, sets=shingle_sets, percent=percent)

    sizes = ("n_shingles", "pivot_shingles")
    candidate_pairs = members.filter(
        100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    ).select("pivot", "doc_id")
    roots = connected_components(verify(candidate_pairs), workspace)
    unresolved_ids = _candidate_doc_ids(
        members.join(_find_unresolved_buckets(members, roots), "bucket", "left_semi")
    )
    unresolved_sets = shingle_sets.join(
        broadcast_if_small(workspace.store(unresolved_ids)), "doc_id", "left_semi"
    )
    return complete_components(unresolved_sets, roots, percent, verify, workspace)


def _bucket_members(classes: DataFrame) -> DataFrame:
    """Pair the smallest id in each LSH bucket, its `pivot`, with every other member of the bucket."""
    entries = classes.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    pivots = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"),
        F.min_by("n_shingles", "doc_id").alias("pivot_shingles"),
        F.count("*").alias("n"),
    )
    shared_buckets = materialize(pivots.filter(F.col("n") > 1).drop("n"))
    return entries.join(shared_buckets, "bucket").filter(
        F.col("doc_id") != F.col("pivot")
    )


def _candidate_doc_ids(members: DataFrame) -> DataFrame:
    return members.select("doc_id").union(members.select("pivot")).distinct()


def _find_unresolved_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the buckets that have a member outside their pivot's component."""
    annotated = with_component(members, "pivot", roots).withColumnRenamed(
        "component_id", "pivot_component"
    )
    mismatched = with_component(annotated, "doc_id", roots).filter(
        F.col("component_id") != F.col("pivot_component")
    )
    return materialize(mismatched.select("bucket").distinct())


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the distinct id pairs whose exact Jaccard similarity meets the `percent` threshold."""
    joined = (
        pairs.toDF("a", "b")
        .distinct()
        .join(sets.toDF("a", "set_a"), "a")
        .join(sets.toDF("b", "set_b"), "b")
    )
    intersection_size = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    sum_of_sizes = F.size("set_a").cast("long") + F.size("set_b")
    return joined.filter(
        (100 + percent) * intersection_size >= percent * sum_of_sizes
    ).select("a", "b")


def _build_dedup_results(
    sketches: DataFrame,
    classes: DataFrame,
    class_roots: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    class_ids = classes.select("fingerprint", F.col("doc_id").alias("class_id"))
    doc_to_class = (
        _filter_valid_sketches(sketches)
        .join(class_ids, "fingerprint")
        .select("doc_id", "class_id")
    )
    roots = connected_components(doc_to_class.union(class_roots), workspace)
    clustered = with_component(sketches.select("doc_id", "n_shingles"), "doc_id", roots)
    return clustered.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
