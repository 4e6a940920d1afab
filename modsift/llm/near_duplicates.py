"""Near-duplicate clustering using MinHash LSH buckets and star-shaped candidate edges.

Documents with identical shingle sets are deduplicated to one representative. In each bucket, one member is the
centre of a star and is compared with every other member on full sets, so a bucket of size n costs n - 1 edges.

This resolves most buckets, but two members can match each other without matching the centre. If the other
members still span several clusters, the possible matches are compared exactly, in blocks. Any two documents
that share a bucket end up in the same cluster or are proven dissimilar. Buckets are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, expr, first, greatest, lit

from modsift.llm.components import connected_components
from modsift.llm.joins import hot_keys, salted_join, filter_by_ids, exclude_ids
from modsift.llm.minhash import (
    SKETCH_TYPE,
    MinHashConfig,
    MinHashSketcher,
    hash_shingles,
)
from modsift.llm.set_blocks import assign_slices, link_slices
from modsift.llm.texts import make_row_udf
from modsift.operators.skew import HotKeys, find_hot_keys, skew_join
from modsift.sources.scratch import materialize

SET_DIGEST = ["set_key", "set_check"]
REACH_GROWTH = 8


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set and bucket, for buckets shared with another set."""
    distinct_sets = sketches.groupBy(*SET_DIGEST, "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
    )
    members = materialize(distinct_sets, "distinct-sets").selectExpr(
        "explode(buckets) AS bucket", "doc_id", "n_shingles"
    )
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    return skew_join(
        members,
        shared_buckets,
        ["bucket"],
        find_hot_keys(members, "bucket"),
        "left_semi",
    )


def _pair_with_bucket_centres(members: DataFrame, hot_buckets: HotKeys) -> DataFrame:
    """Pair each bucket's ``centre``, the member with the smallest shingle set, with every other member.

    When a bucket's members collide on a shared passage, the smallest set is the most likely to match the rest.
    """
    centres = members.groupBy("bucket").agg(
        expr("min(struct(n_shingles, doc_id)).doc_id AS centre")
    )
    return skew_join(members, centres, ["bucket"], hot_buckets).filter(
        "doc_id != centre"
    )


def _confirm(
    edges: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep edges whose exact Jaccard similarity meets the threshold, using |union| = |A| + |B| - |intersection|."""
    centre_sets = shingle_sets.selectExpr(
        "doc_id AS centre", "shingles AS centre_shingles"
    )
    pairs = skew_join(
        edges.join(shingle_sets, "doc_id"),
        centre_sets,
        ["centre"],
        hot_keys(edges, "centre"),
    )
    overlap = "size(array_intersect(shingles, centre_shingles))"
    size_sum = "(size(shingles) + size(centre_shingles))"
    return pairs.filter(
        f"{100 + threshold_pct}L * {overlap} >= {threshold_pct}L * {size_sum}"
    ).select("centre", "doc_id")


def _assign_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.drop("component_id").join(components, "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _find_unresolved_members(members: DataFrame, hot_buckets: HotKeys) -> DataFrame:
    """Return the members of buckets that span multiple clusters, with the size of each bucket's ``smallest`` set.

    Buckets with the same minimum component id share a ``group_id`` to avoid comparing a pair once per band.
    """
    bucket_stats = members.groupBy("bucket").agg(
        F.min("component_id").alias("group_id"),
        F.max("component_id").alias("last"),
        F.min("n_shingles").alias("smallest"),
    )
    unresolved_buckets = bucket_stats.filter("group_id < last").drop("last")
    return skew_join(
        members.drop("group_id", "smallest"),
        unresolved_buckets,
        ["bucket"],
        hot_buckets,
    )


def _prune_unlinkable_members(
    members: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Drop members whose entire cluster shares too few shingles with all other clusters combined.

    This takes linear work and loses no matches. It empties the buckets of documents that only share a passage,
    which would otherwise need an all-pairs comparison.
    """
    cluster_shingles = shingle_sets.select(
        "component_id", explode("shingles").alias("shingle")
    ).distinct()
    shingle_stats = cluster_shingles.groupBy("shingle").agg(
        F.min("component_id").alias("component_id"), count("*").alias("classes")
    )
    exclusive_shingles = shingle_stats.filter("classes = 1").selectExpr(
        "component_id", "-1 AS shingles"
    )
    shared_counts = (
        cluster_shingles.selectExpr("component_id", "1 AS shingles")
        .union(exclusive_shingles)
        .groupBy("component_id")
        .agg(F.sum("shingles").alias("in_common"))
    )
    members_with_counts = salted_join(members, shared_counts, "component_id")
    return (
        members_with_counts.filter(f"100 * in_common >= {threshold_pct} * n_shingles")
        .filter(
            f"{100 + threshold_pct} * in_common >= {threshold_pct} * (n_shingles + smallest)"
        )
        .drop("in_common")
    )


def _resolve_groups(
    members: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    threshold_pct: int,
) -> DataFrame:
    """Merge matching clusters in unresolved groups. Large groups take widening passes, each with fewer unmatched members."""
    reach = REACH_GROWTH
    while True:
        sliced = materialize(
            assign_slices(materialize(members, "unsettled-groups")), "slices"
        )
        edges = materialize(
            link_slices(sliced, shingle_sets, threshold_pct, reach), "block-links"
        )
        if not edges.isEmpty():
            components = connected_components(components.union(edges))
        pending = sliced.filter(greatest("stray_slices", "core_slices") > reach)
        if pending.isEmpty():
            return components
        members = _assign_components(
            pending.select("group_id", "doc_id", "n_shingles"), components
        )
        reach *= REACH_GROWTH


def _cluster_shingle_sets(
    texts: DataFrame, sketches: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return the ``connected_components`` of the distinct shingle sets, each identified by its minimum id."""
    members = materialize(_find_shared_buckets(sketches), "shared-buckets")
    shingles_udf = make_row_udf(
        lambda text: hash_shingles(text, settings.words).view("int64"), "array<bigint>"
    )
    shingle_sets = materialize(
        filter_by_ids(texts, members).select(
            "doc_id", shingles_udf("text").alias("shingles")
        ),
        "shingle-sets",
    )
    hot_buckets = hot_keys(members, "bucket")
    leaves = materialize(_pair_with_bucket_centres(members, hot_buckets), "stars")
    edges = materialize(leaves.select("centre", "doc_id").distinct(), "star-edges")
    components = connected_components(
        materialize(_confirm(edges, shingle_sets, settings.percent), "star-links")
    )

    unresolved = materialize(
        _find_unresolved_members(_assign_components(leaves, components), hot_buckets),
        "unsettled-buckets",
    )
    if unresolved.isEmpty():
        return components
    shingle_sets = materialize(
        _assign_components(filter_by_ids(shingle_sets, unresolved), components),
        "shingle-sets",
    )
    unresolved = _find_unresolved_members(
        _prune_unlinkable_members(unresolved, shingle_sets, settings.percent),
        hot_buckets,
    )
    groups = unresolved.select(
        "group_id", "doc_id", "n_shingles", "component_id"
    ).distinct()
    return _resolve_groups(groups, shingle_sets, components, settings.percent)


def find_near_duplicate_clusters(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's minimum id) and ``kept`` for every row.

    Clustering is transitive, and each cluster keeps its lowest-id document. A document with no words or a null
    id matches nothing and is kept. Rows with the same id count as one document, but each gets an output row.
    """
    texts = docs.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("text")
    )
    sketch_col = make_row_udf(MinHashSketcher(settings).sketch, SKETCH_TYPE)(
        "text"
    ).alias("sketch")
    sketches = materialize(
        texts.select("doc_id", sketch_col).select("doc_id", "sketch.*"), "sketches"
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = valid_sketches.groupBy(*SET_DIGEST).agg(
        F.min("doc_id").alias("doc_id")
    )
    clusters = _assign_components(
        representatives, _cluster_shingle_sets(texts, valid_sketches, settings)
    ).drop("doc_id")
    return (
        salted_join(sketches.drop("buckets"), clusters, *SET_DIGEST, how="left")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "nvl2(doc_id, coalesce(component_id, doc_id), NULL) AS component_id",
        )
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one document per cluster from ``find_near_duplicate_clusters``, including all rows that share its id."""
    return exclude_ids(
        docs, find_near_duplicate_clusters(docs, settings).filter("NOT kept")
    )
