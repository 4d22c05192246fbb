"""Near-duplicate clustering using banded locality-sensitive hashing (LSH) and exact verification.

1. Sketch every text in one scan. Texts with identical shingle sets collapse into one node.
2. In each LSH bucket, compare every node with the smallest one using their full shingle sets. This
   is linear in the bucket size and links nearly all duplicates, however many there are.
3. For buckets that still span multiple components, the `contested` module finds remaining edges.

Any two texts that share a bucket and meet the similarity threshold therefore end up in the same
cluster, without enumerating all pairs in a bucket. Texts are not shuffled, and shingle sets are
shuffled only for nodes that share a bucket.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.blocks import map_blocks
from rowferry.llm.contested import find_cross_component_edges
from rowferry.llm.expressions import with_column_no_inline, clean_text_col
from rowferry.llm.joins import join_wide, pack_rows, row_key
from rowferry.llm.sketching import (
    SimilarityConfig,
    compute_band_buckets,
    compute_fingerprints,
    compute_shingle_sets,
)
from rowferry.operators.clusters import label_connected_components
from rowferry.operators.skew import skew_join
from rowferry.workspace import materialize, scratch_scope

DEFAULT_SIMILARITY = SimilarityConfig()


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the cluster's minimum ID) and kept for each row.

    Texts are split on ASCII whitespace with A-Z lowercased, and are not truncated. Text that is
    null or has no words has no shingles and is never linked. Rows are compared by text regardless
    of ID, so duplicate rows get the same result. component_id is null only if the component has no
    non-null ID, and `kept` is true when doc_id equals component_id (null-safe). Other columns are
    ignored, and empty input produces empty output.
    """
    doc_id = F.col("row_key.doc_id")
    component_id = F.col("winner.doc_id")
    return _select_representatives(docs, similarity, id_col, text_col).select(
        doc_id,
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per `group_near_duplicates` cluster, preserving all columns.

    The row with the lowest ID is kept, with ties broken by text hash. Rows with the same ID and
    text are deduplicated. Texts without words belong to no cluster and are always kept.
    """
    nonempty = _select_representatives(docs, similarity, id_col, text_col).filter(
        "size > 0"
    )
    is_representative = (F.col("row_key") == F.col("winner")).alias("wins")
    duplicates = materialize(
        nonempty.groupBy("row_key", is_representative)
        .count()
        .filter("not wins or count > 1")
    )
    packed_rows = pack_rows(docs, row_key(id_col, text_col))

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        return join_wide(
            packed_rows, keys.select("row_key"), ["row_key"], how, like=nonempty
        )

    deduped = filter_by_keys(duplicates, "left_anti")
    tied_keys = duplicates.filter("wins")
    if not tied_keys.isEmpty():
        deduped = deduped.unionByName(
            filter_by_keys(tied_keys, "left_semi").dropDuplicates(["row_key"])
        )
    return deduped.select("row.*")


def _select_representatives(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Materialize each document's row_key, shingle count and its cluster's minimum row_key."""
    texts = docs.select(
        row_key(id_col, text_col), clean_text_col(text_col).alias("text")
    )
    with scratch_scope(docs.sparkSession) as persist_result:
        sketches = materialize(_compute_sketches(texts, similarity))
        nodes = materialize(
            sketches.filter("size > 0")
            .groupBy("fingerprint", "size")
            .agg(F.min("row_key").alias("row_key"), F.first("buckets").alias("buckets"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        labels = _label_candidate_components(texts, sketches, nodes, similarity)
        labeled_nodes = materialize(
            nodes.select("node", "fingerprint", "row_key").join(labels, "node")
        )
        min_keys = materialize(
            labeled_nodes.groupBy("label").agg(F.min("row_key").alias("winner"))
        )
        cluster_keys = skew_join(labeled_nodes, min_keys, ["label"], "inner").select(
            "fingerprint", "winner"
        )
        fallback_keys = nodes.select("fingerprint", F.col("row_key").alias("winner"))
        representatives = (
            cluster_keys.unionByName(fallback_keys)
            .groupBy("fingerprint")
            .agg(F.min("winner").alias("winner"))
        )
        assignments = skew_join(
            sketches.drop("buckets"), representatives, ["fingerprint"]
        )
        representative_key = F.coalesce("winner", "row_key").alias("winner")
        return persist_result(assignments.select("row_key", "size", representative_key))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_block(block: pa.Array) -> list:
        shingle_sets = compute_shingle_sets(block, similarity.shingle_words)
        return [
            shingle_sets.sizes,
            compute_fingerprints(shingle_sets),
            compute_band_buckets(shingle_sets, similarity).to_arrow(),
        ]

    return map_blocks(
        texts, sketch_block, "size bigint, fingerprint binary, buckets array<bigint>"
    )


def _label_candidate_components(
    texts: DataFrame,
    sketches: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return a (node, label) row for each node that shares a bucket with another node."""
    star_edges = materialize(_build_star_graphs(nodes))
    endpoints = star_edges.select(
        F.explode(F.array("node", "leader")).alias("node")
    ).distinct()
    candidates = materialize(
        nodes.select("node", "row_key", "size").join(endpoints, "node")
    )
    candidate_texts = join_wide(texts, candidates, ["row_key"], "inner", like=sketches)
    shingle_sets = materialize(
        map_blocks(
            candidate_texts.select("node", "size", "text"),
            lambda block: [
                compute_shingle_sets(block, similarity.shingle_words).to_arrow()
            ],
            "shingles array<bigint>",
        ).dropDuplicates(["node"])
    )
    components = label_connected_components(
        _verify_candidate_pairs(star_edges, shingle_sets, similarity)
    )
    label_col = F.coalesce("label", "node").alias("label")
    labels = materialize(
        candidates.join(components, "node", "left").select("node", label_col)
    )

    unresolved_nodes = materialize(_find_mixed_star_nodes(star_edges, labels))
    if unresolved_nodes.isEmpty():
        return labels
    unresolved_sets = materialize(
        join_wide(shingle_sets, unresolved_nodes, ["node"], "inner")
    )
    merged_labels = label_connected_components(
        find_cross_component_edges(unresolved_sets, similarity)
    )
    relabeled = skew_join(
        labels, materialize(merged_labels).toDF("label", "merged"), ["label"]
    )
    return relabeled.select("node", F.coalesce("merged", "label").alias("label"))


def _build_star_graphs(nodes: DataFrame) -> DataFrame:
    """Return distinct edges from each node to its bucket leaders, with both shingle counts.

    The leader is the node with the smallest shingle set, because texts that share a passage are
    most similar to the one with the least additional content.
    """
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    size_then_hash = F.shiftleft("size", 32) + F.hash("node")
    leaders = members.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.min_by("node", size_then_hash).alias("leader"),
        F.min("size").alias("leader_size"),
    )
    shared_buckets = materialize(leaders.filter("members > 1").drop("members"))
    edges = skew_join(members, shared_buckets, ["bucket"], "inner", spread_by=["node"])
    return edges.filter("node <> leader").drop("bucket").distinct()


def _verify_candidate_pairs(
    star_edges: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return node-leader pairs (a, b) whose full shingle sets meet the similarity threshold."""
    size = F.col("size")
    leader_size = F.col("leader_size")
    pairs = star_edges.filter(similarity.links(leader_size, size, leader_size))
    shingles = shingle_sets.select("node", "shingles")
    leader_shingles = shingles.toDF("leader", "leader_shingles")
    joined = skew_join(
        pairs.join(shingles, "node"),
        leader_shingles,
        ["leader"],
        "inner",
        ["node"],
        pairs,
    )
    intersection_size = F.size(F.array_intersect("shingles", "leader_shingles")).cast(
        "long"
    )
    with_overlap = with_column_no_inline(joined, "common", intersection_size)
    verified_pairs = with_overlap.filter(
        similarity.links(F.col("common"), size, leader_size)
    )
    return verified_pairs.select("node", "leader").toDF("a", "b")


def _find_mixed_star_nodes(star_edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the (node, label) rows of all star graphs that span multiple components."""
    members = star_edges.select(
        "leader", F.explode(F.array("node", "leader")).alias("node")
    ).distinct()
    labeled = materialize(members.join(labels, "node"))
    star_flags = labeled.groupBy("leader").agg(
        (F.min("label") != F.max("label")).alias("mixed")
    )
    mixed_stars = materialize(star_flags.filter("mixed").select("leader"))
    return (
        skew_join(labeled, mixed_stars, ["leader"], "left_semi")
        .select("node", "label")
        .distinct()
    )
