"""Exact search for edges that bucket-leader comparison can miss, without enumerating pairs.

Large buckets mostly contain texts that share one passage and little else. Prefix filtering bounds
(Xiao et al., 2008) prune these: with shingles sorted rarest first, the overlap of two sets is at
most the length of either suffix starting at their first common shingle. The few remaining sets
are compared in bounded-size tiles, each with one matrix product in its own task.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.sketching import SimilarityConfig
from rowferry.operators.clusters import label_connected_components
from rowferry.operators.skew import skew_join
from rowferry.workspace import materialize

BLOCK_SHINGLES = 1 << 18
"""The average number of shingles on each side of a tile."""

# Minimum weight per set, which also bounds the number of sets in a block.
_MIN_WEIGHT = 256
_MATRIX_COLUMNS = 4096


def find_cross_component_edges(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough (a, b) label pairs to connect all components that contain similar sets.

    `shingle_sets` has one row per node, with its component label, size and shingles.
    """
    members = materialize(
        _assign_clusters(_find_candidate_nodes(shingle_sets, similarity))
    )
    blocks = materialize(_assign_blocks(members))
    block = F.col("block")
    rest_blocks = F.col("rest_blocks")
    max_partner_block = (
        F.when(block < rest_blocks, F.col("all_blocks")).otherwise(rest_blocks) - 1
    )
    tiled = (
        shingle_sets.join(blocks, "node")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), max_partner_block)))
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
        .select("cluster", "low", "high", "block", "label", "shingles")
    )
    return tiled.groupBy("cluster", "low", "high").applyInArrow(
        lambda tile: _find_spanning_edges(tile, similarity), "a bigint, b bigint"
    )


def _find_candidate_nodes(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Use prefix filtering to find nodes that may match a node in another component.

    Returns one row per node and `hub` label. Two nodes can match only if they share a hub.
    """
    postings = shingle_sets.select(
        "node", "label", "size", F.explode("shingles").alias("shingle")
    )
    spans_components = (F.min("label") != F.max("label")).alias("crosses")
    shingle_counts = postings.groupBy("shingle").agg(
        F.count("*").alias("uses"), spans_components
    )
    shared_shingles = materialize(shingle_counts.filter("crosses").drop("crosses"))
    rarest_first = F.sort_array(F.collect_list(F.struct("uses", "shingle")))["shingle"]
    ordered = (
        skew_join(postings, shared_shingles, ["shingle"], "inner", spread_by=["node"])
        .groupBy("node", "label", "size")
        .agg(rarest_first.alias("shingles"))
        .withColumn("shared", F.size("shingles"))
        .select("*", F.posexplode("shingles").alias("at", "shingle"))
    )

    # `reach` is the maximum size of a matching set, assuming this is the first common shingle.
    size = F.col("size")
    max_match_size = F.col("reach")
    percent = similarity.percent
    suffix_len = (F.col("shared") - F.col("at")).cast("long")
    with_bounds = ordered.withColumn(
        "reach", F.floor(suffix_len * (100 + percent) / percent) - size
    )
    prefixes = with_bounds.filter(100 * max_match_size >= percent * size)
    prefixes = materialize(
        prefixes.select("shingle", "node", "label", size, max_match_size)
    )
    size_bounds = prefixes.groupBy("shingle").agg(
        F.min(size).alias("least_size"), F.max(max_match_size).alias("most_reach")
    )
    in_bounds = (F.col("least_size") <= max_match_size) & (size <= F.col("most_reach"))
    candidates = materialize(
        skew_join(prefixes, size_bounds, ["shingle"], "inner").filter(in_bounds)
    )
    hubs = (
        candidates.groupBy("shingle")
        .agg(F.min("label").alias("hub"), spans_components)
        .filter("crosses")
    )
    with_hubs = skew_join(candidates, hubs, ["shingle"], "inner")
    return materialize(with_hubs.select("node", "label", "size", "hub").distinct())


def _assign_clusters(candidates: DataFrame) -> DataFrame:
    """Assign each candidate node a weight and a cluster containing all its possible matches."""
    clusters = materialize(
        label_connected_components(candidates.select("label", "hub").toDF("a", "b"))
    )
    weight = F.greatest("size", F.lit(_MIN_WEIGHT)).alias("weight")
    nodes = candidates.select("node", "label", weight).distinct()
    return skew_join(nodes, clusters.toDF("label", "cluster"), ["label"], "inner")


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each cluster into blocks, reserving the last ones for its heaviest component.

    The reserved blocks need no comparison with each other, so a large duplicate group has linear cost.
    """
    components = members.groupBy("cluster", "label").agg(
        F.sum("weight").alias("weight")
    )
    clusters = components.groupBy("cluster").agg(
        F.max_by("label", "weight").alias("core"),
        F.ceil(F.max("weight") / BLOCK_SHINGLES).alias("core_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / BLOCK_SHINGLES).alias(
            "rest_blocks"
        ),
    )
    node_hash = F.xxhash64("node")
    core_blocks = F.col("core_blocks")
    rest_blocks = F.col("rest_blocks")
    core_block_id = F.when(
        F.col("label") == F.col("core"), rest_blocks + F.pmod(node_hash, core_blocks)
    )
    return skew_join(members, materialize(clusters), ["cluster"], "inner").select(
        "node",
        "cluster",
        core_block_id.otherwise(F.pmod(node_hash, rest_blocks)).alias("block"),
        rest_blocks,
        (rest_blocks + core_blocks).alias("all_blocks"),
    )


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare a tile's two blocks and link each connected component's labels to a representative."""
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    shingle_sets = [side["shingles"].combine_chunks() for side in (left, right)]
    sizes = [
        pc.list_value_length(side).to_numpy().astype(np.int64) for side in shingle_sets
    ]
    adjacency = similarity.links(
        _intersection_sizes(*shingle_sets), sizes[0][:, None], sizes[1]
    )
    left_labels = left["label"].to_numpy()
    right_labels = right["label"].to_numpy()

    sources = []
    targets = []
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = [unvisited.argmax()]
        visited_cols = np.zeros(len(right), bool)
        labels = set()
        while len(frontier):
            unvisited[frontier] = False
            new_cols = adjacency[frontier].any(axis=0) & ~visited_cols
            labels.update(
                left_labels[frontier].tolist(), right_labels[new_cols].tolist()
            )
            visited_cols |= new_cols
            frontier = np.flatnonzero(adjacency[:, new_cols].any(axis=1) & unvisited)
        sources += [labels.pop()] * len(labels)
        targets += labels
    return pa.table(
        {"a": pa.array(sources, pa.int64()), "b": pa.array(targets, pa.int64())}
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of every left set with every right set."""
    sides = []
    for sets in (left, right):
        shingles = sets.flatten().to_numpy()
        order = np.argsort(shingles)
        sides.append(
            (len(sets), shingles[order], pc.list_parent_indices(sets).to_numpy()[order])
        )
    common_shingles = np.intersect1d(sides[0][1], sides[1][1])

    def build_incidence_matrix(
        columns: np.ndarray, num_sets: int, shingles: np.ndarray, set_ids: np.ndarray
    ):
        span = slice(
            shingles.searchsorted(columns[0]),
            shingles.searchsorted(columns[-1], "right"),
        )
        col_indices = columns.searchsorted(shingles[span])
        is_match = columns[col_indices] == shingles[span]
        matrix = np.zeros((num_sets, len(columns)), np.float32)
        matrix[set_ids[span][is_match], col_indices[is_match]] = 1
        return matrix

    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_shingles), _MATRIX_COLUMNS):
        a, b = (
            build_incidence_matrix(
                common_shingles[start : start + _MATRIX_COLUMNS], *side
            )
            for side in sides
        )
        counts += (a @ b.T).astype(np.int64)
    return counts
