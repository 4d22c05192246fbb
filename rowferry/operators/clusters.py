"""Clusters (connected components) of rows linked by shared unique-key values."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.definition import UniqueKey
from rowferry.functions.columns import quoted_col
from rowferry.operators.claims import find_duplicate_entries
from rowferry.operators.skew import skew_join
from rowferry.workspace import materialize, materialize_with_count

MAX_ROWS_PER_TASK = 200_000
"""Maximum number of edges or rows that one task processes sequentially."""


def find_conflict_clusters(
    df: DataFrame,
    keys: Sequence[UniqueKey],
    position_col: str,
    task_limit: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return each row's cluster_id (the minimum position in its cluster) and cluster_size.

    Rows are linked if they collide on a key, and a cluster holds all transitively linked rows.
    `position_col` must be a bigint column of distinct values.
    """
    duplicates_df = find_duplicate_entries(df, keys, position_col)
    clusters_df = assign_owner_clusters(duplicates_df, task_limit).withColumnRenamed(
        "owner", position_col
    )
    return (
        df.select(quoted_col(position_col))
        .join(clusters_df, position_col, "left")
        .select(
            quoted_col(position_col),
            F.coalesce("cluster_id", quoted_col(position_col)).alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def assign_owner_clusters(
    entries_df: DataFrame, task_limit: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return (owner, cluster_id, cluster_size) per owner, given key entries with a leader column.

    The leader is the first owner of a key value. Only owners with multiple distinct leaders
    create edges, so even a value shared by a third of the table adds no edges by itself.
    """
    leader_aggs = F.min("leader").alias("node"), F.collect_set("leader").alias(
        "leaders"
    )
    owners_df = materialize(entries_df.groupBy("owner").agg(*leader_aggs))
    edges_df = owners_df.select(
        F.col("node").alias("a"), F.explode("leaders").alias("b")
    )
    nodes_df = materialize(
        owners_df.groupBy("node")
        .count()
        .join(label_connected_components(edges_df, task_limit), "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
    )
    clusters_df = nodes_df.groupBy("label").agg(
        F.min("node").alias("cluster_id"), F.sum("count").alias("cluster_size")
    )
    node_clusters_df = skew_join(
        nodes_df.drop("count"), clusters_df, ["label"], "inner"
    ).drop("label")
    return skew_join(
        owners_df.drop("leaders"), node_clusters_df, ["node"], "inner"
    ).drop("node")


def label_connected_components(
    edges_df: DataFrame, task_limit: int = MAX_ROWS_PER_TASK, level: int = 0
) -> DataFrame:
    """Return (node, label) per node of the (a, b) edges, using one node per component as label.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    neighbour with the minimum hash, which shrinks even a single long chain by a constant factor.
    This repeats until the remaining edges fit in one task.
    """
    normalized_df = edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges_df, edge_count = materialize_with_count(
        normalized_df.filter("a <> b").distinct()
    )
    if edge_count <= task_limit:
        return _label_in_one_task(edges_df)

    endpoints = F.array("a", "b")
    parents_df = materialize(
        edges_df.select(F.explode(endpoints).alias("node"), "a", "b")
        .select("node", F.explode(endpoints).alias("near"))
        .groupBy("node")
        .agg(F.min_by("near", F.xxhash64(F.lit(level), "near")).alias("parent"))
    )
    with_parent_a_df = materialize(
        skew_join(edges_df, parents_df.toDF("a", "parent_a"), ["a"], "inner")
    )
    contracted_df = skew_join(
        with_parent_a_df, parents_df.toDF("b", "parent_b"), ["b"], "inner"
    )
    parent_labels_df = label_connected_components(
        contracted_df.select("parent_a", "parent_b").toDF("a", "b"),
        task_limit,
        level + 1,
    )
    labelled_df = skew_join(
        parents_df, materialize(parent_labels_df).toDF("parent", "label"), ["parent"]
    )
    return labelled_df.select("node", F.coalesce("label", "parent").alias("label"))


def _label_in_one_task(edges_df: DataFrame) -> DataFrame:
    def union_find(batches):
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find_root(b)] = find_root(a)
        if parent:
            yield pa.record_batch(
                {"node": list(parent), "label": [find_root(n) for n in parent]}
            )

    return edges_df.coalesce(1).mapInArrow(union_find, "node bigint, label bigint")
