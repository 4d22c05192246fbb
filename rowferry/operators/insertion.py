"""Simulation of row-by-row inserts under unique-key constraints."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.definition import UniqueKey
from rowferry.operators.claims import (
    KEY_ENTRY_COLUMNS,
    get_first_entries,
    find_losing_owners,
    find_duplicate_entries,
)
from rowferry.operators.clusters import MAX_ROWS_PER_TASK, assign_owner_clusters
from rowferry.operators.ordering import with_row_numbers
from rowferry.operators.skew import skew_join
from rowferry.workspace import materialize, materialize_with_count


def find_rejected_inserts(
    rows: DataFrame,
    keys: Sequence[UniqueKey],
    position_col: str,
    task_limit: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Find rows that conflict with an earlier accepted row. Rejected rows do not block others.

    `position_col` must be a bigint column of distinct values.

    Returns:
        The position of each rejected row; blocked_by, the minimum position of the earlier
        accepted rows it conflicts with; and key_no, the first key with such a conflict.
    """
    duplicates_df = find_duplicate_entries(rows, keys, position_col)
    if len(keys) == 1:
        with_holder_df = duplicates_df.withColumnRenamed("leader", "holder")
    else:
        duplicates_df, entry_count = materialize_with_count(
            duplicates_df.drop("leader")
        )
        accepted_df = _resolve_accepted_entries(
            duplicates_df, entry_count, task_limit
        ).withColumnRenamed("owner", "holder")
        with_holder_df = skew_join(
            duplicates_df, accepted_df, KEY_ENTRY_COLUMNS, "inner"
        )
    return (
        with_holder_df.filter("holder < owner")
        .groupBy(F.col("owner").alias(position_col))
        .agg(F.min("holder").alias("blocked_by"), F.min("key_no").alias("key_no"))
    )


def _resolve_accepted_entries(
    pending_df: DataFrame, pending_count: int, task_limit: int
) -> DataFrame:
    """Return the key entries of the accepted rows.

    Each iteration accepts some rows for certain and drops all that conflict with them. The fast
    path accepts rows that come first on all their keys. It resolves nearly everything, including
    hot keys, but advances only two steps along a conflict chain. Once it stops halving the
    pending entries, the remaining inserts are replayed in order within each cluster.
    """
    accepted_dfs = [pending_df.limit(0)]
    use_fast_path, clusters_df = True, None
    while pending_count:
        if use_fast_path:
            losing_owners_df = find_losing_owners(
                pending_df, get_first_entries(pending_df)
            )
            newly_accepted_df = pending_df.join(losing_owners_df, "owner", "left_anti")
        else:
            if clusters_df is None and pending_count > task_limit:
                clusters_df = materialize(_assign_clusters(pending_df, task_limit))
            accepted_owners_df = _replay_inserts(
                pending_df,
                clusters_df if pending_count > task_limit else None,
                task_limit,
            )
            newly_accepted_df = pending_df.join(
                accepted_owners_df, "owner", "left_semi"
            )
        accepted_dfs.append(materialize(newly_accepted_df))
        if not use_fast_path and pending_count <= task_limit:
            break
        resolved_owners_df = skew_join(
            pending_df,
            accepted_dfs[-1].select(KEY_ENTRY_COLUMNS),
            KEY_ENTRY_COLUMNS,
            "left_semi",
        ).select("owner")
        pending_df, remaining_count = materialize_with_count(
            pending_df.join(resolved_owners_df, "owner", "left_anti")
        )
        use_fast_path = task_limit < remaining_count and (
            2 * remaining_count <= pending_count or not use_fast_path
        )
        pending_count = remaining_count
    return reduce(DataFrame.unionByName, accepted_dfs)


def _assign_clusters(pending_df: DataFrame, task_limit: int) -> DataFrame:
    """Assign each owner a cluster_id. Iterations only remove rows, so clusters never merge."""
    leaders_df = get_first_entries(pending_df).withColumnRenamed("owner", "leader")
    return assign_owner_clusters(
        skew_join(pending_df, leaders_df, KEY_ENTRY_COLUMNS, "inner"), task_limit
    )


def _replay_inserts(
    pending_df: DataFrame, clusters_df: DataFrame | None, task_limit: int
) -> DataFrame:
    """Replay inserts in order and return the accepted owners.

    Covers the first `task_limit` rows of each cluster, or all rows if `clusters_df` is None.
    A row's outcome depends only on earlier rows in its cluster, so these results are final.
    Later rows are deferred to the next iteration.
    """
    key_values = F.collect_list(F.concat_ws(":", "key_no", "key_value")).alias("wants")
    rows = pending_df.groupBy("owner").agg(key_values)
    if clusters_df is None:
        rows = rows.withColumn("cluster_id", F.lit(0))
    else:
        rows = materialize(rows.join(clusters_df, "owner"))
        rows = with_row_numbers(rows, ["owner"], "turn", ["cluster_id"]).filter(
            f"turn <= {task_limit}"
        )

    def accept_in_order(batches):
        current_cluster, seen_keys = None, set()
        for batch in batches:
            accepted_owners = []
            for row in batch.to_pylist():
                if row["cluster_id"] != current_cluster:
                    current_cluster = row["cluster_id"]
                    seen_keys = set()
                if seen_keys.isdisjoint(row["wants"]):
                    seen_keys.update(row["wants"])
                    accepted_owners.append(row["owner"])
            yield pa.record_batch({"owner": pa.array(accepted_owners, pa.int64())})

    return (
        rows.select("cluster_id", "owner", "wants")
        .repartition("cluster_id")
        .sortWithinPartitions("cluster_id", "owner")
        .mapInArrow(accept_in_order, "owner bigint")
    )
