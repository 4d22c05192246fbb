"""Tests for query plan properties that determine scalability on large, skewed tables."""

import re
from contextlib import ExitStack
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rowferry.definition import TableDefinition, UniqueKey
from rowferry.jobs.reconciliation.queries import estimate_drift_by_sample
from rowferry.jobs.scans.queries import (
    page_by_cursor,
    scan_grouped_query,
    scan_join_query,
    scan_columns_where,
)
from rowferry.jobs.tables import USERS_BY_LOGIN
from rowferry.operators.merging import find_superseded_keys, deduplicate_on_all_keys
from rowferry.operators.ordering import with_row_numbers
from rowferry.operators.skew import skew_join, will_be_broadcast
from rowferry.plans.loading import replace_rows
from rowferry.session import session_setting
from rowferry.sources.scan import TableFolder
from rowferry.sources.stored import StoredTable
from rowferry.streaming.feeds import find_matching_rows
from rowferry.workspace import materialize
from tests.support import to_multiset, get_executed_plan

ROWS = 30_000


@pytest.fixture
def skewed(spark, no_broadcast):
    """Yield rows with 50% zero and 25% null keys. AQE is off to preserve shuffle partitions."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN NULL ELSE id END AS key"
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        yield spark.range(ROWS).selectExpr("id", key_expr)


def compute_largest_task_share(df):
    partition_sizes = dict(
        df.groupBy(F.spark_partition_id()).count().collect()
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, skewed, how):
    lookup_df = spark.range(0, ROWS, 3).selectExpr(
        "CAST(id AS INT) AS key", "id * 2 AS value"
    )
    assert to_multiset(skew_join(skewed, lookup_df, ["key"], how)) == to_multiset(
        skewed.join(lookup_df, "key", how)
    )


def test_skew_join_distributes_hot_keys_across_tasks(spark, skewed):
    lookup_df = spark.range(0, ROWS, 3).toDF("key")
    assert compute_largest_task_share(skewed.join(lookup_df, "key", "left")) > 0.5
    assert compute_largest_task_share(skew_join(skewed, lookup_df, ["key"])) < 0.3


def test_skew_join_distributes_duplicate_rows_across_tasks(spark, skewed):
    duplicates_df = spark.range(ROWS, numPartitions=64).selectExpr(
        "id div 25000 * id AS key"
    )
    assert (
        compute_largest_task_share(
            skew_join(duplicates_df, skewed.select("id").toDF("key"), ["key"])
        )
        < 0.3
    )


def test_row_numbering_distributes_hot_partition_across_tasks(skewed):
    numbered_df = with_row_numbers(skewed, ["id"], "n", ["key"])
    assert compute_largest_task_share(numbered_df.filter("n > 0")) < 0.3


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, folders):
    scan_df = scan_columns_where(
        spark, folders["supplied"], ["cons_id"], "chk_cycle > 6"
    )
    assert "GreaterThan(chk_cycle,6)" in get_executed_plan(scan_df)
    assert "ReadSchema: struct<cons_id:bigint,chk_cycle:int>" in get_executed_plan(
        scan_df
    )


def test_cursor_page_uses_top_k_without_full_sort(spark, folders):
    plan = get_executed_plan(page_by_cursor(spark, folders["supplied"]))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_drift_estimate_samples_both_sides_before_join(spark, folders):
    plan = get_executed_plan(estimate_drift_by_sample(spark, folders["supplied"]))
    assert len(re.findall(r"Filter .*xxhash64.*\n.*FileScan", plan)) == 2


def test_deduplication_with_few_conflicts_avoids_shuffling_full_rows(spark, folders):
    users_df = TableFolder(spark, folders["supplied"])["src_users"]
    plan = get_executed_plan(
        deduplicate_on_all_keys(users_df, USERS_BY_LOGIN.keys, "id")
    )
    assert re.search(
        r"BroadcastHashJoin .*LeftAnti.*\n.*FileScan parquet \[id.*password", plan
    )


def test_large_loads_with_few_conflicts_are_prefiltered_by_hash(spark, work):
    def build_users(start, end):
        """Build users, reusing the preceding user's login or a stored login every 5,000 IDs."""
        login_expr = "md5(string(CASE id % 5000 WHEN 1 THEN id - 1 WHEN 2 THEN id % 50000 ELSE id END))"
        return materialize(
            spark.range(start, end).selectExpr("id", f"{login_expr} AS login")
        )

    stored_df = build_users(0, 50_000)
    incoming_df = build_users(50_000, 100_000)
    definition = TableDefinition(stored_df.schema, ("id",), (UniqueKey(("login",)),))
    table = StoredTable.create(spark, work, definition)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "50KB"):
        assert not will_be_broadcast(stored_df.select("id"))
        replace_rows(table, stored_df, "id")
        replace_rows(table, incoming_df, "id")
    removed_df = spark.range(100_000).join(table.read(), "id", "left_anti")
    assert to_multiset(removed_df) == to_multiset(
        (key,) for key in [*range(0, 100_000, 5_000), *range(2, 50_000, 5_000)]
    )


def test_small_change_set_avoids_shuffling_keys_of_large_target(spark, frame):
    target_df = spark.range(10**9).selectExpr("id", "string(id) AS login")
    changes_df = frame("id bigint, login string", [(1, "2")])
    plan = get_executed_plan(
        find_superseded_keys(
            target_df, changes_df, [UniqueKey(("login",))], ["id"], "id"
        )
    )
    assert "SortMergeJoin" not in plan
    assert "Exchange" not in plan.partition("Range (0")[0]


def test_large_reload_compares_only_reassigned_logins(spark):
    def build_users(login_expr):
        df = spark.range(50_000).selectExpr(
            "id AS seq",
            "id div 2 AS id",
            "string(id % 2) AS site",
            f"md5(string({login_expr})) login",
        )
        return materialize(df)

    # One login moves to another site under the same id, and one to another id on the same site.
    stored_df = build_users("id")
    incoming_df = build_users("CASE id WHEN 1 THEN 0 WHEN 12 THEN 10 ELSE id END")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "50KB"):
        superseded_df = find_superseded_keys(
            stored_df, incoming_df, [UniqueKey(("login",))], ["id", "site"], "seq"
        )
        assert to_multiset(superseded_df) == to_multiset([(0, "0"), (5, "0")])


def test_aqe_splits_skewed_partition_in_join_query(spark, work, no_broadcast):
    spark.range(ROWS, numPartitions=8).selectExpr(
        "id AS cons_id",
        "id % 2 * id AS cust_id",
        "'0' AS status_code",
        "9 AS contract_cap",
    ).write.parquet(f"{work}/consumers.parquet")
    users_df = spark.range(ROWS).selectExpr(
        "id", "'made up' AS username", "'' AS email"
    )
    users_df.write.parquet(f"{work}/src_users.parquet")
    aqe_overrides = {
        "skewJoin.skewedPartitionThresholdInBytes": "10k",
        "skewJoin.skewedPartitionFactor": "3",
        "advisoryPartitionSizeInBytes": "10k",
    }
    with ExitStack() as stack:
        for name, value in aqe_overrides.items():
            stack.enter_context(
                session_setting(spark, f"spark.sql.adaptive.{name}", value)
            )
        joined_df = scan_join_query(spark, work)
        assert len(joined_df.collect()) == ROWS
    assert "skew=true" in get_executed_plan(joined_df)


def test_distinct_counts_partition_by_value_without_expand(spark, folders):
    plan = re.sub(
        r"#\d+L?", "", get_executed_plan(scan_grouped_query(spark, folders["supplied"]))
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    assert shuffle_keys == ["id", "id, seq, email"]
    assert "Expand" not in plan


def test_distinct_counts_handle_nulls_and_duplicates(spark, frame, work):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 1, 2)
    # Synthetic data: a duplicate row, one seq with two emails, and nulls in every column.
    changes = [
        *[(1, 1, "a", early)] * 2,
        (1, 1, "A", late),
        (1, 2, "a", None),
        (1, 3, None, early),
        (2, None, None, None),
        (None, 1, "", early),
        (None, 4, " ", None),
    ]
    schema = "id bigint, seq bigint, email string, updated_at timestamp_ntz"
    frame(schema, changes).write.parquet(f"{work}/user_changes.parquet")
    assert to_multiset(scan_grouped_query(spark, work)) == to_multiset(
        [(1, 5, 3, 2, late), (None, 2, 2, 2, early)]
    )
    assert to_multiset(
        scan_grouped_query(spark, work, where="emails = 0")
    ) == to_multiset([(2, 1, 0, 0, None)])


def test_late_row_does_not_widen_scan_of_earlier_batches(spark, work):
    table = StoredTable.holding(spark.range(1_000), work)
    table.append(spark.range(1_000, 2_000))
    matching_df = find_matching_rows(
        table, spark.range(1_900, 2_100).union(spark.range(5, 6)), ["id"]
    )
    assert to_multiset(matching_df) == to_multiset(zip([5, *range(1_900, 2_000)]))
    assert ">= 1931" in matching_df._jdf.queryExecution().optimizedPlan().toString()
