"""Incremental loads, replays and migrations."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.definition import TableDefinition
from rowferry.functions.columns import case_when
from rowferry.functions.text import fold_case
from rowferry.jobs.tables import (
    USER_SCHEMA,
    USERS_WITH_CONSTRAINTS,
    USERS_BY_ID,
    with_lineage_columns,
    create_working_copy,
)
from rowferry.monitoring.batches import get_committed_batches
from rowferry.monitoring.entries import BATCH_KEY
from rowferry.operators.merging import get_latest_per_key
from rowferry.operators.screening import REASON, accepted, rejected, validate_rows
from rowferry.operators.skew import skew_join
from rowferry.plans.batches import replay_batches
from rowferry.plans.incremental import append_after_watermark, merge_after_watermark
from rowferry.plans.migration import migrate_live_table, migrate_tables
from rowferry.plans.quarantine import load_or_quarantine, reload_quarantine
from rowferry.sources.scan import TableFolder
from rowferry.sources.stored import StoredTable
from rowferry.workspace import resolve_work_dir

SALES_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
)


def incremental_by_id(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append users above the saved id watermark and return them with the old and new watermarks."""
    tables = TableFolder(spark, data_dir)
    path = f"{resolve_work_dir(spark, work_dir)}/target"
    target = create_working_copy(tables, "dst_users", path, USERS_BY_ID)
    increment = append_after_watermark(target, tables["src_users"], "id")
    return increment.rows.withColumns(
        {"old_mark": increment.old_mark, "new_mark": increment.new_mark}
    )


def load_incremental_by_time(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert users updated after the saved watermark; `loaded` flags rows written by this run."""
    tables = TableFolder(spark, data_dir)
    path = f"{resolve_work_dir(spark, work_dir)}/target"
    target = create_working_copy(tables, "dst_users", path, USERS_BY_ID)
    increment = merge_after_watermark(target, tables["src_users"], "updated_at")
    loaded_df = increment.rows.select("id", F.lit(True).alias("loaded"))
    return target.read().join(loaded_df, "id", "left").fillna({"loaded": False})


def replay_unwritten_batches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay delivered change batches that have no commit in the batch log."""
    tables = TableFolder(spark, data_dir)
    committed_df = get_committed_batches(tables["batch_log"])
    work_path = resolve_work_dir(spark, work_dir)
    return replay_batches(
        tables["user_changes"], committed_df, BATCH_KEY, work_path
    ).read()


def snapshot_then_catch_up(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Migrate the live user table by loading a snapshot, then applying newer valid changes."""
    tables = TableFolder(spark, data_dir)
    changes_df = tables["user_changes"].select(*USER_SCHEMA.names, "seq")
    work_path = resolve_work_dir(spark, work_dir)
    return migrate_live_table(
        tables["src_users"],
        changes_df,
        USERS_WITH_CONSTRAINTS,
        "updated_at",
        "seq",
        work_path,
    )


def reload_quarantined_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the change feed, then reprocess quarantined rows without the length limits.

    Returns each initially quarantined change with its outcome: still rejected, loaded, or
    superseded by the change in `stored_seq`.
    """
    tables = TableFolder(spark, data_dir)
    work_path = resolve_work_dir(spark, work_dir)
    target = create_working_copy(
        tables,
        "dst_users",
        f"{work_path}/target",
        with_lineage_columns(USERS_BY_ID, "seq"),
    )
    quarantine = StoredTable(spark, f"{work_path}/quarantine")
    initial_rejects = StoredTable(spark, f"{work_path}/first_refused")
    if not (initial_rejects.exists() and initial_rejects.state.get("complete")):
        load_or_quarantine(
            target,
            tables["user_changes"],
            USERS_WITH_CONSTRAINTS,
            "seq",
            quarantine.path,
        )
        StoredTable.holding(quarantine.read().select("seq", "id"), initial_rejects.path)
        initial_rejects.set_state(complete=True)
    reload_quarantine(
        target, quarantine, replace(USERS_WITH_CONSTRAINTS, max_lengths={}), "seq"
    )

    with_stored_seq_df = skew_join(
        initial_rejects.read(),
        target.read().selectExpr("id", "seq AS stored_seq"),
        ["id"],
    )
    with_reason_df = with_stored_seq_df.join(
        quarantine.read().select("seq", REASON), "seq", "left"
    )
    cases = [
        (F.col(REASON).isNotNull(), "rejected"),
        (F.expr("seq = stored_seq"), "loaded"),
    ]
    outcome = case_when(cases, "superseded").alias("outcome")
    return with_reason_df.select("seq", "id", outcome, "stored_seq")


def consolidate_user_sources(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge legacy and current users and deduplicate by email, preferring the current system.

    Both replace loads run as a single aggregation. Rows without an email go to `quarantine`.
    """
    tables = TableFolder(spark, data_dir)
    work_path = resolve_work_dir(spark, work_dir)

    def read_source(
        load_no: int, table_name: str, username_col: str, position_col: str
    ) -> DataFrame:
        return tables[table_name].select(
            fold_case(F.col("email")).alias("email_key"),
            F.lit(table_name).alias("origin"),
            F.col("id").alias("source_id"),
            F.col(username_col).alias("username"),
            "email",
            F.lit(load_no).alias("load_no"),
            F.col(position_col).alias("position"),
        )

    combined_df = read_source(1, "legacy_users", "name", "row_no").union(
        read_source(2, "src_users", "username", "id")
    )
    definition = TableDefinition(combined_df.schema, required=("email",))
    validated_df = validate_rows(combined_df, definition)
    StoredTable.holding(rejected(validated_df), f"{work_path}/quarantine")
    order_cols = ["load_no", "position"]
    merged_count = F.count("*").alias("merged_rows")
    latest_df = get_latest_per_key(
        accepted(validated_df, definition), ["email_key"], order_cols, merged_count
    )
    return StoredTable.holding(
        latest_df.drop(*order_cols), f"{work_path}/target"
    ).read()


def migrate_all_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    names: Sequence[str] = SALES_TABLES,
) -> DataFrame:
    """Copy and verify all tables in a schema. Completed tables are skipped on restart."""
    return migrate_tables(
        TableFolder(spark, data_dir), names, resolve_work_dir(spark, work_dir)
    )
