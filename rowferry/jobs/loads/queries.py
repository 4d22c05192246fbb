"""Jobs that apply each load mode to the user and consumer tables."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.jobs.tables import (
    LEGACY_KEYS,
    USER_SCHEMA,
    USER_DEFAULTS,
    USERS_WITH_CONSTRAINTS,
    USERS_BY_ID,
    USERS_BY_LOGIN,
    with_lineage_columns,
    create_working_copy,
)
from rowferry.monitoring.entries import BATCH_KEY
from rowferry.operators.insertion import find_rejected_inserts
from rowferry.plans.batches import load_valid_batches
from rowferry.plans.loading import append_verified, replace_rows, upsert_rows
from rowferry.sources.scan import TableFolder
from rowferry.sources.stored import StoredTable
from rowferry.workspace import materialize, resolve_work_dir


def load_append(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append all consumers to a copy that has no unique keys, preserving its existing rows."""
    tables = TableFolder(spark, data_dir)
    target = create_working_copy(
        tables, "consumers_copy", f"{resolve_work_dir(spark, work_dir)}/target"
    )
    append_verified(target, tables["consumers"].select(target.definition.columns))
    return target.read()


def load_insert_in_order(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert legacy users in order, enforcing three unique keys, and report each row's outcome.

    Accepted rows are written to `target`, and rejected rows to `quarantine` with conflict details.
    """
    base_dir = resolve_work_dir(spark, work_dir)
    legacy_df = TableFolder(spark, data_dir)["legacy_users"]
    rejected_df = materialize(
        find_rejected_inserts(legacy_df, LEGACY_KEYS, "row_no").drop("key_no")
    )
    StoredTable.holding(
        legacy_df.join(rejected_df, "row_no", "left_anti"), f"{base_dir}/target"
    )
    StoredTable.holding(legacy_df.join(rejected_df, "row_no"), f"{base_dir}/quarantine")
    return legacy_df.join(rejected_df, "row_no", "left").select(
        "row_no", F.col("blocked_by").isNull().alias("accepted"), "blocked_by"
    )


def load_replace_unique_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the change feed in replace mode. A change can replace up to three conflicting users."""
    tables = TableFolder(spark, data_dir)
    path = f"{resolve_work_dir(spark, work_dir)}/target"
    target = create_working_copy(
        tables, "dst_users", path, with_lineage_columns(USERS_BY_LOGIN, "seq")
    )
    replace_rows(
        target,
        tables["user_changes"].select(*USER_SCHEMA.names, "seq"),
        "seq",
        repeats=True,
    )
    return target.read()


def load_replace_with_defaults(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_time: datetime = datetime(2025, 2, 1),
) -> DataFrame:
    """Replace users by id using only their login columns, resetting other columns to defaults."""
    tables = TableFolder(spark, data_dir)
    path = f"{resolve_work_dir(spark, work_dir)}/target"
    target = create_working_copy(
        tables, "dst_users", path, replace(USERS_BY_ID, defaults=USER_DEFAULTS)
    )
    changes_df = tables["user_changes"].select(
        "seq", "id", "username", "email", "password"
    )
    replace_rows(target, changes_df, "seq", load_time)
    return target.read()


def load_update_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert users' contact columns by id. The `action` column is updated, inserted or kept."""
    tables = TableFolder(spark, data_dir)
    path = f"{resolve_work_dir(spark, work_dir)}/target"
    target = create_working_copy(tables, "dst_users", path, USERS_BY_ID)
    changes_df = tables["user_changes"].select(
        "seq", "id", "email", "phone", "status", "updated_at"
    )
    return upsert_rows(target, changes_df, "seq", with_action=True)


def load_batch_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the change feed in atomic batches, rejecting any batch that contains an invalid row."""
    changes_df = TableFolder(spark, data_dir)["user_changes"]
    return load_valid_batches(
        changes_df,
        USERS_WITH_CONSTRAINTS,
        BATCH_KEY,
        "seq",
        resolve_work_dir(spark, work_dir),
    )
