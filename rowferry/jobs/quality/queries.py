"""Pre-load data quality checks on source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowferry.definition import TableDefinition
from rowferry.jobs.tables import (
    AGE_PATTERN,
    LEGACY_KEYS,
    LOGIN_KEYS,
    USERS_WITH_CONSTRAINTS,
    USERS_BY_LOGIN,
)
from rowferry.operators.clusters import find_conflict_clusters
from rowferry.operators.conflicts import (
    insert_conflicts,
    find_collateral_deletes,
    spelling_conflicts,
)
from rowferry.operators.mapping import to_portable_types
from rowferry.operators.screening import (
    COLUMN,
    REASON,
    accepted,
    profile_column_lengths,
    rejected,
    validate_rows_and_keys,
)
from rowferry.plans.quarantine import quarantine_rows
from rowferry.sources.scan import TableFolder
from rowferry.sources.stored import StoredTable
from rowferry.workspace import resolve_work_dir


def quarantine_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split legacy users into `staging` and `quarantine`, and return each row's first violation."""
    work_path = resolve_work_dir(spark, work_dir)
    legacy_df = TableFolder(spark, data_dir)["legacy_users"]
    definition = TableDefinition(
        StructType.fromDDL("id bigint, name string, email string, age int"),
        primary_key=("id",),
        required=("name", "email"),
        max_lengths={"name": 50, "email": 100},
        formats={"age": AGE_PATTERN},
    )
    validated_df = validate_rows_and_keys(legacy_df, definition, "row_no")
    staging = StoredTable.holding(
        accepted(validated_df, definition), f"{work_path}/staging"
    )
    quarantine_rows(
        rejected(validated_df),
        staging.read(),
        legacy_df.count(),
        f"{work_path}/quarantine",
    )
    return validated_df.select("row_no", REASON, COLUMN).toDF(
        "row_no", "reason", "column_name"
    )


def check_target_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the change feed's string columns against the user table's constraints."""
    changes_df = TableFolder(spark, data_dir)["user_changes"]
    return profile_column_lengths(changes_df, USERS_WITH_CONSTRAINTS, once_per="seq")


def normalize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy users with binary, date and time values converted to portable strings."""
    return to_portable_types(TableFolder(spark, data_dir)["legacy_users"])


def find_insert_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the conflicting key and target row that would make each source user's insert fail."""
    tables = TableFolder(spark, data_dir)
    return insert_conflicts(
        tables["src_users"], tables["dst_users"], USERS_BY_LOGIN.keys, "id"
    )


def find_replace_side_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users a replace load would delete solely due to a login conflict with another user."""
    tables = TableFolder(spark, data_dir)
    return find_collateral_deletes(
        tables["dst_users"], tables["user_changes"], LOGIN_KEYS, "id", "seq"
    )


def find_collation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy names and emails that differ only in case, accents or trailing spaces."""
    legacy_df = TableFolder(spark, data_dir)["legacy_users"]
    return spelling_conflicts(legacy_df, ["name", "email"], "row_no")


def cluster_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of legacy users linked by a shared id, name or email."""
    return find_conflict_clusters(
        TableFolder(spark, data_dir)["legacy_users"], LEGACY_KEYS, "row_no"
    )
