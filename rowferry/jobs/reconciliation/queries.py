"""Target reconciliation and repair. User timestamps are truncated to seconds for comparison."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rowferry.jobs.tables import USERS_BY_ID, create_working_copy
from rowferry.operators.gaps import find_watermark_misses, lost_stretches
from rowferry.operators.mapping import truncate_timestamps
from rowferry.operators.reconciliation import (
    compare_multisets,
    compare_columns,
    compare_counts,
    compare_ranges,
    compare_rows,
    estimate_drift,
)
from rowferry.plans.repair import repair_keyed, repair_keyless
from rowferry.sources.scan import TableFolder
from rowferry.workspace import materialize, resolve_work_dir

log = logging.getLogger(__name__)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target consumer counts per office and overall. Mismatches only warn."""
    tables = TableFolder(spark, data_dir)
    counts_df = materialize(
        compare_counts(tables["consumers"], tables["consumers_copy"], "org_no")
    )
    if mismatch_count := counts_df.filter("NOT is_total AND difference <> 0").count():
        log.warning("source and target counts differ in %d offices", mismatch_count)
    return counts_df


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users that are missing, extra or changed in the target."""
    return compare_rows(*_read_user_tables(spark, data_dir), ["id"])


def reconcile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift per user column, including how much is due to nulls or spelling variants."""
    return compare_columns(*_read_user_tables(spark, data_dir), ["id"])


def reconcile_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare full rows to find missing, stale or duplicate consumers in the keyless copy."""
    tables = TableFolder(spark, data_dir)
    return compare_multisets(tables["consumers"], tables["consumers_copy"])


def reconcile_key_ranges(
    spark: SparkSession, data_dir: str, range_width: int = 100
) -> DataFrame:
    """Compare counts and checksums per user id range to locate mismatched ranges."""
    return compare_ranges(*_read_user_tables(spark, data_dir), "id", range_width)


def find_missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive users missing from the target and return their id ranges for backfill."""
    missing_ranges_df = lost_stretches(*_read_user_tables(spark, data_dir), "id")
    return missing_ranges_df.withColumnsRenamed(
        {"first_key": "first_id", "last_key": "last_id"}
    )


def estimate_drift_by_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate the fraction of users missing or changed in the target from a sample of ids."""
    return estimate_drift(*_read_user_tables(spark, data_dir), ["id"], fraction)


def find_incremental_sync_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user differences that an incremental sync on `updated_at` cannot fix, with reasons."""
    tables = TableFolder(spark, data_dir)
    return find_watermark_misses(
        tables["src_users"], tables["dst_users"], "id", "updated_at"
    )


def repair_target(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Repair the consumer copy with the fewest deletes and inserts, and return those changes."""
    tables = TableFolder(spark, data_dir)
    target = create_working_copy(
        tables, "consumers_copy", f"{resolve_work_dir(spark, work_dir)}/target"
    )
    return repair_keyless(target, tables["consumers"], "cons_id")


def resync_differing_rows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    range_width: int = 100,
) -> DataFrame:
    """Sync the user target with its source by merging only the differences, including deletes.

    Returns the repaired target, with each row's difference type, if any, in `mended`.
    """
    tables = TableFolder(spark, data_dir)
    path = f"{resolve_work_dir(spark, work_dir)}/target"
    target = create_working_copy(tables, "dst_users", path, USERS_BY_ID)
    diff_df = repair_keyed(
        target, truncate_timestamps(tables["src_users"]), range_width
    )
    return target.read().join(
        diff_df.selectExpr("id", "difference AS mended"), "id", "left"
    )


def _read_user_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = TableFolder(spark, data_dir)
    return truncate_timestamps(tables["src_users"]), truncate_timestamps(
        tables["dst_users"]
    )
