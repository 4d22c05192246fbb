"""Sync jobs configured by job files.

Each goes through the same steps: validation, column mapping, count, error limits, hooks, load,
integrity check and statistics. The jobs read from `${source}` and write to `${target}`.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.definition import TableDefinition
from rowferry.errors import IntegrityError
from rowferry.jobs.tables import (
    LOGIN_KEYS,
    USER_CHANGE_SCHEMA,
    USER_DEFAULTS,
    USERS_WITH_CONSTRAINTS,
    USERS_BY_ID,
    USERS_BY_LOGIN,
    select_user_schema,
    with_lineage_columns,
    create_working_copy,
)
from rowferry.plans.hooks import HOOK_SCHEMA
from rowferry.plans.job import load_job
from rowferry.plans.report import RunReport, build_report_df
from rowferry.plans.runner import require_done, run_file, run_files, run_job
from rowferry.session import create_small_df
from rowferry.sources.scan import TableFolder
from rowferry.sources.stored import StoredTable
from rowferry.workspace import resolve_work_dir

JOB_FILES_DIR = Path(__file__).parent / "files"


def sync_users_full(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Truncate and reload the user target, keeping the latest user when login keys conflict."""
    return _run_sync_job(
        spark, data_dir, work_dir, "users_full", "dst_users", USERS_BY_LOGIN
    ).target


def sync_users_cursor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the full user reload in resumable batches by id, recording each row's `batch_id`."""
    definition = with_lineage_columns(USERS_BY_LOGIN, "batch_id")
    return _run_sync_job(
        spark, data_dir, work_dir, "users_cursor", "dst_users", definition
    ).target


def sync_users_backup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert all users into an empty backup table with no unique constraints on logins."""
    return _run_sync_job(
        spark, data_dir, work_dir, "users_backup", None, USERS_BY_ID
    ).target


def sync_users_query(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reload a narrow, keyless user table from a source query."""
    schema = select_user_schema("username", "email", "age", "created_at", "updated_at")
    definition = TableDefinition(schema)
    return _run_sync_job(
        spark, data_dir, work_dir, "users_query", "dst_users", definition
    ).target


def sync_users_recent(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reload users from a query, filtering on a column that the query does not select."""
    definition = replace(
        USERS_BY_ID, schema=select_user_schema("id", "username", "email", "age")
    )
    return _run_sync_job(
        spark, data_dir, work_dir, "users_recent", "dst_users", definition
    ).target


def sync_users_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert recent users by id, leaving other target rows unchanged."""
    schema = select_user_schema(
        "id", "username", "email", "age", "created_at", "updated_at"
    )
    definition = replace(USERS_BY_ID, schema=schema)
    return _run_sync_job(
        spark, data_dir, work_dir, "users_merge", "dst_users", definition
    ).target


def sync_users_new_ids(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reload recent users with new ids generated by the target's identity column."""
    definition = replace(USERS_BY_LOGIN, identity="id")
    return _run_sync_job(
        spark, data_dir, work_dir, "users_new_ids", "dst_users", definition
    ).target


def sync_legacy_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load users from an unconstrained table, quarantining rows that violate target constraints."""
    return _run_sync_job(spark, data_dir, work_dir, "legacy_users").target


def sync_consumers_wide(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reload the consumer copy, then delete one region from it in a post-load hook.

    The job that reads all columns runs first and must fail validation because the target has
    fewer columns. The job that lists the target's columns then performs the load.
    """
    work_path = resolve_work_dir(spark, work_dir)
    all_columns_job = load_job(
        JOB_FILES_DIR / "consumers_all_columns.json",
        _build_variables(data_dir, work_path),
    )
    create_working_copy(
        TableFolder(spark, data_dir), "consumers_copy", f"{work_path}/consumers"
    )
    if run_job(spark, all_columns_job, work_path).outcome != "invalid":
        raise IntegrityError(
            "a job with more source than target columns was not refused"
        )
    return _run_sync_job(spark, data_dir, work_path, "consumers_wide").target


def reload_slice(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh one region of the consumer copy: delete it in a hook, then reload it."""
    return _run_sync_job(
        spark, data_dir, work_dir, "consumers_region", "consumers_copy"
    ).target


def build_hook_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reload the consumer copy and report how many rows each hook counted or deleted."""
    report = _run_sync_job(
        spark, data_dir, work_dir, "consumers_audited", "consumers_copy"
    ).report
    return create_small_df(spark, report.hooks, HOOK_SCHEMA)


def run_job_file(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    job_file: str | Path = JOB_FILES_DIR / "users_checked.json",
) -> DataFrame:
    """Run a job file and return its report, including the exit status, as one row.

    The `users` table in `${target}` is a copy of `dst_users` with all constraints and defaults.
    """
    work_path = resolve_work_dir(spark, work_dir)
    definition = replace(
        USERS_WITH_CONSTRAINTS, unique_keys=LOGIN_KEYS, defaults=USER_DEFAULTS
    )
    create_working_copy(
        TableFolder(spark, data_dir), "dst_users", f"{work_path}/users", definition
    )
    report = run_file(spark, job_file, _build_variables(data_dir, work_path), work_path)
    return build_report_df(spark, [report]).drop(
        "read_ms", "write_ms", "seconds", "rows_per_second"
    )


def run_job_set(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the nightly job files concurrently and report on each, including those that fail."""
    work_path = resolve_work_dir(spark, work_dir)
    paths = sorted((JOB_FILES_DIR / "nightly").glob("*.json"))
    reports = run_files(
        spark,
        paths,
        _build_variables(data_dir, work_path),
        work_path,
        at_once=len(paths),
    )
    output_cols = ["job", "outcome", "source_rows", "error_rows", "target_rows"]
    return build_report_df(spark, reports).select(output_cols)


def sync_auto_batch_size(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Copy five full tables and report each run's auto-selected or configured batch size."""
    work_path = resolve_work_dir(spark, work_dir)
    paths = sorted((JOB_FILES_DIR / "whole_tables").glob("*.json"))
    reports = run_files(
        spark,
        paths,
        _build_variables(data_dir, work_path),
        work_path,
        at_once=len(paths),
    )
    column_mapping = {
        "table_name string": "job",
        "column_count int": "column_count",
        "source_rows bigint": "source_rows",
        "batch_size bigint": "batch_size",
        "statement_limit bigint": "statement_limit",
        "applied_size bigint": "applied_size",
        "target_rows bigint": "target_rows",
    }
    return _reports_to_df(spark, map(require_done, reports), column_mapping)


def sync_incremental_runs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    sources: Sequence[str] = ("dst_users", "src_users", "src_users"),
) -> DataFrame:
    """Run an incremental job on each source snapshot and report watermarks and row counts."""
    work_path = resolve_work_dir(spark, work_dir)
    StoredTable.open_or_create(spark, f"{work_path}/users", USERS_BY_ID)

    def run_incremental_load(run_no: int, source: str) -> tuple:
        variables = {**_build_variables(data_dir, work_path), "users": source}
        report = require_done(
            run_file(
                spark, JOB_FILES_DIR / "users_incremental.json", variables, work_path
            )
        )
        inserted_count = report.target_after - report.target_before
        counts = (
            report.processed_rows,
            inserted_count,
            report.displaced_rows,
            report.target_rows,
        )
        return run_no, report.old_mark, report.new_mark, *counts

    schema = """run_no int, old_mark string, new_mark string, loaded_rows bigint,
        inserted_rows bigint, replaced_rows bigint, target_rows bigint"""
    runs_df = create_small_df(
        spark,
        [run_incremental_load(*run_args) for run_args in enumerate(sources, 1)],
        schema,
    )
    return runs_df.withColumns(
        {name: F.col(name).cast("timestamp_ntz") for name in ("old_mark", "new_mark")}
    )


def sync_with_run_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Copy the change feed and return the run's logged statistics.

    The run writes `sync_runs` and `batch_log` to `work_dir`, where monitoring jobs can read them.
    """
    definition = TableDefinition(
        USER_CHANGE_SCHEMA, required=USERS_WITH_CONSTRAINTS.required
    )
    report = _run_sync_job(
        spark, data_dir, work_dir, "changes_logged", None, definition
    ).report
    column_mapping = {
        "total_records bigint": "source_rows",
        "processed_records bigint": "processed_rows",
        "error_records bigint": "error_rows",
        "target_rows bigint": "target_rows",
        "percent_done double": "percent_done",
        "read_batches bigint": "read_batches",
        "written_batches bigint": "write_batches",
        "retried_batches bigint": "retried_batches",
        "failed_batches bigint": "failed_batches",
        "read_ms bigint": "read_ms",
        "write_ms bigint": "write_ms",
        "elapsed_seconds double": "seconds",
        "records_per_second double": "rows_per_second",
    }
    return _reports_to_df(spark, [report], column_mapping)


def _reports_to_df(
    spark: SparkSession, reports: Iterable[RunReport], column_mapping: Mapping[str, str]
) -> DataFrame:
    """Build one row per report. `column_mapping` maps each column's DDL to a report attribute."""
    return create_small_df(
        spark,
        map(attrgetter(*column_mapping.values()), reports),
        ", ".join(column_mapping),
    )


class _SyncResult(NamedTuple):
    report: RunReport
    target: DataFrame


def _run_sync_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    job_name: str,
    seed_table: str | None = None,
    definition: TableDefinition | None = None,
) -> _SyncResult:
    """Validate a job file, initialize its target unless the file defines it, and run the job."""
    work_path = resolve_work_dir(spark, work_dir)
    job = load_job(
        JOB_FILES_DIR / f"{job_name}.json", _build_variables(data_dir, work_path)
    )
    path = f"{work_path}/{job.writer.table}"
    if seed_table:
        create_working_copy(TableFolder(spark, data_dir), seed_table, path, definition)
    elif definition:
        StoredTable.open_or_create(spark, path, definition)
    report = require_done(run_job(spark, job, work_path))
    return _SyncResult(report, StoredTable(spark, path).read())


def _build_variables(data_dir: str, work_path: str) -> dict[str, str]:
    return {"source": data_dir, "target": work_path}
