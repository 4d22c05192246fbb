"""Streaming ingestion and monitoring jobs.

Each job processes the files that have arrived since its checkpoint and returns its output table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rowferry.definition import TableDefinition
from rowferry.jobs.tables import (
    CSV_LINE_SCHEMA,
    CSV_USER_DEFINITION,
    LOG_ENTRY_SCHEMA,
    USER_CHANGE_SCHEMA,
    USERS_BY_ID,
    USERS_BY_LOGIN,
    with_lineage_columns,
    create_working_copy,
)
from rowferry.operators.csv_lines import LINE_KEY
from rowferry.sources.bucketed import BucketedTable
from rowferry.sources.scan import TableFolder
from rowferry.sources.stored import StoredTable
from rowferry.streaming.feeds import process_available, read_parquet_stream
from rowferry.streaming.monitors import ErrorMonitor, ProgressMonitor, StallMonitor
from rowferry.streaming.tables import (
    make_idempotent_append_sink,
    make_upsert_sink,
    make_replace_sink,
    make_csv_update_sink,
)
from rowferry.workspace import resolve_work_dir


def stream_append_once(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each change to a history table exactly once, ignoring duplicate deliveries."""
    tables = TableFolder(spark, data_dir)
    work_path = resolve_work_dir(spark, work_dir)
    definition = TableDefinition(USER_CHANGE_SCHEMA, primary_key=("seq",))
    history = StoredTable.open_or_create(spark, f"{work_path}/history", definition)
    process_available(
        _read_change_feed(tables, definition),
        make_idempotent_append_sink(history),
        f"{work_path}/checkpoint",
    )
    return history.read()


def stream_replace_by_id(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert changes into the user target by id. Late changes never overwrite newer ones."""
    tables = TableFolder(spark, data_dir)
    work_path = resolve_work_dir(spark, work_dir)
    definition = with_lineage_columns(USERS_BY_ID, "seq")
    target = create_working_copy(
        tables, "dst_users", f"{work_path}/target", definition, BucketedTable
    )
    process_available(
        _read_change_feed(tables, definition),
        make_upsert_sink(target, ["seq"]),
        f"{work_path}/checkpoint",
    )
    return target.read()


def stream_replace_unique_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply changes arriving in any order while keeping ids, usernames and emails unique."""
    tables = TableFolder(spark, data_dir)
    work_path = resolve_work_dir(spark, work_dir)
    definition = with_lineage_columns(USERS_BY_LOGIN, "seq")
    target = BucketedTable.open_or_create(spark, f"{work_path}/target", definition)
    sink = make_replace_sink(target, "seq", f"{work_path}/key_holders")
    process_available(
        _read_change_feed(tables, definition), sink, f"{work_path}/checkpoint"
    )
    return target.read()


def stream_import_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the user target from incoming CSV lines, quarantining invalid lines."""
    tables = TableFolder(spark, data_dir)
    work_path = resolve_work_dir(spark, work_dir)
    definition = with_lineage_columns(USERS_BY_ID, *LINE_KEY)
    target = create_working_copy(
        tables, "dst_users", f"{work_path}/target", definition, BucketedTable
    )
    lines_df = read_parquet_stream(
        spark, tables.parquet_path("user_csv_lines"), CSV_LINE_SCHEMA
    )
    process_available(
        lines_df,
        make_csv_update_sink(target, CSV_USER_DEFINITION, f"{work_path}/quarantine"),
        f"{work_path}/checkpoint",
    )
    return target.read().drop(*LINE_KEY)


def stream_run_progress(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count read, written and failed records per run in five-second windows."""
    work_path = resolve_work_dir(spark, work_dir)
    return _monitor_log(
        spark, data_dir, ProgressMonitor(spark, work_path, window_seconds=5), work_path
    )


def stream_error_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit one alert per run, at the first failed batch that puts it over its error limits."""
    work_path = resolve_work_dir(spark, work_dir)
    monitor = ErrorMonitor(spark, work_path, TableFolder(spark, data_dir)["sync_runs"])
    return _monitor_log(spark, data_dir, monitor, work_path)


def stream_stalled_batches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect batches that were read but not written within five minutes."""
    work_path = resolve_work_dir(spark, work_dir)
    return _monitor_log(
        spark, data_dir, StallMonitor(spark, work_path, timedelta(minutes=5)), work_path
    )


def _read_change_feed(tables: TableFolder, definition: TableDefinition) -> DataFrame:
    return read_parquet_stream(
        tables.spark, tables.parquet_path("user_changes"), definition.schema
    )


def _monitor_log(
    spark: SparkSession,
    data_dir: str,
    monitor: ProgressMonitor | ErrorMonitor | StallMonitor,
    work_path: str,
) -> DataFrame:
    log_df = read_parquet_stream(
        spark, TableFolder(spark, data_dir).parquet_path("batch_log"), LOG_ENTRY_SCHEMA
    )
    process_available(log_df, monitor, f"{work_path}/checkpoint")
    return monitor.table.read()
