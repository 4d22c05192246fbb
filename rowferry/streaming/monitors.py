"""Sinks that incrementally update reports from a stream of batch log entries.

Each monitor stores its tables in one directory and exposes its report as `table`. Calling a
monitor processes one micro-batch and recomputes only the affected rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.definition import TableDefinition
from rowferry.functions.columns import is_true, sum_where
from rowferry.functions.times import window_start
from rowferry.monitoring.entries import (
    BATCH_KEY,
    FAILED,
    READ,
    RETRY_KINDS,
    WRITTEN,
    is_kind,
)
from rowferry.monitoring.runs import find_first_alerts
from rowferry.operators.skew import skew_join
from rowferry.sources.stored import StoredTable
from rowferry.streaming.feeds import find_matching_rows
from rowferry.streaming.tables import make_idempotent_append_sink
from rowferry.workspace import materialize


class ProgressMonitor:
    """Counts read, written and failed records, as well as retries, per run and time window."""

    _WINDOW = ["run_id", "window_start"]

    def __init__(self, spark: SparkSession, base_dir: str, window_seconds: int):
        self._window_seconds = window_seconds
        entry_ddl = "log_id bigint, run_id bigint, window_start timestamp_ntz, kind string, records int"
        self._entries = _open_or_create_table(
            spark, f"{base_dir}/entries", entry_ddl, "log_id"
        )
        progress_ddl = (
            "run_id bigint, window_start timestamp_ntz, read_records bigint,"
            " written_records bigint, error_records bigint, retries bigint"
        )
        self.table = _open_or_create_table(
            spark, f"{base_dir}/progress", progress_ddl, *self._WINDOW
        )

    def __call__(self, logs_df: DataFrame) -> None:
        start = window_start(F.col("logged_at"), self._window_seconds).alias(
            "window_start"
        )
        entries_df = logs_df.select("log_id", "run_id", start, "kind", "records")
        make_idempotent_append_sink(self._entries)(entries_df)
        self.table.merge(
            find_matching_rows(self._entries, entries_df, self._WINDOW)
            .groupBy(self._WINDOW)
            .agg(
                sum_where("records", is_kind(READ)).alias("read_records"),
                sum_where("records", is_kind(WRITTEN)).alias("written_records"),
                sum_where("records", is_kind(FAILED)).alias("error_records"),
                F.count_if(is_kind(*RETRY_KINDS)).alias("retries"),
            )
        )


class ErrorMonitor:
    """Records one alert per run, for the failed batch where it first exceeds its error limits.

    A late-arriving log entry can update or retract an alert.
    """

    def __init__(self, spark: SparkSession, base_dir: str, runs_df: DataFrame):
        self._runs = runs_df
        outcome_ddl = (
            "log_id bigint, run_id bigint, batch_id bigint, kind string, records int,"
            " logged_at timestamp_ntz"
        )
        self._outcomes = _open_or_create_table(
            spark, f"{base_dir}/outcomes", outcome_ddl, "log_id"
        )
        alert_ddl = (
            "run_id bigint, batch_id bigint, logged_at timestamp_ntz, error_records bigint,"
            " processed_records bigint, limit_kind string"
        )
        self.table = _open_or_create_table(
            spark, f"{base_dir}/alerts", alert_ddl, "run_id"
        )

    def __call__(self, logs_df: DataFrame) -> None:
        outcomes_df = logs_df.filter(is_kind(WRITTEN, FAILED)).select(
            self._outcomes.definition.columns
        )
        make_idempotent_append_sink(self._outcomes)(outcomes_df)
        alerts_df = self.table.read().select(
            "run_id", F.col("logged_at").alias("alerted_at")
        )
        affected_runs_df = materialize(
            outcomes_df.groupBy("run_id")
            .agg(F.min("logged_at").alias("earliest"))
            .join(alerts_df, "run_id", "left")
            .filter("alerted_at IS NULL OR earliest <= alerted_at")
        )
        history_df = find_matching_rows(self._outcomes, affected_runs_df, ["run_id"])
        failing_runs_df = history_df.filter(is_kind(FAILED)).select("run_id").distinct()
        failing_history_df = materialize(
            skew_join(history_df, failing_runs_df, ["run_id"], "left_semi", ["log_id"])
        )
        stale_alerts_df = affected_runs_df.filter("alerted_at IS NOT NULL").select(
            "run_id"
        )
        self.table.merge(
            find_first_alerts(self._runs, failing_history_df), stale_alerts_df
        )


class StallMonitor:
    """Tracks batches read but not written within the timeout, as of the latest event time seen."""

    def __init__(self, spark: SparkSession, base_dir: str, timeout: timedelta):
        self._patience = F.lit(timeout)
        batch_ddl = (
            "run_id bigint, batch_id bigint, read_at timestamp_ntz, written_at timestamp_ntz,"
            " records int, given_up boolean"
        )
        self._batches = _open_or_create_table(
            spark, f"{base_dir}/batches", batch_ddl, *BATCH_KEY
        )
        self.table = _open_or_create_table(
            spark, f"{base_dir}/stalled", batch_ddl, *BATCH_KEY
        )

    def __call__(self, logs_df: DataFrame) -> None:
        updated_df = materialize(self._updated_batches(logs_df))
        self._batches.merge(updated_df)
        with self.table.transaction():
            prev_max_ts = F.lit(self.table.state.get("clock")).cast("timestamp_ntz")
            max_ts = logs_df.agg(
                F.greatest(F.max("logged_at"), prev_max_ts).cast("string")
            ).first()[0]
            is_stalled = self._stalled_at(F.lit(max_ts).cast("timestamp_ntz"))

            recent_df = self._batches.read().filter(
                F.col("read_at") >= prev_max_ts - self._patience
            )
            candidates_df = updated_df.unionByName(
                recent_df.join(updated_df, BATCH_KEY, "left_anti")
            )
            resolved_df = self.table.read().join(
                updated_df.filter(~is_true(is_stalled)), BATCH_KEY, "left_semi"
            )
            self.table.merge(
                candidates_df.filter(is_stalled), resolved_df.select(BATCH_KEY)
            )
            self.table.set_state(clock=max_ts)

    def _updated_batches(self, logs_df: DataFrame) -> DataFrame:
        events_df = logs_df.select(
            *BATCH_KEY,
            F.when(is_kind(READ), F.col("logged_at")).alias("read_at"),
            F.when(is_kind(WRITTEN), F.col("logged_at")).alias("written_at"),
            F.when(is_kind(READ), F.col("records")).alias("records"),
            is_kind(FAILED).alias("given_up"),
        )
        return (
            events_df.unionByName(find_matching_rows(self._batches, logs_df, BATCH_KEY))
            .groupBy(BATCH_KEY)
            .agg(
                F.min("read_at").alias("read_at"),
                F.min("written_at").alias("written_at"),
                F.max("records").alias("records"),
                F.some("given_up").alias("given_up"),
            )
        )

    def _stalled_at(self, as_of: Column) -> Column:
        read_at = F.col("read_at")
        written_at = F.col("written_at")
        is_late = written_at.isNull() | (written_at > read_at + self._patience)
        return (read_at < as_of - self._patience) & is_late


def _open_or_create_table(
    spark: SparkSession, path: str, schema: str, *primary_key: str
) -> StoredTable:
    definition = TableDefinition(StructType.fromDDL(schema), primary_key)
    return StoredTable.open_or_create(spark, path, definition)
