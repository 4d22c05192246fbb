"""Streams must match batch results after each micro-batch, despite reordering, replays or restarts."""

import os
import random
import shutil
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from rowferry.definition import TableDefinition
from rowferry.errors import JobRefused
from rowferry.jobs.streams import queries as streams
from rowferry.jobs.tables import LOG_ENTRY_SCHEMA
from rowferry.sources.stored import StoredTable
from rowferry.streaming.feeds import start_stream, read_parquet_stream
from rowferry.streaming.monitors import ErrorMonitor, StallMonitor
from rowferry.streaming.tables import make_idempotent_append_sink
from tests.support import to_multiset

START_TIME = datetime(2025, 1, 1)

# (job, input feed, number of tables updated per micro-batch)
STREAMS = [
    (streams.stream_append_once, "user_changes", 1),
    (streams.stream_replace_by_id, "user_changes", 1),
    (streams.stream_replace_unique_keys, "user_changes", 2),
    (streams.stream_import_csv, "user_csv_lines", 2),
    (streams.stream_run_progress, "batch_log", 2),
    (streams.stream_error_alerts, "batch_log", 2),
    (streams.stream_stalled_batches, "batch_log", 2),
]


def test_missing_feed_raises_instead_of_reading_as_empty(spark, work):
    with pytest.raises(JobRefused, match="no feed"):
        streams.stream_append_once(spark, work)


def test_running_stream_ingests_new_files_regardless_of_modification_time(
    spark, tmp_path
):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    definition = TableDefinition(StructType.fromDDL("id bigint"), ("id",))
    table = StoredTable.create(spark, f"{tmp_path}/table", definition)
    stream_df = read_parquet_stream(spark, str(input_dir), definition.schema)
    query = start_stream(
        stream_df,
        make_idempotent_append_sink(table),
        f"{tmp_path}/checkpoint",
        every="100 milliseconds",
    )
    try:
        for key, modified_at in [
            (1, START_TIME),
            (2, START_TIME - timedelta(days=400)),
        ]:
            staged_file = tmp_path / f"{key}.parquet"
            pq.write_table(pa.table({"id": [0, key]}), staged_file)
            os.utime(staged_file, (modified_at.timestamp(), modified_at.timestamp()))
            os.link(staged_file, input_dir / staged_file.name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(table.read()) == to_multiset([(0,), (1,), (2,)])


@pytest.fixture
def deliver(frame):
    """Provide a helper that sends a monitor one run 1 log entry and returns the reported batch IDs."""

    def send_log_entry(monitor, offset_seconds, batch_id, event_type, record_count=10):
        entry = (
            offset_seconds,
            1,
            batch_id,
            event_type,
            record_count,
            START_TIME + timedelta(seconds=offset_seconds),
        )
        monitor(frame(LOG_ENTRY_SCHEMA, [entry]))
        return [row.batch_id for row in monitor.table.read().collect()]

    return send_log_entry


def test_alert_is_retracted_only_by_success_with_earlier_event_time(
    spark, frame, work, deliver
):
    runs_df = frame(
        "run_id bigint, record_limit bigint, percent_limit double", [(1, -1, 0.5)]
    )
    monitor = ErrorMonitor(spark, work, runs_df)
    assert deliver(monitor, 1, 1, "written") == []
    assert deliver(monitor, 5, 2, "failed") == [2]
    assert deliver(monitor, 9, 3, "written", 1_000) == [2]
    assert deliver(monitor, 2, 4, "written") == []


def test_stalled_batch_is_flagged_after_timeout_and_cleared_by_late_event(
    spark, work, deliver
):
    monitor = StallMonitor(spark, work, timedelta(minutes=5))
    assert deliver(monitor, 0, 1, "read") == []
    assert deliver(monitor, 300, 2, "read") == []
    assert deliver(monitor, 301, 2, "written") == [1]
    assert deliver(monitor, 300, 1, "written") == []
