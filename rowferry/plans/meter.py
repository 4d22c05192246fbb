"""Run metrics: batch statistics, progress logging and run log entries.

A batch is the data read or written by one task. Tasks run in parallel, so unless batches are timed
individually, the duration of the whole step is attributed to its last batch.
"""

import logging
import threading
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowferry.filesystem import Location
from rowferry.monitoring.entries import FAILED, QUEUED, READ, WRITTEN, Batch
from rowferry.plans.job import Job
from rowferry.plans.report import RunReport

log = logging.getLogger(__name__)

PROGRESS_SECONDS = 5

_RUN_SCHEMA = """run_id bigint, job_id bigint, started_at timestamp_ntz, writer_name string,
    write_mode string, column_count int, batch_size int, total_records bigint, record_limit bigint,
    percent_limit double, target_before bigint, target_after bigint"""
_LOG_ENTRY_SCHEMA = """log_id bigint, run_id bigint, batch_id bigint, kind string, attempt int, worker int,
    records int, last_key bigint, duration_ms int, logged_at timestamp_ntz"""
_MAX_RECORDS = 2**31 - 1


class RunMetricsCollector:
    """Context manager that collects metrics into a report and logs progress until it exits."""

    def __init__(self, spark: SparkSession, report: RunReport):
        self._spark, self._report = spark, report
        self._run_id = _random_id()
        self._started_at = _utc_now()
        self._started = time.monotonic()
        self._entries: list[dict] = []
        self._write_under_way: tuple[str, int] | None = None
        self._ended = threading.Event()
        self._ticker = threading.Thread(target=self._tick, daemon=True)

    def __enter__(self) -> Self:
        self._ticker.start()
        return self

    def __exit__(self, *exc_info) -> None:
        self._ended.set()
        self._ticker.join()
        self._log_progress()

    @contextmanager
    def reading(self) -> Iterator[list[Batch]]:
        """Time a read step. The caller appends the batches it reads to the yielded list."""
        batches, start_time = [], time.monotonic()
        yield batches
        for batch in _fill_batch_durations(batches, start_time):
            self._report.read_batches += 1
            self._report.read_ms += batch.millis or 0
            self._note(READ, self._report.read_batches, batch)

    @contextmanager
    def writing(
        self, expected_count: int, superseded_count: int = 0
    ) -> Iterator[list[Batch]]:
        """Time a write step. The caller appends the batches it writes to the yielded list.

        Args:
            expected_count: The number of rows the step is expected to write.
            superseded_count: The number of rows skipped because later rows replace them. They are
                counted as processed with the last batch.
        """
        report = self._report
        sc = self._spark.sparkContext
        batches = []
        start_time = time.monotonic()
        tag = f"write-{uuid.uuid4().hex}"
        sc.addJobTag(tag)
        self._write_under_way = tag, expected_count
        try:
            yield batches
        except Exception:
            report.failed_batches += 1
            self._note(FAILED, report.write_batches + 1, Batch(expected_count))
            raise
        finally:
            self._write_under_way = None
            sc.removeJobTag(tag)
        last = batches.pop() if batches else Batch(0)
        for batch in _fill_batch_durations(
            [*batches, last._replace(rows=last.rows + superseded_count)], start_time
        ):
            report.write_batches += 1
            report.write_ms += batch.millis or 0
            report.processed_rows += batch.rows
            if batch.attempts > 1:
                report.retried_batches += 1
                self._note(QUEUED, report.write_batches, Batch(batch.rows))
            self._note(WRITTEN, report.write_batches, batch)

    def store(self, job: Job, work_dir: str) -> None:
        """Append the run to the sync_runs and batch_log tables in `work_dir`, one file per table."""
        report = self._report
        run = {
            "run_id": self._run_id,
            "job_id": uuid.uuid5(uuid.NAMESPACE_OID, job.name).int >> 65,
            "started_at": self._started_at,
            "writer_name": f"{job.writer.kind}writer",
            "write_mode": job.writer.mode,
            "column_count": report.column_count,
            "batch_size": report.applied_size,
            "total_records": report.source_rows,
            "record_limit": job.limits.records,
            "percent_limit": job.limits.share,
            "target_before": report.target_before,
            "target_after": report.target_after,
        }
        for table, ddl, rows in (
            ("batch_log", _LOG_ENTRY_SCHEMA, self._entries),
            ("sync_runs", _RUN_SCHEMA, [run]),
        ):
            buffer = pa.BufferOutputStream()
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            pq.write_table(pa.Table.from_pylist(rows, schema), buffer)
            path = f"{work_dir}/{table}.parquet/{self._run_id}.parquet"
            Location(self._spark, path).create(buffer.getvalue().to_pybytes())

    def _note(self, kind: str, batch_id: int, batch: Batch) -> None:
        """Record a batch, splitting it across log entries if its row count overflows an int32."""
        entry = {
            "run_id": self._run_id,
            "batch_id": batch_id,
            "kind": kind,
            "logged_at": _utc_now(),
        }
        for offset in range(0, batch.rows, _MAX_RECORDS):
            records = min(batch.rows - offset, _MAX_RECORDS)
            duration_ms = None if offset else batch.millis
            metrics = {
                "attempt": batch.attempts,
                "records": records,
                "duration_ms": duration_ms,
            }
            self._entries.append({"log_id": _random_id(), **entry, **metrics})

    def _tick(self) -> None:
        while not self._ended.wait(PROGRESS_SECONDS):
            self._log_progress()

    def _log_progress(self) -> None:
        report = self._report
        elapsed_seconds = time.monotonic() - self._started
        if not (total := report.source_rows):
            log.info(
                "%s: no source rows counted after %.0f s", report.job, elapsed_seconds
            )
            return
        processed = report.processed_rows + self._rows_under_way()
        remaining = max(total - report.error_rows - processed, 0)
        throughput = processed / elapsed_seconds
        eta = f"about {remaining / throughput:.0f} s" if throughput else "unknown time"
        message = "%s: %d of %d rows, %.1f%%, %.0f rows/s, %s left"
        log.info(
            message,
            report.job,
            processed,
            total,
            100 * processed / total,
            throughput,
            eta,
        )

    def _rows_under_way(self) -> int:
        """Estimate the rows written so far by the active write from its task completion ratio."""
        if not (active_write := self._write_under_way):
            return 0
        (tag, expected_count), sc = active_write, self._spark.sparkContext
        tracker = sc.statusTracker()
        jobs = map(
            tracker.getJobInfo, sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
        )
        stages = (
            tracker.getStageInfo(stage_id)
            for job in jobs
            if job
            for stage_id in job.stageIds
        )
        started_stages = [
            s for s in stages if s and s.numActiveTasks + s.numCompletedTasks
        ]
        completed_tasks = sum(
            min(stage.numCompletedTasks, stage.numTasks) for stage in started_stages
        )
        return (
            expected_count
            * completed_tasks
            // max(sum(stage.numTasks for stage in started_stages), 1)
        )


def _fill_batch_durations(batches: Sequence[Batch], start_time: float) -> list[Batch]:
    non_empty = [batch for batch in batches if batch.rows]
    if non_empty and non_empty[-1].millis is None:
        non_empty[-1] = non_empty[-1]._replace(
            millis=round(1000 * (time.monotonic() - start_time))
        )
    return non_empty


def _random_id() -> int:
    return uuid.uuid4().int >> 65


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
