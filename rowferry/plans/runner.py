"""The entry point for running jobs. Run failures are recorded in the report, not raised."""

import logging
import time
import traceback
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from rowferry.errors import ErrorLimitExceededError, JobRefused, RowferryError
from rowferry.plans.cursor import CursorRun
from rowferry.plans.incremental import run_incrementally
from rowferry.plans.job import Job, load_job
from rowferry.plans.meter import RunMetricsCollector
from rowferry.plans.report import RunReport
from rowferry.plans.transfer import Transfer
from rowferry.session import run_concurrently
from rowferry.workspace import scratch_scope, resolve_work_dir

log = logging.getLogger(__name__)

_OUTCOMES = {JobRefused: "invalid", ErrorLimitExceededError: "over_limit"}


def run_job(spark: SparkSession, job: Job, work_dir: str | None = None) -> RunReport:
    """Run a job: map columns, count, validate, enforce error limits, run hooks, load and verify.

    The quarantine table and restart checkpoint are stored in `<work_dir>/runs/<job name>`.
    Progress is logged every few seconds, and the run is recorded in the sync_runs and batch_log
    tables in `work_dir`.
    """
    report = RunReport(job.name)
    start_time = time.monotonic()
    try:
        _run(spark, job, resolve_work_dir(spark, work_dir), report)
        report.outcome = "done"
    except Exception as error:
        report.outcome = _OUTCOMES.get(type(error), "failed")
        report.message = job.redact(
            _strip_java_frames(f"{type(error).__name__}: {error}")
        )
        log.debug("%s", job.redact(traceback.format_exc()))
    report.seconds = time.monotonic() - start_time
    return _log_report(report)


def run_file(
    spark: SparkSession,
    path: str | Path,
    variables: Mapping[str, str] | None = None,
    work_dir: str | None = None,
) -> RunReport:
    """Validate a job file before reading any data, then run it."""
    try:
        job = load_job(path, variables)
    except JobRefused as error:
        return _log_report(
            RunReport(Path(path).stem, "invalid", message=f"JobRefused: {error}")
        )
    return run_job(spark, job, work_dir)


def run_files(
    spark: SparkSession,
    paths: Sequence[str | Path],
    variables: Mapping[str, str] | None = None,
    work_dir: str | None = None,
    at_once: int = 1,
) -> list[RunReport]:
    """Run job files in order, or up to `at_once` concurrently, continuing past failed jobs."""
    job_names = [Path(path).stem for path in paths]
    if len(set(job_names)) < len(job_names):
        raise JobRefused("job files that run together need different names")
    return run_concurrently(
        spark, lambda p: run_file(spark, p, variables, work_dir), paths, at_once
    )


def require_done(report: RunReport) -> RunReport:
    """Return the report if the run succeeded, otherwise raise `RowferryError`."""
    if report.outcome != "done":
        raise RowferryError(
            f"job {report.job} ended as {report.outcome}: {report.message}"
        )
    return report


def _run(spark: SparkSession, job: Job, work_dir: str, report: RunReport) -> None:
    with scratch_scope(spark), RunMetricsCollector(spark, report) as metrics:
        transfer = Transfer(spark, job, f"{work_dir}/runs/{job.name}", report, metrics)
        try:
            if job.reader.incremental:
                run_incrementally(transfer)
            else:
                (CursorRun(transfer) if job.reader.use_cursor else transfer).run()
        finally:
            metrics.store(job, work_dir)
        if job.writer.publish_to:
            transfer.target.export(job.writer.publish_to)


def _log_report(report: RunReport) -> RunReport:
    log.log(
        logging.INFO if report.outcome == "done" else logging.ERROR,
        "%s",
        report.summary(),
    )
    return report


def _strip_java_frames(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("\t"))
