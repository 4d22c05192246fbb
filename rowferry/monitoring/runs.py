"""Run-level reports: totals, progress, error limits and integrity checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import case_when, is_true, ceil_div, sum_where
from rowferry.functions.times import MICROS_PER_SECOND, micros_between
from rowferry.monitoring.entries import (
    FAILED,
    QUEUED,
    READ,
    READ_KINDS,
    WRITE_KINDS,
    WRITTEN,
    is_kind,
    deduplicate_entries,
    join_writes_to_runs,
)
from rowferry.operators.limits import over_record_limit, exceeds_error_rate
from rowferry.operators.ordering import with_running_totals
from rowferry.operators.skew import skew_join
from rowferry.workspace import materialize

_UPSERT_MODES = ("replace", "update")


def statistics(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Compute each run's record counts, batch counts by outcome, durations and throughput."""
    totals = {
        "processed_records": sum_where("records", is_kind(WRITTEN)),
        "error_records": sum_where("records", is_kind(FAILED)),
        "read_batches": F.count_if(is_kind(READ)),
        "written_batches": F.count_if(is_kind(WRITTEN)),
        "retried_batches": F.count_if(is_kind(QUEUED)),
        "failed_batches": F.count_if(is_kind(FAILED)),
        "read_ms": sum_where("duration_ms", is_kind(*READ_KINDS)),
        "write_ms": sum_where("duration_ms", is_kind(*WRITE_KINDS)),
    }
    run_totals = (
        deduplicate_entries(log, "kind", "records", "duration_ms", "logged_at")
        .groupBy("run_id")
        .agg(
            F.max("logged_at").alias("ended_at"),
            *[v.alias(name) for name, v in totals.items()],
        )
    )
    elapsed = micros_between(F.col("started_at"), F.col("ended_at")) / MICROS_PER_SECOND
    return (
        runs.join(run_totals, "run_id", "left")
        .fillna(0, list(totals))
        .select(
            "run_id",
            *totals,
            elapsed.alias("elapsed_seconds"),
            F.when(elapsed > 0, F.col("processed_records") / elapsed).alias(
                "records_per_second"
            ),
        )
    )


def compute_progress(runs: DataFrame, log: DataFrame, tick_seconds: int) -> DataFrame:
    """Compute cumulative records, percent complete, throughput and ETA per tick with a write."""
    nonempty_runs = runs.filter("total_records > 0").select(
        "run_id", "started_at", "total_records"
    )
    elapsed = micros_between(F.col("started_at"), F.col("logged_at"))
    tick = ceil_div(F.greatest(elapsed, F.lit(1)), tick_seconds * MICROS_PER_SECOND)
    tick_counts = materialize(
        join_writes_to_runs(log, nonempty_runs, ["records", "logged_at"])
        .groupBy("run_id", "total_records", tick.alias("tick"))
        .agg(F.sum("records").alias("records"))
    )
    processed = F.col("processed_records")
    total = F.col("total_records")
    throughput = processed / (F.col("tick") * tick_seconds)
    cumulative = with_running_totals(
        tick_counts, ["tick"], {"processed_records": F.col("records")}, ["run_id"]
    )
    return cumulative.select(
        "run_id",
        "tick",
        processed,
        (processed * 100.0 / total).alias("percent_done"),
        throughput.alias("records_per_second"),
        F.when(
            (total > processed) & (throughput > 0), (total - processed) / throughput
        ).alias("seconds_left"),
    )


def check_error_limits(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Check each run's final counts against its record_limit and percent_limit."""
    processed = F.col("processed_records")
    errors = F.col("error_records")
    count_exceeded = over_record_limit(errors, F.col("record_limit"))
    rate_exceeded = exceeds_error_rate(errors, processed, F.col("percent_limit"))
    return _with_record_totals(runs, log).select(
        "run_id",
        processed,
        errors,
        count_exceeded.alias("over_record_limit"),
        rate_exceeded.alias("over_percent_limit"),
        (count_exceeded | rate_exceeded).alias("tripped"),
    )


def find_first_alerts(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the failed batch at which each run first exceeds an error limit, if any.

    `outcomes` must contain the deduplicated written and failed entries.
    """
    is_failed = is_kind(FAILED)
    sum_exprs = {
        "error_records": F.when(is_failed, F.col("records")),
        "processed_records": F.when(is_kind(WRITTEN), F.col("records")),
    }
    order_cols = ["logged_at", "log_id"]
    failures = with_running_totals(outcomes, order_cols, sum_exprs, ["run_id"]).filter(
        is_failed
    )
    limits = runs.select("run_id", "record_limit", "percent_limit")
    errors, processed = (F.col(name) for name in sum_exprs)
    limit_kind = case_when(
        [
            (over_record_limit(errors, F.col("record_limit")), "record"),
            (exceeds_error_rate(errors, processed, F.col("percent_limit")), "percent"),
        ]
    )
    alert = F.struct("batch_id", "logged_at", *sum_exprs, "limit_kind")
    return (
        skew_join(
            failures,
            limits,
            ["run_id"],
            "inner",
            ["log_id"],
            like=outcomes.filter(is_failed),
        )
        .withColumn("limit_kind", limit_kind)
        .filter(F.col("limit_kind").isNotNull())
        .groupBy("run_id")
        .agg(F.min_by(alert, F.struct(*order_cols)).alias("alert"))
        .select("run_id", "alert.*")
    )


def check_integrity(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Reconcile each run's source count, processed record count and target growth.

    Uses growth rather than target size, so pre-existing rows do not cause a mismatch. An upsert
    (replace or update mode) may add fewer rows to the target than it processed.
    """
    processed = F.col("processed_records")
    total = F.col("total_records")
    growth = F.col("target_after") - F.col("target_before")
    is_upsert = is_true(F.col("write_mode").isin(*_UPSERT_MODES))
    verdict = case_when(
        [
            (total.isNull(), "uncounted"),
            (processed > total, "over_count"),
            (processed < total, "under_count"),
            (growth.isNull(), "target_unknown"),
            (
                (growth > processed) | ((growth < processed) & ~is_upsert),
                "target_mismatch",
            ),
        ],
        "ok",
    )
    return _with_record_totals(runs, log).select(
        "run_id", processed, growth.alias("target_growth"), verdict.alias("verdict")
    )


def _with_record_totals(runs: DataFrame, log: DataFrame) -> DataFrame:
    totals = (
        deduplicate_entries(log.filter(is_kind(WRITTEN, FAILED)), "kind", "records")
        .groupBy("run_id")
        .agg(
            sum_where("records", is_kind(WRITTEN)).alias("processed_records"),
            sum_where("records", is_kind(FAILED)).alias("error_records"),
        )
    )
    return runs.join(totals, "run_id", "left").fillna(
        0, ["processed_records", "error_records"]
    )
