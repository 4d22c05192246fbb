"""Batch-level reports: outcomes and safe resume points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import case_when
from rowferry.monitoring.entries import (
    BATCH_KEY,
    FAILED,
    FAILED_WRITE_KINDS,
    WRITTEN,
    is_kind,
    deduplicate_entries,
)
from rowferry.operators.skew import skew_join
from rowferry.workspace import materialize


def get_committed_batches(log: DataFrame) -> DataFrame:
    return log.filter(is_kind(WRITTEN)).select(BATCH_KEY).distinct()


def classify_batch_outcomes(log: DataFrame) -> DataFrame:
    """Count writes and failures per batch and classify its state.

    The state is one of doubled, recovered, clean, lost or pending.
    """
    is_written = is_kind(WRITTEN)
    is_failed = is_kind(*FAILED_WRITE_KINDS)
    write_count = F.count_if(is_written)
    failure_count = F.count_if(is_failed)
    state = case_when(
        [
            (write_count > 1, "doubled"),
            ((write_count == 1) & (failure_count > 0), "recovered"),
            (write_count == 1, "clean"),
            (F.some(is_kind(FAILED)), "lost"),
        ],
        "pending",
    )
    return (
        deduplicate_entries(log, "batch_id", "kind", "records", "logged_at")
        .groupBy(BATCH_KEY)
        .agg(
            F.max("records").alias("records"),
            write_count.alias("writes"),
            failure_count.alias("failed_attempts"),
            state.alias("state"),
            F.min(F.when(is_failed, F.col("logged_at"))).alias("first_failed_at"),
            F.min(F.when(is_written, F.col("logged_at"))).alias("written_at"),
        )
    )


def resume_points(log: DataFrame) -> DataFrame:
    """Return each incomplete run's first uncommitted batch and the cursor value preceding it.

    Writers commit out of order, so batches_to_skip counts later batches that are already committed.
    """
    is_written = is_kind(WRITTEN)
    batches = materialize(
        log.groupBy(BATCH_KEY).agg(
            F.some(is_written).alias("committed"),
            F.max(F.when(is_written, F.col("last_key"))).alias("last_key"),
        )
    )
    is_committed = F.col("committed")
    resume_id = F.col("resume_batch_id")
    first_uncommitted = (
        batches.filter(~is_committed).groupBy("run_id").agg(F.min("batch_id"))
    )
    return (
        skew_join(
            batches,
            first_uncommitted.toDF("run_id", "resume_batch_id"),
            ["run_id"],
            "inner",
        )
        .groupBy("run_id", resume_id)
        .agg(
            F.max(F.when(F.col("batch_id") < resume_id, F.col("last_key"))).alias(
                "resume_after_key"
            ),
            F.count_if(~is_committed).alias("open_batches"),
            F.count_if(is_committed & (F.col("batch_id") > resume_id)).alias(
                "batches_to_skip"
            ),
        )
    )
