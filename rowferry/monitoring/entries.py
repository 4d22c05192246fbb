"""Log entry kinds and helpers for filtering, deduplicating and joining entries."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.operators.skew import skew_join

READ = "read"
READ_ERROR = "read_error"
WRITTEN = "written"
WRITE_ERROR = "write_error"
QUEUED = "queued"
FAILED = "failed"

READ_KINDS = (READ, READ_ERROR)
FAILED_WRITE_KINDS = (WRITE_ERROR, QUEUED, FAILED)
WRITE_KINDS = (WRITTEN, *FAILED_WRITE_KINDS)
RETRY_KINDS = (READ_ERROR, WRITE_ERROR, QUEUED)

BATCH_KEY = ["run_id", "batch_id"]


class Batch(NamedTuple):
    """Row count, attempt count and duration (if known) of a batch read or write."""

    rows: int
    attempts: int = 1
    millis: int | None = None


def is_kind(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)


def deduplicate_entries(log: DataFrame, *cols: str) -> DataFrame:
    """Deduplicate entries, selecting only log_id, run_id and `cols` to reduce shuffle size."""
    return log.select("log_id", "run_id", *cols).distinct()


def join_writes_to_runs(
    log: DataFrame, runs: DataFrame, cols: Sequence[str]
) -> DataFrame:
    """Select `cols` from each distinct successful write and join all columns of its run."""
    writes = log.filter(is_kind(WRITTEN))
    return skew_join(
        deduplicate_entries(writes, *cols),
        runs,
        ["run_id"],
        "inner",
        ["log_id"],
        like=writes,
    )
