"""Reporting of job run outcomes and metrics."""

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rowferry.plans.hooks import HookResult
from rowferry.session import create_small_df

EXIT_STATUS = {"done": 0, "failed": 1, "invalid": 2, "over_limit": 3}

_COLUMNS = {
    "job": "string",
    "outcome": "string",
    "exit_status": "int",
    "source_rows": "bigint",
    "processed_rows": "bigint",
    "error_rows": "bigint",
    "displaced_rows": "bigint",
    "target_before": "bigint",
    "target_after": "bigint",
    "target_rows": "bigint",
    "read_batches": "bigint",
    "write_batches": "bigint",
    "retried_batches": "bigint",
    "failed_batches": "bigint",
    "applied_size": "bigint",
    "old_mark": "string",
    "new_mark": "string",
    "integrity": "string",
    "message": "string",
    "read_ms": "bigint",
    "write_ms": "bigint",
    "seconds": "double",
    "rows_per_second": "double",
}


@dataclass
class RunReport:
    """The outcome and metrics of a run. A count is None if the run ended before computing it.

    Attributes:
        outcome: done, invalid (rejected before any change), over_limit or failed.
        processed_rows: Rows written, as counted in the target, plus rows superseded by later ones.
            For a merge into a non-empty target, the number of rows passed to the merge.
        displaced_rows: Source or target rows that were superseded by other rows.
        target_before: Target row count just before the load, after the pre-load hooks.
        target_after: Target row count just after the load, before the post-load hooks.
        target_rows: Final target row count if the run completed, otherwise the initial count.
        read_batches: Tasks that read rows; write_batches counts the files or transactions written.
        batch_size: The configured batch size, or one derived from the source row count.
        statement_limit: Maximum rows per statement for this number of columns.
        old_mark: An incremental run's previous watermark, as text; new_mark is the one it saved.
        integrity: ok, under_count (rows were rejected) or target_mismatch.
        message: The error message if the run did not complete, with passwords redacted.
    """

    job: str
    outcome: str = "failed"
    source_rows: int | None = None
    processed_rows: int | None = None
    error_rows: int | None = None
    displaced_rows: int | None = None
    target_before: int | None = None
    target_after: int | None = None
    target_rows: int | None = None
    read_batches: int = 0
    write_batches: int = 0
    retried_batches: int = 0
    failed_batches: int = 0
    read_ms: int = 0
    write_ms: int = 0
    column_count: int | None = None
    batch_size: int | None = None
    statement_limit: int | None = None
    old_mark: str | None = None
    new_mark: str | None = None
    integrity: str | None = None
    message: str | None = None
    seconds: float = 0.0
    hooks: list[HookResult] = field(default_factory=list)

    @property
    def exit_status(self) -> int:
        return EXIT_STATUS[self.outcome]

    @property
    def applied_size(self) -> int | None:
        """The effective write batch size, capped at `statement_limit`."""
        return self.batch_size and min(self.batch_size, self.statement_limit)

    @property
    def percent_done(self) -> float | None:
        return (
            100 * self.processed_rows / self.source_rows if self.source_rows else None
        )

    @property
    def rows_per_second(self) -> float:
        return (self.processed_rows or 0) / self.seconds if self.seconds else 0.0

    def summary(self) -> dict:
        """Return the summary fields as a dict, excluding hook results."""
        return {name: getattr(self, name) for name in _COLUMNS}


def build_report_df(spark: SparkSession, reports: Iterable[RunReport]) -> DataFrame:
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items())
    return create_small_df(
        spark, [list(report.summary().values()) for report in reports], schema
    )
