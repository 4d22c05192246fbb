"""Incremental loads that read only the source rows above a high watermark."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.errors import JobRefused
from rowferry.functions.columns import quoted_col
from rowferry.functions.values import exact_text, parse_literal
from rowferry.operators.mapping import truncate_timestamps
from rowferry.plans.hooks import leaves_table_empty
from rowferry.plans.readers import WATERMARK
from rowferry.plans.transfer import Transfer
from rowferry.sources.stored import StoredTable


class IncrementalResult(NamedTuple):
    """The rows loaded by one run, with the old and new watermarks as literal columns."""

    rows: DataFrame
    old_mark: Column
    new_mark: Column


def append_after_watermark(
    table: StoredTable, source_df: DataFrame, watermark_column: str
) -> IncrementalResult:
    """Append new rows from an append-only source with an increasing `watermark_column`."""
    return _load_increment(table, source_df, watermark_column, table.append)


def merge_after_watermark(
    table: StoredTable, source_df: DataFrame, watermark_column: str
) -> IncrementalResult:
    """Merge by primary key from a source whose `watermark_column` increases on every row change."""
    return _load_increment(table, source_df, watermark_column, table.merge)


def run_incrementally(transfer: Transfer) -> None:
    """Run a job on the rows above its saved watermark, or on all rows if there is none yet.

    The new watermark is the maximum value read, at full precision, and is saved after the rows are
    written. A stored table commits both atomically. For a database target it is saved in the run
    directory, so a failure between the two steps makes the next run reprocess the same rows, which
    is idempotent in replace and update modes.
    """
    job = transfer.job
    report = transfer.report
    target = transfer.target
    if leaves_table_empty(job.writer.pre_sql, job.writer.table, target.schema_name):
        raise JobRefused("an incremental job must not empty its target")
    column = F.col(WATERMARK)
    data_type = transfer.rows.schema[WATERMARK].dataType
    state_key = f"{job.name}/{job.reader.incremental.lower()}"
    with target.transaction():
        state_store = target.state_keeper()
        watermarks = state_store.state.get("marks", {})
        report.old_mark = old_watermark = watermarks.get(state_key)
        is_new = (
            F.lit(True)
            if old_watermark is None
            else column > parse_literal(old_watermark, data_type)
        )
        max_value = F.coalesce(
            exact_text(F.max(column), data_type), F.lit(old_watermark)
        )
        new_watermark = transfer.rows.filter(is_new).agg(max_value).first()[0]
        transfer.narrow(
            is_new
            & (column.isNull() | (column <= parse_literal(new_watermark, data_type)))
        )
        transfer.run()
        state_store.set_state(marks={**watermarks, state_key: new_watermark})
    report.new_mark = new_watermark


def _load_increment(
    table: StoredTable,
    source_df: DataFrame,
    watermark_column: str,
    write: Callable[[DataFrame], object],
) -> IncrementalResult:
    """Load the rows above the watermark and commit them atomically with the new watermark.

    The watermark defaults to the table's maximum value and keeps the fractional seconds that are
    truncated from stored timestamps. Rows that arrive in a live source above the new watermark
    during the load are left for the next run.
    """
    column = quoted_col(watermark_column)
    data_type = source_df.schema[watermark_column].dataType

    def get_max_value(df: DataFrame) -> str | None:
        return df.agg(exact_text(F.max(column), data_type)).first()[0]

    with table.transaction():
        watermarks = table.state.get("marks", {})
        old_watermark = watermarks.get(watermark_column) or get_max_value(table.read())
        new_df = (
            source_df
            if old_watermark is None
            else source_df.filter(column > parse_literal(old_watermark, data_type))
        )
        new_watermark = get_max_value(new_df) or old_watermark
        increment_df = truncate_timestamps(
            new_df.filter(column <= parse_literal(new_watermark, data_type))
        )
        write(increment_df)
        table.set_state(marks={**watermarks, watermark_column: new_watermark})
    return IncrementalResult(
        increment_df,
        parse_literal(old_watermark, data_type),
        parse_literal(new_watermark, data_type),
    )
