"""Pagination by offset, row number and cursor."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import quoted_col, columns, int_div
from rowferry.operators.ordering import with_row_numbers

TOP_ROWS_LIMIT = 10_000
"""Maximum position fetched with a top-k query. Beyond it, all rows are numbered."""


def get_page_by_offset(
    df: DataFrame,
    order_by: Sequence[str],
    offset: int,
    page_size: int,
    position_col: str = "position",
) -> DataFrame:
    """Return rows offset + 1 through offset + page_size. The sort order must have no ties."""
    if offset < 0 or page_size < 1:
        raise ValueError(
            "a page needs an offset of at least 0 and a size of at least 1"
        )
    end = offset + page_size
    if end <= TOP_ROWS_LIMIT:
        indexed_df = _aggregate_top_rows(df, order_by, end).select(
            F.posexplode("top").alias("index", "row")
        )
        numbered_df = indexed_df.select(
            (F.col("index") + 1).cast("long").alias(position_col), "row.*"
        )
    else:
        numbered_df = with_row_numbers(df, order_by, position_col).select(
            columns([position_col, *df.columns])
        )
    return numbered_df.filter(quoted_col(position_col).between(offset + 1, end))


def get_page_after_cursor(
    df: DataFrame, cursor_col: str, last_cursor: Any, page_size: int
) -> DataFrame:
    """Return the page after `last_cursor`, or the first page if it is None.

    `cursor_col` must be unique. Each row includes next_cursor, the value to resume from. The
    whole page is held in one task.
    """
    remaining_df = df.filter(
        quoted_col(cursor_col).isNotNull()
        if last_cursor is None
        else quoted_col(cursor_col) > last_cursor
    )
    next_cursor = F.try_element_at("top", F.lit(-1))[cursor_col].alias("next_cursor")
    page_df = _aggregate_top_rows(remaining_df, [cursor_col], page_size).select(
        "top", next_cursor
    )
    return page_df.select(F.inline("top"), "next_cursor")


def with_page_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    page_size: int,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add row_num and page_no, both starting at 1. For `like`, see `with_running_totals`."""
    numbered_df = with_row_numbers(df, order_by, "row_num", like=like)
    return numbered_df.withColumn(
        "page_no", int_div(F.col("row_num") - 1, page_size) + 1
    )


def _aggregate_top_rows(
    df: DataFrame, order_by: Sequence[str], limit: int
) -> DataFrame:
    """Aggregate the first `limit` rows into a single row with the sorted array column `top`."""
    keyed_row = F.struct(
        F.struct(*columns(order_by)).alias("key"), F.struct("*").alias("row")
    )
    top_df = df.orderBy(columns(order_by)).limit(limit).select(keyed_row.alias("keyed"))
    return top_df.agg(F.sort_array(F.collect_list("keyed"))["row"].alias("top"))
