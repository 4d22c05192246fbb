"""Helpers for joining results computed on narrow keys back to the original wide rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import quoted_col
from rowferry.llm.expressions import record, clean_text_col
from rowferry.operators.skew import skew_join

MAX_BROADCAST_ENTRIES = 500_000
"""Maximum number of fixed-width entries to broadcast (a few tens of megabytes)."""


def row_key(id_col: str, text_col: str) -> Column:
    """Build a document key that tolerates null or duplicate ids. It sorts by id, nulls last."""
    doc_id = quoted_col(id_col)
    text_hash = F.xxhash64(clean_text_col(text_col))
    return record(unnamed=doc_id.isNull(), doc_id=doc_id, text_hash=text_hash).alias(
        "row_key"
    )


def pack_rows(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack all columns into a `row` struct so their names cannot collide with `extra_cols`."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def fits_broadcast(df: DataFrame, entries_per_row: Column | None = None) -> bool:
    """Return whether broadcasts are enabled and a materialized table is within the entry limit."""
    if df.sparkSession._jconf.autoBroadcastJoinThreshold() < 0:
        return False
    entry_count = F.count("*") if entries_per_row is None else F.sum(entries_per_row)
    return (df.agg(entry_count).first()[0] or 0) <= MAX_BROADCAST_ENTRIES


def join_wide(
    wide_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    entries_per_row: Column | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join wide rows to a narrow, materialized lookup table with one row per key.

    Shuffling texts costs far more than broadcasting keys, so the lookup table is broadcast up to
    `MAX_BROADCAST_ENTRIES`. Larger tables fall back to a shuffle join that splits hot keys.
    """
    if fits_broadcast(lookup_df, entries_per_row):
        return wide_df.join(F.broadcast(lookup_df), list(on), how)
    return skew_join(wide_df, lookup_df, on, how, like=like)
