"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Spark's date_trunc, date_format and timestampdiff first convert such timestamps to the session time
zone, which shifts times that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def window_start(timestamp: Column, window_seconds: int = 1) -> Column:
    """Return the start of the tumbling window containing `timestamp`. Use at most once per select.

    Spark's window function uses plain integer arithmetic. It drops rows with a null timestamp, so
    nulls are temporarily replaced with a placeholder.
    """
    window = F.window(
        F.coalesce(timestamp, F.lit(date(2000, 1, 1))), f"{window_seconds} seconds"
    )
    return F.when(timestamp.isNotNull(), window["start"])


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(19,6)") * MICROS_PER_SECOND).cast("long")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + (
        F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(timestamp)
    )
