"""Type-aware value serialization and row hashing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowferry.functions.columns import columns
from rowferry.functions.times import to_utc_ntz


def to_portable_value(value: Column, data_type: DataType) -> Column:
    """Convert a value to a representation that every target supports.

    Binary values are decoded as UTF-8, or become null if invalid. Dates and timestamps are
    formatted as `yyyy-MM-dd HH:mm:ss`, with fractional seconds truncated and time-zone-aware
    timestamps converted to UTC.
    """
    if isinstance(data_type, BinaryType):
        return F.try_validate_utf8(value.cast("string"))
    if isinstance(data_type, TimestampType):
        return to_portable_value(to_utc_ntz(value), TimestampNTZType())
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return F.substring_index(value.cast("timestamp_ntz").cast("string"), ".", 1)
    return value


def exact_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value to a string unique within its type, so all types can share one column."""
    if isinstance(data_type, TimestampType):
        return F.concat(to_utc_ntz(value).cast("string"), F.lit("Z"))
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.to_json(value)
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    return value.cast("string")


def parse_literal(text: str | None, data_type: DataType) -> Column:
    """Parse a string produced by `exact_text` into a literal of the given scalar type."""
    literal = F.lit(text).cast("string")
    return (
        F.unhex(literal)
        if isinstance(data_type, BinaryType)
        else literal.cast(data_type)
    )


def row_hashes(column_names: Sequence[str]) -> list[Column]:
    """Return two 64-bit row hashes computed with different seeds.

    Spark's hash skips nulls, so each column's null flag is hashed too. Otherwise moving a value to
    an adjacent null column would not change the hash.
    """
    values = columns(column_names)
    null_flags = [value.isNull() for value in values]
    return [F.xxhash64(F.lit(seed), *null_flags, *values) for seed in (1, 2)]


def checksum(hashes: Sequence[Column]) -> Column:
    """Aggregate row hashes into an order-independent checksum string.

    Duplicate rows affect the result. Returns null for empty input.
    """
    sums = [F.sum(value.cast("decimal(20,0)")).cast("string") for value in hashes]
    return F.nullif(F.concat_ws(":", *sums), F.lit(""))
