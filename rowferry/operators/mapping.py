"""Source-to-target transformations: column mapping, type conversion and defaults."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, TimestampNTZType, TimestampType

from rowferry.definition import LOAD_TIME, TableDefinition
from rowferry.errors import JobRefused
from rowferry.functions.columns import any_of, quoted_col
from rowferry.functions.times import window_start
from rowferry.functions.values import to_portable_value

WILDCARD = "*"


def resolve_columns(
    requested_cols: Sequence[str], available_cols: Sequence[str]
) -> list[str]:
    """Resolve names to table columns, ignoring case. An empty list or a wildcard selects all."""
    if not requested_cols or WILDCARD in requested_cols:
        return list(available_cols)
    canonical_names = {name.lower(): name for name in available_cols}
    if unknown_cols := [
        name for name in requested_cols if name.lower() not in canonical_names
    ]:
        raise JobRefused(f"unknown columns: {', '.join(unknown_cols)}")
    return [canonical_names[name.lower()] for name in requested_cols]


def map_by_position(
    source_cols: Sequence[str],
    requested_cols: Sequence[str],
    available_cols: Sequence[str],
) -> list[str]:
    """Return the target column for each source column, matched by position."""
    target_cols = resolve_columns(requested_cols, available_cols)
    if len(source_cols) != len(target_cols):
        raise JobRefused(
            f"{len(source_cols)} source columns cannot fill {len(target_cols)} target columns"
        )
    if len(set(target_cols)) < len(target_cols):
        raise JobRefused("a target column is listed twice")
    return target_cols


def truncate_timestamps(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Truncate timestamps not in `keep` to whole seconds, the precision all targets support."""
    for field in df.schema:
        if (
            isinstance(field.dataType, (TimestampType, TimestampNTZType))
            and field.name not in keep
        ):
            df = df.withColumn(field.name, window_start(quoted_col(field.name)))
    return df


def to_portable_types(df: DataFrame, flag_col: str = "undecodable") -> DataFrame:
    """Convert binary, date and time columns to strings. `flag_col` marks invalid UTF-8 rows."""
    converted_cols = {
        f.name: to_portable_value(quoted_col(f.name), f.dataType) for f in df.schema
    }
    binary_cols = [f.name for f in df.schema if isinstance(f.dataType, BinaryType)]
    is_undecodable = any_of(
        quoted_col(name).isNotNull() & converted_cols[name].isNull()
        for name in binary_cols
    )
    return df.withColumns({**converted_cols, flag_col: is_undecodable})


def with_defaults(
    df: DataFrame, definition: TableDefinition, load_time: datetime | None = None
) -> DataFrame:
    """Add missing target columns with their defaults. `load_time` defaults to now, in UTC."""
    load_time_literal = (load_time or datetime.now(UTC)).strftime("'%Y-%m-%d %H:%M:%S'")
    missing_cols = {}
    for field in definition.schema:
        if field.name not in df.columns:
            default = definition.defaults.get(field.name, "NULL")
            value = F.expr(load_time_literal if default == LOAD_TIME else default)
            missing_cols[field.name] = value.cast(field.dataType)
    return df.withColumns(missing_cols)
