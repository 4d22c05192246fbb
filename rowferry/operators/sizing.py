"""Batch sizes for reading and writing, derived from a table's size."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import case_when, int_div, ceil_div
from rowferry.operators.batching import ROW_OVERHEAD_BYTES, row_bytes

# Reads: target 15 batches, with size bounds tiered by row count: (max rows, min size, max size).
READ_BATCHES = 15
READ_SIZE_BOUNDS = [
    (100_000, 5_000, 10_000),
    (1_000_000, 10_000, 30_000),
    (None, 20_000, 100_000),
]
SMALL_TABLE_ROWS = 5_000
DEFAULT_READ_SIZE = 50_000

# Writes: base batch size tiers as (max rows, size), scaling factors, and the final bounds.
WRITE_SIZES = [
    (1_000, 100),
    (10_000, 1_000),
    (100_000, 10_000),
    (1_000_000, 25_000),
    (10_000_000, 50_000),
    (None, 100_000),
]
MEMORY_FACTORS = [
    (512, "0.5"),
    (1_024, "0.7"),
    (2_048, "0.9"),
    (4_096, "1.0"),
    (None, "1.5"),
]
FEW_ROWS, FEW_ROWS_FACTOR = 10_000, Decimal("0.8")
MANY_ROWS = 5_000_000
MANY_ROWS_FACTOR = Decimal("1.3")
WRITE_SIZE_BOUNDS = (100, 200_000)

# Statements: usable packet percentage, placeholder limit, assumed size of an unmeasured value,
# and the minimum rows per statement when sizing from that assumption.
DEFAULT_PACKET_BYTES = 4 * 1024 * 1024
USABLE_PACKET_PERCENT = 80
MAX_PLACEHOLDERS = 65_535
ASSUMED_VALUE_BYTES = 100
MIN_STATEMENT_ROWS = 1_000


@dataclass(frozen=True)
class SizingConfig:
    """Writer resources used to calculate batch sizes."""

    cores: int = 8
    memory_mb: int = 4_096
    packet_bytes: int = DEFAULT_PACKET_BYTES

    def write_size(self, row_count: int) -> int:
        """Return the write batch size for a table with `row_count` rows."""
        base_size = next(
            size for limit, size in WRITE_SIZES if limit is None or row_count <= limit
        )
        cpu_factor = min(max(Decimal(self.cores) / 4, Decimal("0.5")), Decimal(2))
        memory_factor = next(
            f for limit, f in MEMORY_FACTORS if limit is None or self.memory_mb < limit
        )
        row_factor = (
            FEW_ROWS_FACTOR
            if row_count < FEW_ROWS
            else MANY_ROWS_FACTOR if row_count > MANY_ROWS else 1
        )
        min_size, max_size = WRITE_SIZE_BOUNDS
        return min(
            max(
                int(base_size * cpu_factor * Decimal(memory_factor) * row_factor),
                min_size,
            ),
            max_size,
        )

    def statement_limit(self, column_count: int) -> int:
        """Return the maximum rows per statement for a table with `column_count` columns."""
        return max(
            _estimate_rows_per_statement(column_count, self.packet_bytes),
            MIN_STATEMENT_ROWS,
        )


def packet_budget(packet_bytes: int = DEFAULT_PACKET_BYTES) -> int:
    return packet_bytes * USABLE_PACKET_PERCENT // 100


def count_rows_per_table(
    tables: Mapping[str, DataFrame], name_col: str, count_col: str
) -> DataFrame:
    """Return each table's name and row count, computed in a single query."""
    count_dfs = [
        df.agg(F.lit(table_name).alias(name_col), F.count("*").alias(count_col))
        for table_name, df in tables.items()
    ]
    return reduce(DataFrame.union, count_dfs)


def plan_batches(
    tables: Mapping[str, DataFrame], cores: int, memory_mb: int
) -> DataFrame:
    """Compute batch sizes and batch counts per table for the given writer cores and memory."""
    row_count = F.col("total_rows")
    base_size = int_div(row_count, READ_BATCHES)
    read_tiers = [
        (limit, _clamp(base_size, lower, upper))
        for limit, lower, upper in READ_SIZE_BOUNDS
    ]
    optimal_size = F.when(row_count < SMALL_TABLE_ROWS, row_count).otherwise(
        _lookup_tier(row_count, read_tiers)
    )
    use_optimal_size = (row_count > SMALL_TABLE_ROWS) & (row_count < DEFAULT_READ_SIZE)
    read_size = F.when(use_optimal_size, optimal_size).otherwise(DEFAULT_READ_SIZE)

    # The write size is constant between these row counts.
    thresholds = sorted(
        {*(limit for limit, _ in WRITE_SIZES[:-1]), FEW_ROWS - 1, MANY_ROWS}
    )
    get_write_size = SizingConfig(cores, memory_mb).write_size
    write_tiers = [
        *((limit, get_write_size(limit)) for limit in thresholds),
        (None, get_write_size(thresholds[-1] + 1)),
    ]
    write_size = _lookup_tier(row_count, write_tiers).cast("long")

    return count_rows_per_table(tables, "table_name", "total_rows").withColumns(
        {
            "optimal_size": optimal_size,
            "read_batch_size": read_size,
            "read_batches": ceil_div(row_count, read_size),
            "write_batch_size": write_size,
            "write_batches": ceil_div(row_count, write_size),
        }
    )


def plan_statements(
    tables: Mapping[str, DataFrame], packet_bytes: int = DEFAULT_PACKET_BYTES
) -> DataFrame:
    """Compute how many rows of each table fit in one multi-row statement.

    assumed_rows assumes 100 bytes per value. safe_rows uses the widest measured row, so a
    statement with that many rows always fits. It is 0 if any single row is too large for a
    statement; such rows are counted in oversized_rows.
    """
    byte_budget = packet_budget(packet_bytes)

    def plan_table(name: str, df: DataFrame) -> DataFrame:
        column_count = len(df.columns)
        max_rows = MAX_PLACEHOLDERS // column_count
        estimated_rows = _estimate_rows_per_statement(column_count, packet_bytes)
        return df.select(row_bytes(df.schema).alias("bytes")).agg(
            F.lit(name).alias("table_name"),
            F.lit(column_count).alias("column_count"),
            F.max("bytes").alias("widest_row_bytes"),
            F.count_if(F.col("bytes") > byte_budget).alias("oversized_rows"),
            F.lit(estimated_rows).cast("long").alias("assumed_rows"),
            F.least(int_div(F.lit(byte_budget), F.max("bytes")), F.lit(max_rows)).alias(
                "safe_rows"
            ),
        )

    return reduce(
        DataFrame.union, [plan_table(name, df) for name, df in tables.items()]
    )


def _estimate_rows_per_statement(column_count: int, packet_bytes: int) -> int:
    bytes_per_row = ASSUMED_VALUE_BYTES * column_count + ROW_OVERHEAD_BYTES
    return min(
        MAX_PLACEHOLDERS // column_count, packet_budget(packet_bytes) // bytes_per_row
    )


def _lookup_tier(
    row_count: Column, tiers: list[tuple[int | None, Column | int]]
) -> Column:
    *bounded_tiers, (_, default) = tiers
    return case_when(
        ((row_count <= limit, value) for limit, value in bounded_tiers), default
    )


def _clamp(value: Column, lower: int, upper: int) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
