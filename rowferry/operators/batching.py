"""Split a table into batches and balance keys across writers."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from rowferry.functions.columns import quoted_col, case_when, int_div
from rowferry.operators.ordering import with_running_totals
from rowferry.session import create_small_df
from rowferry.workspace import materialize

ROW_OVERHEAD_BYTES = 20
FIXED_VALUE_BYTES = 8


def assign_key_batches(
    df: DataFrame, cursor: str, batch_size: int, offset: int = 0
) -> DataFrame:
    """Return one row per cursor value, with its row_count and 1-based batch_id.

    Rows with the same cursor value stay in one batch, so a batch can exceed `batch_size` and batch
    ids can have gaps. With a unique cursor, every batch except the last has exactly `batch_size`
    rows. Numbering continues as if `offset` rows preceded the input.
    """
    counts = df.groupBy(quoted_col(cursor)).agg(F.count("*").alias("row_count"))
    totals = with_running_totals(
        counts, [cursor], {"_so_far": F.col("row_count")}, like=df
    )
    row_offset = F.col("_so_far") - F.col("row_count") + offset
    return totals.withColumn("batch_id", int_div(row_offset, batch_size) + 1).drop(
        "_so_far"
    )


def summarize_batches(key_batches: DataFrame, cursor: str) -> DataFrame:
    """Return row_count, key_count, first_key and last_key per batch from `assign_key_batches`."""
    return key_batches.groupBy("batch_id").agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("key_count"),
        F.min(quoted_col(cursor)).alias("first_key"),
        F.max(quoted_col(cursor)).alias("last_key"),
    )


def row_bytes(schema: StructType) -> Column:
    """Estimate the bytes a row adds to a statement.

    String and binary values use their actual length; other types use a fixed size.
    """
    total = F.lit(ROW_OVERHEAD_BYTES).cast("long")
    for field in schema:
        value = quoted_col(field.name)
        is_variable_width = isinstance(field.dataType, (StringType, BinaryType))
        width = (
            F.octet_length(value)
            if is_variable_width
            else F.when(value.isNotNull(), FIXED_VALUE_BYTES)
        )
        total += F.zeroifnull(width)
    return total


def assign_batches_by_bytes(df: DataFrame, key: str, target_bytes: int) -> DataFrame:
    """Compute row_bytes, bytes_before and batch_id for each row, in order of a unique key.

    Each batch, excluding its last row, stays below `target_bytes`. The full-width input is scanned
    only once.
    """
    row_sizes = materialize(
        df.select(quoted_col(key), row_bytes(df.schema).alias("row_bytes"))
    )
    totals = with_running_totals(row_sizes, [key], {"bytes_so_far": F.col("row_bytes")})
    byte_offset = F.col("bytes_so_far") - F.col("row_bytes")
    return totals.select(
        quoted_col(key),
        "row_bytes",
        byte_offset.alias("bytes_before"),
        (int_div(byte_offset, target_bytes) + 1).alias("batch_id"),
    )


def assign_keys_to_writers(df: DataFrame, key: str, num_writers: int) -> DataFrame:
    """Return one row per key, with its row_count and 1-based writer number.

    Each writer is first assigned one of the largest keys by row count. The remaining keys are
    range-partitioned to balance the load. A writer's load is at most the greater of the largest
    key's row count and the even share plus the largest remaining key's row count. The assignment
    is deterministic.
    """
    counts = materialize(
        df.groupBy(quoted_col(key)).agg(F.count("*").alias("row_count"))
    )
    top_keys = (
        counts.orderBy(F.desc("row_count"), quoted_col(key))
        .limit(num_writers)
        .collect()
    )
    total_rows = counts.agg(F.zeroifnull(F.sum("row_count"))).first()[0]
    initial_loads = [row["row_count"] for row in top_keys]
    assigned = create_small_df(
        df.sparkSession,
        [(*row, writer_id) for writer_id, row in enumerate(top_keys, 1)],
        StructType(list(counts.schema)).add("writer", "integer"),
    )

    unassigned = counts.join(assigned, counts[0].eqNullSafe(assigned[0]), "left_anti")
    totals = with_running_totals(
        unassigned, [key], {"rows_so_far": F.col("row_count")}, like=counts
    )
    row_offset = F.col("rows_so_far") - F.col("row_count")
    bounds = accumulate(_allocate_remaining_load(initial_loads, total_rows))
    writer = case_when(
        (row_offset < bound, writer_id) for writer_id, bound in enumerate(bounds, 1)
    )
    return assigned.union(
        totals.select(quoted_col(key), "row_count", writer.cast("int"))
    )


def _allocate_remaining_load(descending_loads: Sequence[int], total: int) -> list[int]:
    """Return the additional load per writer that distributes `total` as evenly as possible."""
    target_load = 0
    for index, load in enumerate(descending_loads):
        target_load = -(-total // (len(descending_loads) - index))
        if load <= target_load:
            break
        total -= load
    return [max(target_load - load, 0) for load in descending_loads]
