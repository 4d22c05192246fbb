"""Row numbers and running totals over ordered data that is too large for one task.

Rows are range-partitioned into slices at sampled keys. Each slice is summed in its own window,
and the totals of preceding slices are added from a table with one row per slice. The boundaries
are literals in the plan, so a retried task sees the same slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rowferry.functions.columns import quoted_col, columns
from rowferry.session import get_parallelism

MAX_SLICES = 50_000
_ROWS_PER_SLICE = 2_000_000
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 20
_FULL_PRECISION_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    partition_by: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add cumulative sums, up to and including the current row, within each partition.

    A partition of any size is spread over as many slices as it needs. Nulls count as zero.

    Args:
        order_by: Sort columns (ascending, nulls first). Must have no ties within a partition.
        totals: Maps each new column name to the expression to sum.
        like: A DataFrame with a similar key distribution that is cheaper to sample, such as the
            table `df` was aggregated from. It affects slice balance, never the result.
    """
    sliced_df = _with_slices(
        df, [*partition_by, *order_by], df if like is None else like
    )
    partition_key = F.struct(F.lit(0).alias("_all"), *columns(partition_by))

    preceding_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_sums = [
        F.sum(F.col("_sums")[name]).over(preceding_window).alias(name)
        for name in totals
    ]
    # Only one partition can span each slice boundary, so this has at most MAX_SLICES rows.
    offsets_df = (
        sliced_df.groupBy("_slice", *columns(partition_by))
        .agg(
            F.struct(
                *[F.sum(value).alias(name) for name, value in totals.items()]
            ).alias("_sums")
        )
        .select("_slice", partition_key.alias("_group"), "_sums")
        .select(
            "_slice",
            "_group",
            F.count("*").over(preceding_window).alias("_earlier"),
            F.struct(*preceding_sums).alias("_carry"),
        )
        .filter("_earlier > 0")
    )

    def add_offset(name: str) -> Column:
        offset = F.when(F.col("_group") == partition_key, F.col("_carry")[name])
        return F.zeroifnull(quoted_col(name)) + F.zeroifnull(offset)

    running_window = Window.partitionBy("_slice", *columns(partition_by)).orderBy(
        *columns(order_by)
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sliced_df.withColumns(
            {name: F.sum(value).over(running_window) for name, value in totals.items()}
        )
        .join(F.broadcast(offsets_df), "_slice", "left")
        .withColumns({name: add_offset(name) for name in totals})
        .drop("_slice", "_group", "_earlier", "_carry")
    )


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    partition_by: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1. See `with_running_totals` for the arguments."""
    return with_running_totals(df, order_by, {output_col: F.lit(1)}, partition_by, like)


def _with_slices(df: DataFrame, key_cols: Sequence[str], like: DataFrame) -> DataFrame:
    """Add `_slice`, the number of boundaries at or below the row's key.

    The binary search is unrolled so that it stays in generated code.
    """
    boundaries, boundary_count = _sample_boundaries(like.select(columns(key_cols)))
    key = F.struct(*columns(key_cols))
    current_slice = F.col("_slice")
    df = df.withColumn("_slice", F.lit(0))
    for power in reversed(range(boundary_count.bit_length())):
        candidate_slice = current_slice + (1 << power)
        reaches_boundary = F.get(boundaries, candidate_slice - 1) <= key
        df = df.withColumn(
            "_slice", F.when(reaches_boundary, candidate_slice).otherwise(current_slice)
        )
    return df


def _sample_boundaries(keys_df: DataFrame) -> tuple[Column, int]:
    """Return a constant, sorted array of boundary keys for roughly equal slices, and its size."""
    row_count = max(keys_df.count(), 1)
    desired_slices = max(
        get_parallelism(keys_df.sparkSession) * _SLICES_PER_TASK,
        row_count // _ROWS_PER_SLICE,
    )
    sample_size = min(desired_slices, MAX_SLICES) * _SAMPLES_PER_SLICE
    sample_df = keys_df.sample(min(1.0, sample_size / row_count), seed=0)

    sorted_keys = F.sort_array(F.collect_list(F.struct("*")))
    quantile_keys = F.filter(
        sorted_keys, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
    )
    boundaries = F.slice(quantile_keys, 1, MAX_SLICES - 1)
    boundaries_json, boundary_count = sample_df.agg(
        F.to_json(boundaries, _FULL_PRECISION_TIME_FORMATS), F.size(boundaries)
    ).first()
    return (
        F.sort_array(
            F.from_json(
                F.lit(boundaries_json),
                ArrayType(keys_df.schema),
                _FULL_PRECISION_TIME_FORMATS,
            )
        ),
        boundary_count,
    )
