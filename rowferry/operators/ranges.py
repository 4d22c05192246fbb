"""Key range partitioning for parallel reads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import quoted_col, case_when, int_div
from rowferry.operators.ordering import with_row_numbers

_SKETCH_ACCURACY = 10_000
_SKETCH_STEPS_PER_RANGE = 20
_EXACT_IN_DOUBLE = 2**53


def compute_equal_width_ranges(
    df: DataFrame, key_col: str, num_ranges: int
) -> DataFrame:
    """Split an integer column into `num_ranges` equal-width ranges and summarize each.

    Null keys go to the first range, as they do in a partitioned JDBC read.

    Returns:
        range_no, row_count, null_rows, first_key and last_key, including empty ranges.
    """
    keys_df = df.select(quoted_col(key_col).alias("key"))
    min_key, max_key = (
        F.lit(bound).cast("decimal(20,0)") for bound in _get_key_bounds(keys_df)
    )
    range_no = int_div((F.col("key") - min_key) * num_ranges, max_key - min_key + 1) + 1
    stats_df = keys_df.groupBy(
        F.coalesce(range_no, F.lit(1)).cast("int").alias("range_no")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("key").isNull()).alias("null_rows"),
        F.min("key").alias("first_key"),
        F.max("key").alias("last_key"),
    )
    all_ranges_df = df.sparkSession.range(1, num_ranges + 1, numPartitions=1)
    return (
        all_ranges_df.select(F.col("id").cast("int").alias("range_no"))
        .join(stats_df, "range_no", "left")
        .fillna(0, ["row_count", "null_rows"])
    )


def compute_balanced_ranges(df: DataFrame, key_col: str, num_ranges: int) -> DataFrame:
    """Split a unique integer key into up to `num_ranges` non-empty ranges of near-equal row count.

    Boundaries come from a quantile sketch, so no rows are shuffled. Falls back to exact ranks when
    the sketch is too coarse: for narrow ranges, and for keys that exceed double precision.

    Returns:
        range_no, first_key, last_key and the exact row_count.
    """
    keys_df = df.select(quoted_col(key_col).alias("key"))
    row_count, max_abs_key, boundaries = keys_df.agg(
        F.count("*"),
        F.max(F.abs(F.col("key").cast("double"))),
        approx_quantile_boundaries("key", num_ranges),
    ).first()

    sketch_steps = min(row_count, _SKETCH_ACCURACY)
    if (
        sketch_steps >= num_ranges * _SKETCH_STEPS_PER_RANGE
        and max_abs_key < _EXACT_IN_DOUBLE
    ):
        cases = (
            (F.col("key") <= bound, range_no)
            for range_no, bound in enumerate(boundaries, 1)
        )
        range_no = case_when(cases, num_ranges)
    else:
        keys_df = with_row_numbers(keys_df, ["key"], "rank")
        range_no = (
            int_div((F.col("rank") - 1) * min(num_ranges, row_count), max(row_count, 1))
            + 1
        )
    return keys_df.groupBy(range_no.cast("int").alias("range_no")).agg(
        F.min("key").alias("first_key"),
        F.max("key").alias("last_key"),
        F.count("*").alias("row_count"),
    )


def approx_quantile_boundaries(key_col: str, num_ranges: int) -> Column:
    """Return an aggregate of approximate quantiles: the upper bound of each range but the last."""
    quantiles = [range_no / num_ranges for range_no in range(1, num_ranges + 1)]
    return F.slice(
        F.percentile_approx(quoted_col(key_col), quantiles, _SKETCH_ACCURACY),
        1,
        num_ranges - 1,
    )


def _get_key_bounds(keys_df: DataFrame) -> tuple[int | None, int | None]:
    return tuple(keys_df.agg(F.min("key"), F.max("key")).first())
