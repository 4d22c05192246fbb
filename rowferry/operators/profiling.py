"""Column profiling to find candidate keys and cursor columns when none are declared."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rowferry.functions.columns import any_of, quoted_col, sum_where
from rowferry.functions.values import exact_text
from rowferry.session import create_small_df

MAX_KEY_CANDIDATES = 16
_SKETCH_BITS = 16


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, row_count, null_rows, exact distinct_values and is_key.

    All columns are profiled in one scan and one shuffle, with repeated values pre-aggregated.
    """
    string_values = F.array(
        *[exact_text(quoted_col(f.name), f.dataType) for f in df.schema]
    )
    stats_df = (
        df.select(F.posexplode(string_values).alias("index", "value"))
        .groupBy("index", "value")
        .count()
        .groupBy((F.col("index") + 1).alias("ordinal_position"))
        .agg(
            F.sum("count").alias("row_count"),
            sum_where("count", F.col("value").isNull()).alias("null_rows"),
            F.count("value").alias("distinct_values"),
        )
    )
    column_names_df = create_small_df(
        df.sparkSession,
        enumerate(df.columns, 1),
        "ordinal_position int, column_name string",
    )
    return (
        column_names_df.join(stats_df, "ordinal_position", "left")
        .fillna(0)
        .select("column_name", *stats_df.columns)
        .withColumn("is_key", F.expr("row_count > 0 AND distinct_values = row_count"))
    )


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's filled_rows and HyperLogLog distinct_estimate (about 0.4% error)."""

    def estimate_column(name: str) -> Column:
        value = quoted_col(name)
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("filled_rows"),
            F.least(F.hll_sketch_estimate(sketch), F.count(value)).alias(
                "distinct_estimate"
            ),
        )

    estimates = F.array(*[estimate_column(name) for name in df.columns])
    return df.agg(estimates.alias("estimates")).select(F.inline("estimates"))


def find_minimal_keys(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Find all minimal unique combinations of the candidate columns. Nulls compare equal.

    Each iteration tests the smallest remaining column sets in a single aggregation. Rows that
    are duplicates on one set often match on other columns too, which prunes every subset of the
    matching columns, so most of the 2^n sets are never tested. Column sets are represented as
    bit masks over the candidates.

    Returns:
        key_columns (comma-separated), width, and null_rows (rows with a null in the key).
    """
    if not 0 < len(candidates) <= MAX_KEY_CANDIDATES:
        raise ValueError(f"name 1 to {MAX_KEY_CANDIDATES} candidate columns")
    column_bits = [1 << index for index in range(len(candidates))]
    remaining_masks = set(range(1, 1 << len(candidates)))
    key_masks: set[int] = set()
    while (
        untested_masks := _find_minimal_masks(remaining_masks, column_bits) - key_masks
    ):
        for agree_mask in _find_agree_sets(df, candidates, sorted(untested_masks)):
            remaining_masks = {mask for mask in remaining_masks if mask & ~agree_mask}
        key_masks |= untested_masks & remaining_masks

    keys = [_mask_to_columns(mask, candidates) for mask in sorted(key_masks)]
    null_aggs = [
        F.count_if(any_of(quoted_col(n).isNull() for n in names)) for names in keys
    ]
    null_counts = df.agg(*null_aggs).first() if keys else []
    return create_small_df(
        df.sparkSession,
        [
            (",".join(names), len(names), null_count)
            for names, null_count in zip(keys, null_counts)
        ],
        "key_columns string, width int, null_rows bigint",
    )


def _mask_to_columns(mask: int, candidates: Sequence[str]) -> list[str]:
    return [name for index, name in enumerate(candidates) if mask >> index & 1]


def _find_minimal_masks(masks: set[int], column_bits: Sequence[int]) -> set[int]:
    return {
        m for m in masks if not any(m & bit and m ^ bit in masks for bit in column_bits)
    }


def _find_agree_sets(
    df: DataFrame, candidates: Sequence[str], masks: Sequence[int]
) -> list[int]:
    """Find duplicate groups for each column set and return masks of their matching columns.

    Rows are grouped by exact value; their other columns are compared by 64-bit hash.
    The result has at most one item per subset of the candidates.
    """
    strings = {
        name: exact_text(quoted_col(name), df.schema[name].dataType)
        for name in candidates
    }
    projections = [
        F.array(*[strings[name] for name in _mask_to_columns(m, candidates)])
        for m in masks
    ]
    hashes = {
        f"hash_{index}": F.xxhash64(quoted_col(n)) for index, n in enumerate(candidates)
    }
    agree_mask = sum(
        F.when(F.min(name) == F.max(name), 1 << index).otherwise(0)
        for index, name in enumerate(hashes)
    )
    groups_df = (
        df.select(
            F.array(*projections).alias("projections"),
            *[value.alias(name) for name, value in hashes.items()],
        )
        .select(F.posexplode("projections").alias("set_no", "values"), *hashes)
        .groupBy("set_no", "values")
        .agg(F.count("*").alias("size"), agree_mask.alias("agreement"))
    )
    return [
        row[0]
        for row in groups_df.filter("size > 1").select("agreement").distinct().collect()
    ]


def is_unique_non_null(df: DataFrame, col_name: str) -> bool:
    """Check that a column has no nulls or duplicates. Only that column is read.

    Integers are aggregated into 64-bit bitmaps, so dense IDs shuffle 1/64 as many rows.
    """
    keys_df = df.select(quoted_col(col_name).alias("key"))
    key = F.col("key")
    if isinstance(df.schema[col_name].dataType, IntegralType):
        bucket = F.shiftright(key.cast("long"), 6)
        distinct_count = F.expr("bit_count(bit_or(shiftleft(1L, int(key & 63))))")
    else:
        bucket = key
        distinct_count = F.least(F.count(key), F.lit(1))
    counts_df = keys_df.groupBy(bucket).agg(
        (F.count("*") - F.zeroifnull(distinct_count)).alias("surplus")
    )
    return counts_df.filter("surplus > 0").isEmpty()
