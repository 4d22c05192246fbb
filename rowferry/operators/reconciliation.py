"""Source-to-target reconciliation by row count, checksum, key and multiset comparison.

Comparisons are exact and null-safe. Both sides must have the same column types;
use `truncate_timestamps` first if the target stores timestamps at second precision.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowferry.functions.columns import quoted_col, columns, case_when
from rowferry.functions.text import fold_case, encode_string_array, decode_string_array
from rowferry.functions.values import checksum, row_hashes
from rowferry.operators.skew import skew_join
from rowferry.workspace import materialize

_SAMPLE_HASH_BUCKETS = 1 << 40


def compare_counts(source: DataFrame, target: DataFrame, group_col: str) -> DataFrame:
    """Compare row counts per group and overall (flagged by is_total), with a verdict for each."""
    counts_df = count_occurrences(source, target, [group_col]).toDF(
        group_col, "source_rows", "target_rows"
    )
    totals_df = counts_df.agg(
        *[F.zeroifnull(F.sum(n)).alias(n) for n in counts_df.columns[1:]]
    )
    difference = F.col("target_rows") - F.col("source_rows")
    status = case_when([(difference < 0, "short"), (difference > 0, "over")], "matched")
    return (
        counts_df.select(F.lit(False).alias("is_total"), "*")
        .unionByName(
            totals_df.withColumn("is_total", F.lit(True)), allowMissingColumns=True
        )
        .withColumns({"difference": difference, "verdict": status})
    )


def count_occurrences(
    source: DataFrame, target: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count each distinct combination of `group_cols` as source_copies and target_copies."""
    return (
        _union_sides(source, target, lambda df: df.select(columns(group_cols)))
        .groupBy(columns(group_cols))
        .agg(
            F.count_if(F.col("_in_source")).alias("source_copies"),
            F.count_if(~F.col("_in_source")).alias("target_copies"),
        )
    )


def compare_multisets(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ between the sides, using the target's columns.

    Even a one-character string takes 16 bytes in a shuffled row, so string columns are encoded as
    a single value before grouping. Strings that cannot be encoded losslessly are grouped as is.
    """
    string_cols = [
        n
        for n, dtype in target.dtypes
        if dtype == "string" and (n, dtype) in source.dtypes
    ]
    counts_differ = F.col("source_copies") != F.col("target_copies")
    if len(string_cols) < 2:
        return count_occurrences(source, target, target.columns).filter(counts_differ)
    other_cols = [name for name in target.columns if name not in string_cols]
    string_values = F.array(*columns(string_cols))

    def encode_strings(df: DataFrame) -> DataFrame:
        encoded_df = df.withColumn("_joined", encode_string_array(string_values))
        fallback_values = F.when(F.col("_joined").isNull(), string_values)
        return encoded_df.select(
            *columns(other_cols), "_joined", fallback_values.alias("_apart")
        )

    return (
        count_occurrences(
            encode_strings(source),
            encode_strings(target),
            [*other_cols, "_joined", "_apart"],
        )
        .filter(counts_differ)
        .withColumn(
            "_texts", F.coalesce("_apart", decode_string_array(F.col("_joined")))
        )
        .withColumns(
            {name: F.col("_texts")[index] for index, name in enumerate(string_cols)}
        )
        .select(*columns(target.columns), "source_copies", "target_copies")
    )


def fingerprint(df: DataFrame) -> DataFrame:
    """Return row_count, null_values and an order-independent checksum without shuffling rows."""
    null_count = sum(value.isNull().cast("long") for value in columns(df.columns))
    return df.agg(
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum(null_count)).alias("null_values"),
        checksum(row_hashes(df.columns)).alias("checksum"),
    )


def compare_ranges(
    source: DataFrame, target: DataFrame, key_col: str, width: int
) -> DataFrame:
    """Compare source and target row counts and checksums for each range of an integer key."""

    def summarize_ranges(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(_range_start(key_col, width).alias("range_start")).agg(
            F.count("*").alias(f"{side}_rows"),
            checksum(row_hashes(source.columns)).alias(f"{side}_checksum"),
        )

    return (
        summarize_ranges(source, "source")
        .join(summarize_ranges(target, "target"), "range_start", "full")
        .select(
            "range_start",
            F.zeroifnull("source_rows").alias("source_rows"),
            F.zeroifnull("target_rows").alias("target_rows"),
            "source_checksum",
            "target_checksum",
            F.expr("source_checksum <=> target_checksum").alias("matched"),
        )
    )


def filter_to_mismatched_ranges(
    source: DataFrame, target: DataFrame, key_col: str, width: int
) -> tuple[DataFrame, DataFrame]:
    """Filter the source and target to the key ranges whose checksums differ.

    Comparing the results finds the same differences, with minimal shuffle for near-equal tables.
    """
    ranges_df = compare_ranges(source, target, key_col, width)
    mismatched_df = materialize(
        ranges_df.filter("NOT matched").select("range_start").toDF("_range")
    )

    def filter_rows(df: DataFrame) -> DataFrame:
        with_range_df = df.withColumn("_range", _range_start(key_col, width))
        return with_range_df.join(mismatched_df, "_range", "left_semi").drop("_range")

    return filter_rows(source), filter_rows(target)


def join_on_key(
    source: DataFrame, target: DataFrame, key_cols: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join on a unique key, nesting the other columns in `source` and `target` structs.

    A struct is null when that side has no matching row.
    """
    values = F.struct(*columns(name for name in source.columns if name not in key_cols))
    return source.select(*columns(key_cols), values.alias("source")).join(
        target.select(*columns(key_cols), values.alias("target")), list(key_cols), how
    )


def compare_rows(
    source: DataFrame, target: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the keys that are missing, extra or changed in the target, with changed_columns."""
    source_row = F.col("source")
    target_row = F.col("target")
    value_cols = [name for name in source.columns if name not in key_cols]
    changed_cols = F.concat_ws(
        ",", *[F.when(~source_row[n].eqNullSafe(target_row[n]), n) for n in value_cols]
    )
    diff_type = case_when(
        [(target_row.isNull(), "missing"), (source_row.isNull(), "extra")], "changed"
    )
    return (
        join_on_key(source, target, key_cols)
        .filter(~source_row.eqNullSafe(target_row))
        .select(
            *columns(key_cols),
            diff_type.alias("difference"),
            F.when(diff_type == "changed", changed_cols).alias("changed_columns"),
        )
    )


def compare_columns(
    source: DataFrame, target: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Count mismatches per column for matched keys, with null and spelling-only breakdowns."""

    def build_column_metrics(name: str) -> Column:
        source_value = F.col("source")[name]
        target_value = F.col("target")[name]
        is_mismatch = ~source_value.eqNullSafe(target_value)
        is_string = isinstance(source.schema[name].dataType, StringType)
        is_normalized_match = (
            fold_case(source_value) == fold_case(target_value)
            if is_string
            else F.lit(False)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("compared_rows"),
            F.count_if(is_mismatch).alias("differing_rows"),
            F.count_if(is_mismatch & source_value.isNull()).alias("null_in_source"),
            F.count_if(is_mismatch & target_value.isNull()).alias("null_in_target"),
            F.count_if(is_mismatch & is_normalized_match).alias("spelling_only"),
        )

    metrics = F.array(
        *[build_column_metrics(name) for name in source.columns if name not in key_cols]
    )
    matched_df = join_on_key(source, target, key_cols, "inner")
    return matched_df.agg(metrics.alias("measures")).select(F.inline("measures"))


def estimate_drift(
    source: DataFrame,
    target: DataFrame,
    key_cols: Sequence[str],
    fraction: float,
    seed: int = 0,
) -> DataFrame:
    """Estimate the fraction of source rows that are missing or changed from a sample of keys.

    Keys are sampled by hash, so both sides select the same keys before any shuffle.
    """
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), *columns(key_cols)), _SAMPLE_HASH_BUCKETS
    )
    is_sampled = hash_bucket < int(fraction * _SAMPLE_HASH_BUCKETS)
    return (
        join_on_key(
            source.filter(is_sampled), target.filter(is_sampled), key_cols, "left"
        )
        .agg(
            F.count("*").alias("sampled_rows"),
            F.count_if(F.expr("NOT source <=> target")).alias("drifted_rows"),
        )
        .select(
            source.agg(F.count("*")).scalar().alias("source_rows"),
            "*",
            F.try_divide("drifted_rows", "sampled_rows").alias("drift_share"),
        )
    )


def plan_repair(source: DataFrame, target: DataFrame, key_col: str) -> DataFrame:
    """Compute the minimal deletes and inserts to sync a keyless target with a keyed source.

    Rows are compared by two 64-bit hashes, so only the hashes and the key are shuffled.

    Returns:
        Each key that needs repair, with kept_rows, deleted_rows and inserted_rows.
    """
    digest = [quoted_col(key_col), *row_hashes(target.columns)]
    col_names = [key_col, "_hash_1", "_hash_2"]
    counts_df = count_occurrences(
        source.select(digest).toDF(*col_names),
        target.select(digest).toDF(*col_names),
        col_names,
    )
    matched_count = F.sum(F.least("source_copies", "target_copies"))
    return (
        counts_df.groupBy(quoted_col(key_col))
        .agg(
            matched_count.alias("kept_rows"),
            (F.sum("target_copies") - matched_count).alias("deleted_rows"),
            (F.sum("source_copies") - matched_count).alias("inserted_rows"),
        )
        .filter("deleted_rows + inserted_rows > 0")
    )


def apply_repair(
    source: DataFrame, target: DataFrame, plan_df: DataFrame, key_col: str
) -> DataFrame:
    """Return the target with the rows for each key in a `plan_repair` replaced from the source.

    This is equivalent to applying the plan because a retained row equals its key's source row.
    """
    repair_keys_df = plan_df.select(quoted_col(key_col))
    unchanged_df = skew_join(target, repair_keys_df, [key_col], "left_anti")
    repaired_df = source.select(columns(target.columns)).join(
        repair_keys_df, key_col, "left_semi"
    )
    return unchanged_df.unionByName(repaired_df).select(columns(target.columns))


def _union_sides(
    source: DataFrame, target: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tagged_source_df = transform(source).withColumn("_in_source", F.lit(True))
    return tagged_source_df.union(
        transform(target).withColumn("_in_source", F.lit(False))
    )


def _range_start(key_col: str, width: int) -> Column:
    return quoted_col(key_col) - F.pmod(quoted_col(key_col), width)
