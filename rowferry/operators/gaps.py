"""Gap detection: key ranges missing from a target, and changes that incremental runs miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import quoted_col, case_when
from rowferry.operators.mapping import truncate_timestamps
from rowferry.operators.ordering import with_running_totals
from rowferry.operators.reconciliation import join_on_key
from rowferry.workspace import materialize


def lost_stretches(
    source_df: DataFrame, target_df: DataFrame, key_col: str
) -> DataFrame:
    """Find contiguous ranges of source rows, in key order, that are missing from the target.

    Missing rows are in the same range exactly when the same number of matched rows precedes them.

    Returns:
        first_key, last_key, row_count and at_end (the range includes the source's last key).
    """
    source_keys_df = source_df.select(quoted_col(key_col).alias("key"))
    target_keys_df = (
        target_df.select(quoted_col(key_col).alias("key"))
        .distinct()
        .withColumn("found", F.lit(1))
    )
    flagged_df = materialize(source_keys_df.join(target_keys_df, "key", "left"))
    return (
        with_running_totals(flagged_df, ["key"], {"found_before": F.col("found")})
        .filter(F.col("found").isNull())
        .groupBy("found_before")
        .agg(
            F.min("key").alias("first_key"),
            F.max("key").alias("last_key"),
            F.count("*").alias("row_count"),
        )
        .drop("found_before")
        .withColumn(
            "at_end", F.col("last_key") == source_keys_df.agg(F.max("key")).scalar()
        )
    )


def find_watermark_misses(
    source_df: DataFrame, target_df: DataFrame, key_col: str, watermark_col: str
) -> DataFrame:
    """Find differences that loading only rows after the target's high watermark will never fix.

    Returns:
        The key; its cause, one of deleted, late_insert, late_update and silent_change; and the
        `watermark_col` value of each side. Timestamps are compared in whole seconds.
    """

    def normalize_for_comparison(df: DataFrame) -> DataFrame:
        return truncate_timestamps(
            df.withColumn("_exact", quoted_col(watermark_col)), keep=["_exact"]
        )

    source_row = F.col("source")
    target_row = F.col("target")
    watermark = target_df.agg(F.max(quoted_col(watermark_col))).scalar()
    cause = case_when(
        [
            (source_row.isNull(), "deleted"),
            (target_row.isNull(), "late_insert"),
            (
                ~source_row[watermark_col].eqNullSafe(target_row[watermark_col]),
                "late_update",
            ),
            (
                source_row.dropFields("_exact") != target_row.dropFields("_exact"),
                "silent_change",
            ),
        ]
    )
    return (
        join_on_key(
            normalize_for_comparison(source_df),
            normalize_for_comparison(target_df),
            [key_col],
        )
        .filter(source_row.isNull() | (source_row["_exact"] <= watermark))
        .select(
            quoted_col(key_col),
            cause.alias("cause"),
            source_row["_exact"].alias(f"source_{watermark_col}"),
            target_row["_exact"].alias(f"target_{watermark_col}"),
        )
        .filter(F.col("cause").isNotNull())
    )
