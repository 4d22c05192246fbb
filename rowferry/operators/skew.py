"""Salted joins for skewed join keys."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import quoted_col, columns, case_when
from rowferry.session import get_parallelism

_SALT_BUCKETS_PER_TASK = 4
_SAMPLES_PER_SALT_BUCKET = 50
_SALT = "_salt"


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    If Spark estimates that the lookup table is small, its broadcast join is used. Otherwise hot
    keys are detected by sampling and salted in proportion to their frequency, and only their
    lookup rows are replicated. Adaptive query execution does not handle skew for a join that
    follows or feeds an aggregation.

    Args:
        how: left, inner, left_semi or left_anti.
        spread_by: Columns hashed for the salt, which should vary within a key. Defaults to all.
        like: A DataFrame with a similar key distribution that is cheaper to sample than `df`.
    """
    join_keys = list(join_keys)
    if will_be_broadcast(lookup_df):
        return df.join(lookup_df, join_keys, how)
    schema = df.schema.toNullable()
    key_hash = F.xxhash64(
        *[quoted_col(name).try_cast(schema[name].dataType) for name in join_keys]
    )
    hot_keys = _find_hot_keys(df if like is None else like, key_hash)
    if not hot_keys:
        return df.join(lookup_df, join_keys, how)
    num_buckets = case_when(
        ((key_hash.isin(hashes), n) for n, hashes in hot_keys.items()), 1
    )
    # Including the partition ID also spreads exact duplicates, and is stable across task retries.
    row_hash = F.xxhash64(F.spark_partition_id(), *columns(spread_by or df.columns))
    salted_df = df.withColumn(_SALT, F.pmod(row_hash, num_buckets).cast("int"))
    replicated_df = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, _SALT], how).drop(_SALT)


def will_be_broadcast(df: DataFrame) -> bool:
    """Check whether Spark's size estimate is within the auto-broadcast join threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _find_hot_keys(df: DataFrame, key_hash: Column) -> dict[int, list[int]]:
    """Return hashes of keys too large for one salt bucket, by bucket count (a power of two).

    There are fewer hot keys than salt buckets, so the result is bounded by the cluster size.
    """
    sample_size = (
        get_parallelism(df.sparkSession)
        * _SALT_BUCKETS_PER_TASK
        * _SAMPLES_PER_SALT_BUCKET
    )
    fraction = min(1.0, sample_size / max(df.count(), 1))
    sample_df = df.select(key_hash.alias("key")).sample(fraction, seed=0)
    hot_keys_df = (
        sample_df.groupBy("key")
        .count()
        .filter(F.col("count") > _SAMPLES_PER_SALT_BUCKET)
    )
    hot_keys = defaultdict(list)
    for key, count in hot_keys_df.collect():
        hot_keys[1 << (count // _SAMPLES_PER_SALT_BUCKET).bit_length()].append(key)
    return hot_keys
