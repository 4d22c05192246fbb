"""Duplicate detection on unique keys, using one key entry per row and key.

A row with three unique keys is exploded into three narrow entries, each identifying the row in
its `owner` column. One aggregation then handles all keys without shuffling the wide rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.definition import UniqueKey
from rowferry.functions.columns import any_of, quoted_col
from rowferry.operators.skew import skew_join, will_be_broadcast
from rowferry.workspace import materialize, materialize_with_count

KEY_ENTRY_COLUMNS = ["key_hash", "key_no", "key_value"]
"""Identify a key value. The redundant hash sorts far faster than strings with a common prefix."""


def explode_key_entries(
    df: DataFrame, keys: Sequence[UniqueKey], owner: Column | str
) -> DataFrame:
    """Return one entry (owner and `KEY_ENTRY_COLUMNS`) per row and key, skipping null keys."""
    owner = quoted_col(owner) if isinstance(owner, str) else owner
    key_values = F.array(*[key.value(df.schema) for key in keys])
    return (
        df.select(
            owner.alias("owner"), F.posexplode(key_values).alias("key_no", "key_value")
        )
        .filter(F.col("key_value").isNotNull())
        .withColumn("key_hash", F.xxhash64("key_no", "key_value"))
    )


def find_candidate_duplicates(
    df: DataFrame, keys: Sequence[UniqueKey], position_col: str
) -> DataFrame | None:
    """Return a superset of the duplicate key entries, or None if duplicates are ruled out.

    Most values of a unique key are in fact unique, and for a large table it is cheaper to check
    that by shuffling only their hashes. A key that includes the position never has duplicates.
    """
    key_indexes = [i for i, key in enumerate(keys) if position_col not in key.columns]
    if not key_indexes:
        return None
    entries_df = explode_key_entries(df, keys, position_col).filter(
        F.col("key_no").isin(key_indexes)
    )
    if will_be_broadcast(entries_df):
        return entries_df
    duplicate_hashes_df, hash_count = materialize_with_count(
        entries_df.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    return _prefilter_by_hashes(entries_df, duplicate_hashes_df) if hash_count else None


def find_duplicate_entries(
    df: DataFrame, keys: Sequence[UniqueKey], position_col: str
) -> DataFrame:
    """Return exactly the duplicate key entries, each with its value's first owner as leader."""
    candidates_df = find_candidate_duplicates(df, keys, position_col)
    if candidates_df is None:
        return (
            explode_key_entries(df, keys, position_col)
            .withColumn("leader", F.col("owner"))
            .limit(0)
        )
    key_stats_df = candidates_df.groupBy(*KEY_ENTRY_COLUMNS).agg(
        F.min("owner").alias("leader"), F.count("*").alias("n")
    )
    return skew_join(
        candidates_df,
        materialize(key_stats_df.filter("n > 1").drop("n")),
        KEY_ENTRY_COLUMNS,
        "inner",
    )


def prefilter_by_shared_hashes(
    left_df: DataFrame, right_df: DataFrame, identity: Sequence[Column] = ()
) -> tuple[DataFrame, DataFrame]:
    """Prefilter both sides, keeping at least the rows whose key_hash occurs on the other side.

    Args:
        identity: Non-null expressions. A hash may be dropped if all its rows agree on them.
    """
    left_hashes_df, right_hashes_df = (
        df.select("key_hash").distinct() for df in (left_df, right_df)
    )
    if will_be_broadcast(right_hashes_df):
        return left_df.join(right_hashes_df, "key_hash", "left_semi"), right_df
    if will_be_broadcast(left_hashes_df):
        return left_df, right_df.join(left_hashes_df, "key_hash", "left_semi")
    identity_cols = {f"part_{i}": expr for i, expr in enumerate(identity)}
    left_hashes_df, right_hashes_df = (
        df.withColumns(identity_cols).select(
            "key_hash", *identity_cols, F.lit(side).alias("side")
        )
        for side, df in enumerate((left_df, right_df))
    )
    is_candidate = (
        _has_multiple_values("side") & any_of(map(_has_multiple_values, identity_cols))
        if identity_cols
        else _has_multiple_values("side")
    )
    hash_flags_df = (
        left_hashes_df.union(right_hashes_df)
        .groupBy("key_hash")
        .agg(is_candidate.alias("matters"))
    )
    shared_hashes_df = materialize(hash_flags_df.filter("matters").select("key_hash"))
    return _prefilter_by_hashes(left_df, shared_hashes_df), _prefilter_by_hashes(
        right_df, shared_hashes_df
    )


def get_last_entries(entries_df: DataFrame) -> DataFrame:
    """Return the entry with the maximum owner for each key value."""
    return entries_df.groupBy(*KEY_ENTRY_COLUMNS).agg(F.max("owner").alias("owner"))


def get_first_entries(entries_df: DataFrame) -> DataFrame:
    """Return the entry with the minimum owner for each key value."""
    return entries_df.groupBy(*KEY_ENTRY_COLUMNS).agg(F.min("owner").alias("owner"))


def find_losing_owners(entries_df: DataFrame, winners_df: DataFrame) -> DataFrame:
    """Return the owner of each entry that is not in `winners_df`.

    The join is on owners because key values can be skewed.
    """
    return entries_df.join(winners_df, ["owner", "key_no"], "left_anti").select("owner")


def _has_multiple_values(name: str) -> Column:
    return F.min(name) != F.max(name)


def _prefilter_by_hashes(entries_df: DataFrame, hashes_df: DataFrame) -> DataFrame:
    """Filter entries to the given hashes, unless the filter itself would shuffle all entries.

    False positives from hash collisions are harmless, as callers compare the key values.
    """
    if not will_be_broadcast(hashes_df):
        return entries_df
    return materialize(entries_df.join(hashes_df, "key_hash", "left_semi"))
