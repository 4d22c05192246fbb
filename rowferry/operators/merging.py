"""Set-based equivalents of row-by-row replace and update statements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.definition import UniqueKey
from rowferry.functions.columns import columns
from rowferry.operators.claims import (
    KEY_ENTRY_COLUMNS,
    explode_key_entries,
    find_candidate_duplicates,
    get_last_entries,
    find_losing_owners,
    prefilter_by_shared_hashes,
)
from rowferry.operators.skew import skew_join, will_be_broadcast
from rowferry.workspace import materialize

ACTION = "load_action"


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key, with optional aggregates over all of the key's rows.

    Uses an aggregate instead of a window, so a hot key is reduced before the shuffle.
    """
    payload = F.struct(*columns(name for name in df.columns if name not in key_cols))
    latest = F.max_by(payload, F.struct(*columns(order_by))).alias("_latest")
    grouped_df = df.groupBy(*columns(key_cols)).agg(latest, *aggregates)
    aggregate_cols = grouped_df.columns[len(key_cols) + 1 :]
    return grouped_df.select("*", "_latest.*").select(
        columns([*df.columns, *aggregate_cols])
    )


def get_latest_per_unique_key(
    df: DataFrame, key: UniqueKey, position_col: str
) -> DataFrame:
    """Return the latest row per unique-key value, using the key's comparison rules."""
    if not key.folded:
        return get_latest_per_key(df, key.columns, [position_col])
    key_parts = {f"_part_{i}": part for i, part in enumerate(key.parts(df.schema))}
    return get_latest_per_key(
        df.withColumns(key_parts), list(key_parts), [position_col]
    ).drop(*key_parts)


def find_superseded_positions(
    df: DataFrame, keys: Sequence[UniqueKey], position_col: str
) -> DataFrame | None:
    """Return the position of each row replaced by a later one, once per key it is replaced on.

    Only key columns are read. Returns None if such rows are ruled out.
    """
    candidates_df = find_candidate_duplicates(df, keys, position_col)
    return (
        None
        if candidates_df is None
        else find_losing_owners(candidates_df, get_last_entries(candidates_df)).toDF(
            position_col
        )
    )


def deduplicate_on_all_keys(
    df: DataFrame, keys: Sequence[UniqueKey], position_col: str
) -> DataFrame:
    """Deduplicate rows as if applying one replace statement per row in ascending position.

    A row is kept if no later row shares any key with it. A superseded row still supersedes
    earlier ones, so every key is evaluated over all rows. Rows with the same position must
    be exact duplicates, and are kept or dropped together.
    """
    superseded_df = find_superseded_positions(df, keys, position_col)
    if superseded_df is None:
        return df
    if not will_be_broadcast(superseded_df):
        superseded_df = materialize(superseded_df.distinct())
    return df.join(superseded_df, position_col, "left_anti").select(columns(df.columns))


def find_superseded_keys(
    target_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[UniqueKey],
    primary_key: Sequence[str],
    position_col: str,
) -> DataFrame:
    """Return the primary key of each target row that shares a key value with an incoming row.

    A row that only matches new versions of itself may be omitted. In a reload this applies to
    nearly all rows, which avoids shuffling their key strings.
    """
    owner = F.struct(*columns(primary_key))
    has_primary_key = set(primary_key) <= set(incoming_df.columns)
    target_entries_df, incoming_entries_df = prefilter_by_shared_hashes(
        explode_key_entries(target_df, keys, owner),
        explode_key_entries(
            incoming_df, keys, owner if has_primary_key else position_col
        ),
        identity=(
            [F.col("owner")[name] for name in primary_key] if has_primary_key else ()
        ),
    )
    return skew_join(
        target_entries_df,
        incoming_entries_df.select(KEY_ENTRY_COLUMNS).distinct(),
        KEY_ENTRY_COLUMNS,
        "left_semi",
    ).select("owner.*")


def apply_upserts(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: UniqueKey,
    update_cols: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert changes, at most one per key, into the target's rows with a single outer join.

    Matched rows take the new values of `update_cols`, including nulls; unmatched changes are
    inserted in full. The `ACTION` column records the outcome: updated, inserted or kept.

    Args:
        order_by: Version columns. A change only applies if it is later than the row it matches.
            Null is earlier than any value.
    """

    def prepare_join_side(df: DataFrame, struct_name: str) -> DataFrame:
        key_parts = (
            part.alias(f"_part_{i}") for i, part in enumerate(key.parts(df.schema))
        )
        return df.select(
            *key_parts, F.struct(*columns(target_df.columns)).alias(struct_name)
        )

    old_row, new_row = F.col("_old"), F.col("_new")
    versions = [
        F.struct(*(row[name].alias(name) for name in order_by))
        for row in (old_row, new_row)
    ]
    should_update = (
        new_row.isNotNull() & (versions[1] > versions[0])
        if order_by
        else new_row.isNotNull()
    )
    action = (
        F.when(old_row.isNull(), "inserted")
        .when(should_update, "updated")
        .otherwise("kept")
    )
    join_keys = [f"_part_{i}" for i in range(len(key.columns))]
    joined_df = (
        prepare_join_side(target_df, "_old")
        .join(prepare_join_side(changes_df, "_new"), join_keys, "full")
        .withColumn(ACTION, action)
    )

    def merge_column(name: str) -> Column:
        use_new_value = (
            F.col(ACTION) != "kept" if name in update_cols else old_row.isNull()
        )
        return F.when(use_new_value, new_row[name]).otherwise(old_row[name]).alias(name)

    return joined_df.select(*map(merge_column, target_df.columns), ACTION)
