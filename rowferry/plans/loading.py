"""Append, replace and upsert load modes for stored tables.

Input rows use the table's column names and types, but may omit columns. Each load is committed
atomically. `order_column` defines the row order; later rows take precedence.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.definition import UniqueKey
from rowferry.errors import IntegrityError, JobRefused
from rowferry.functions.columns import quoted_col, columns
from rowferry.operators.mapping import with_defaults
from rowferry.operators.merging import (
    ACTION,
    find_superseded_keys,
    get_latest_per_key,
    get_latest_per_unique_key,
    deduplicate_on_all_keys,
    apply_upserts,
)
from rowferry.sources.stored import DataFile, StoredTable


def append_rows(
    table: StoredTable, df: DataFrame, load_time: datetime | None = None
) -> tuple[DataFile, ...]:
    """Append rows assumed to have no key conflicts, and return the data files written."""
    with table.transaction():
        return table.append_files(_fill_missing_columns(table, df, load_time))


def append_verified(table: StoredTable, df: DataFrame) -> int:
    """Like `append_rows`, but commit only if the table grows by exactly the input row count."""
    with table.transaction():
        expected_count = df.count()
        count_before = table.count()
        append_rows(table, df)
        if (added_count := table.count() - count_before) != expected_count:
            raise IntegrityError(
                f"the target grew by {added_count} rows instead of {expected_count}"
            )
        return added_count


def replace_rows(
    table: StoredTable,
    df: DataFrame,
    order_column: str,
    load_time: datetime | None = None,
    repeats: bool = False,
) -> None:
    """Insert each row after deleting all rows that conflict on any unique key, in a single write.

    Missing columns get their defaults, never the old row's values. Deduplication uses only the key
    columns, and full rows are fetched only for the retained records.

    Args:
        repeats: Whether the input may contain exact duplicate rows. If not, `order_column` values
            must be distinct, unless rows can conflict only on the primary key.
    """
    with table.transaction():
        definition = table.definition
        keys = definition.keys_within(df.columns)
        secondary_keys = [key for key in keys if key in definition.unique_keys]
        if not keys:
            append_rows(table, df, load_time)
        elif secondary_keys or order_column in definition.primary_key:
            deduped_df = deduplicate_on_all_keys(df, keys, order_column)
            deduped_df = _fill_missing_columns(
                table, deduped_df.distinct() if repeats else deduped_df, load_time
            )
            if secondary_keys and definition.primary_key and table.files():
                delete_keys_df = _find_keys_to_delete(
                    df, table, secondary_keys, order_column, repeats
                )
                table.replace_keys(delete_keys_df, deduped_df)
            else:
                table.merge(deduped_df)
        else:
            latest_df = get_latest_per_key(df, definition.primary_key, [order_column])
            table.merge(_fill_missing_columns(table, latest_df, load_time))


def upsert_rows(
    table: StoredTable,
    df: DataFrame,
    order_column: str,
    load_time: datetime | None = None,
    with_action: bool = False,
) -> DataFrame:
    """Update matching rows with the supplied columns, including nulls, and insert unmatched rows.

    The merge key is the first table key whose columns are all in `df`. It must not be null.

    Args:
        with_action: Record whether each rewritten row was updated, inserted or kept.

    Returns:
        The table contents after the upsert, with an `action` column if requested.
    """
    with table.transaction():
        keys = table.definition.keys_within(df.columns)
        if not keys:
            raise JobRefused(
                "update mode needs all columns of one of the target's keys"
            )
        latest_df = get_latest_per_unique_key(df, keys[0], order_column)
        affected_files, merged_df = _plan_upsert(
            table, latest_df, keys[0], load_time=load_time
        )
        extra_fields = [merged_df.schema[ACTION]] if with_action else []
        written_files = table.rewrite(affected_files, merged_df, extra_fields)
        if not with_action:
            return table.read()
        unchanged_df = table.read(sorted(set(table.files()) - set(written_files)))
        rewritten_df = table.read(written_files, extra_fields).withColumnRenamed(
            ACTION, "action"
        )
        return rewritten_df.unionByName(
            unchanged_df.withColumn("action", F.lit("kept"))
        )


def upsert_if_newer(table: StoredTable, df: DataFrame, order_by: Sequence[str]) -> None:
    """Upsert by primary key, tolerating late-arriving and duplicate changes.

    The table stores the `order_by` columns, and a change applies only if it is newer in that order.
    """
    with table.transaction():
        primary_key = table.definition.primary_key
        latest_df = get_latest_per_key(df, primary_key, order_by)
        affected_files, merged_df = _plan_upsert(
            table, latest_df, UniqueKey(primary_key), order_by
        )
        table.rewrite(affected_files, merged_df)


def _plan_upsert(
    table: StoredTable,
    changes_df: DataFrame,
    key: UniqueKey,
    order_by: Sequence[str] = (),
    load_time: datetime | None = None,
) -> tuple[tuple[DataFile, ...], DataFrame]:
    """Return the files to rewrite and their replacement rows. Expects one change per key."""
    keys_df = changes_df.select(columns(key.columns))
    affected_files = table.files() if key.folded else table.files_holding(keys_df)
    filled_df = _fill_missing_columns(table, changes_df, load_time)
    return affected_files, apply_upserts(
        table.read(affected_files), filled_df, key, changes_df.columns, order_by
    )


def _find_keys_to_delete(
    df: DataFrame,
    table: StoredTable,
    secondary_keys: Sequence[UniqueKey],
    order_column: str,
    repeats: bool,
) -> DataFrame:
    """Return the primary keys replaced by any input row, even one dropped by deduplication."""
    primary_key = list(table.definition.primary_key)
    superseded_df = find_superseded_keys(
        table.read(), df, secondary_keys, primary_key, order_column
    )
    if not set(primary_key) <= set(df.columns):
        return superseded_df
    keys_df = df.select(columns(primary_key))
    return (
        keys_df if order_column in primary_key and not repeats else keys_df.distinct()
    ).union(superseded_df)


def _fill_missing_columns(
    table: StoredTable, df: DataFrame, load_time: datetime | None
) -> DataFrame:
    """Add any missing table columns. Generated IDs are increasing but not consecutive."""
    definition = table.definition
    if definition.identity and definition.identity not in df.columns:
        max_id = (
            table.read().agg(F.max(quoted_col(definition.identity))).first()[0] or 0
        )
        generated_id = F.monotonically_increasing_id() + max(max_id, 0) + 1
        df = df.withColumn(definition.identity, generated_id)
    return with_defaults(df, definition, load_time)
