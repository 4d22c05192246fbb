"""Repair a target that has drifted from its source, without a full reload."""

from pyspark.sql import DataFrame

from rowferry.errors import IntegrityError
from rowferry.functions.columns import quoted_col, columns
from rowferry.operators.reconciliation import (
    apply_repair,
    compare_rows,
    fingerprint,
    filter_to_mismatched_ranges,
    plan_repair,
)
from rowferry.sources.stored import StoredTable
from rowferry.workspace import materialize_with_count


def repair_keyless(table: StoredTable, source: DataFrame, key: str) -> DataFrame:
    """Sync a keyless table with a source where `key` is unique; return the `plan_repair` result.

    Only files containing a row to delete, or another row with the same key, are rewritten.
    """
    with table.transaction():
        plan_df, repair_count = materialize_with_count(
            plan_repair(source, table.read(), key)
        )
        if repair_count:
            affected_files = table.files_holding(
                plan_df.filter("deleted_rows > 0").select(quoted_col(key))
            )
            table.rewrite(
                affected_files,
                apply_repair(source, table.read(affected_files), plan_df, key),
            )
            _verify_matches_source(table, source)
    return plan_df


def repair_keyed(table: StoredTable, source: DataFrame, range_width: int) -> DataFrame:
    """Sync a table that has an integer primary key with its source, including deletes.

    Checksums narrow the comparison to mismatched key ranges, and only rows that differ are
    merged. Returns the repaired differences, as reported by `compare_rows`.
    """
    with table.transaction():
        (key,) = table.definition.primary_key
        source_subset_df, target_subset_df = filter_to_mismatched_ranges(
            source, table.read(), key, range_width
        )
        diff_df, diff_count = materialize_with_count(
            compare_rows(source_subset_df, target_subset_df, [key])
        )
        if diff_count:
            extra_keys_df = diff_df.filter("difference = 'extra'").select(
                quoted_col(key)
            )
            table.merge(source.join(diff_df, key, "left_semi"), extra_keys_df)
            _verify_matches_source(table, source)
    return diff_df


def _verify_matches_source(table: StoredTable, source: DataFrame) -> None:
    repaired_df = table.read()
    fingerprints_df = fingerprint(source.select(columns(repaired_df.columns))).union(
        fingerprint(repaired_df)
    )
    expected, actual = fingerprints_df.collect()
    if expected != actual:
        raise IntegrityError("the mended target would still differ from its source")
