"""Sinks that incrementally update a target table from a stream of rows.

With a `BucketedTable`, each micro-batch reads and writes only the buckets its keys hash to.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.definition import TableDefinition
from rowferry.functions.columns import columns
from rowferry.operators.claims import (
    KEY_ENTRY_COLUMNS,
    explode_key_entries,
    get_last_entries,
    find_losing_owners,
)
from rowferry.operators.csv_lines import LINE_KEY, get_rejected_lines, validate_lines
from rowferry.operators.screening import COLUMN, REASON, accepted
from rowferry.plans.loading import upsert_if_newer
from rowferry.sources.bucketed import BucketedTable
from rowferry.sources.stored import StoredTable
from rowferry.streaming.feeds import Sink, find_matching_rows
from rowferry.workspace import materialize


def make_idempotent_append_sink(table: StoredTable) -> Sink:
    """Return a sink that appends only rows whose primary key is not already in the table."""
    key_cols = list(table.definition.primary_key)

    def sink(batch_df: DataFrame) -> None:
        with table.transaction():
            new_df = batch_df.distinct()
            if table.files():
                new_df = materialize(new_df)
                new_df = new_df.join(
                    find_matching_rows(table, new_df, key_cols), key_cols, "left_anti"
                )
            table.append(new_df)

    return sink


def make_upsert_sink(table: StoredTable, order_by: Sequence[str]) -> Sink:
    """Return a sink that upserts the latest change per primary key.

    The table must include the `order_by` columns.
    """
    return lambda batch_df: upsert_if_newer(table, batch_df, order_by)


def make_replace_sink(
    table: StoredTable, sequence_col: str, key_index_path: str
) -> Sink:
    """Return a sink that keeps a change only if no later change conflicts on any unique key.

    A superseded change must still supersede older changes that arrive after its removal, so a
    separate index table tracks the latest change seen for each key value. The index is written
    last so that retrying an interrupted micro-batch produces the same result.
    The target must start empty and include `sequence_col` as a bigint.
    """
    definition = table.definition
    key_cols = columns(definition.primary_key)
    owner_fields = [
        definition.schema[name]
        for name in dict.fromkeys([sequence_col, *definition.primary_key])
    ]
    schema = StructType.fromDDL("key_hash bigint, key_no int, key_value string")
    index_definition = TableDefinition(
        schema.add("owner", StructType(owner_fields)), tuple(KEY_ENTRY_COLUMNS)
    )
    key_index = BucketedTable.open_or_create(
        table.spark, key_index_path, index_definition
    )

    def sink(batch_df: DataFrame) -> None:
        entries_df = explode_key_entries(
            batch_df,
            definition.keys,
            F.struct(*columns(field.name for field in owner_fields)),
        )
        candidates_df = entries_df
        if index_files := key_index.files_near(entries_df):
            existing_df = key_index.read(index_files).join(
                entries_df.select(KEY_ENTRY_COLUMNS).distinct(),
                KEY_ENTRY_COLUMNS,
                "left_semi",
            )
            candidates_df = entries_df.unionByName(materialize(existing_df))
        latest_df = materialize(get_last_entries(candidates_df))
        superseded_df = materialize(
            find_losing_owners(candidates_df, latest_df).select("owner.*")
        )
        deletes_df = table.read(table.files_near(superseded_df)).join(
            superseded_df, sequence_col, "left_semi"
        )
        upserts_df = batch_df.join(superseded_df, sequence_col, "left_anti")
        table.replace_keys(
            upserts_df.select(key_cols).union(deletes_df.select(key_cols)),
            upserts_df.distinct(),
        )
        key_index.merge(latest_df)

    return sink


def make_csv_update_sink(
    table: StoredTable, csv_definition: TableDefinition, quarantine_path: str
) -> Sink:
    """Return a sink that upserts valid CSV lines and quarantines invalid ones.

    The columns in `csv_definition` are set from the latest valid line per primary key. The table
    stores file_id and line_no so that a late-arriving line cannot overwrite a newer one.
    """
    schema = (
        f"file_id bigint, line_no bigint, line string, {REASON} string, {COLUMN} string"
    )
    definition = TableDefinition(StructType.fromDDL(schema), LINE_KEY)
    quarantine_sink = make_idempotent_append_sink(
        StoredTable.open_or_create(table.spark, quarantine_path, definition)
    )

    def sink(lines_df: DataFrame) -> None:
        validated_df = materialize(validate_lines(lines_df, csv_definition))
        quarantine_sink(get_rejected_lines(validated_df))
        upsert_if_newer(
            table, accepted(validated_df, csv_definition).drop("line"), LINE_KEY
        )

    return sink
