"""Tests for stored tables and the shared working directory."""

import random
import shutil
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.definition import LOAD_TIME, TableDefinition, UniqueKey
from rowferry.errors import ConcurrentWriteError, JobRefused, RowferryError
from rowferry.plans.loading import upsert_rows
from rowferry.plans.repair import repair_keyless
from rowferry.sources.bucketed import BucketedTable
from rowferry.sources.stored import StoredTable
from rowferry.streaming.tables import make_upsert_sink, make_replace_sink
from rowferry.workspace import materialize, scratch_scope, get_checkpoint_dir
from tests.support import Stopped, to_multiset, get_executed_plan, spy_on

SCHEMA = "value string, id int"


@pytest.fixture
def table(spark, frame, work):
    stored_table = StoredTable.create(
        spark, work, TableDefinition(StructType.fromDDL(SCHEMA), ("id",))
    )
    stored_table.append(frame(SCHEMA, [("old", key) for key in range(100)]))
    return stored_table


def test_transactions_are_atomic_and_isolated(spark, frame, table):
    reader = StoredTable(spark, table.path)
    snapshot_df = reader.read()
    with pytest.raises(Stopped), table.transaction():
        table.truncate()
        raise Stopped
    with table.transaction():
        assert table.truncate() == 100
        table.append(frame(SCHEMA, [("new", 1)]))
        table.set_state(mark=1)
        assert (reader.count(), reader.state) == (100, {})
    assert (to_multiset(reader.read()), reader.state) == (
        to_multiset([("new", 1)]),
        {"mark": 1},
    )
    assert snapshot_df.count() == 100


def test_commit_fails_after_concurrent_write(spark, frame, table):
    with pytest.raises(ConcurrentWriteError), table.transaction():
        table.truncate()
        StoredTable(spark, table.path).append(frame(SCHEMA, [("other", 100)]))
    assert table.count() == 101


@pytest.fixture
def sliced(spark, frame, work):
    """Create a table of ten files with ten IDs each."""
    stored_table = StoredTable.create(
        spark, work, TableDefinition(StructType.fromDDL(SCHEMA), ("id",))
    )
    stored_table.append(
        spark.range(100, numPartitions=10).withColumn("value", F.lit("old"))
    )
    return stored_table


def test_merge_rewrites_only_matching_files_in_one_write(frame, sliced):
    files_before = sliced.files()
    sliced.merge(frame(SCHEMA, [("new", 1), ("new", 500)]), frame("id int", [(95,)]))
    assert sliced.files()[:8] == files_before[1:9]
    assert sliced.read(sliced.files()[8:]).count() == 20
    assert len(list(Path(sliced.path).glob("rows-*"))) == 2


@pytest.mark.parametrize("replaced, carried_over", [(25, [2]), (100, [])])
def test_merge_excludes_fully_replaced_files_from_rewrite(
    frame, sliced, replaced, carried_over
):
    paths = [file.path for file in sliced.files()]
    with spy_on(StoredTable, "_write_rows") as write_spy:
        sliced.merge(frame(SCHEMA, [("new", key) for key in range(replaced)]))
    input_file_names = {
        Path(uri).name for uri in write_spy.call_args.args[1].inputFiles()
    }
    assert [
        n for n, path in enumerate(paths) if Path(path).name in input_file_names
    ] == carried_over
    assert to_multiset(sliced.read()) == to_multiset(
        ("new" if n < replaced else "old", n) for n in range(100)
    )


def test_delete_rewrites_only_partially_matched_files(sliced):
    files_before = sliced.files()
    assert sliced.delete_where(F.col("id") >= 75) == 25
    *unchanged_files, rewritten_file = sliced.files()
    assert (tuple(unchanged_files), rewritten_file.rows) == (files_before[:7], 5)


def test_small_repair_does_not_rewrite_unaffected_files(frame, sliced):
    files_before = sliced.files()
    source_df = frame(
        SCHEMA, [("new" if key == 3 else "old", key) for key in range(101)]
    )
    assert to_multiset(repair_keyless(sliced, source_df, "id")) == to_multiset(
        [(3, 0, 1, 1), (100, 0, 0, 1)]
    )
    assert sliced.files()[:9] == files_before[1:]
    assert to_multiset(sliced.read()) == to_multiset(source_df)


def test_upsert_reports_row_actions_without_extra_join(frame, sliced):
    changes_df = frame(f"{SCHEMA}, seq int", [("a", 1, 1), (None, 1, 2), ("b", 200, 3)])
    upserted_df = upsert_rows(sliced, changes_df, "seq", with_action=True)
    assert to_multiset(upserted_df.filter("action <> 'kept'")) == to_multiset(
        [(None, 1, "updated"), ("b", 200, "inserted")]
    )
    assert to_multiset(upserted_df.drop("action")) == to_multiset(
        sliced.read()
    ) and "Join" not in get_executed_plan(upserted_df)


def test_micro_batch_reads_and_writes_only_affected_buckets(
    spark, frame, work, monkeypatch
):
    monkeypatch.setattr(BucketedTable, "ROWS_PER_BUCKET", 20)
    schema = "id int, login string, seq bigint"
    definition = TableDefinition(
        StructType.fromDDL(schema), ("id",), (UniqueKey(("login",)),)
    )
    upsert_table, replace_table = (
        BucketedTable.create(spark, f"{work}/{name}", definition) for name in "ab"
    )
    sinks = make_upsert_sink(upsert_table, ["seq"]), make_replace_sink(
        replace_table, "seq", f"{work}/holders"
    )

    def process_batch(rows):
        for sink in sinks:
            sink(frame(schema, rows))

    users = [(key, f"user{key}", key) for key in range(100)]
    process_batch(users[:90])
    process_batch(users[90:])
    tables = upsert_table, replace_table, StoredTable(spark, f"{work}/holders")
    paths_before = [{file.path for file in table.files()} for table in tables]
    with spy_on(StoredTable, "_read_rows") as read_spy:
        process_batch([(1, "user2", 500)])
    scanned_paths = {path for call in read_spy.call_args_list for path in call.args[1]}
    for table, paths in zip(tables, paths_before):
        assert len(paths) >= 8 and len(paths & scanned_paths) <= 2
        assert paths - {file.path for file in table.files()} <= scanned_paths
    assert to_multiset(upsert_table.read()) == to_multiset(
        [users[0], (1, "user2", 500), *users[2:]]
    )
    assert to_multiset(replace_table.read()) == to_multiset(
        [users[0], (1, "user2", 500), *users[3:]]
    )


def test_export_writes_plain_parquet_and_refuses_to_overwrite_non_export_directory(
    spark, table, tmp_path
):
    table.export(f"{tmp_path}/out")
    (original_folder,) = table.folders()
    table.delete_where(F.col("id") % 2 == 0)
    table.export(f"{tmp_path}/out")
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out")) == to_multiset(
        table.read()
    )
    assert table.unused_folders() == [original_folder]
    with pytest.raises(JobRefused):
        table.export(original_folder)


def test_seeding_from_partitioned_source_preserves_partition_columns(
    spark, table, tmp_path
):
    table.read().write.partitionBy("value").parquet(f"{tmp_path}/seed %")
    seeded_table = StoredTable.open_or_create(
        spark, f"{tmp_path}/copy", table.definition, f"{tmp_path}/seed %"
    )
    assert to_multiset(seeded_table.read()) == to_multiset(table.read())


@pytest.mark.parametrize("kind", [StoredTable, BucketedTable])
def test_random_merges_match_dict_reference_model(spark, frame, table, kind):
    table = kind(spark, table.path)
    table.ROWS_PER_BUCKET = 25
    rng, expected = random.Random(0), dict.fromkeys(range(100), "old")
    for step in range(8):
        delete_keys, upsert_keys = rng.choices(range(97, 103), k=2), rng.sample(
            range(97, 103), 2
        )
        value = rng.choice([None, f"step {step}"])
        upserts_df = frame(SCHEMA, [(value, key) for key in upsert_keys])
        table.merge(upserts_df, frame("id int", [(key,) for key in delete_keys]))
        expected = {
            key: existing_value
            for key, existing_value in expected.items()
            if key not in delete_keys
        }
        expected.update(dict.fromkeys(upsert_keys, value))
        assert to_multiset(StoredTable(spark, table.path).read()) == to_multiset(
            zip(expected.values(), expected)
        )


def test_repeated_appends_compact_small_folders(frame, table):
    table.MAX_FOLDERS = 3
    (large_folder,) = table.folders()
    for key in range(100, 105):
        table.append(frame(SCHEMA, [("new", key)]))
    assert len(table.folders()) <= 3
    assert large_folder in table.folders()
    assert sorted(row.id for row in table.read().collect()) == list(range(105))


def test_deleted_key_can_be_reinserted(frame, table):
    table.merge(frame(SCHEMA, []), frame("id int", [(5,)]))
    table.append(frame(SCHEMA, [("back", 5)]))
    assert to_multiset(table.read().filter("id = 5")) == to_multiset([("back", 5)])


def test_delete_keeps_rows_where_predicate_is_null(frame, table):
    table.append(frame(SCHEMA, [(None, 100)]))
    assert table.delete_where(F.col("value") == "old") == 100
    assert to_multiset(table.read()) == to_multiset([(None, 100)])


def test_seeded_table_does_not_modify_source_files(spark, frame, table, tmp_path):
    seeded_table = StoredTable.open_or_create(
        spark, f"{tmp_path}/copy", table.definition, *table.folders()
    )
    assert seeded_table.delete_where(F.col("id") > 0) == 99
    assert (seeded_table.read().count(), table.read().count()) == (1, 100)


def test_copied_directory_is_an_independent_table(spark, table, tmp_path_factory):
    path = shutil.copytree(table.path, tmp_path_factory.mktemp("elsewhere") / "table")
    copied_table = StoredTable(spark, str(path))
    assert [Path(folder).parent for folder in copied_table.folders()] == [path]
    assert to_multiset(copied_table.read()) == to_multiset(table.read())


def test_table_definition_round_trips_and_rejects_unknown_columns(spark, work):
    definition = TableDefinition(
        StructType.fromDDL("id bigint, name string, at timestamp_ntz"),
        primary_key=("id",),
        unique_keys=(UniqueKey(("name", "at"), folded=True),),
        required=("name",),
        max_lengths={"name": 5},
        formats={"id": "[0-9]+"},
        defaults={"at": LOAD_TIME},
        identity="id",
    )
    StoredTable.create(spark, work, definition)
    assert StoredTable(spark, work).definition == definition
    with pytest.raises(ValueError, match="nmae"):
        TableDefinition(definition.schema, required=("nmae",))


def test_reading_missing_table_raises(spark, work):
    with pytest.raises(JobRefused):
        StoredTable(spark, work).read()


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = [
            Path(uri.removeprefix("file://"))
            for uri in materialize(outer_df).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert get_checkpoint_dir(mock_spark) == "hdfs:///shared"
    mock_spark.conf.get.return_value = None
    with pytest.raises(RowferryError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
