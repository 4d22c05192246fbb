"""Check that jobs that persist tables can be interrupted and rerun without loss or duplication."""

import os
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from rowferry.errors import IntegrityError, RowferryError
from rowferry.jobs import get_reference_sql
from rowferry.jobs.exchange import queries as exchange
from rowferry.jobs.loads import queries as loads
from rowferry.jobs.migration import queries as migration
from rowferry.jobs.reconciliation import queries as reconciliation
from rowferry.jobs.sync import queries as sync
from rowferry.plans import repair
from rowferry.sources.stored import StoredTable
from tests.support import Stopped, to_multiset, get_executed_plan, run_sql


@pytest.fixture
def odd(folders):
    return folders["odd"]


def expected(job, folder):
    return to_multiset(run_sql(folder, get_reference_sql(job))[1])


@pytest.mark.parametrize(
    "job",
    [
        sync.sync_users_full,
        sync.sync_users_merge,
        sync.reload_slice,
        loads.load_replace_unique_keys,
        exchange.import_users_csv,
        migration.reload_quarantined_rows,
    ],
)
def test_job_is_idempotent(spark, odd, work, job):
    job(spark, odd, work)
    assert to_multiset(job(spark, odd, work)) == expected(job, odd)


def test_replay_interrupted_before_logging_does_not_duplicate_batches(
    spark, odd, work, stop_at_publish
):
    job = migration.replay_unwritten_batches
    with stop_at_publish(work, 4) as attempts, pytest.raises(Stopped):
        job(spark, odd, work)
    assert attempts[2:] == [f"{work}/recovery", f"{work}/load_log"]
    recovered_df = job(spark, odd, work)
    assert to_multiset(recovered_df) == expected(job, odd)
    load_log_df = StoredTable(spark, f"{work}/load_log").read()
    assert to_multiset(load_log_df) == to_multiset(
        recovered_df.groupBy("run_id", "batch_id").count()
    )


def test_snapshot_is_loaded_only_once(spark, odd, folders, work, stop_at_publish):
    job = migration.snapshot_then_catch_up
    with stop_at_publish(work, 3), pytest.raises(Stopped):
        job(spark, odd, work)
    assert to_multiset(job(spark, odd, work)) == expected(job, odd)
    assert to_multiset(job(spark, folders["empty"], work)) == expected(job, odd)


def test_migration_skips_completed_tables(spark, odd, work):
    with pytest.raises(RowferryError, match="nosuch"):
        migration.migrate_all_tables(spark, odd, work, ["events", "nosuch"])
    original_folders = StoredTable(spark, f"{work}/tables/events").folders()
    report_df = migration.migrate_all_tables(spark, odd, work)
    assert to_multiset(report_df) == expected(migration.migrate_all_tables, odd)
    assert StoredTable(spark, f"{work}/tables/events").folders() == original_folders


def test_id_watermark_commits_atomically_with_rows(
    spark, folders, work, stop_at_publish
):
    job = migration.incremental_by_id
    folder = folders["supplied"]
    with stop_at_publish(work, 2), pytest.raises(Stopped):
        job(spark, folder, work)
    assert (
        to_multiset(job(spark, folder, work))
        == expected(job, folder)
        != to_multiset([])
    )
    assert job(spark, folder, work).isEmpty()


def test_time_watermark_preserves_subsecond_precision(spark, folders, work):
    first_run_df = migration.load_incremental_by_time(spark, folders["supplied"], work)
    second_run_df = migration.load_incremental_by_time(spark, folders["supplied"], work)
    assert second_run_df.filter("loaded").isEmpty()
    assert to_multiset(second_run_df.drop("loaded")) == to_multiset(
        first_run_df.drop("loaded")
    )


def test_repair_is_verified_before_publish_and_is_idempotent(spark, odd, work):
    job = reconciliation.repair_target
    with mock.patch.object(
        repair, "apply_repair", lambda source, target, *_: target.distinct()
    ):
        with pytest.raises(IntegrityError):
            job(spark, odd, work)
    assert to_multiset(job(spark, odd, work)) == expected(job, odd)
    assert job(spark, odd, work).isEmpty()


def test_cursor_reload_resumes_after_first_committed_batch(
    spark, work, stop_at_publish
):
    job = sync.sync_users_cursor
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    users_table = StoredTable(spark, f"{work}/users")
    original_parquet = DataFrameWriter.parquet
    full_row_writes = []

    def parquet_spy(writer, path):
        if "password" in writer._df.columns:
            full_row_writes.append((path, get_executed_plan(writer._df)))
        original_parquet(writer, path)

    # The target is published on creation, on truncation, and then on each batch commit.
    with mock.patch.object(DataFrameWriter, "parquet", parquet_spy), stop_at_publish(
        users_table.path, 4
    ):
        with pytest.raises(RowferryError, match="Stopped"):
            job(spark, folder, work)
    assert to_multiset(users_table.read().select("batch_id").distinct()) == to_multiset(
        [(1,)]
    )
    assert len(full_row_writes) == 2
    assert all(
        path.startswith(users_table.path) and "LessThanOrEqual(id" in plan
        for path, plan in full_row_writes
    )

    with mock.patch.object(StoredTable, "truncate", side_effect=AssertionError):
        assert to_multiset(job(spark, folder, work)) == expected(job, folder)
    read_log_df = spark.read.parquet(f"{work}/batch_log.parquet").filter(
        "kind = 'read'"
    )
    second_run_count, first_run_count = sorted(
        count for _, count in read_log_df.groupBy("run_id").sum("records").collect()
    )
    assert second_run_count == first_run_count - 20_000


def test_reload_recovers_from_interruption_before_quarantine_update(
    spark, odd, work, stop_at_publish
):
    job = migration.reload_quarantined_rows
    quarantine = StoredTable(spark, f"{work}/quarantine")
    with stop_at_publish(quarantine.path, 3), pytest.raises(Stopped):
        job(spark, odd, work)
    with mock.patch.object(migration, "load_or_quarantine", side_effect=AssertionError):
        outcomes_df = job(spark, odd, work)
    assert to_multiset(outcomes_df) == expected(job, odd)
    rejected_df = outcomes_df.filter("outcome = 'rejected'").selectExpr(
        "seq", "'null_in_required'"
    )
    assert to_multiset(quarantine.read().select("seq", "reject_reason")) == to_multiset(
        rejected_df
    )
