"""End-to-end stored table transfer tests: write modes, error limits, hooks, checks and restarts."""

import json
import logging

import pytest

from rowferry.cli import main
from rowferry.definition import TableDefinition
from rowferry.plans.job import parse_job
from rowferry.plans.runner import run_job
from rowferry.sources.scan import Scan, TableFolder
from rowferry.sources.stored import StoredTable
from tests.support import to_multiset, build_job_json

PEOPLE = {
    "columns": "id bigint, name string, age int",
    "primaryKey": ["id"],
    "uniqueKeys": [{"columns": ["name"], "folded": True}],
    "maxLengths": {"name": 5},
    "defaults": {"age": "18"},
}
KEYLESS_TABLE_SPEC = {"columns": PEOPLE["columns"]}
LENIENT = {"enabled": False}
TRUNCATE = {"preSql": ["truncate people"]}
ANN_AND_BOB = to_multiset([(1, "ann", 30), (2, "bob", 40)])


class TransferRunner:
    """Runs jobs from the `source` table, with row numbers in column `no`, to the `people` table."""

    def __init__(self, spark, frame, work):
        self.spark = spark
        self.frame = frame
        self.work = work

    def fill(self):
        definition = TableDefinition.from_json(PEOPLE)
        table = StoredTable.create(self.spark, f"{self.work}/people", definition)
        table.append(self.frame(PEOPLE["columns"], ANN_AND_BOB))
        return self

    def source(self, *rows):
        numbered_rows = [(row_number, *row) for row_number, row in enumerate(rows)][
            ::-1
        ]
        source_df = self.frame(
            "no bigint, key bigint, login string, years string", numbered_rows
        )
        StoredTable.holding(source_df, f"{self.work}/source")
        return self

    def text(self, reader=None, writer=None, **setting):
        reader_defaults = {
            "table": "source",
            "columns": ["key", "login", "years"],
            "orderBy": "no",
        }
        writer_defaults = {"table": "people", "definition": PEOPLE}
        configs = {**reader_defaults, **(reader or {})}, {
            **writer_defaults,
            **(writer or {}),
        }
        return build_job_json(
            *[("parquet", {"path": self.work, **config}) for config in configs],
            **setting,
        )

    def run(self, reader=None, writer=None, **setting):
        job = parse_job(self.text(reader, writer, **setting), "job")
        return run_job(self.spark, job, self.work)

    def rows(self, table="people", *names):
        return to_multiset(
            StoredTable(self.spark, f"{self.work}/{table}").read().select(*names or "*")
        )

    def rejects(self):
        return self.rows("runs/job/quarantine", "id", "reject_reason", "reject_column")


@pytest.fixture
def jobs(spark, frame, work):
    return TransferRunner(spark, frame, work)


@pytest.fixture
def filled(jobs):
    return jobs.fill()


def test_insert_quarantines_rows_that_violate_target_constraints(filled):
    valid_rows = [(3, "cy", None), (8, "dee", "-1")]
    invalid_rows = [
        (None, "x", "?"),
        (4, "longer", "?"),
        (5, "e", "?"),
        (1, "dee", "1"),
        (6, "BOB ", "1"),
    ]
    report = filled.source(
        valid_rows[0], *invalid_rows, (7, "CY", "1"), valid_rows[1]
    ).run(errorLimit=LENIENT)
    assert filled.rows() == ANN_AND_BOB + to_multiset([(3, "cy", None), (8, "dee", -1)])
    assert filled.rejects() == to_multiset(
        [
            (None, "null_in_required", "id"),
            (4, "too_long", "name"),
            (5, "bad_cast", "age"),
            (1, "duplicate_key", "id"),
            (6, "duplicate_key", "name"),
            (7, "duplicate_key", "name"),
        ]
    )
    counts = (
        report.source_rows,
        report.processed_rows,
        report.error_rows,
        report.target_rows,
    )
    assert (report.outcome, report.integrity, counts) == (
        "done",
        "under_count",
        (8, 2, 6, 4),
    )


def test_replace_deletes_all_conflicting_rows_and_applies_defaults(filled):
    writer = {"writeMode": "replace", "columns": ["ID", "Name"]}
    report = filled.source((1, "Bob", "0")).run({"columns": ["key", "login"]}, writer)
    assert (report.integrity, filled.rows()) == ("ok", to_multiset([(1, "Bob", 18)]))


def test_update_preserves_unmapped_columns_and_enforces_secondary_unique_keys(filled):
    changes = (
        (1, "old", ""),
        (1, "ANN", ""),
        (2, "new", ""),
        (2, "ann", ""),
        (3, None, ""),
    )
    writer = {"writeMode": "update", "columns": ["id", "name"]}
    filled.source(*changes).run(
        {"columns": ["key", "login"]}, writer, errorLimit=LENIENT
    )
    assert filled.rows() == to_multiset([(1, "ANN", 30), (2, "bob", 40), (3, None, 18)])
    assert filled.rejects() == to_multiset([(2, "duplicate_key", "name")] * 2)


def test_generated_ids_exceed_existing_max_id(jobs):
    writer = {"definition": {**PEOPLE, "identity": "id"}, "columns": ["name"]}
    for names in ("abc", "de"):
        jobs.source(*[(0, name, "") for name in names]).run(
            {"columns": ["login"]}, writer
        )
    ids = dict(jobs.rows("people", "name", "id").keys())
    assert len(set(ids.values())) == 5
    assert 0 < max(ids[name] for name in "abc") < min(ids[name] for name in "de")


def test_unsuccessful_run_leaves_target_unchanged(spark, frame, each_case):
    def check_case(work, rows, reader, writer, setting, expected_outcome):
        jobs = TransferRunner(spark, frame, work).fill().source(*rows)
        report = jobs.run(reader, {**TRUNCATE, **writer}, **setting)
        assert (report.outcome, jobs.rows()) == (expected_outcome, ANN_AND_BOB)
        assert report.exit_status and report.message

    cases = [
        ([(3, "cy", "?")], {}, {}, {}, "over_limit"),
        ([(3, "cy", "1"), (3, "dee", "1")], {}, {}, {}, "over_limit"),
        (
            [(3, "cy", "?")],
            {},
            {},
            {"errorLimit": LENIENT, "failOnMismatch": True},
            "failed",
        ),
        ([], {}, {"postSql": ["delete from people where nosuch = 1"]}, {}, "failed"),
        ([], {}, {"postSql": ["truncate table others"]}, {}, "failed"),
        ([], {"columns": ["*"]}, {}, {}, "invalid"),
        ([], {"table": "nosuch"}, {}, {}, "invalid"),
        ([], {"where": "nosuch > 1"}, {}, {}, "invalid"),
        (
            [],
            {"selectSql": "select no, login, 1 reject_reason from source"},
            {},
            {},
            "invalid",
        ),
        (
            [],
            {},
            {"table": "new", "definition": {**PEOPLE, "primarykey": []}},
            {},
            "invalid",
        ),
        ([], {"useCursor": True}, {}, {}, "invalid"),
        ([], {"incrementalColumn": "no"}, {}, {}, "invalid"),
        ([], {"incrementalColumn": "nosuch"}, {"preSql": []}, {}, "invalid"),
        ([], {}, {"columns": ["id", "name", "NAME"]}, {}, "invalid"),
    ]
    each_case(check_case, cases)


def test_hooks_run_in_order_and_stop_at_the_first_failure(filled):
    hooks = [
        "SELECT max(age) FROM people;",
        "Delete From `people`\nwhere id = 1",
        "drop table x",
    ]
    report = filled.source().run(writer={"preSql": [*hooks, "truncate @table"]})
    assert report.hooks == [("pre", 1, "select", 40), ("pre", 2, "delete", 1)]
    assert "pre hook 3" in report.message


def test_replaced_rows_are_reported_separately_and_counted_before_post_hooks(jobs):
    writer = {"writeMode": "replace", "postSql": ["delete from people"]}
    report = jobs.source((1, "ann", "1"), (2, "ANN", "2")).run(
        writer=writer, failOnMismatch=True
    )
    assert (report.outcome, report.integrity, report.displaced_rows) == (
        "done",
        "ok",
        1,
    )
    assert (report.processed_rows, report.target_after, report.target_rows) == (2, 1, 0)


def test_row_loss_during_write_logs_mismatch_warning_without_failing(
    jobs, caplog, monkeypatch
):
    jobs.source((1, "ann", "1"), (2, "bob", "2"))
    original_write = StoredTable._write_rows
    monkeypatch.setattr(
        StoredTable,
        "_write_rows",
        lambda table, df, path: original_write(table, df.limit(1), path),
    )
    with caplog.at_level(logging.WARNING):
        report = jobs.run(writer={"writeMode": "replace"})
    assert (report.outcome, report.integrity) == ("done", "target_mismatch")
    assert (
        "2 source rows, 1 processed, and the target went from 0 to 1 rows"
        in caplog.text
    )


def test_non_unique_source_primary_key_does_not_duplicate_target_keys(
    spark, frame, each_case
):
    def check_case(work, mode, hooks, keys, expected_errors):
        jobs = (
            TransferRunner(spark, frame, work).fill().source(*zip(keys, "abc", "111"))
        )
        report = jobs.run(
            {"primaryKey": "key"}, {"writeMode": mode, **hooks}, errorLimit=LENIENT
        )
        assert (report.outcome, report.error_rows) == ("done", expected_errors)
        assert set(jobs.rows("people", "id").values()) == {1}

    modes = [("replace", {}, 0), ("replace", TRUNCATE, 0), ("insert", TRUNCATE, 1)]
    each_case(
        check_case,
        [
            (mode, hooks, (-7, -7, 57), expected_errors)
            for mode, hooks, expected_errors in modes
        ],
    )


def test_incremental_job_commits_watermark_atomically_with_rows(jobs, stop_at_publish):
    reader = {"incrementalColumn": "no"}
    rows = [(1, "ann", "30"), (2, "bob", "40")]
    assert jobs.source(rows[0]).run(reader).new_mark == "0"
    jobs.source(*rows)
    with stop_at_publish(f"{jobs.work}/people", 1):
        assert "Stopped" in jobs.run(reader).message
    reports = [jobs.run(reader) for _ in range(2)]
    assert [(r.old_mark, r.new_mark, r.source_rows) for r in reports] == [
        ("0", "1", 1),
        ("1", "1", 0),
    ]
    assert jobs.rows() == ANN_AND_BOB


def test_temporal_and_binary_values_are_written_as_portable_strings(jobs):
    query = "select timestamp_ntz'2024-03-10 02:30:00.9' a, date'2024-02-29' a, x'c3a9' from source"
    writer = {"definition": {"columns": "at string, day string, note string"}}
    jobs.source((1, "", "")).run({"selectSql": query, "orderBy": ""}, writer)
    assert jobs.rows() == to_multiset(
        [("2024-03-10 02:30:00", "2024-02-29 00:00:00", "é")]
    )


def test_query_leaves_session_temp_views_unchanged(spark, filled):
    filled.source((1, "ann", "30"), (2, "bob", "40"))
    spark.range(7).createTempView("source")
    try:
        scan = Scan(
            query="select login from SOURCE join people on key = id", where="age > 35"
        )
        assert to_multiset(TableFolder(spark, filled.work).read(scan)) == to_multiset(
            [("bob",)]
        )
        assert spark.table("source").count() == 7
        assert not spark.catalog.tableExists("people")
    finally:
        spark.catalog.dropTempView("source")


def test_cursor_run_interrupted_around_commit_writes_rows_exactly_once(
    spark, frame, each_case, stop_at_publish
):
    valid_rows = [(key, "n", "1") for key in (1, 2, 2, 2, 5, 6, 9)]
    invalid_rows = [(None, "n", "1"), (0, "n", "?"), (8, "n", "?")]
    reader = {"useCursor": True, "orderBy": "key", "batchSize": 2}
    writer = {"definition": KEYLESS_TABLE_SPEC, "batchesPerCommit": 2, **TRUNCATE}

    def check_case(work, failure_point):
        jobs = TransferRunner(spark, frame, work).source(*valid_rows, *invalid_rows)
        with stop_at_publish(work, failure_point):
            assert "Stopped" in jobs.run(reader, writer, errorLimit=LENIENT).message
        report = jobs.run(reader, writer, errorLimit=LENIENT)
        assert jobs.rows() == to_multiset((key, "n", 1) for key, _, _ in valid_rows)
        assert jobs.rows("runs/job/batches") == to_multiset(
            [(1, 4, 1, 2), (3, 2, 5, 6), (4, 1, 9, 9)]
        )
        assert (report.source_rows, report.processed_rows, report.error_rows) == (
            10,
            7,
            3,
        )
        assert report.hooks == []

    # Publish calls 6-14 record, write and confirm the three commits; call 15 finalizes the run.
    each_case(check_case, [(failure_point,) for failure_point in range(6, 16)])


def test_resumed_cursor_run_enforces_unique_keys(
    spark, frame, each_case, stop_at_publish
):
    def check_case(work, mode, expected_ids, expected_errors):
        jobs = TransferRunner(spark, frame, work)
        jobs.source((1, "a", "1"), (2, "b", "1"), (3, "B", "1"), (4, "A", "1"))
        reader = {"useCursor": True, "primaryKey": "key", "batchSize": 3}
        writer = {"writeMode": mode, "batchesPerCommit": 1, **TRUNCATE}
        with stop_at_publish(work, 8):
            assert "Stopped" in jobs.run(reader, writer, errorLimit=LENIENT).message
        assert (
            "different job" in jobs.run({**reader, "where": "key > 1"}, writer).message
        )
        report = jobs.run(reader, writer, errorLimit=LENIENT)
        assert jobs.rows("people", "id") == to_multiset((key,) for key in expected_ids)
        counts = report.source_rows, report.processed_rows, report.error_rows
        assert counts == (4, 4 - expected_errors, expected_errors)

    each_case(
        check_case,
        [("insert", [1, 2], 2), ("replace", [3, 4], 0), ("update", [1, 2], 2)],
    )


def test_later_commits_replace_earlier_rows_and_completed_run_resets_cursor(jobs):
    definition = {**PEOPLE, "columns": PEOPLE["columns"] + ", batch bigint"}
    reader = {"useCursor": True, "primaryKey": "key", "batchSize": 2}
    writer = {
        "writeMode": "replace",
        "batchesPerCommit": 1,
        "batchColumn": "batch",
        **TRUNCATE,
    }
    jobs.source((10, "a", "1"), (20, "b", "2"), (900, "A", "3"))
    jobs.run(reader, {**writer, "definition": definition})
    assert jobs.rows() == to_multiset([(20, "b", 2, 1), (900, "A", 3, 2)])
    jobs.source((5, "c", "4")).run(reader, writer)
    assert jobs.rows() == to_multiset([(5, "c", 4, 1)])


def test_cli_reports_each_job_and_returns_first_failure_exit_code(
    jobs, tmp_path, capsys
):
    jobs.source((1, "ann", "30"), (2, "bob", "40"))
    valid_config = tmp_path / "good.json"
    invalid_config = tmp_path / "bad.json"
    valid_config.write_text(jobs.text({"where": "key = ${key}"}))
    invalid_config.write_text("{}")
    assert main(["check", str(valid_config), "--set", "key=2"]) == 0
    assert main(["check", str(invalid_config)]) == 2
    capsys.readouterr()
    assert (
        main(
            [
                "run",
                str(invalid_config),
                str(valid_config),
                "--set",
                "key=2",
                "--work-dir",
                jobs.work,
            ]
        )
        == 2
    )
    reports = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [(r["job"], r["outcome"]) for r in reports] == [
        ("bad", "invalid"),
        ("good", "done"),
    ]
    assert jobs.rows() == to_multiset([(2, "bob", 40)])


def test_generate_overwrites_users_deterministically_by_seed(jobs):
    snapshots = []
    for seed in ("1", "2", "1"):
        assert (
            main(["generate", f"{jobs.work}/users", "--count", "50", "--seed", seed])
            == 0
        )
        snapshots.append(jobs.rows("users"))
    assert snapshots[0] == snapshots[2] != snapshots[1]
    assert snapshots[2].total() == 50
