"""Tests for JDBC sources and targets, using an embedded in-process database."""

from datetime import datetime
from unittest import mock

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rowferry.definition import UniqueKey
from rowferry.errors import JobRefused
from rowferry.jobs.exchange.queries import JOB_FILES_DIR, copy_across_dialects
from rowferry.plans.hooks import leaves_table_empty
from rowferry.plans.job import load_job, parse_job
from rowferry.plans.runner import run_job
from rowferry.plans.transfer import Transfer
from rowferry.sources.database import SQL_ERRORS, Database, embedded_database
from rowferry.sources.database_writes import bulk_load_table
from rowferry.sources.dialects import get_dialect_for_scheme
from rowferry.sources.scan import Scan
from tests.support import to_multiset, build_job_json, spy_on

INITIAL_ROWS = [(1, "ann", 30), (2, "bob", 40), (3, "cy", 50)]


@pytest.fixture
def url(spark):
    with embedded_database(spark) as url:
        yield url


@pytest.fixture
def database(spark, url):
    database = Database(spark, url)
    database.run_together(
        [
            "create table people (id bigint primary key, name varchar(5) not null unique,"
            " age int default 18 check (age < 200))",
            "create table incoming (seq int, k bigint, login varchar(20), years int)",
            f"insert into people values {', '.join(map(str, INITIAL_ROWS))}",
        ]
    )
    return database


@pytest.fixture
def copy(spark, url, database):
    """Return a function that inserts rows into INCOMING and runs a job to copy them to PEOPLE."""

    def run_copy_job(rows, reader=None, writer=None, **settings):
        values = ", ".join(str((seq, *row)) for seq, row in enumerate(rows))
        database.run(f"insert into incoming values {values}")
        source = {"url": url, "table": "INCOMING", "columns": ["k", "login", "years"]}
        source.update({"orderBy": "seq", **(reader or {})})
        target = {"url": url, "table": "PEOPLE", **(writer or {})}
        job_json = build_job_json(("jdbc", source), ("jdbc", target), **settings)
        return run_job(spark, parse_job(job_json, "copy"))

    return run_copy_job


def people(database):
    return to_multiset(database.read(Scan("PEOPLE"), readers=2, fetch_size=2))


def test_reads_keys_and_constraints_from_catalog(database):
    definition = database.describe("PEOPLE")
    assert definition.keys == (UniqueKey(("ID",)), UniqueKey(("NAME",)))
    assert (definition.required, definition.max_lengths) == (
        ("ID", "NAME"),
        {"NAME": 5},
    )


def test_partitioned_read_returns_all_rows_including_null_keys(database):
    database.run("insert into incoming (k) values -5, 0, 7, 7, 1000, null")
    df = database.read(Scan("INCOMING"), readers=4, fetch_size=2, split_by="k")
    assert df.rdd.getNumPartitions() == 4
    assert to_multiset(df.select("K")) == to_multiset(
        (key,) for key in (-5, 0, 7, 7, 1000, None)
    )


@pytest.mark.parametrize(
    "scan, count",
    [
        (Scan("PEOPLE", where="id = 1 or age = 50"), 2),
        (
            Scan(
                query="select id, age from people where id = 1 or id = 2;",
                where="age > 35",
            ),
            1,
        ),
        (
            Scan(
                query="select name from people where id = 1 or id = 2", where="age > 35"
            ),
            1,
        ),
        (
            Scan(
                query="select count(*) as n from people group by age / 45",
                where="n > 1",
            ),
            1,
        ),
    ],
)
def test_where_predicate_filters_entire_query(database, scan, count):
    assert database.count(scan) == database.read(scan, 2, 10).count() == count


def test_balanced_partitioning_handles_skewed_keys(database):
    keys = [*range(400), 10**15, "null"]
    database.run(f"insert into incoming (k) values {', '.join(map(str, keys))}")
    df = database.read(
        Scan("INCOMING"), readers=4, fetch_size=100, split_by="k", balanced=True
    )
    partition_sizes = dict(
        df.groupBy(F.spark_partition_id()).count().collect()
    ).values()
    assert sum(partition_sizes) == len(keys)
    assert max(partition_sizes) <= 102


@pytest.mark.parametrize(
    "kind, value",
    [
        ("varchar(9)", "'o''%02d'"),
        ("timestamp", "'2024-01-01 00:00:%02d.5'"),
        ("date", "'20%02d-01-01'"),
        ("decimal(30,2)", "%d.25"),
    ],
)
def test_range_partitions_on_string_temporal_and_decimal_columns(database, kind, value):
    database.run(f"create table odd (note clob, k {kind})")
    database.run(
        f"insert into odd (k) values null, {', '.join(value % n for n in range(40))}"
    )
    df = database.read(Scan("ODD"), readers=4, fetch_size=10)
    partition_sizes = dict(
        df.groupBy(F.spark_partition_id()).count().collect()
    ).values()
    assert sorted(partition_sizes) == [10, 10, 10, 11]
    database.ROWS_PER_RANGE = 5
    small_ranges_df = database.read(Scan("ODD"), readers=2, fetch_size=10)
    assert (small_ranges_df.rdd.getNumPartitions(), to_multiset(small_ranges_df)) == (
        2,
        to_multiset(df),
    )
    with pytest.raises(JobRefused, match="no column to split"):
        database.read(Scan(query="select note from odd"), readers=2, fetch_size=10)


@pytest.mark.parametrize(
    "hooks, reader",
    [
        (["truncate table people"], {}),
        (["truncate table app.people", "select max(id) from people"], {}),
        (["delete from people where id > 0"], {}),
        (["truncate table people"], {"useCursor": True, "orderBy": "k"}),
    ],
)
def test_job_exceeding_error_limit_does_not_truncate_target(
    database, copy, hooks, reader
):
    report = copy([(7, "gus", 1), (8, "gus", 2)], reader, {"preSql": hooks})
    assert (report.outcome, people(database)) == (
        "over_limit",
        to_multiset(INITIAL_ROWS),
    )


def test_large_source_is_extracted_with_one_range_per_task(database, copy, monkeypatch):
    monkeypatch.setattr(Database, "ROWS_PER_RANGE", 2)
    rows = [(key, f"n{key}", 1) for key in range(10, 20)]
    with spy_on(Transfer, "_shaped") as shaped_spy:
        copy(rows, writer={"preSql": ["truncate table people"]}, speed={"channel": 2})
    partition_counts = [
        call.args[1].rdd.getNumPartitions() for call in shaped_spy.call_args_list[1:]
    ]
    assert (partition_counts, people(database)) == ([2, 2, 1], to_multiset(rows))


def test_detects_hooks_that_leave_target_empty():
    assert leaves_table_empty(
        ['TRUNCATE "public".users RESTART IDENTITY CASCADE;'], "users", "public"
    )
    assert leaves_table_empty(
        ["delete from shop.public.users", "select 1"], "users", "public"
    )
    assert not leaves_table_empty(["truncate table archive.users"], "users", "public")
    assert not leaves_table_empty(
        ["truncate users", "insert into users values (1)"], "users"
    )


def test_incremental_load_applies_batch_size_and_writes_rows_once(
    spark, url, database, work
):
    database.run("insert into incoming values (1, 7, 'gus', 1), (2, 8, 'hal', 1)")
    source = {"url": url, "table": "INCOMING", "columns": ["k", "login", "years"]}
    source["incrementalColumn"] = "seq"
    connectors = ("jdbc", source), ("jdbc", {"url": url, "table": "PEOPLE"})
    with spy_on(Database, "append") as append_spy:
        reports = [
            run_job(spark, parse_job(build_job_json(*connectors), "copy"), work)
            for _ in range(2)
        ]
    results = [
        (report.outcome, report.processed_rows, report.new_mark) for report in reports
    ]
    assert results == [("done", 2, "2"), ("done", 0, "2")]
    assert (
        {call.args[3] for call in append_spy.call_args_list}
        == {reports[0].applied_size}
        == {240}
    )


def test_job_file_copies_between_databases(spark, url):
    columns = """ID bigint primary key, USERNAME varchar(9), EMAIL varchar(9), AGE int,
        UPDATED_AT timestamp"""
    with embedded_database(spark) as target_url:
        Database(spark, url).run_together(
            [
                f"create table CRM.USERS ({columns})",
                "insert into CRM.USERS values (1, 'ann', 'a@x', null, '2024-01-01 10:00:00.9')",
            ]
        )
        Database(spark, target_url).run(f'create table "mirror"."users" ({columns})')
        urls = {"source_url": url, "target_url": target_url}
        copied_df = copy_across_dialects(
            spark, JOB_FILES_DIR / "database_to_database.json", urls
        )
    assert to_multiset(copied_df) == to_multiset(
        [(1, "ann", "a@x", None, datetime(2024, 1, 1, 10))]
    )


@pytest.mark.parametrize("name", ["mysql_to_postgresql", "oracle_to_mysql"])
def test_server_job_files_are_valid_and_use_connection_timeouts(name):
    # The values are placeholders; no connection is opened.
    variable_names = (
        f"{side}_{key}"
        for side in ("source", "target")
        for key in ("host", "username", "password")
    )
    job = load_job(
        JOB_FILES_DIR / f"{name}.json", dict.fromkeys(variable_names, "made-up")
    )
    assert f"{job.reader.kind}_to_{job.writer.kind}" == name
    for connector in (job.reader, job.writer):
        assert (
            sum(
                "timeout" in key.lower()
                for key in get_dialect_for_scheme(connector.kind).properties
            )
            == 2
        )


@pytest.mark.parametrize("mishap", ["fails", "commits twice"])
def test_bulk_load_retries_only_failed_or_duplicated_range(spark, database, mishap):
    database.ROWS_PER_RANGE, original_append, sent_keys = 10, database.append, []

    def flaky_append(table, rows, batch_size):
        keys = [key for (key,) in rows.collect()]
        inject_fault = 0 in keys and 0 not in sent_keys
        sent_keys.extend(keys)
        if inject_fault and mishap == "fails":
            raise PySparkException("the connection was lost")
        for _ in range(1 + inject_fault):
            original_append(table, rows, batch_size)

    database.append = flaky_append
    batches = bulk_load_table(database, "INCOMING", spark.range(60).toDF("K"), 2, 100)
    assert to_multiset(
        database.read(Scan("INCOMING"), 1, 100).select("K")
    ) == to_multiset(zip(range(60)))
    assert max(batch.rows for batch in batches) <= 10 and 60 < len(sent_keys) <= 75
    assert sum(batch.rows * batch.attempts for batch in batches) == len(sent_keys)


def test_bulk_load_does_not_retry_constraint_violations(frame, database):
    database.run("delete from people")
    with spy_on(Database, "append") as append_spy, pytest.raises(SQL_ERRORS):
        bulk_load_table(
            database,
            "PEOPLE",
            frame("ID int, NAME string, AGE int", [(1, "a", 999)]),
            1,
            9,
        )
    assert append_spy.call_count == 1


def test_misconfigured_primary_key_does_not_drop_rows(database, copy):
    rows = [(7, "gus", 1), (8, "hal", 1), (9, "gus", 2)]
    copy(rows, {"primaryKey": "years"}, {"writeMode": "replace"})
    assert people(database) == to_multiset([*INITIAL_ROWS, *rows[1:]])


def test_insert_quarantines_rows_that_violate_constraints(database, copy):
    rows = [
        (1, "new", 1),
        (4, "bob", 1),
        (5, "longer", 1),
        (6, "dee", 1),
        (6, "eve", 1),
    ]
    report = copy(rows, errorLimit={"record": 4})
    assert (report.outcome, report.error_rows) == ("done", 4)
    assert people(database) == to_multiset([*INITIAL_ROWS, (6, "dee", 1)])


def test_replace_deletes_target_rows_matched_by_superseded_rows(database, copy):
    report = copy([(1, "bob", 1), (9, "bob", 2)], writer={"writeMode": "replace"})
    assert (report.outcome, people(database)) == (
        "done",
        to_multiset([INITIAL_ROWS[2], (9, "bob", 2)]),
    )


def test_update_changes_only_mapped_columns(database, copy):
    writer = {"writeMode": "update", "columns": ["id", "name"]}
    copy(
        [(1, "old", 0), (1, "new", 0), (4, "dee", 0)],
        {"columns": ["k", "login"]},
        writer,
    )
    assert people(database) == to_multiset(
        [(1, "new", 30), *INITIAL_ROWS[1:], (4, "dee", 18)]
    )


def test_hooks_execute_arbitrary_sql(database, copy):
    writer = {
        "preSql": ["select count(*) from people", "truncate table @table"],
        "postSql": [
            "update people set age = age + 1",
            "delete from people where id = 8",
        ],
    }
    report = copy([(7, "gus", 1), (8, "hal", 2)], writer=writer)
    hook_results = [(hook.action, hook.row_count) for hook in report.hooks]
    assert hook_results == [
        ("count", 3),
        ("truncate", 3),
        ("execute", 2),
        ("delete", 1),
    ]
    assert (report.integrity, people(database)) == ("ok", to_multiset([(7, "gus", 2)]))


def test_cursor_run_commits_to_database(database, copy):
    reader = {"useCursor": True, "primaryKey": "k", "batchSize": 1}
    writer = {"writeMode": "replace", "batchesPerCommit": 1}
    report = copy([(7, "gus", 1), (8, "gus", 2)], reader, writer)
    assert (report.outcome, people(database)) == (
        "done",
        to_multiset([*INITIAL_ROWS, (8, "gus", 2)]),
    )


def test_failed_load_rolls_back_and_drops_staging_tables(database, copy):
    report = copy([(1, "new", 1), (4, "dee", 999)], writer={"writeMode": "replace"})
    assert (report.outcome, people(database)) == ("failed", to_multiset(INITIAL_ROWS))
    assert database.run("select count(*) from sys.systables where tabletype = 'T'") == [
        "2"
    ]


def test_task_retry_does_not_duplicate_rows(database, copy):
    original_jdbc = DataFrameWriter.jdbc
    write_counts = [2]

    def duplicate_first_write(writer, *args, **kwargs):
        for _ in range(write_counts.pop() if write_counts else 1):
            original_jdbc(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "jdbc", duplicate_first_write):
        assert copy([(4, "dee", 1)]).outcome == "done"
    assert people(database) == to_multiset([*INITIAL_ROWS, (4, "dee", 1)])


@pytest.mark.parametrize(
    "kind, url, table",
    [
        ("mysql", "jdbc:mysql://db.invalid:1/shop", '`a"``b`'),
        ("postgresql", "jdbc:postgresql://db.invalid:1/shop", '"public"."a""`b"'),
        ("oracle", "jdbc:oracle:thin:@//db.invalid:1/ORCL", '"APP"."a""`b"'),
    ],
)
def test_uses_dialect_specific_url_schema_and_quoting(spark, kind, url, table):
    # The host and username are placeholders; no connection is opened.
    params = dict(
        host="db.invalid", port=1, database="shop", serviceName="orcl", username="app"
    )
    assert get_dialect_for_scheme(kind).url(params) == url
    assert Database.from_parameter(spark, kind, params).qualified('a"`b') == table


@pytest.mark.parametrize(
    "kind, ending",
    [
        ("mysql", "FROM stage s ON DUPLICATE KEY UPDATE `v` = s.`v`"),
        (
            "postgresql",
            'FROM stage s ON CONFLICT ("k") DO UPDATE SET "v" = EXCLUDED."v"',
        ),
        (
            "oracle",
            't."v" = s."v" WHEN NOT MATCHED THEN INSERT ("k", "v") VALUES (s."k", s."v")',
        ),
    ],
)
def test_generates_dialect_specific_upsert(kind, ending):
    assert (
        get_dialect_for_scheme(kind)
        .upsert_from("target", "stage", ["k", "v"], ["k"])
        .endswith(ending)
    )


def test_postgresql_statements_run_on_duckdb():
    dialect = get_dialect_for_scheme("postgresql")
    columns = ["Key", "order"]
    with duckdb.connect() as connection:
        connection.sql('create table t ("Key" int primary key, "order" int, kept int)')
        connection.sql("insert into t values (1, 1, 1), (2, 2, 2)")
        connection.sql(dialect.create_empty_copy("stage", "t", columns))
        connection.sql("insert into stage values (2, null), (3, 9)")
        connection.sql(dialect.upsert_from("t", "stage", columns, ["Key"]))
        assert to_multiset(connection.table("t").fetchall()) == to_multiset(
            [(1, 1, 1), (2, None, 2), (3, 9, None)]
        )
        connection.sql(dialect.delete_matching("t", "stage", ["Key"]))
        assert connection.table("t").fetchall() == [(1, 1, 1)]
