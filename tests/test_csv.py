"""Tests for reading and writing CSV files. The malformed lines are synthetic."""

import csv
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from rowferry.jobs.exchange.queries import export_users_csv
from rowferry.jobs.tables import CSV_USER_DEFINITION
from rowferry.operators.csv_lines import validate_lines
from rowferry.plans.job import parse_job
from rowferry.plans.runner import run_job
from rowferry.session import session_setting
from rowferry.sources import csv_files
from rowferry.sources.csv_files import CsvTable, read_csv, read_lines, write_csv
from rowferry.sources.stored import StoredTable
from tests.support import to_multiset, build_job_json, records

TEXTS = [
    "",
    " ",
    " a ",
    "NULL",
    "\\N",
    "#",
    ",",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    "\t",
    "\0",
    "é😀",
]
TEXTS += [
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\r",
    "\n",
    "\r\n",
    '"\r\n"',
    "\ufeffa",
    "x" * 100_000,
]


def test_part_files_round_trip_through_stdlib_csv_reader(frame, tmp_path):
    rows = [(text, str(number)) for number, text in enumerate(TEXTS)]
    write_csv(
        frame("`a,b` string, n string", rows).repartition(2), f"{tmp_path}/out", 5
    )
    actual = []
    for path in (tmp_path / "out").glob("part-*"):
        assert path.read_bytes().startswith(b'"a,b",n\r\n')
        with path.open(newline="", encoding="utf-8") as file:
            _, *file_rows = csv.reader(file, strict=True)
        assert len(file_rows) <= 5
        actual += file_rows
    assert to_multiset(actual) == to_multiset(rows)


def test_nulls_and_edge_case_strings_round_trip_in_any_column(frame, work):
    rows = [(text, text) for text in (None, *TEXTS)]
    assert to_multiset(
        CsvTable.holding(frame("a string, b string", rows), work).read()
    ) == to_multiset(rows)


def test_single_column_table_preserves_nulls(frame, work):
    rows = [(None,), ("",), ("a",), (None,)]
    assert to_multiset(
        CsvTable.holding(frame("a string", rows), work).read()
    ) == to_multiset(rows)


def test_types_round_trip_and_second_export_overwrites_first(frame, work):
    schema = "a binary, b boolean, c decimal(9,2), d double, e date, f timestamp_ntz, g timestamp"
    timestamp = datetime(2024, 11, 3, 6, 30, 0, 5)
    values = (
        b"\xff,",
        True,
        Decimal("1.50"),
        0.1,
        date(2024, 2, 29),
        timestamp,
        timestamp.replace(tzinfo=UTC),
    )
    df = frame(schema, [values, (None,) * 7])
    CsvTable.holding(df, work)
    assert to_multiset(CsvTable.holding(df, work).read()) == to_multiset(df)


def test_reports_reject_reason_for_each_invalid_line(frame):
    timestamp = "2024-03-10 02:30:00"
    expected_by_line = {
        f'"1","a,""b",c,,,{timestamp}': (None, None),
        "": ("field_count", None),
        f"1,a,b,,,{timestamp},": ("field_count", None),
        f'1,"a,b,,,{timestamp}': ("malformed", None),
        f'1,a"a,b,,,{timestamp}': ("malformed", None),
        f'1,a,"",,,{timestamp}': ("null_in_required", "email"),
        f'1,"{'""' * 200_000}",b,,,{timestamp}': ("too_long", "username"),
        f"+1,a,b,,,{timestamp}": ("bad_cast", "id"),
        "1,a,b,,,2025-02-30 10:00:00": ("bad_cast", "updated_at"),
    }
    lines_df = frame(
        "line_no bigint, line string", enumerate(["header", *expected_by_line], 1)
    )
    validated_rows = (
        validate_lines(lines_df, CSV_USER_DEFINITION).orderBy("line_no").collect()
    )
    assert [(row.reject_reason, row.reject_column) for row in validated_rows] == list(
        expected_by_line.values()
    )


def test_numbers_lines_across_input_partitions(spark, tmp_path):
    files = {
        "a.csv": [f"line {n}" if n % 7 else "" for n in range(500)],
        "b.csv": ["header"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "700"):
        actual = to_multiset(read_lines(spark, str(tmp_path)).drop("file_path"))
    assert actual == to_multiset(
        (file_id, line_no, line)
        for file_id, lines in enumerate(files.values(), 1)
        for line_no, line in enumerate(lines, 1)
    )


def test_job_copies_csv_to_csv_and_quarantines_malformed_records(spark, work):
    Path(work, "in.csv").write_text(
        'id,note\n1,"two\nlines"\nx,bad\n2,""\n3,\n4,a,b\n9,big\n'
    )
    reader = {
        "path": work,
        "table": "in",
        "fields": "id int, note string",
        "where": "id < 9",
    }
    reader["options"] = {"multiLine": True}
    writer = {"path": work, "table": "out"}
    job_json = build_job_json(
        ("csv", reader), ("csv", writer), errorLimit={"record": 2}
    )
    report = run_job(spark, parse_job(job_json, "job"), work)
    assert (report.outcome, report.source_rows, report.error_rows) == ("done", 5, 2)
    output_df = CsvTable(spark, f"{work}/out").read()
    assert to_multiset(output_df) == to_multiset(
        [(1, "two\nlines"), (2, ""), (3, None)]
    )
    quarantine_df = StoredTable(spark, f"{work}/runs/job/quarantine").read()
    assert {row.unreadable_record for row in quarantine_df.collect()} == {
        "x,bad",
        "4,a,b",
    }


@pytest.mark.parametrize("multi_line, ids", [(False, "1345"), (True, "1")])
def test_unclosed_quote_does_not_silently_drop_rows(spark, work, multi_line, ids):
    Path(work, "in.csv").write_text('id,name\n1,a\n2,"b\n3,c\n4,d\n5,e\n')
    reader = {"path": work, "table": "in", "options": {"multiLine": multi_line}}
    writer = {"path": work, "table": "out", "publishTo": f"{work}/published"}
    job_json = build_job_json(
        ("csv", reader), ("parquet", writer), errorLimit={"record": 9}
    )
    report = run_job(spark, parse_job(job_json, "job"), work)
    assert (report.source_rows, report.error_rows) == (5, 5 - len(ids))
    assert to_multiset(
        spark.read.parquet(f"{work}/published").select("id")
    ) == to_multiset(ids)


def test_reads_multiline_records_across_input_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_RECORD_LINES", 3)
    rows = [(str(number), 'a;\r\n\n"b"') for number in range(100)]
    with (tmp_path / "in.csv").open("w", newline="") as file:
        csv.writer(file, delimiter=";").writerows(
            [("id", "note"), ("-1", "w\nx\ny\nz"), *rows]
        )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        valid_df, malformed_df = read_csv(
            spark, str(tmp_path), options={"multiLine": "true", "sep": ";"}
        )
    assert (to_multiset(valid_df), malformed_df.count()) == (to_multiset(rows), 4)


def test_user_export_is_idempotent(spark, folders, work):
    for _ in range(2):
        export_users_csv(spark, folders["odd"], work)
    ids = []
    for path in Path(work, "export").glob("[!_.]*"):
        assert path.suffix == ".csv"
        with path.open(newline="", encoding="utf-8") as file:
            ids += [int(row["id"]) for row in csv.DictReader(file, strict=True)]
    assert sorted(ids) == sorted(
        user["id"] for user in records(folders["odd"], "src_users")
    )
