"""Tests for single-file and bulk job validation."""

import json

import pytest

from rowferry.errors import JobRefused
from rowferry.jobs.discovery.queries import validate_job_files
from rowferry.operators.limits import NO_LIMITS, ErrorLimits
from rowferry.plans.fleet import validate_jobs
from rowferry.plans.job import parse_job
from rowferry.plans.validation import SERVER_KINDS, find_first_issue
from tests.support import to_multiset, build_job_json, records

# Dummy host and credentials for testing.
CONNECTION_PARAMS = {
    "host": "db.invalid",
    "port": 3306,
    "username": "u",
    "password": "s3cret",
    "table": "t",
}
DATABASE_PARAMS = {**CONNECTION_PARAMS, "database": "d"}


def job(reader=None, writer=None, **settings):
    endpoints = ("mysql", {**DATABASE_PARAMS, **(reader or {})}), (
        "postgresql",
        {**DATABASE_PARAMS, **(writer or {})},
    )
    return build_job_json(*endpoints, **settings)


CASES = [
    (job(), None),
    (f" \n{job()}\t", None),
    (job({"port": 65_535, "password": None, "writeMode": "any"}), None),
    (job(writer={"port": "0", "writeMode": 3}), None),
    (job(errorLimit={"record": "-1", "percentage": 1}, speed=[-1]), None),
    (job().replace('"port": 3306', '"port": 0, "port": 1'), None),
    (
        build_job_json(
            ("oracle", {**CONNECTION_PARAMS, "service": "s", "port": 0}),
            ("mysql", DATABASE_PARAMS),
        ),
        None,
    ),
    (
        build_job_json(
            ("mysql", DATABASE_PARAMS),
            ("oracle", {**CONNECTION_PARAMS, "serviceName": "s", "writeMode": ""}),
        ),
        None,
    ),
    *(
        (text, "json")
        for text in ("", "null", "[]", '"{}"', "{'job': 1}", job()[:-1], "{},{}")
    ),
    *((job() + suffix, "json") for suffix in ("x", "{}", "]", ",")),
    ("{}", "content"),
    (job().replace('"job"', '"Job"'), "content"),
    *(
        (json.dumps({"job": {"content": c}}), "content")
        for c in ([], [{}, {}], {}, [1], "[{}]")
    ),
    ('{"job": {"content": [{}]}}', "reader_name"),
    (job().replace("mysqlreader", "MySQLreader"), "reader_name"),
    (
        build_job_json(("mysql", json.dumps(DATABASE_PARAMS)), ("nosuch", {})),
        "reader_parameter",
    ),
    (
        build_job_json(("oracle", DATABASE_PARAMS), ("mysql", DATABASE_PARAMS)),
        "reader_parameter",
    ),
    *((job({"port": port}), "reader_parameter") for port in (0, 0.5, 65_536, 10**50)),
    (job({"batchSize": 0}, {"writeMode": "merge"}), "reader_parameter"),
    (job().replace("postgresqlwriter", "postgresqlreader"), "writer_name"),
    (job(writer={"writeMode": "Insert"}, speed={"channel": -1}), "writer_parameter"),
    *((job(speed={key: -1}), "setting") for key in ("channel", "bytes")),
    *(
        (job(errorLimit={"percentage": fraction}), "setting")
        for fraction in (-0.1, 1.5)
    ),
    (job(errorLimit={"record": -1}), "setting"),
]


def get_violated_rule(text):
    try:
        issue = find_first_issue(json.loads(text), SERVER_KINDS)
    except json.JSONDecodeError:
        return "json"
    return issue and issue.rule


def test_loader_reports_first_violated_rule():
    assert [(text, get_violated_rule(text)) for text, _ in CASES] == CASES


def test_bulk_validation_reports_first_violated_rule(frame):
    job_files_df = frame(
        "job_id bigint, body string", enumerate(text for text, _ in CASES)
    )
    expected = [(job_id, rule is None, rule) for job_id, (_, rule) in enumerate(CASES)]
    assert to_multiset(validate_jobs(job_files_df)) == to_multiset(expected)


def test_bulk_validation_matches_loader(spark, folder):
    expected_rules = {
        row["job_id"]: get_violated_rule(row["body"])
        for row in records(folder, "job_files")
    }
    assert (
        dict(validate_job_files(spark, folder).drop("valid").collect())
        == expected_rules
    )


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("{", "not JSON"),
        (job(errorLimit={"percentage": float("nan")}), "not JSON"),
        (job({"port": -1}), "port"),
        (job(errorlimit={}), "unknown keys: errorlimit"),
        (job({"columns": "id"}), "columns"),
        (job(writer={"preSql": [1]}), "preSql"),
        (job({"where": "day = '${day}'"}), "day"),
        (job(writer={"batchColumn": "batch"}), "useCursor"),
    ],
)
def test_invalid_jobs_are_rejected_without_leaking_secrets(text, complaint):
    with pytest.raises(JobRefused, match=complaint) as exc_info:
        parse_job(text, "faulty")
    assert "s3cret" not in str(exc_info.value)


def test_defaults_to_zero_error_limit_insert_mode_and_four_channels():
    parsed = parse_job(job(speed={"channel": 0, "bytes": 1024}), "plain")
    assert (parsed.limits, parsed.writer.mode, parsed.channels) == (
        ErrorLimits(0, 0),
        "insert",
        4,
    )
    assert parse_job(job(errorLimit={"enabled": False}), "lax").limits == NO_LIMITS
    assert "s3cret" not in repr(parsed) + parsed.redact("login s3cret failed")


def test_variable_substitution_preserves_special_characters():
    parsed = parse_job(
        job({"where": "a = ${x} and b = '$5'"}), "templated", {"x": '"\\${y}'}
    )
    assert parsed.reader.scan.where == """a = "\\${y} and b = '$5'"""


@pytest.mark.parametrize(
    "reader, cursor",
    [
        ({}, "id"),
        ({"orderBy": "at"}, "at"),
        ({"orderBy": "at", "primaryKey": "no"}, "no"),
    ],
)
def test_cursor_column_prefers_primary_key_then_order_by_then_id(reader, cursor):
    assert (
        parse_job(job({"useCursor": True, **reader}), "paged").reader.order_column
        == cursor
    )


@pytest.mark.parametrize(
    "limits, errors, good, passed",
    [
        (ErrorLimits(0), 0, 0, False),
        (ErrorLimits(0), 1, 1_000, True),
        (ErrorLimits(3), 3, 0, False),
        (ErrorLimits(-1), 10, 0, False),
        (ErrorLimits(-1, 0.5), 5, 10, False),
        (ErrorLimits(-1, 0.5), 4, 6, True),
        (ErrorLimits(-1, 0.5), 4, 0, False),
        (ErrorLimits(5, 0.9), 6, 14, True),
    ],
)
def test_error_limits(limits, errors, good, passed):
    assert limits.passed_by(errors, good) is passed
