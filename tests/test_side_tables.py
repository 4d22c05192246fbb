"""Tests for job side outputs: quarantine tables, staging tables, logs and warnings.

All test rows are handwritten and use dummy credentials.
"""

import logging
import re
from datetime import datetime
from pathlib import Path

import pytest

from rowferry.jobs.exchange.queries import import_users_csv, publish_files_gated
from rowferry.jobs.loads.queries import load_batch_transactions
from rowferry.jobs.migration.queries import (
    consolidate_user_sources,
    snapshot_then_catch_up,
)
from rowferry.jobs.monitoring.queries import check_run_integrity, compute_run_statistics
from rowferry.jobs.quality.queries import quarantine_rejects
from rowferry.jobs.reconciliation.queries import reconcile_counts
from rowferry.jobs.sync.queries import sync_legacy_users, sync_with_run_log
from rowferry.plans import meter
from rowferry.sources.stored import StoredTable
from tests import odd_tables
from tests.support import to_multiset

TIMESTAMP = datetime(2025, 1, 1)
USER = dict(
    username="ann",
    email="a@x",
    password="pw",
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)
CSV_LINES = {
    1: [
        "header",
        f"1,ann,a@x,,,{TIMESTAMP}",
        f'2,"bob,b@x,,,{TIMESTAMP}',
        f"3,cy,c@x,,old,{TIMESTAMP}",
    ],
    2: ["header", f"4,dee,d@x,,,{TIMESTAMP}"],
}
TABLES = {
    "src_users": [dict(USER, id=1)],
    "user_changes": [
        dict(USER, seq=1, run_id=1, batch_id=1, id=1),
        dict(USER, seq=2, run_id=1, batch_id=2, id=2),
        *[dict(USER, seq=3, run_id=1, batch_id=2, id=3, email=None)] * 2,
        dict(USER, seq=4, run_id=1, batch_id=3, id=4, phone="9" * 21),
    ],
    "legacy_users": [
        dict(row_no=1, id=1, name="ann", email="a@x", age="30"),
        dict(row_no=2, id=1, name="again", email="b@x"),
        dict(row_no=3, id=3, name="cy"),
        dict(row_no=4, id=4, name="d" * 51, email="d@x"),
        dict(row_no=5, id=5, name="eve", email="e@x", age="n/a"),
    ],
    "user_csv_lines": [
        dict(file_id=file_id, line_no=line_no, line=line)
        for file_id, lines in CSV_LINES.items()
        for line_no, line in enumerate(lines, 1)
    ],
    "consumers": [dict(cons_id=1, org_no="a"), dict(cons_id=2, org_no="b")],
    "consumers_copy": [dict(cons_id=1, org_no="a")],
    "sync_runs": [
        dict(run_id=1, job_id=1, started_at=TIMESTAMP, writer_name="w", total_records=5)
    ],
}
LEGACY_REJECTS = [
    (1, "duplicate_key", "id"),
    (3, "null_in_required", "email"),
    (5, "bad_cast", "age"),
]
CSV_REJECTS = [
    (CSV_LINES[1][2], "malformed", None),
    (CSV_LINES[1][3], "bad_cast", "age"),
]
CHANGE_REJECTS = [(3, "null_in_required", "email"), (4, "too_long", "phone")]


@pytest.fixture(scope="module")
def data(folders, tmp_path_factory):
    folder = tmp_path_factory.mktemp("by_hand")
    odd_tables.write(TABLES, like=Path(folders["supplied"]), to=folder)
    return str(folder)


def test_side_tables_contain_expected_rows(spark, data, each_case):
    def check_side_tables(work, job, expected_tables):
        job(spark, data, work)
        for (table, columns), expected in expected_tables.items():
            stored_df = StoredTable(spark, f"{work}/{table}").read()
            reject_columns = [
                name for name in stored_df.columns if name.startswith("reject_")
            ]
            assert to_multiset(
                stored_df.select(*columns.split(), *reject_columns)
            ) == to_multiset(expected)

    cases = {
        load_batch_transactions: {
            ("target", "seq"): [(1,)],
            ("failed_batches", "seq"): [(2, None, None), *CHANGE_REJECTS],
        },
        quarantine_rejects: {
            ("staging", "row_no age"): [(1, 30)],
            ("quarantine", "id"): [*LEGACY_REJECTS, (4, "too_long", "name")],
        },
        sync_legacy_users: {
            ("runs/legacy_users/quarantine", "id"): [
                *LEGACY_REJECTS,
                (4, "too_long", "username"),
            ]
        },
        import_users_csv: {("quarantine", "line"): CSV_REJECTS},
        publish_files_gated: {
            ("quarantine", "line"): CSV_REJECTS,
            ("target", "id"): [(4,)],
        },
        consolidate_user_sources: {
            ("quarantine", "source_id"): [(3, "null_in_required", "email")]
        },
        snapshot_then_catch_up: {("quarantine", "seq"): CHANGE_REJECTS},
    }
    each_case(check_side_tables, list(cases.items()))


def test_count_mismatches_log_warnings(spark, data, folders, caplog):
    with caplog.at_level(logging.WARNING, "rowferry"):
        for folder in (folders["empty"], data):
            reconcile_counts(spark, folder)
            check_run_integrity(spark, folder)
    assert caplog.messages == [
        "source and target counts differ in 1 offices",
        "runs whose counts cannot be confirmed: {'under_count': 1}",
    ]


def test_run_reports_progress_and_logs_consistent_metrics(
    spark, data, work, caplog, monkeypatch
):
    monkeypatch.setattr(meter, "PROGRESS_SECONDS", 0.01)
    with caplog.at_level(logging.INFO, meter.log.name):
        run_stats = sync_with_run_log(spark, data, work).first()
    assert run_stats[:9] == (5, 3, 2, 3, 60.0, 1, 1, 0, 0)
    progress = [message for message in caplog.messages if " of 5 rows, " in message]
    assert "0 of 5 rows, 0.0%" in progress[0]
    assert re.search(r"3 of 5 rows, 60.0%, \d+ rows/s, about 0 s left", progress[-1])

    logged_stats = compute_run_statistics(spark, work).first()
    shared_metrics = (
        "processed_records",
        "read_batches",
        "written_batches",
        "read_ms",
        "write_ms",
    )
    assert [logged_stats[name] for name in shared_metrics] == [
        run_stats[name] for name in shared_metrics
    ]
    for table in ("sync_runs", "batch_log"):
        written_df, reference_df = (
            spark.read.parquet(f"{folder}/{table}.parquet") for folder in (work, data)
        )
        assert written_df.dtypes == reference_df.dtypes
    quarantine_df = StoredTable(spark, f"{work}/runs/changes_logged/quarantine").read()
    assert to_multiset(
        quarantine_df.select("seq", "reject_reason", "reject_column")
    ) == to_multiset(CHANGE_REJECTS[:1] * 2)
