import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from rowferry.session import create_local_session, session_setting, create_small_df
from rowferry.sources.stored import StoredTable
from tests import odd_tables
from tests.support import Stopped


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to expose code that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Skip checksum files, which double the cost of the many small writes.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Some tests simulate shuffle file loss far more often than it occurs on a real cluster.
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = create_local_session(settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the input directories for the supplied, edge-case and empty datasets."""
    supplied_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    odd_tables.write(
        odd_tables.generate_edge_case_rows(supplied_dir),
        like=supplied_dir,
        to=edge_case_dir,
    )
    odd_tables.write({}, like=supplied_dir, to=empty_dir)
    return {
        "supplied": str(supplied_dir),
        "odd": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(params=["supplied", "odd", "empty"])
def folder(request, folders) -> str:
    return folders[request.param]


@pytest.fixture
def frame(spark):
    return lambda schema, rows: create_small_df(spark, rows, schema)


@pytest.fixture
def work(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to exercise the code paths for large tables."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "shuffled"])
def either_join(request, spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", request.param):
        yield


@pytest.fixture
def each_case(subtests, tmp_path):
    """Run `check(work_dir, *case)` concurrently for slow cases, each in its own directory."""

    def run_cases(check, cases):
        with ThreadPoolExecutor(6) as pool:
            futures = [
                pool.submit(check, f"{tmp_path}/{n}", *case)
                for n, case in enumerate(cases)
            ]
        for case, future in zip(cases, futures):
            with subtests.test(str(case)):
                future.result()

    return run_cases


@pytest.fixture
def stop_at_publish(monkeypatch):
    """Return a context manager that raises `Stopped` before the nth table publish in a directory.

    The context manager yields a list that records the table path of each publish attempt.
    """
    original_publish = StoredTable._publish
    failure_points = {}

    def publish_or_fail(table, version):
        for work_dir, (fail_at, attempts) in list(failure_points.items()):
            if Path(table.path).is_relative_to(work_dir):
                attempts.append(table.path)
                if len(attempts) >= fail_at:
                    raise Stopped
        original_publish(table, version)

    @contextmanager
    def inject_failure(work_dir: str, fail_at: int):
        failure_points[work_dir] = (fail_at, [])
        try:
            yield failure_points[work_dir][1]
        finally:
            del failure_points[work_dir]

    monkeypatch.setattr(StoredTable, "_publish", publish_or_fail)
    return inject_failure
