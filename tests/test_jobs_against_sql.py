"""Check that jobs match their reference SQL on typical, edge-case and empty tables."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from rowferry import jobs
from rowferry.jobs import get_reference_sql
from tests.support import to_multiset, run_sql


def discover_jobs_with_sql():
    for module_info in pkgutil.iter_modules(jobs.__path__):
        if module_info.ispkg:
            module = importlib.import_module(
                f"{jobs.__name__}.{module_info.name}.queries"
            )
            functions = inspect.getmembers(module, inspect.isfunction)
            yield from (
                function for _, function in functions if get_reference_sql(function)
            )


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def run_case(job, tables):
        df = job(spark, folders[tables])
        return df.columns, df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["supplied", "odd", "empty"])
@pytest.mark.parametrize("job", list(discover_jobs_with_sql()))
def test_job_matches_reference_sql(results, folders, job, tables):
    columns, rows = results[job, tables].result()
    expected_columns, expected_rows = run_sql(folders[tables], get_reference_sql(job))
    assert columns == expected_columns
    assert to_multiset(rows) == to_multiset(expected_rows)
