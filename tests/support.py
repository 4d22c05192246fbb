"""Result comparison helpers and row-by-row reference implementations of database behavior."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Event
from unittest import mock

import duckdb
import pyarrow.parquet as pq


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset, rounding floats to nine significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query a directory's Parquet tables with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def spy_on(cls: type, method_name: str):
    """Return a patch that records calls to a method and delegates to the original."""
    return mock.patch.object(
        cls, method_name, autospec=True, side_effect=getattr(cls, method_name)
    )


@contextmanager
def losing_shuffle_files(spark):
    """Simulate shuffle file loss by reporting the worker as removed once per Spark job."""
    jvm_context = spark._jsc.sc()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    host = jvm_context.env().blockManager().blockManagerId().host()
    probe_df = (
        spark.range(1)
        .selectExpr("reflect('java.lang.System', 'nanoTime')")
        .repartition(2)
    )
    shuffled_at = probe_df.collect()

    def inject_worker_loss():
        seen_job_ids = set()
        while not stop_event.wait(0.05):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids |= new_job_ids
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost on purpose"
                )

    assert probe_df.collect() == shuffled_at
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert probe_df.collect() != shuffled_at, "no shuffle file was lost"


def normalize_key(text: str | None) -> str | None:
    return None if text is None else text.lower().rstrip(" ")


def has_key_conflict(keys: tuple, other_keys: tuple) -> bool:
    return any(a is not None and a == b for a, b in zip(keys, other_keys))


def simulate_sequential_inserts(
    keys_by_position: dict[int, tuple],
) -> dict[int, int | None]:
    """Map each row's position to that of the first accepted row it conflicts with, or None."""
    accepted, conflict_by_position = [], {}
    for position, keys in sorted(keys_by_position.items()):
        conflicts = (
            existing
            for existing in accepted
            if has_key_conflict(keys, keys_by_position[existing])
        )
        conflict_by_position[position] = next(conflicts, None)
        if conflict_by_position[position] is None:
            accepted.append(position)
    return conflict_by_position


def find_connected_components(
    keys_by_position: dict[int, tuple],
) -> list[tuple[int, int, int]]:
    """Return each position with the minimum position and size of its connected component."""
    unvisited, result = set(keys_by_position), []
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                p
                for p in unvisited
                if has_key_conflict(keys_by_position[member], keys_by_position[p])
            }
            unvisited -= neighbors
            component.extend(neighbors)
        result += [(member, min(component), len(component)) for member in component]
    return result


def build_job_json(
    reader: tuple[str, dict], writer: tuple[str, dict], **setting
) -> str:
    """Build a JSON job config from (connector type, parameters) pairs for the reader and writer."""
    connectors = {"reader": reader, "writer": writer}
    content = {
        role: {"name": kind + role, "parameter": params}
        for role, (kind, params) in connectors.items()
    }
    return json.dumps({"job": {"content": [content], "setting": setting}})


class Stopped(Exception):
    """Raised to simulate a killed process."""
