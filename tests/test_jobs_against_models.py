"""Check jobs with no SQL equivalent against brute-force models or expected bounds."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

from rowferry.jobs.batching.queries import assign_writers, plan_balanced_ranges
from rowferry.jobs.discovery.queries import (
    CONSUMER_KEY_CANDIDATES,
    discover_composite_keys,
    estimate_key_cardinality,
)
from rowferry.jobs.loads.queries import load_insert_in_order
from rowferry.jobs.monitoring.queries import (
    predict_run_duration,
    compute_write_speed_quantiles,
)
from rowferry.jobs.quality.queries import cluster_key_conflicts
from rowferry.jobs.reconciliation.queries import (
    estimate_drift_by_sample,
    reconcile_key_ranges,
)
from rowferry.jobs.samples.queries import generate_users
from rowferry.jobs.sync.queries import run_job_file, sync_users_new_ids
from rowferry.sources.stored import StoredTable
from tests.support import (
    to_multiset,
    find_connected_components,
    normalize_key,
    simulate_sequential_inserts,
    records,
)


def load_legacy_keys(folder):
    rows = records(folder, "legacy_users")
    return {
        row["row_no"]: (
            row["id"],
            normalize_key(row["name"]),
            normalize_key(row["email"]),
        )
        for row in rows
    }


def load_users_truncated_to_seconds(folder, table):
    def truncate_to_seconds(value):
        return value.replace(microsecond=0) if isinstance(value, datetime) else value

    return {
        row["id"]: tuple(map(truncate_to_seconds, row.values()))
        for row in records(folder, table)
    }


def load_writes_by_run(folder):
    writes = defaultdict(list)
    for entry in {
        entry["log_id"]: entry for entry in records(folder, "batch_log")
    }.values():
        if entry["kind"] == "written":
            writes[entry["run_id"]].append(entry)
    return writes


def test_ordered_insert_matches_sequential_simulation(spark, folder, work):
    conflicts = simulate_sequential_inserts(load_legacy_keys(folder))
    expected = [
        (row_no, conflict is None, conflict) for row_no, conflict in conflicts.items()
    ]
    assert to_multiset(load_insert_in_order(spark, folder, work)) == to_multiset(
        expected
    )
    for table, accepted in [("target", True), ("quarantine", False)]:
        stored_df = StoredTable(spark, f"{work}/{table}").read().select("row_no")
        assert to_multiset(stored_df) == to_multiset(
            row[:1] for row in expected if row[1] == accepted
        )


def test_conflict_clusters_match_connected_components(spark, folder):
    assert to_multiset(cluster_key_conflicts(spark, folder)) == to_multiset(
        find_connected_components(load_legacy_keys(folder))
    )


def test_composite_keys_match_exhaustive_search(spark, folder):
    rows = records(folder, "consumers")
    minimal_keys = {}
    for width in range(1, len(CONSUMER_KEY_CANDIDATES) + 1):
        for columns in combinations(CONSUMER_KEY_CANDIDATES, width):
            values = [tuple(row[column] for column in columns) for row in rows]
            if len(set(values)) == len(rows) and not any(
                set(key) < set(columns) for key in minimal_keys
            ):
                minimal_keys[columns] = (
                    ",".join(columns),
                    width,
                    sum(None in value for value in values),
                )
    assert to_multiset(discover_composite_keys(spark, folder)) == to_multiset(
        minimal_keys.values()
    )


def test_target_generates_ids_for_users_without_ids(spark, folder):
    selected_users = [
        user
        for _, user in sorted(
            load_users_truncated_to_seconds(folder, "src_users").items()
        )
        if user[0] > 1000 and user[8] >= datetime(2024, 1, 1)
    ]
    last_by_name, last_by_email = (
        {normalize_key(user[index]): user for user in selected_users}
        for index in (1, 2)
    )
    deduplicated_users = set(last_by_name.values()) & set(last_by_email.values())

    rows = sync_users_new_ids(spark, folder).collect()
    assert to_multiset(row[1:] for row in rows) == to_multiset(
        (*user[1:7], None, *user[8:]) for user in deduplicated_users
    )
    assert len({row.id for row in rows if row.id > 0}) == len(rows)


def test_job_file_report_accounts_for_every_row(spark, folders, work):
    report = run_job_file(spark, folders["supplied"], work).first()
    assert (report.outcome, report.exit_status) == ("done", 0)
    assert report.source_rows == len(records(folders["supplied"], "src_users"))
    assert report.source_rows == report.processed_rows + report.error_rows
    assert report.target_before == len(records(folders["supplied"], "dst_users"))
    assert report.target_rows == StoredTable(spark, f"{work}/users").read().count()


def test_range_checksums_match_exactly_when_rows_match(spark, folder):
    rows_by_range = defaultdict(lambda: (set(), set()))
    for side, table in enumerate(["src_users", "dst_users"]):
        for key, user in load_users_truncated_to_seconds(folder, table).items():
            rows_by_range[key // 100 * 100][side].add(user)
    rows = reconcile_key_ranges(spark, folder).collect()
    expected = [
        (start, len(src), len(dst), src == dst)
        for start, (src, dst) in rows_by_range.items()
    ]
    assert to_multiset((*row[:3], row.matched) for row in rows) == to_multiset(expected)
    for row in rows:
        assert (row.source_checksum is None) == (row.source_rows == 0)
        assert (row.target_checksum is None) == (row.target_rows == 0)


def test_sampled_drift_approximates_actual_drift_rate(spark, folder):
    source, target = (
        load_users_truncated_to_seconds(folder, t) for t in ("src_users", "dst_users")
    )
    row = estimate_drift_by_sample(spark, folder).first()
    assert row.source_rows == len(source)
    assert abs(row.sampled_rows - len(source) / 10) <= 1 + 1.5 * math.sqrt(len(source))
    drifted_count = sum(user != target.get(key) for key, user in source.items())
    if row.sampled_rows:
        assert abs(row.drift_share - drifted_count / len(source)) <= 2.5 / math.sqrt(
            row.sampled_rows
        )
    else:
        assert row.drift_share is None
    assert (
        estimate_drift_by_sample(spark, folder, fraction=1.0).first().drifted_rows
        == drifted_count
    )


def test_cardinality_estimates_are_within_five_percent(spark, folder):
    changes = records(folder, "user_changes")
    rows = estimate_key_cardinality(spark, folder).collect()
    assert len(rows) == 13
    for column, non_null_count, estimate in rows:
        values = [change[column] for change in changes if change[column] is not None]
        assert estimate <= non_null_count == len(values)
        assert abs(estimate - len(set(values))) <= 0.05 * len(set(values))


def test_balanced_ranges_partition_keys_evenly(spark, folder):
    keys = sorted(row["cons_id"] for row in records(folder, "consumers"))
    ranges = sorted(plan_balanced_ranges(spark, folder).collect())
    assert [row.range_no for row in ranges] == list(range(1, min(24, len(keys)) + 1))
    offset = 0
    for _, first, last, count in ranges:
        assert (first, last) == (keys[offset], keys[offset + count - 1])
        assert abs(count - len(keys) / len(ranges)) <= 0.005 * len(keys) + 2
        offset += count
    assert offset == len(keys)


def test_writer_assignment_is_balanced_and_deterministic(spark, folder):
    changes = {
        (change["id"], change["seq"]) for change in records(folder, "user_changes")
    }
    counts = Counter(key for key, _ in changes)
    rows = assign_writers(spark, folder).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(counts.items())
    assert {row.writer for row in rows} <= {1, 2, 3, 4}
    counts_desc = sorted(counts.values(), reverse=True) + [0] * 5
    for writer in range(1, 5):
        load = sum(row.row_count for row in rows if row.writer == writer)
        assert load <= max(counts_desc[0], len(changes) / 4 + counts_desc[4])
    assert to_multiset(assign_writers(spark, folder)) == to_multiset(rows)


def test_speed_quantile_rank_error_is_within_one_percent(spark, folder):
    writes = load_writes_by_run(folder)
    speeds = defaultdict(list)
    for run in records(folder, "sync_runs"):
        for entry in writes[run["run_id"]]:
            if (entry["duration_ms"] or 0) > 0:
                speed = 1000 * entry["records"] / entry["duration_ms"]
                speeds[run["writer_name"], run["batch_size"]].append(speed)
    rows = compute_write_speed_quantiles(spark, folder).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (*group, len(s)) for group, s in speeds.items()
    )
    for row in rows:
        sorted_speeds = sorted(speeds[row.writer_name, row.batch_size])
        for quantile, estimate in zip([0.05, 0.5, 0.95], row[3:]):
            min_rank = max(math.floor((quantile - 0.01) * row.writes), 1)
            max_rank = min(math.ceil((quantile + 0.01) * row.writes) + 1, row.writes)
            assert (
                sorted_speeds[min_rank - 1] <= estimate <= sorted_speeds[max_rank - 1]
            )


def test_every_planned_run_has_finite_non_negative_forecast(spark, folder):
    planned_run_ids = [
        run["run_id"]
        for run in records(folder, "sync_runs")
        if run["total_records"] is not None
        and run["started_at"] >= datetime(2025, 1, 24)
    ]
    forecasts = predict_run_duration(spark, folder).collect()
    assert sorted(row.run_id for row in forecasts) == sorted(planned_run_ids)
    assert all(0 <= row.predicted_ms < math.inf for row in forecasts)


def test_forecasts_beat_constant_rate_baseline_on_held_out_runs(spark, folders):
    folder = folders["supplied"]
    forecasts = dict(predict_run_duration(spark, folder).collect())
    runs = records(folder, "sync_runs")
    writes = load_writes_by_run(folder)
    row_counts = {
        run["run_id"]: run["total_records"]
        for run in runs
        if run["total_records"] is not None
    }
    actual_ms = {
        run_id: sum(entry["duration_ms"] or 0 for entry in writes[run_id])
        for run_id in row_counts
    }
    training_ids = row_counts.keys() - forecasts.keys()
    ms_per_row = sum(actual_ms[run_id] for run_id in training_ids) / sum(
        row_counts[run_id] for run_id in training_ids
    )
    forecast_error = sum(
        abs(forecast - actual_ms[run_id]) for run_id, forecast in forecasts.items()
    )
    assert forecast_error < sum(
        abs(ms_per_row * row_counts[run_id] - actual_ms[run_id]) for run_id in forecasts
    )


def test_forecasts_are_zero_without_past_runs(spark, folders):
    forecasts = predict_run_duration(
        spark, folders["odd"], cutoff="2000-01-01"
    ).collect()
    assert {row.predicted_ms for row in forecasts} == {0.0}


def test_generated_users_have_expected_format_and_distribution(spark, folder):
    count = len(records(folder, "src_users"))
    users = sorted(generate_users(spark, folder).collect())
    assert [user.id for user in users] == list(range(1, count + 1))
    for user in users:
        assert (user.username, user.full_name) == (
            f"user_{user.id:010}",
            f"User {user.id:010}",
        )
        assert user.email == f"{user.username}@example.com"
        assert re.fullmatch(
            "[A-Za-z0-9]{12} 138[0-9]{8}", f"{user.password} {user.phone}"
        )
    assert {user.status for user in users} <= {0, 1}
    assert abs(sum(user.status for user in users) - 0.9 * count) <= 1 + 1.5 * math.sqrt(
        count
    )
    assert len({user.password for user in users}) == count
