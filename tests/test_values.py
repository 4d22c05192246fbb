"""Tests for timestamp truncation, portable string conversion and checksums."""

from datetime import UTC, datetime

import pytest

from rowferry.operators.mapping import truncate_timestamps, to_portable_types
from rowferry.operators.reconciliation import fingerprint
from tests.support import to_multiset

# Edge cases: pre-epoch, DST gap, DST overlap, and near the maximum supported date.
TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 3, 10, 2, 30, 0, 500_000),
    datetime(2024, 11, 3, 6, 30, 0, 1),
    datetime(9999, 12, 30, 23, 59, 59, 999_999),
]
SCHEMA = "window timestamp_ntz, `a.b` timestamp"


def build_ntz_and_utc_rows(timestamps):
    return [(None, None), *((ts, ts.replace(tzinfo=UTC)) for ts in timestamps)]


def test_truncate_timestamps_floors_to_seconds_and_preserves_nulls(frame):
    expected_df = frame(
        SCHEMA, build_ntz_and_utc_rows(ts.replace(microsecond=0) for ts in TIMES)
    )
    truncated_df = truncate_timestamps(frame(SCHEMA, build_ntz_and_utc_rows(TIMES)))
    assert (truncated_df.schema, to_multiset(truncated_df)) == (
        expected_df.schema,
        to_multiset(expected_df),
    )


def test_portable_timestamps_are_independent_of_session_time_zone(frame):
    expected_strings = [None, *(f"{ts:%Y-%m-%d %H:%M:%S}" for ts in TIMES)]
    assert to_multiset(
        to_portable_types(frame(SCHEMA, build_ntz_and_utc_rows(TIMES)))
    ) == to_multiset((text, text, False) for text in expected_strings)


@pytest.mark.parametrize(
    "other, same",
    [
        ([("c", None), ("a", "b")], True),
        ([("a", "b"), (None, "c")], False),
        ([("a", None), ("c", "b")], False),
        ([("ab", ""), ("c", None)], False),
        ([("a", "b"), ("c", "")], False),
        ([("a", "b"), *[("c", None)] * 3], False),
    ],
)
def test_checksum_ignores_row_order_but_detects_data_changes(frame, other, same):
    baseline_checksum, other_checksum = (
        fingerprint(frame("x string, y string", rows)).first().checksum
        for rows in ([("a", "b"), ("c", None)], other)
    )
    assert (baseline_checksum == other_checksum) is same
