"""Tests for running totals, pagination, batching and key ranges."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rowferry.operators.batching import assign_keys_to_writers
from rowferry.operators.ordering import with_row_numbers, with_running_totals
from rowferry.operators.paging import (
    TOP_ROWS_LIMIT,
    get_page_after_cursor,
    get_page_by_offset,
)
from rowferry.operators.ranges import (
    compute_balanced_ranges,
    compute_equal_width_ranges,
)
from rowferry.operators.sizing import plan_batches
from rowferry.operators.tie_audit import audit_tie_losses
from tests.support import to_multiset


def test_running_totals_reset_per_partition(frame):
    rng = random.Random(1)
    groups = ["hot"] * 6 + [None, "", "é", "z"]
    rows = [
        (rng.choice(groups), step, rng.choice([None, -2, 0, 5]))
        for step in range(3_000)
    ]
    sums, expected = Counter(), []
    for group, step, value in rows:
        sums[group] += value or 0
        expected.append((group, step, value, sums[group]))
    shuffled_df = frame("g string, step int, v int", rng.sample(rows, len(rows)))
    assert to_multiset(
        with_running_totals(shuffled_df, ["step"], {"total": F.col("v")}, ["g"])
    ) == to_multiset(expected)


def test_row_numbers_order_by_string_and_timestamp_with_nulls_first(frame):
    start = datetime(2024, 3, 10, 2, 30)
    texts = [None, "", "Z", "a", "ｚ", "😀"]
    rows = [
        (text, start + timedelta(microseconds=n)) for text in texts for n in range(200)
    ]
    numbered_df = with_row_numbers(
        frame("`a.b` string, at timestamp_ntz", rows[::-1]), ["a.b", "at"], "n"
    )
    assert to_multiset(numbered_df) == to_multiset(
        (*row, number) for number, row in enumerate(rows, 1)
    )


def paginate(values, page_size):
    remaining = sorted(value for value in values if value is not None)
    pages = []
    while remaining:
        page, rest = remaining[:page_size], remaining[page_size:]
        remaining = [value for value in rest if value > page[-1]]
        pages.append(
            (len(pages) + 1, page[0], page[-1], len(page), len(rest) - len(remaining))
        )
    return pages


@pytest.mark.parametrize(
    "size, block_rows", [(1, 40), (7, 28), (10, 10_000), (2_000, 100)]
)
def test_tie_losses_match_simulated_cursor_pagination(frame, size, block_rows):
    rng = random.Random(size)
    values = (
        [rng.randrange(400) for _ in range(600)] + [200] * 300 + [399] * 9 + [None] * 3
    )
    audit_df = audit_tie_losses(
        frame("v int", [(value,) for value in values]), "v", size, block_rows
    )
    assert to_multiset(audit_df) == to_multiset(paginate(values, size))


@pytest.mark.parametrize("offset", [0, TOP_ROWS_LIMIT - 3, TOP_ROWS_LIMIT + 498])
def test_pages_follow_sort_order_at_small_and_large_offsets(spark, offset):
    total = TOP_ROWS_LIMIT + 500
    page_df = get_page_by_offset(spark.range(3 * total, 0, -3), ["id"], offset, 3)
    assert page_df.columns == ["position", "id"]
    assert to_multiset(page_df) == to_multiset(
        (n, 3 * n) for n in range(offset + 1, min(offset + 3, total) + 1)
    )


def test_cursor_pagination_reads_each_row_once(frame):
    df = frame("id int", [(n,) for n in (9, -4, 0, 30, 2)])
    cursor = None
    seen_ids = []
    while page := get_page_after_cursor(df, "id", cursor, 2).collect():
        seen_ids += sorted(row.id for row in page)
        cursor = page[0].next_cursor
    assert seen_ids == [-4, 0, 2, 9, 30]


def test_equal_width_ranges_span_full_bigint_range(frame):
    low, high = -(2**63), 2**63 - 1
    df = frame("k bigint", [(low,), (-1,), (0,), (high,), (None,)])
    assert to_multiset(compute_equal_width_ranges(df, "k", 2)) == to_multiset(
        [(1, 3, 1, low, -1), (2, 2, 0, 0, high)]
    )


@pytest.mark.parametrize(
    "first, count", [(0, 5), (0, 480), (-50_000, 200_000), (2**62, 1_000)]
)
def test_ranges_are_balanced_across_key_counts_and_magnitudes(spark, first, count):
    ranges_df = compute_balanced_ranges(spark.range(first, first + count), "id", 24)
    sizes = [row.row_count for row in ranges_df.collect()]
    assert (len(sizes), sum(sizes)) == (min(24, count), count)
    assert all(abs(size - count / len(sizes)) <= 0.001 * count + 2 for size in sizes)


def test_hot_key_gets_dedicated_writer(frame):
    df = frame("k int", [(0,)] * 500 + [(key,) for key in range(1, 301)])
    writer_loads_df = (
        assign_keys_to_writers(df, "k", 4).groupBy("writer").agg(F.sum("row_count"))
    )
    assert dict(writer_loads_df.collect()) == {1: 500, 2: 100, 3: 100, 4: 100}


def test_batch_sizes_at_tier_boundaries(spark):
    expected = {
        1_000: (1_000, 50_000, 240),
        5_000: (5_000, 50_000, 2_400),
        5_001: (5_000, 5_000, 2_400),
        10_000: (5_000, 5_000, 3_000),
        50_000: (5_000, 50_000, 30_000),
        1_000_001: (66_666, 50_000, 150_000),
        5_000_001: (100_000, 50_000, 195_000),
        10_000_001: (100_000, 50_000, 200_000),
    }
    plan_df = plan_batches(
        {str(n): spark.range(n) for n in expected}, cores=8, memory_mb=4_096
    )
    sizes_df = plan_df.select(
        "total_rows", "optimal_size", "read_batch_size", "write_batch_size"
    )
    assert {row[0]: row[1:] for row in sizes_df.collect()} == expected
    small_host_plan_df = plan_batches(
        {"t": spark.range(50_000)}, cores=1, memory_mb=600
    )
    assert small_host_plan_df.first().write_batch_size == 3_500
