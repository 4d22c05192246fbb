"""Tests for multiset table comparison. All rows, including the corrupt ones, are synthetic."""

import itertools
import re
from collections import Counter

import pytest

from rowferry.jobs.reconciliation.queries import reconcile_keyless
from rowferry.operators.reconciliation import compare_multisets, count_occurrences
from tests.support import to_multiset, get_executed_plan

SCHEMA = "`a.b` string, id bigint, note string"
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "aa",
    "é\r\n😀",
    "\x00",
    "\x1e",
    "\x1f",
    "a\x1f",
    "\x1fa",
]
ROWS = list(itertools.product(TEXTS, [None, 1], TEXTS))


def test_string_columns_are_concatenated_before_shuffle(spark, folders):
    plan = get_executed_plan(reconcile_keyless(spark, folders["supplied"]))
    (exchange,) = re.findall(r"Exchange .*", plan)
    assert "_joined" in exchange and "cons_name" not in exchange
    assert "partial_count" in plan


@pytest.mark.parametrize(
    "source, target",
    [
        ([], []),
        (ROWS, []),
        ([], ROWS * 2),
        (ROWS, ROWS[::-1]),
        (ROWS[::2] + ROWS[::5], ROWS[::3] + ROWS[::7] * 2),
    ],
)
def test_counts_and_preserves_null_edge_case_and_duplicate_rows(frame, source, target):
    source_counts = Counter(source)
    target_counts = Counter(target)
    diff_df = compare_multisets(frame(SCHEMA, source), frame(SCHEMA, target))
    assert diff_df.columns == ["a.b", "id", "note", "source_copies", "target_copies"]
    assert to_multiset(diff_df) == to_multiset(
        (*row, source_counts[row], target_counts[row])
        for row in source_counts | target_counts
        if source_counts[row] != target_counts[row]
    )


def test_preserves_invalid_utf8_bytes(frame):
    def create_string_df(*rows):
        return frame("a binary, b binary", rows).selectExpr(
            "string(a) AS a", "string(b) AS b"
        )

    diff_df = compare_multisets(
        create_string_df((b"\xfe", b""), (b"\xc3", b"\xa9")),
        create_string_df((b"\xff", b"")),
    )
    assert to_multiset(
        diff_df.selectExpr("hex(a)", "hex(b)", "target_copies")
    ) == to_multiset([("FE", "", 0), ("C3", "A9", 0), ("FF", "", 1)])


@pytest.mark.parametrize(
    "ours, theirs",
    [
        ("array(1, NULL)", "array(NULL, 1)"),
        ("1.00, 2.50", "1.0, 25.0"),
        ("1, 2", "'01', '3'"),
        ("'a' COLLATE UTF8_LCASE, 'b'", "'A' COLLATE UTF8_LCASE"),
    ],
)
@pytest.mark.parametrize("texts", ["", ", 'x' AS a, 'y' AS b"])
def test_comparison_respects_type_and_collation_semantics(spark, ours, theirs, texts):
    source_df, target_df = (
        spark.sql(f"SELECT explode(array({v})) AS v{texts}") for v in (ours, theirs)
    )
    expected_df = count_occurrences(source_df, target_df, target_df.columns).filter(
        "source_copies <> target_copies"
    )
    diff_df = compare_multisets(source_df, target_df)
    assert diff_df.dtypes == expected_df.dtypes
    assert sorted(map(repr, diff_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )
