"""Test replace, insert and clustering on overlapping unique keys against row-by-row models."""

import random

import pytest
from pyspark.sql.types import StructType

from rowferry.definition import TableDefinition, UniqueKey
from rowferry.operators.clusters import find_conflict_clusters
from rowferry.operators.conflicts import find_collateral_deletes
from rowferry.operators.insertion import find_rejected_inserts
from rowferry.operators.merging import deduplicate_on_all_keys
from rowferry.plans.loading import replace_rows
from rowferry.sources.stored import StoredTable
from tests.support import (
    to_multiset,
    has_key_conflict,
    find_connected_components,
    normalize_key,
    simulate_sequential_inserts,
    losing_shuffle_files,
)

SCHEMA = "pos bigint, id int, name string, mail string"
LOGINS = (UniqueKey(("name",), folded=True), UniqueKey(("mail",), folded=True))
KEYS = (UniqueKey(("id",)), *LOGINS)


def generate_skewed_rows(seed, positions, cardinality):
    """Generate rows with low-cardinality keys, about a third of which share one hot email value."""
    rng = random.Random(seed)

    def generate_text():
        number = rng.randrange(cardinality)
        return rng.choice([None, f"é{number}", f"É{number} "])

    def generate_email():
        return rng.choice(["hot", generate_text(), generate_text()])

    return [
        (position, rng.randrange(cardinality), generate_text(), generate_email())
        for position in positions
    ]


def generate_chained_conflicts(positions):
    """Generate rows that each share a name with one neighbour and an email with the other."""
    return [
        (p, -p - 1, f"n{i // 2}", f"m{(i + 1) // 2}") for i, p in enumerate(positions)
    ]


def get_unique_keys(row):
    return row[1], normalize_key(row[2]), normalize_key(row[3])


def check_inserts(frame, rows, **options):
    conflicts_by_position = simulate_sequential_inserts(
        {row[0]: get_unique_keys(row) for row in rows}
    )
    rejected_df = find_rejected_inserts(
        frame(SCHEMA, rows), KEYS, "pos", **options
    ).drop("key_no")
    assert to_multiset(rejected_df) == to_multiset(
        pair for pair in conflicts_by_position.items() if pair[1] is not None
    )


def test_insert_fully_resolves_long_conflict_chain(frame):
    check_inserts(frame, generate_chained_conflicts(range(2_000)))


def test_insert_resolves_conflict_clusters_exceeding_task_limit(frame):
    check_inserts(
        frame,
        generate_skewed_rows(1, range(120), 90)
        + generate_chained_conflicts(range(500, 700)),
        task_limit=150,
    )


def test_clusters_requiring_graph_contraction_match_connected_components(
    frame, no_broadcast
):
    rows = generate_skewed_rows(2, range(150), 300) + generate_chained_conflicts(
        random.Random(2).sample(range(500, 900), 200)
    )
    clusters_df = find_conflict_clusters(
        frame(SCHEMA, rows), KEYS, "pos", task_limit=70
    )
    assert to_multiset(clusters_df) == to_multiset(
        find_connected_components({row[0]: get_unique_keys(row) for row in rows})
    )


def check_replaces(spark, frame, work, batches):
    definition = TableDefinition(StructType.fromDDL(SCHEMA), ("id",), LOGINS)
    table, expected = StoredTable.create(spark, work, definition), []
    for batch in batches:
        for row in batch:
            expected = [
                existing
                for existing in expected
                if not has_key_conflict(get_unique_keys(existing), get_unique_keys(row))
            ]
            expected.append(row)
        replace_rows(table, frame(SCHEMA, batch[::-1]), "pos")
        assert to_multiset(table.read()) == to_multiset(expected)


def test_successive_replace_loads_match_row_by_row_replace(
    spark, frame, work, either_join
):
    batches = (
        generate_skewed_rows(3, range(600), 500),
        generate_skewed_rows(4, range(5), 500),
        generate_skewed_rows(5, range(200), 500),
    )
    check_replaces(spark, frame, work, batches)


def test_replace_loads_recover_from_lost_shuffle_files(
    spark, frame, work, no_broadcast
):
    with losing_shuffle_files(spark):
        check_replaces(
            spark,
            frame,
            work,
            [generate_skewed_rows(seed, range(300), 500) for seed in (8, 9)],
        )


def test_superseded_row_still_replaces_earlier_conflicting_row(frame):
    rows = [(1, 1, "a", "x"), (2, 2, "A ", "y"), (3, 3, "c", "Y")]
    assert to_multiset(
        deduplicate_on_all_keys(frame(SCHEMA, rows), KEYS, "pos")
    ) == to_multiset(rows[2:])


@pytest.mark.parametrize(
    "first, second, collides",
    [
        (("a", "b"), ("a", "b"), True),
        (("a,b", "c"), ("a", "b,c"), False),
        (("a", None), ("a", None), False),
    ],
)
def test_composite_keys_conflict_only_if_all_columns_are_equal_and_non_null(
    frame, first, second, collides
):
    df = frame(SCHEMA, [(1, 1, *first), (2, 2, *second)])
    assert (
        deduplicate_on_all_keys(df, [UniqueKey(("name", "mail"))], "pos").count()
        == 2 - collides
    )


def test_finds_collateral_deletes_with_key_skew_on_both_sides(frame, no_broadcast):
    target_rows = [
        (0, 1_000 + row[0], *row[2:]) for row in generate_skewed_rows(6, range(300), 40)
    ]
    changes = generate_skewed_rows(7, range(300), 40)
    expected = []
    for row in target_rows:
        if conflicts := [
            change
            for change in changes
            if has_key_conflict(get_unique_keys(change), get_unique_keys(row))
        ]:
            expected.append((row[1], len(conflicts), *conflicts[0][:2]))
    duplicated_changes_df = frame(SCHEMA, changes * 2)
    deletes_df = find_collateral_deletes(
        frame(SCHEMA, target_rows), duplicated_changes_df, LOGINS, "id", "pos"
    )
    assert to_multiset(
        deletes_df.select("id", "hits", "first_pos", "taken_by")
    ) == to_multiset(expected)
