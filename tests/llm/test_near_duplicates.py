import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rowferry.jobs import get_reference_sql
from rowferry.llm import contested
from rowferry.llm.blocks import Ragged
from rowferry.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from rowferry.llm.queries import near_duplicate_report
from rowferry.llm.sketching import compute_fast_sketches, compute_shingle_sets
from tests.llm.support import make_random_words, with_edge_case_rows
from tests.support import to_multiset, losing_shuffle_files, run_sql


def make_shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(rows):
    shingles, unvisited = [make_shingles(text) for _, text in rows], set(
        range(len(rows))
    )
    while unvisited:
        cluster = [unvisited.pop()]
        for a in (shingles[member] for member in cluster):
            neighbors = {
                i
                for i in unvisited
                if a and 100 * len(a & shingles[i]) >= 75 * len(a | shingles[i])
            }
            unvisited -= neighbors
            cluster += neighbors
        min_doc_id = min(
            (rows[i][0] for i in cluster if rows[i][0] is not None), default=None
        )
        yield from (
            (rows[i][0], len(shingles[i]), min_doc_id, rows[i][0] == min_doc_id)
            for i in cluster
        )


def make_edge_case_texts():
    """Yield synthetic edge cases for near-duplicate detection.

    Includes variants near the similarity threshold, a transitive chain of near-duplicates,
    and texts that share a passage.
    """
    rng = random.Random(0)
    base = make_random_words(104, 0)
    passage = make_random_words(64, 1)
    for n in range(150):
        edited = list(base)
        for pos in rng.sample(range(len(base)), rng.randint(3, 5)):
            edited[pos] = rng.choice(["x", f"own{n}"])
        yield " ".join(edited)
    chain_words = make_random_words(400, 2)
    yield from (
        " ".join(chain_words[start : start + 74]) for start in range(0, 320, 10)
    )
    yield from (
        " ".join(passage + make_random_words(rng.randint(8, 30), 100 + n))
        for n in range(100)
    )
    yield from (
        "Two  WORDS",
        "two\twords",
        "two words É",
        "two words é",
        "a a a a a",
        "a " * 9,
    )


def test_report_matches_reference_sql(spark, corpus_dir):
    columns, expected = run_sql(corpus_dir, get_reference_sql(near_duplicate_report))
    report_df = near_duplicate_report(spark, corpus_dir)
    assert report_df.columns == columns and to_multiset(report_df) == to_multiset(
        expected
    )


def test_finds_edges_missed_by_representatives_across_blocks(
    documents, monkeypatch, no_broadcast
):
    monkeypatch.setattr(contested, "BLOCK_SHINGLES", 5000)
    texts = list(make_edge_case_texts())
    random.Random(1).shuffle(texts)
    rows = with_edge_case_rows(texts)
    assert to_multiset(group_near_duplicates(documents(rows))) == to_multiset(
        brute_force_clusters(rows)
    )


def test_clustering_recovers_from_shuffle_file_loss(spark, documents):
    rows = with_edge_case_rows(make_edge_case_texts())
    with losing_shuffle_files(spark):
        assert to_multiset(group_near_duplicates(documents(rows))) == to_multiset(
            brute_force_clusters(rows)
        )


def test_deduplication_keeps_one_row_per_cluster(documents, either_join):
    long_text = " ".join(make_random_words(100_000, 0))
    short_text = "some other words"
    expected = [
        (1, long_text),
        (5, short_text),
        (6, None),
        (6, None),
        (7, ""),
        (None, "without an id"),
    ]
    docs_df = documents(
        [
            *expected,
            (2, long_text + " more"),
            (None, long_text),
            (5, short_text),
            (9, short_text.upper()),
        ]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and to_multiset(
        deduped_df
    ) == to_multiset(documents(expected))


def test_shingle_set_sizes_are_exact():
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "b",
        "é",
        "É",
        "longerthaneight",
        "\0",
        " ",
        " ",
        " ",
        "\n",
        "\v",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(2000)]
    assert compute_shingle_sets(pa.array(texts), 5).sizes.tolist() == [
        len(make_shingles(t)) for t in texts
    ]


@pytest.mark.parametrize("unit", [1, 40, 2000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(unit):
    values = np.random.default_rng(0).integers(0, 1 << 64, (100, 4 * unit), np.uint64)
    hash_sets = (values[:, : 3 * unit], values[:, unit:])
    a, b = (
        compute_fast_sketches(Ragged.of_sizes(hashes.ravel(), [3 * unit] * 100), 128)
        for hashes in hash_sets
    )
    similarity = (a == b).mean(axis=1)
    assert a.max() < np.iinfo(np.uint64).max
    assert (
        similarity.mean() == pytest.approx(0.5, abs=0.015) and similarity.std() < 0.055
    )
