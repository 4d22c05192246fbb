import random
import re

import numpy as np

from rowferry.llm.decontamination import drop_contaminated, find_contamination
from rowferry.llm.hashing import mix64
from rowferry.llm.queries import build_contamination_report
from rowferry.llm.tiling import find_greedy_tiles
from tests.llm.support import make_random_words, with_edge_case_rows
from tests.support import to_multiset, records

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_tiles(item, doc, min_match=4):
    """Compute greedy string tiling by checking every pair of start positions."""
    item, doc, tiles = list(item), list(doc), []
    while True:
        best = (0, 0, 0)
        for i, j in ((i, j) for i in range(len(item)) for j in range(len(doc))):
            n = 0
            while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n]:
                n += 1
            best = (i, j, n) if n > best[2] else best
        i, j, n = best
        if n < min_match:
            return tiles
        tiles.append(best)
        item[i : i + n], doc[j : j + n] = ["<item>"] * n, ["<doc>"] * n


def tokenize_text(text):
    return re.findall(r"[一-鿿]|[^\W_一-鿿]+", (text or "").lower())


def expected_rows(rows, items):
    get_ngrams = lambda tokens: set(zip(*(tokens[n:] for n in range(4))))
    items = [
        (item_id, tokenize_text(text), get_ngrams(tokenize_text(text)))
        for item_id, text in set(items)
    ]
    for doc_id, text in rows:
        doc = tokenize_text(text)
        doc_ngrams, matches = get_ngrams(doc), []
        for item_id, item, item_ngrams in items:
            tiles = brute_force_tiles(item, doc) if doc_ngrams & item_ngrams else []
            if (
                tiles
                and (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.5
            ):
                matches.append((-coverage, item_id is not None, item_id, tuple(tiles)))
        neg_coverage, _, item_id, tiles = min(matches, default=(0.0, False, None, ()))
        yield doc_id, bool(matches), len(matches), item_id, -neg_coverage, tiles


def collect_report_rows(report_df):
    return to_multiset(
        (*row[:5], tuple(map(tuple, row.tiles))) for row in report_df.collect()
    )


def test_running_karp_rabin_tiling_matches_brute_force():
    rng = random.Random(0)
    for _ in range(400):
        item, doc = (rng.choices(range(1, 4), k=rng.randint(0, 25)) for _ in range(2))
        hashed = (mix64(np.array(tokens, np.uint64)) for tokens in (item, doc))
        assert find_greedy_tiles(*hashed, np.arange(len(doc)), 2) == brute_force_tiles(
            item, doc, 2
        )


def test_report_matches_brute_force_tiling(spark, corpus_dir, corpus):
    items = [tuple(row.values()) for row in records(corpus_dir, "benchmark")]
    expected = list(expected_rows(corpus.items(), items))
    assert collect_report_rows(
        build_contamination_report(spark, corpus_dir)
    ) == to_multiset(expected)
    assert 0 < sum(row[1] for row in expected) < 0.1 * len(expected)


def test_handles_reordered_passages_templates_and_edge_case_rows(
    frame, documents, no_broadcast
):
    # The benchmark items and documents are synthetic.
    words = make_random_words(24, 1)
    filler = make_random_words(40, 2)
    template = make_random_words(6, 3)
    items = [
        (1, " ".join(words)),
        (2, " ".join(words)),
        (3, None),
        (4, "too short"),
        (5, "天地玄黄宇宙洪荒"),
    ]
    items += [
        (10 + n, " ".join(template + make_random_words(8, 10 + n))) for n in range(5)
    ]
    items += [items[0], (None, "an item without any id")]
    rows = with_edge_case_rows(
        [
            " ".join(words[16:] + filler[:5] + words[8:16] + words[:8]),
            "“" + "”—\n".join(words).upper(),
            " ".join(filler + words[:12]),
            " ".join(filler + words[:11] + filler + words[:11]),
            " ".join(template + filler),
            " ".join(template + make_random_words(1, 12)),
            "曰天地玄黄，宇宙洪荒。An item without any ID, too short",
            " ".join(filler * 300 + words),
        ]
    )
    docs_df = documents(rows)
    benchmark_df = frame(ITEMS_SCHEMA, items)
    expected = list(expected_rows(rows, items))
    assert [row[1] for row in expected[:8]] == [
        True,
        True,
        True,
        False,
        False,
        True,
        True,
        True,
    ]
    assert collect_report_rows(
        find_contamination(docs_df, benchmark_df)
    ) == to_multiset(expected)
    clean_rows = [row for row, report_row in zip(rows, expected) if not report_row[1]]
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        documents(clean_rows)
    )


def test_empty_benchmark_reports_no_contamination(frame, documents):
    report_df = find_contamination(
        documents([(1, "a b c d e")]), frame(ITEMS_SCHEMA, [])
    )
    assert collect_report_rows(report_df) == to_multiset([(1, False, 0, None, 0.0, ())])
