import re
from collections import Counter

from pyspark.sql import functions as F

from rowferry.llm.quality import assess_quality, drop_low_quality, fit_quality
from tests.llm.support import make_random_words, uses_python_udf, with_edge_case_rows
from tests.support import to_multiset, get_executed_plan

FIFTY_WORDS = make_random_words(50, 0)
TEXTS = [
    " ".join(FIFTY_WORDS),
    " ".join(FIFTY_WORDS[:49]),
    " ".join(FIFTY_WORDS + make_random_words(25, 1) + FIFTY_WORDS[:25]),
    " ".join(FIFTY_WORDS + make_random_words(24, 1) + FIFTY_WORDS[:26]),
    "a a a a\n\n \n \na a a a\r\na a a a\n#<é> 😀 |",
    "a b",
    "x y z " * 60_000,
]


def compute_expected_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip("\x20\t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeated_words > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeated_words,
        failed,
    )


def test_metrics_and_filtering_without_trusted_training_documents(documents, corpus):
    rows = with_edge_case_rows([*TEXTS, *corpus.values()])
    docs_df = documents(rows).repartition(4)
    model = fit_quality(docs_df, docs_df.select("doc_id").filter("doc_id is null"))
    actual = assess_quality(docs_df, model).collect()
    expected = [compute_expected_metrics(*row) for row in rows]
    assert to_multiset((*row[:6], row.base_failed) for row in actual) == to_multiset(
        expected
    )
    assert all(
        row.kept != row.base_failed and row.score == (0 if row.n_words else None)
        for row in actual
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert to_multiset(filtered_df) == to_multiset(
        documents(row for row, metrics in zip(rows, expected) if not metrics[-1])
    )
    assert filtered_df.columns == docs_df.columns


def test_classifies_quality_of_held_out_documents(spark, corpus_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{corpus_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    model = fit_quality(
        docs_df,
        labels_df.filter(~is_held_out & (F.col("quality") == 1)).select("doc_id"),
    )
    scored_df = assess_quality(docs_df, model)
    eval_df = scored_df.filter("not base_failed").join(
        labels_df.filter(is_held_out), "doc_id"
    )
    keep_rates = dict(
        eval_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.35
    assert not uses_python_udf(scored_df) and "Exchange" not in get_executed_plan(
        scored_df
    )


def test_empty_input_returns_no_rows(documents):
    docs_df = documents([])
    assert (
        assess_quality(
            docs_df, fit_quality(docs_df, docs_df.select("doc_id"))
        ).collect()
        == []
    )
