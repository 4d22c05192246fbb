import zlib

import pytest

from rowferry.llm.language import fit_languages, identify_languages
from rowferry.llm.queries import build_language_report
from tests.support import to_multiset, records


@pytest.fixture(scope="module")
def labelled(corpus_dir):
    return records(corpus_dir, "documents")


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return fit_languages(spark.read.parquet(f"{corpus_dir}/documents.parquet"))


def test_predicts_language_of_held_out_documents(spark, corpus_dir, labelled):
    true_labels = {row["doc_id"]: row["lang"] for row in labelled}
    report_rows = build_language_report(spark, corpus_dir).collect()
    assert len(report_rows) == len(true_labels) and all(
        0 <= row.score <= 1 for row in report_rows
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in report_rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in report_rows if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert sum(len(row.mixture) == 1 for row in report_rows) >= 0.85 * len(report_rows)


def test_held_out_labels_do_not_leak_into_training(spark, frame, work):
    rows = [
        (n, "same words", "leak" if zlib.crc32(b"%d" % n) % 5 == 0 else "aa")
        for n in range(40)
    ]
    docs_df = frame("doc_id bigint, text string, lang string", rows)
    docs_df.write.parquet(f"{work}/documents.parquet")
    report_rows = build_language_report(spark, work).collect()
    assert {(row.lang_pred, row.score) for row in report_rows} == {("aa", 1)}


def test_estimates_language_proportions_in_mixed_documents(documents, model, labelled):
    def sample_words(lang, count):
        texts = (row["text"] for row in labelled if row["lang"] == lang)
        return [word for word in " ".join(texts).split() if word.isalpha()][::7][:count]

    mixtures = [
        {"de": 700, "es": 300},
        {"en": 500, "fr": 300, "de": 200},
        {"fr": 995, "es": 5},
    ]
    texts = [
        " ".join(w for part in mixture.items() for w in sample_words(*part))
        for mixture in mixtures
    ]
    predictions = (
        identify_languages(documents(enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert dict(predictions[0].mixture) == pytest.approx(
        {"de": 0.7, "es": 0.3}, abs=0.05
    )
    assert dict(predictions[1].mixture) == pytest.approx(
        {"en": 0.5, "fr": 0.3, "de": 0.2}, abs=0.05
    )
    assert dict(predictions[2].mixture) == {"fr": 1}


def test_handles_edge_case_rows(documents, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ́"),
        (None, "der und ist"),
        (4, "the that " * 200_000),
    ]
    predictions_df = identify_languages(documents([*rows, rows[0]]), model)
    expected = [(1, "und"), (1, "und"), (2, "und"), (3, "und"), (None, "de"), (4, "en")]
    assert to_multiset(predictions_df.select("doc_id", "lang_pred")) == to_multiset(
        expected
    )
    assert (
        identify_languages(documents([(1, "漢")]), model).first().lang_pred
        in model.languages
    )
    assert identify_languages(documents([]), model).collect() == []


def test_handles_ties_empty_model_and_language_limit(frame, documents):
    schema = "text string, lang string"
    docs_df = documents([(1, "word")])
    tied_model = fit_languages(
        frame(schema, [("word", "b"), ("word", "a"), ("x", None), (None, "c")])
    )
    assert tied_model.languages == ("a", "b")
    assert identify_languages(docs_df, tied_model).first()[1:3] == ("a", 0.5)
    assert identify_languages(docs_df, fit_languages(frame(schema, []))).first()[
        1:
    ] == ("und", 0, [])
    with pytest.raises(ValueError):
        fit_languages(frame(schema, [("x", "a"), ("x", "b")]), max_languages=1)
