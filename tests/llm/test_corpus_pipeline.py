import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rowferry.llm.queries import load_tokenizer_model
from rowferry.llm.tokenization import decode
from tests.llm.support import make_random_words
from tests.support import Stopped, to_multiset, records


@pytest.fixture
def tables(documents, corpus_dir, tmp_path):
    """Create an input directory with the given documents and the corpus benchmark and labels."""

    def write_tables(rows) -> str:
        docs_df = documents(rows).withColumn("n_chars", F.length("text").cast("long"))
        docs_df.write.parquet(f"{tmp_path}/in/documents.parquet")
        for name in ("benchmark", "labels"):
            shutil.copy(f"{corpus_dir}/{name}.parquet", tmp_path / "in")
        return f"{tmp_path}/in"

    return write_tables


def test_pipeline_applies_all_stages_and_resumes_after_failure(
    spark, tables, corpus_dir, work, monkeypatch
):
    # The generated texts and the secret token in one of them are synthetic.
    a, b, c, d = (
        " ".join(make_random_words(count, count)) for count in (80, 90, 100, 30_000)
    )
    benchmark_text = records(corpus_dir, "benchmark")[0]["text"]
    high_quality_rows = [
        (-9, a),
        (-9, a),
        (-8, f"{a} copy"),
        (-7, f"{b} {benchmark_text}"),
    ]
    high_quality_rows += [(-6, f"{c} token=abcdef1"), (None, d)]
    input_dir = tables(
        [
            *high_quality_rows,
            (-5, "too short"),
            (-4, "again and " * 50),
            (-3, None),
            (-2, ""),
        ]
    )
    stages = corpus_pipeline.STAGES

    def fail_stage(*_):
        raise Stopped

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], fail_stage)]
    )
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, input_dir, work)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, fail_stage) for name, _ in stages[:2]), *stages[2:]],
    )
    encoded_df = corpus_pipeline.run(spark, input_dir, work)

    stage_dfs = [spark.read.parquet(f"{work}/{name}") for name, _ in stages[:-1]]
    assert [df.count() for df in stage_dfs] == [6, 4, 3, 3]
    assert all(
        df.dtypes == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    assert stage_dfs[-1].filter("n_chars <> length(text)").isEmpty()
    assert to_multiset(decode(encoded_df, load_tokenizer_model())) == to_multiset(
        [(-9, a), (-6, f"{c} [REDACTED]"), (None, d)]
    )


def test_pipeline_handles_empty_input(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).collect() == []


def test_each_stage_handles_nulls_duplicates_and_column_name_conflicts(
    spark, tables, each_case
):
    text = " ".join(make_random_words(60, 0))
    input_dir = tables(
        [(1, text), (1, text), (None, text), (2, None), (2, None), (3, "")]
    )
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    all_ids = [1, 1, None, 2, 2, 3]
    expected_ids = {"quality_rules": [1, 1, None], "near_duplicates": [1, 2, 2, 3]}

    def check_stage(_, name, stage):
        ids = [row.doc_id for row in stage(spark, docs_df, input_dir).collect()]
        assert to_multiset(zip(ids)) == to_multiset(
            zip(expected_ids.get(name, all_ids))
        )

    each_case(check_stage, corpus_pipeline.STAGES)
