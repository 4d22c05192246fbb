"""Corpus preparation pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Every stage except the last preserves its input columns, regardless of their names. Empty input
produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.filesystem import Location, ScratchFolder
from rowferry.llm.decontamination import drop_contaminated
from rowferry.llm.near_duplicates import drop_near_duplicates
from rowferry.llm.quality import drop_low_quality
from rowferry.llm.queries import (
    load_tokenizer_model,
    train_quality_model,
    secret_ledger,
)
from rowferry.llm.tokenization import encode_and_decode
from rowferry.sources.scan import TableFolder
from rowferry.workspace import scratch_scope, resolve_work_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and atypical texts. Does not deduplicate rows."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates.

    Null ids sort last. Texts with no words are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing at least half of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, TableFolder(spark, sf_dir)["benchmark"])


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute n_chars where the text changed. No rows are dropped."""
    return secret_ledger(spark).redact(docs, length_col="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, token ids, n_tokens and the decoded text's SHA-256. Null text has no ids."""
    return encode_and_decode(docs, load_tokenizer_model()).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents, writing each stage's output to `<work_dir>/<stage>`.

    Rerunning with the same `work_dir` resumes after the last completed stage.
    """
    base_dir = resolve_work_dir(spark, work_dir)
    docs = TableFolder(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        output_dir = Location(spark, f"{base_dir}/{name}")
        if not output_dir.exists():
            with scratch_scope(spark), ScratchFolder(spark, base_dir) as scratch_dir:
                staging_dir = Location(spark, f"{scratch_dir.path}/{name}")
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
                staging_dir.rename(output_dir.path)
        docs = spark.read.parquet(output_dir.path)
    return docs
