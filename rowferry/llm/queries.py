"""Predefined corpus jobs that each take a SparkSession and the directory of input tables.

Each job applies one operator to a full table and reports on every row. Large outputs are summarized
as counts and SHA-256 digests so that runs can be compared; call the operators for the full outputs.
"""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm import chat, pii_patterns, warc
from rowferry.llm.decontamination import find_contamination
from rowferry.llm.expressions import with_column_no_inline, record
from rowferry.llm.language import fit_languages, identify_languages
from rowferry.llm.licenses import scan_licenses
from rowferry.llm.near_duplicates import group_near_duplicates
from rowferry.llm.piece_model import PieceModel, read_piece_model
from rowferry.llm.pii import find_pii, fit_pii, generate_surrogate_examples
from rowferry.llm.quality import QualityModel, assess_quality, fit_quality
from rowferry.llm.secret_ledger import SecretLedger
from rowferry.llm.secret_rules import DEFAULT_RULES, GENERIC_RULES
from rowferry.llm.tokenization import encode_and_decode
from rowferry.sources.scan import TableFolder
from rowferry.workspace import resolve_work_dir

_NUM_FOLDS = 5


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and the masked text parsed back from the output.

    SHA-256 digests cannot be merged, so multi-part conversations are concatenated before hashing.
    """
    formatted = F.col("formatted")
    parts_df = with_column_no_inline(
        chat.format_conversations(turns), "turns", chat.parse_turns(formatted)
    )
    parts_df = with_column_no_inline(
        parts_df, "loss", chat.extract_masked_text(formatted, F.col("loss_spans"))
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )

    def aggregate_digest(text: Column) -> Column:
        digest_or_text = F.when(F.col("n_parts") == 1, F.sha2(text, 256)).otherwise(
            text
        )
        sorted_parts = F.sort_array(
            F.collect_list(record(part=F.col("part"), piece=digest_or_text))
        )
        concatenated = F.array_join(sorted_parts["piece"], "")
        return F.when(F.count("*") == 1, concatenated).otherwise(
            F.sha2(concatenated, 256)
        )

    return parts_df.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        aggregate_digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        aggregate_digest(F.col("loss")).alias("loss_sha256"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
        F.sum("escaped_turns").alias("escaped_turns"),
    )


def build_language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on an 80% split; `held_out` flags the rest."""
    docs = TableFolder(spark, data_dir)["documents"]
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(0)
    predictions_df = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "mixture"
    )


def build_license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and, separately, where four basic license phrases occur."""
    scanned_df = scan_licenses(TableFolder(spark, data_dir)["documents"])
    phrases = F.filter("detections", lambda detection: detection["kind"] == "phrase")
    return scanned_df.withColumn("phrases", phrases).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"),
        F.array_max("phrases.start").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(F.sort_array(F.array_union("phrases.label", "labels")), ",").alias(
            "labels"
        ),
        "score",
    )


def build_pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: pattern match counts by kind, and all detected spans."""
    docs = TableFolder(spark, data_dir)["documents"]
    pii_df = find_pii(docs, fit_pii(generate_surrogate_examples(docs)))
    kinds = pii_patterns.PII_KINDS
    spans = _sort_spans(
        "spans", lambda span: (_kind_rank(span, kinds), span["kind"], span["start"])
    )
    return _build_span_report(pii_df, spans, lambda span: span["by_pattern"], kinds)


def build_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, likelihood ratio, and whether it passes the filter."""
    docs = TableFolder(spark, data_dir)["documents"]
    scored_df = assess_quality(docs, train_quality_model(docs, data_dir))
    return scored_df.select(
        *(name for name in scored_df.columns if name != "score"), "score"
    )


def build_token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token IDs and decoded text."""
    docs = TableFolder(spark, data_dir)["documents"]
    return encode_and_decode(docs, load_tokenizer_model(tokenizer_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def build_contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the tiles covering the best match."""
    tables = TableFolder(spark, data_dir)
    return find_contamination(tables["documents"], tables["benchmark"])


def build_secret_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the secrets in each document. Reruns with the same `work_dir` scan only new texts."""
    findings_df = secret_ledger(spark, work_dir).scan(
        TableFolder(spark, data_dir)["documents"]
    )
    kinds, generic_kinds = (
        [rule.kind for rule in rules] for rules in (DEFAULT_RULES, GENERIC_RULES)
    )
    spans = _sort_spans(
        "findings", lambda span: (span["start"], _kind_rank(span, kinds))
    )
    keyed_df = findings_df.withColumn("doc_id", F.col("path.doc_id"))
    return _build_span_report(
        keyed_df, spans, lambda span: span["kind"].isin(generic_kinds), generic_kinds
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication retains it."""
    return group_near_duplicates(TableFolder(spark, data_dir)["documents"])


def archive_round_trip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC to `<work_dir>/archives`, then read back and summarize each one."""
    archive_dir = f"{resolve_work_dir(spark, work_dir)}/archives"
    warc.write_archives(TableFolder(spark, data_dir)["pages"], archive_dir)
    return warc.summarize_captures(warc.read_captures(spark, archive_dir))


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality model on `docs`, using those labeled `quality = 1` as the trusted set."""
    labels = TableFolder(docs.sparkSession, data_dir)["labels"]
    return fit_quality(docs, labels.filter("quality = 1").select("doc_id"))


def load_tokenizer_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-token BPE model from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    model_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return read_piece_model(model_dir / "piece_bpe_32k.model")


def secret_ledger(spark: SparkSession, work_dir: str | None = None) -> SecretLedger:
    """Return the secret ledger under `work_dir`, which defaults to a new directory."""
    return SecretLedger(spark, f"{resolve_work_dir(spark, work_dir)}/secret_ledger")


def _sort_spans(spans_col: str, key: Callable[[Column], tuple[Column, ...]]) -> Column:
    keyed_spans = F.transform(
        spans_col, lambda span: F.struct(*key(span), span.alias("span"))
    )
    return F.sort_array(keyed_spans)["span"]


def _kind_rank(span: Column, kinds: Sequence[str]) -> Column:
    """Return the 1-based position of a span's kind in `kinds`; unlisted kinds rank last."""
    position = F.array_position(F.lit(list(kinds)), span["kind"])
    return F.coalesce(F.nullif(position, F.lit(0)), F.lit(len(kinds) + 1)).alias("rank")


def _build_span_report(
    df: DataFrame,
    spans: Column,
    is_base: Callable[[Column], Column],
    kinds: Sequence[str],
) -> DataFrame:
    """Report counts by kind and a digest of the base spans, plus all spans as kind:start:end."""

    def format_spans(spans_col: str) -> Column:
        formatted = F.transform(
            spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    spans_df = df.select("doc_id", spans.alias("spans"))
    return spans_df.withColumn("base", F.filter("spans", is_base)).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
