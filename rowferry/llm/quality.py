"""Quality filtering using heuristics and a likelihood ratio between trusted text and the corpus.

Based on Xie et al. (2023), "Data Selection for Language Models via Importance Resampling". Unigrams
and bigrams are hashed into buckets, and the trusted documents and the full corpus are each modeled
as a multinomial over those buckets. A document's score is its mean log ratio per n-gram. Counting
and scoring each take one Spark SQL scan, and only bucket totals are shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import quoted_col
from rowferry.llm.expressions import (
    with_column_no_inline,
    large_literal,
    record,
    clean_text_col,
)
from rowferry.llm.joins import pack_rows

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS_PATTERN = r"[#*$%&|<>]+"
# Log ratios are quantized to integer multiples of this value, so sums are exact in any order.
_NATS_PER_UNIT = 1e-4
# Additive smoothing for observed and expected trusted counts, limiting the effect of rare buckets.
_PSEUDO_COUNT = 16


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratios and the aggregate score of all trusted text."""

    log_ratios: tuple[int, ...]
    trusted_score: float


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. `margin` is how far, in nats, a document may score below trusted text."""

    min_words: int = 50
    max_repeat_percent: int = 50
    margin: float = 0.15


DEFAULT_RULES = QualityRules()


def fit_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_buckets: int = 1 << 15,
    max_trusted: int = 200_000,
) -> QualityModel:
    """Fit a quality model from the n-gram counts of the full corpus and its trusted documents.

    `trusted_ids` must have one column. Only the first `max_trusted` distinct IDs in hash order are
    used, to bound the broadcast size. Null and unmatched IDs contribute no counts, and duplicate
    documents are counted each time. Without trusted text, all log ratios are zero and the model
    rejects nothing.
    """
    sample = (
        trusted_ids.toDF("doc_id")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    trusted = F.broadcast(sample.limit(max_trusted).withColumn("trusted", F.lit(True)))
    tokenized = docs.select(
        quoted_col(id_col).alias("doc_id"),
        _words(clean_text_col(text_col)).alias("words"),
    )
    counts = (
        tokenized.join(trusted, "doc_id", "left")
        .select("trusted", F.explode(_bigrams(F.col("words"))).alias("pair"))
        .select(
            "trusted",
            F.explode(F.array(*_ngram_buckets(F.col("pair"), n_buckets))).alias(
                "bucket"
            ),
        )
        .groupBy("bucket")
        .agg(F.count("*").alias("in_corpus"), F.count("trusted").alias("in_trusted"))
        .collect()
    )
    corpus_size = sum(row.in_corpus for row in counts)
    trusted_size = sum(row.in_trusted for row in counts)
    log_ratios = [0] * n_buckets
    for bucket, corpus_count, trusted_count in counts:
        expected_count = corpus_count * trusted_size / corpus_size
        ratio = (trusted_count + _PSEUDO_COUNT) / (expected_count + _PSEUDO_COUNT)
        log_ratios[bucket] = round(math.log(ratio) / _NATS_PER_UNIT)
    trusted_total = sum(row.in_trusted * log_ratios[row.bucket] for row in counts)
    return QualityModel(
        tuple(log_ratios), trusted_total * _NATS_PER_UNIT / max(trusted_size, 1)
    )


def assess_quality(
    docs: DataFrame,
    model: QualityModel,
    rules: QualityRules = DEFAULT_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return doc_id, quality metrics, score and filter flags for each row.

    Texts are split on ASCII whitespace. n_words and word_chars count words and their code points;
    n_symbols counts characters in `#*$%&|<>`; n_dup_lines counts non-blank lines that duplicate an
    earlier line; n_repeat_words counts words covered by repeated trigrams. base_failed is true if
    the text is too short or too repetitive. `kept` is true if it passes both checks and its score
    is within the margin. Values equal to a threshold pass.

    Null or empty text has no words and a null score, and is not kept. Texts are not truncated. Rows
    are processed independently, including those with null or duplicate IDs. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = docs.select(
        quoted_col(id_col).alias("doc_id"), clean_text_col(text_col).alias("text")
    )
    return _apply_quality_rules(texts, model, rules).select(
        "doc_id", "measured.*", "base_failed", "kept"
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    rules: QualityRules = DEFAULT_RULES,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows that pass `assess_quality`, preserving all columns without a shuffle."""
    assessed = _apply_quality_rules(
        pack_rows(docs, clean_text_col(text_col).alias("text")), model, rules
    )
    return assessed.filter("kept").select("row.*")


def _apply_quality_rules(
    texts: DataFrame, model: QualityModel, rules: QualityRules
) -> DataFrame:
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    df = with_column_no_inline(texts, "words", _words(text))
    df = with_column_no_inline(df, "windows", _sorted_trigrams(words))
    df = df.withColumn(
        "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.octet_length(text)
        - F.octet_length(F.regexp_replace(text, _SYMBOLS_PATTERN, "")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    metrics = {name: count.cast("long") for name, count in counts.items()}
    df = with_column_no_inline(
        df, "measured", record(**metrics, score=_score_words(words, model))
    )

    n_words = F.col("measured.n_words")
    n_repeated = F.col("measured.n_repeat_words")
    failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    within_margin = F.col("measured.score") >= model.trusted_score - rules.margin
    return df.withColumns(
        {"base_failed": failed, "kept": ~failed & within_margin.eqNullSafe(True)}
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _slice_from(words: Column, start: int) -> Column:
    return F.slice(words, start, F.size(words))


def _bigrams(words: Column) -> Column:
    """Pair each word with the next one, or with null at the end of the text."""
    return F.arrays_zip(words.alias("word"), _slice_from(words, 2).alias("next"))


def _ngram_buckets(pair: Column, n_buckets: int) -> tuple[Column, Column]:
    unigram = F.hash(pair["word"])
    bigram = F.hash(F.lit(2), pair["word"], pair["next"])
    return F.pmod(unigram, n_buckets), F.pmod(bigram, n_buckets)


def _score_words(words: Column, model: QualityModel) -> Column:
    log_ratios = large_literal(list(model.log_ratios), "array<bigint>")

    def add_log_ratios(acc: Column, pair: Column) -> Column:
        unigram, bigram = _ngram_buckets(pair, len(model.log_ratios))
        return acc + F.get(log_ratios, unigram) + F.get(log_ratios, bigram)

    total = F.aggregate(_bigrams(words), F.lit(0).cast("long"), add_log_ratios)
    return F.try_divide(total * _NATS_PER_UNIT, 2.0 * F.size(words))


def _sorted_trigrams(words: Column) -> Column:
    """Return trigrams with their positions, sorted so that duplicates are adjacent.

    The text's last two trigrams are padded with nulls, so they never match another trigram.
    """
    shifted = (
        _slice_from(words, start).alias(name) for start, name in enumerate("abc", 1)
    )
    return F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(1), F.size(words)).alias("at"))
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_next(i: Column) -> Column:
        current = F.get(trigrams, i)
        following = F.get(trigrams, i + 1)
        a, b, c = (current[name] == following[name] for name in "abc")
        return c & b & a

    def get_covered_positions(i: Column) -> Column:
        starts = (F.get(trigrams, i)["at"], F.get(trigrams, i + 1)["at"])
        return F.array(*(start + offset for start in starts for offset in range(3)))

    duplicate_indices = F.filter(F.sequence(F.lit(0), F.size(trigrams)), equals_next)
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(duplicate_indices, get_covered_positions))
        )
    )
