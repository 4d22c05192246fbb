"""Language identification for documents that may mix languages.

Based on Lui, Lau and Baldwin (2014). Each language is a multinomial over hashed byte n-grams, which
gives each word a likelihood. A document is a mixture that draws every word from one of its
languages. Expectation-maximisation (EM) estimates the mixture weights, and a penalty on each
additional language determines how many are selected.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import quoted_col
from rowferry.llm.blocks import split_into_blocks, map_blocks, share, utf8_bytes
from rowferry.llm.expressions import clean_text_col

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_UNSEEN_SHARE = 0.01
# Likelihood floor that limits the influence of one word, which may be a name or a loanword.
_LOANWORD_LIKELIHOOD = 1e-3
_EM_ITERATIONS = 12
# Size of the block that a task scores at once, as text bytes times number of languages.
_BLOCK_CELLS = 16 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of every n-gram bucket for each language (1 MB per language)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_languages(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the n-gram counts of all labelled documents, pre-aggregated within each task.

    Rows with a null label or no letters are ignored, and duplicate rows are counted each time.
    To bound the model size, raises ValueError if there are more than `max_languages` labels.
    """
    labelled = docs.select(
        quoted_col(lang_col).cast("string").alias("lang"),
        clean_text_col(text_col).alias("text"),
    ).filter(F.col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"{lang_col} holds more than {max_languages} languages")
    totals = (
        labelled.mapInArrow(_count_ngrams, "lang string, bucket int, count bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    lang_ids = pc.index_in(totals["lang"], languages).to_numpy()
    buckets = totals["bucket"].to_numpy()
    counts = totals["count"].to_numpy()
    probs = np.full((len(languages), _BUCKETS), _UNSEEN_SHARE / _BUCKETS, np.float32)
    probs[lang_ids, buckets] += (
        (1 - _UNSEEN_SHARE) * counts / np.bincount(lang_ids, counts)[lang_ids]
    )
    return LanguageModel(tuple(languages.to_pylist()), np.log(probs))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    penalty_per_word: float = 0.05,
) -> DataFrame:
    """Return each row's doc_id, primary language (lang_pred), score and `mixture` of (lang, share).

    Each additional language must improve the log-likelihood of n words by log(n + 1) plus
    `penalty_per_word` times n. The score is the primary language's weight in the full mixture
    over all languages.

    If a text is null or has no letters, or the model has no languages, the result is "und" with
    score 0 and an empty mixture. Ties go to the language that sorts first. Texts are not
    truncated. Each input row produces one output row, even if its id is null or duplicated.
    Other columns are ignored. Empty input returns no rows.
    """
    broadcast_model = share(docs.sparkSession, model)
    return map_blocks(
        docs.select(
            quoted_col(id_col).alias("doc_id"), clean_text_col(text_col).alias("text")
        ),
        lambda texts: _identify(texts, broadcast_model.value, penalty_per_word),
        "lang_pred string, score double, mixture array<struct<lang string, share double>>",
        _BLOCK_CELLS // max(len(model.languages), 4),
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each word's vocabulary index, and the word count per text."""
    tokens = pc.utf8_split_whitespace(texts.cast(pa.string()))
    encoded = pc.dictionary_encode(tokens.flatten())
    indices = encoded.indices.to_numpy()
    unique_tokens = encoded.dictionary
    is_word = pc.match_substring_regex(unique_tokens, r"\pL").to_numpy(
        zero_copy_only=False
    )[indices]
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(unique_tokens), r"[^\pL\pM]+", ""
    )
    text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    vocab = pc.binary_join_element_wise("", normalized, "", " ")
    return vocab, indices[is_word], np.bincount(text_indices, minlength=len(texts))


def _extract_ngrams(vocab: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the vocabulary index and hash bucket of every n-gram, one n-gram order at a time."""
    data = utf8_bytes(vocab)
    vocab_indices = np.repeat(np.arange(len(vocab)), data.sizes)
    ngrams = np.zeros(len(vocab_indices) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_ORDER):
        ngrams = ngrams[:-1] << 8 | data.values[offset:]
        within_word = vocab_indices[: len(ngrams)] == vocab_indices[offset:]
        buckets = ngrams[within_word] * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS
        yield vocab_indices[offset:][within_word], buckets.astype(np.intp)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_BUCKETS))
    for batch in batches:
        for language in batch["lang"].unique():
            for block in split_into_blocks(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                vocab, word_ids, _ = _words(block["text"])
                word_freqs = np.bincount(word_ids, minlength=len(vocab))
                for vocab_indices, buckets in _extract_ngrams(vocab):
                    totals[language.as_py()] += np.bincount(
                        buckets, word_freqs[vocab_indices], _BUCKETS
                    )
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts).astype(np.int32)
        columns = [
            pa.repeat(language, len(nonzero)),
            nonzero,
            counts[nonzero].astype(np.int64),
        ]
        yield pa.record_batch(columns, names=["lang", "bucket", "count"])


def _identify(texts: pa.Array, model: LanguageModel, penalty_per_word: float) -> tuple:
    labels = [UNDETERMINED] * len(texts)
    scores = np.zeros(len(texts))
    mixtures = [[]] * len(texts)
    vocab, word_ids, doc_lengths = _words(texts)
    if not model.languages or not len(word_ids):
        return labels, scores, mixtures

    log_likelihoods = np.zeros((len(model.languages), len(vocab)))
    for vocab_indices, buckets in _extract_ngrams(vocab):
        for word_scores, log_probs in zip(log_likelihoods, model.log_probabilities):
            word_scores += np.bincount(vocab_indices, log_probs[buckets], len(vocab))
    # All n-gram orders cover the same bytes, so average their log-likelihoods instead of summing.
    likelihoods = (
        np.exp((log_likelihoods - log_likelihoods.max(0)) / _MAX_NGRAM_ORDER)
        + _LOANWORD_LIKELIHOOD
    )
    likelihoods = likelihoods.astype(np.float32).take(word_ids, axis=1)

    nonempty_rows = np.flatnonzero(doc_lengths)
    full_weights, best_weights = _select_languages(
        likelihoods, doc_lengths[nonempty_rows], penalty_per_word
    )
    for row, full_mixture, weights in zip(
        nonempty_rows, full_weights.T, best_weights.T
    ):
        lang_ids = sorted(
            np.flatnonzero(weights), key=lambda lang_id: -weights[lang_id]
        )
        labels[row], scores[row] = (
            model.languages[lang_ids[0]],
            full_mixture[lang_ids[0]],
        )
        mixtures[row] = [(model.languages[i], float(weights[i])) for i in lang_ids]
    return labels, scores, mixtures


def _select_languages(
    likelihoods: np.ndarray, doc_lengths: np.ndarray, penalty_per_word: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return mixture weights for all languages and for the subset with the best penalised likelihood.

    Languages are added greedily in descending order of full-mixture weight. The full mixture's
    likelihood is an upper bound, so the search for a document stops once that bound, minus the
    penalty, cannot beat the best score.
    """
    num_langs = len(likelihoods)
    full_weights, upper_bound = _run_em(
        likelihoods, doc_lengths, np.ones((num_langs, len(doc_lengths))), _EM_ITERATIONS
    )
    rank = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    best_weights, best_scores = _run_em(likelihoods, doc_lengths, rank == 0, rounds=0)
    penalty = np.log1p(doc_lengths) + penalty_per_word * doc_lengths
    for num_extra in range(1, num_langs):
        can_improve = upper_bound - num_extra * penalty > best_scores
        if not can_improve.any():
            break
        rows = np.flatnonzero(can_improve)
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, doc_lengths), axis=1
        )
        weights, scores = _run_em(
            active_likelihoods,
            doc_lengths[rows],
            rank[:, rows] <= num_extra,
            _EM_ITERATIONS,
        )
        scores -= num_extra * penalty[rows]
        improved = scores > best_scores[rows]
        best_weights[:, rows[improved]], best_scores[rows[improved]] = (
            weights[:, improved],
            scores[improved],
        )
    return full_weights, best_weights


def _run_em(
    likelihoods: np.ndarray, doc_lengths: np.ndarray, lang_mask: np.ndarray, rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from uniform weights over `lang_mask` and return the weights and log-likelihoods."""
    starts = np.cumsum(doc_lengths) - doc_lengths
    weights = (lang_mask / lang_mask.sum(0)).astype(np.float32)
    for _ in range(rounds):
        posteriors = np.repeat(weights, doc_lengths, axis=1) * likelihoods
        posteriors /= posteriors.sum(0)
        weights = np.add.reduceat(posteriors, starts, axis=1)
        weights /= weights.sum(0)
    marginals = (np.repeat(weights, doc_lengths, axis=1) * likelihoods).sum(0)
    return weights, np.add.reduceat(np.log(marginals), starts, dtype=np.float64)
