"""PII detection using a semi-Markov CRF and regex patterns. Pattern matches are always reported."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowferry.functions.columns import quoted_col
from rowferry.llm.blocks import map_blocks, share
from rowferry.llm.expressions import clean_text_col
from rowferry.llm.pii_patterns import Span, find_pattern_spans
from rowferry.llm.segments import ANCHOR_PREFILTER_PATTERN
from rowferry.llm.semi_crf import SemiCrf, decode, train
from rowferry.llm.surrogates import plant_entities

_SPAN_SCHEMA = "kind string, start int, end int"
_CARRIER_CHARS = 60


def generate_surrogate_examples(
    docs: DataFrame,
    text_col: str = "text",
    max_docs: int = 1000,
    examples_per_doc: int = 6,
) -> DataFrame:
    """Generate (text, spans) examples for `fit_pii` by injecting synthetic PII into corpus text.

    Context words come from the middle of the first `max_docs` texts in hash order. Words that might
    be real PII are excluded. Null and empty texts produce entities with no context words.
    """
    text = clean_text_col(text_col)
    snippet = F.substr(
        text, (F.length(text) / 2).cast("int") + 1, F.lit(_CARRIER_CHARS)
    )
    sample = docs.select(F.xxhash64(text).alias("lot"), snippet.alias("words"))
    safe_words = F.filter(F.split("words", " "), lambda word: ~word.rlike("[0-9@]"))
    contexts = (
        sample.orderBy("lot", "words")
        .limit(max_docs)
        .select(
            safe_words.alias("words"),
            F.explode(F.sequence(F.lit(1), F.lit(examples_per_doc))),
        )
    )

    def inject_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            examples = map(plant_entities, *batch.to_pydict().values())
            yield pa.record_batch(list(zip(*examples)), schema=arrow_schema)

    schema = StructType.fromDDL(f"text string, spans array<struct<{_SPAN_SCHEMA}>>")
    arrow_schema = to_arrow_schema(schema)
    return contexts.mapInArrow(inject_entities, schema)


def fit_pii(
    examples: DataFrame,
    max_examples: int = 6000,
    max_example_chars: int = 400,
    epochs: int = 3,
) -> SemiCrf:
    """Train on (text, spans) rows, where spans is an array of (kind, start, end) in code points.

    Training runs on the driver, using the first `max_examples` rows in hash order that have at most
    `max_example_chars` characters. Null spans are treated as empty. A model trained without any
    spans predicts no entities.
    """
    eligible = examples.select(
        clean_text_col("text").alias("text"), F.array_compact("spans").alias("spans")
    )
    eligible = eligible.where(F.length("text") <= max_example_chars)
    sample = (
        eligible.orderBy(F.xxhash64("text"), "text", "spans")
        .limit(max_examples)
        .collect()
    )
    spans = [[Span(s.kind, s.start, s.end) for s in row.spans or ()] for row in sample]
    return train(
        [(row.text, row_spans) for row, row_spans in zip(sample, spans)], epochs
    )


def find_pii(
    docs: DataFrame, model: SemiCrf, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return doc_id and (kind, start, end, by_pattern) spans per row, in one shuffle-free pass.

    Offsets are in code points, and ends are exclusive. Pattern matches come first, ordered by kind
    and start. Model predictions follow in start order, except those fully covered by the matches.

    Null or empty text has no spans. Texts are not truncated, and runtime is linear. Ties between
    labelings are broken by earliest end. Rows are processed independently, including those with
    null or duplicate IDs. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_model = share(docs.sparkSession, model)
    return map_blocks(
        docs.select(
            quoted_col(id_col).alias("doc_id"), clean_text_col(text_col).alias("text")
        ),
        lambda texts: [_detect_spans(texts, broadcast_model.value)],
        f"spans array<struct<{_SPAN_SCHEMA}, by_pattern boolean>>",
        limit=1 << 20,
    )


def _detect_spans(texts: pa.Array, model: SemiCrf) -> list[list[tuple]]:
    indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, ANCHOR_PREFILTER_PATTERN)
    )
    candidates = texts.take(indices).to_pylist()
    spans = [[]] * len(texts)
    for i, text, entities in zip(
        indices.to_pylist(), candidates, decode(model, candidates)
    ):
        matches = find_pattern_spans(text)
        unmatched_mask = bytearray(b"\1") * len(text)
        for _, start, end in matches:
            unmatched_mask[start:end] = bytes(end - start)
        model_spans = [
            entity
            for entity in entities
            if any(unmatched_mask[entity.start : entity.end])
        ]
        spans[i] = [(*span, True) for span in matches] + [
            (*span, False) for span in model_spans
        ]
    return spans
