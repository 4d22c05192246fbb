"""Detect benchmark contamination in a corpus, including reordered text, by greedy string tiling.

A seed is an n-gram of `min_match` tokens, and every tile consists of seeds. A single scan probes a
Bloom filter of benchmark seeds and keeps only the excerpts around the hits, so full texts are never
shuffled. Excerpts are joined to items on their seeds, and each candidate pair is tiled. Both inputs
can be large: the filter size is capped, and the joins split hot keys.

Tokens are lowercased alphanumeric sequences; each Chinese or Japanese character is its own token.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import quoted_col
from rowferry.llm.blocks import Ragged, map_blocks, ranges, utf8_bytes
from rowferry.llm.bloom import build_bloom_filter, probe_bloom_filter
from rowferry.llm.expressions import record, clean_text_col
from rowferry.llm.hashing import RollingHash, hash_words
from rowferry.llm.joins import join_wide, pack_rows, row_key
from rowferry.llm.tiling import Tile, find_greedy_tiles
from rowferry.operators.skew import skew_join
from rowferry.workspace import materialize, scratch_scope

_ASCII_SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
# Lead bytes of the UTF-8 ranges that contain punctuation or scripts written without spaces.
_SEPARATOR_CANDIDATE_BYTES = bytes([0xC2, *range(0xD4, 0x100)])
_OTHER_BYTES = bytes(set(range(256)) - set(_SEPARATOR_CANDIDATE_BYTES))


@dataclass(frozen=True)
class TilingConfig:
    """Match thresholds: tiles of at least `min_match` tokens must cover `min_coverage` of an item."""

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be positive, and min_coverage above 0 and at most 1"
            )


DEFAULT_TILING = TilingConfig()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tiling: TilingConfig = DEFAULT_TILING,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's doc_id, contaminated flag and number of matched benchmark items (n_items).

    `benchmark` has item_id and text columns. The output columns item_id, coverage and tiles
    describe the match with the highest coverage, with ties broken by lowest id. For a clean
    document they are null, 0 and empty.

    On either side, texts that are null, empty or shorter than `min_match` tokens never match.
    Texts are not truncated. Benchmark items are deduplicated, and a null item id sorts first. Each
    document row produces one output row, even if its id is null or duplicated. Other columns are
    ignored. An empty corpus returns no rows, and an empty benchmark marks every document clean.
    """
    return _compute_contamination(docs, benchmark, tiling, id_col, text_col).select(
        "row_key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("tiles", F.array()).alias("tiles"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tiling: TilingConfig = DEFAULT_TILING,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all input columns."""
    results = _compute_contamination(docs, benchmark, tiling, id_col, text_col)
    contaminated_keys = materialize(
        results.filter("n_items > 0").select("row_key").distinct()
    )
    packed = pack_rows(docs, row_key(id_col, text_col))
    return join_wide(
        packed, contaminated_keys, ["row_key"], "left_anti", like=results
    ).select("row.*")


def _compute_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tiling: TilingConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Materialize one row per document with its row_key and match details (null if clean)."""
    spark = docs.sparkSession
    with scratch_scope(spark) as persist_result:
        items = materialize(_tokenize_items(benchmark, tiling.min_match))
        seeds = materialize(_flag_selective_seeds(items, tiling))
        bloom = spark.sparkContext.broadcast(build_bloom_filter(seeds.select("seed")))
        scanned = map_blocks(
            docs.select(
                row_key(id_col, text_col), clean_text_col(text_col).alias("text")
            ),
            lambda texts: _extract_excerpts(texts, bloom.value, tiling.min_match),
            "positions array<int>, tokens array<bigint>, seeds array<bigint>",
        )
        scanned = materialize(scanned)
        excerpts = materialize(
            scanned.filter(F.size("seeds") > 0).dropDuplicates(["row_key"])
        )

        hits = excerpts.select(
            "row_key", F.explode(F.array_distinct("seeds")).alias("seed")
        )
        seed_matches = skew_join(hits, seeds.filter("telling"), ["seed"], "inner")
        pairs = materialize(seed_matches.select("row_key", "item").distinct())
        with_docs = skew_join(pairs, excerpts.drop("seeds"), ["row_key"], "inner")
        candidates = skew_join(
            with_docs, items.drop("seeds"), ["item"], "inner", ["row_key"], pairs
        )
        matches = _compute_tile_coverage(candidates, tiling.min_match).filter(
            F.col("coverage") >= tiling.min_coverage
        )

        sort_key = record(
            worse=-F.col("coverage"), item_id=F.col("item_id"), tiles=F.col("tiles")
        )
        agg_exprs = F.count("*").alias("n_items"), F.min(sort_key).alias("best")
        by_doc = matches.groupBy("row_key").agg(*agg_exprs)
        coverage = (-F.col("best.worse")).alias("coverage")
        contaminated = by_doc.select(
            "row_key", "n_items", "best.item_id", coverage, "best.tiles"
        )
        return persist_result(
            skew_join(scanned.select("row_key"), materialize(contaminated), ["row_key"])
        )


def _tokenize_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def tokenize(texts: pa.Array) -> list:
        tokens = _tokenize(texts)
        return [tokens.to_arrow(), _compute_seeds(tokens, min_match)[1].to_arrow()]

    unique_items = benchmark.select(
        quoted_col("item_id"), clean_text_col("text").alias("text")
    ).distinct()
    items = map_blocks(
        unique_items, tokenize, "item_tokens array<bigint>, seeds array<bigint>"
    )
    return items.withColumn("item", F.monotonically_increasing_id())


def _flag_selective_seeds(items: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Return each item's distinct seeds, flagging those to use as join keys in `telling`.

    A shared question template would pair every item with every document that uses it. If an item's
    shared seeds cannot reach the coverage threshold, any match must also hit a seed unique to it.
    """
    postings = items.select(
        "item",
        F.size("item_tokens").alias("size"),
        F.posexplode("seeds").alias("at", "seed"),
    )
    seed_flags = postings.groupBy("seed").agg(
        (F.min("item") != F.max("item")).alias("shared")
    )
    postings = skew_join(postings, materialize(seed_flags.filter("shared")), ["seed"])
    token_positions = F.sequence("at", F.col("at") + tiling.min_match - 1)
    covered = F.array_distinct(
        F.flatten(F.collect_list(F.when(F.col("shared"), token_positions)))
    )
    per_item = postings.groupBy("item").agg(
        (F.size(covered) / F.max("size") >= tiling.min_coverage).alias("mostly_shared"),
        F.collect_set(F.struct("seed", "shared")).alias("seeds"),
    )
    is_join_key = F.col("shared").isNull() | F.col("mostly_shared")
    exploded = per_item.select("item", "mostly_shared", F.inline("seeds"))
    return exploded.select("seed", "item", is_join_key.alias("telling"))


def _compute_tile_coverage(pairs: DataFrame, min_match: int) -> DataFrame:
    tile_type = pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields]))
    passthrough_cols = ["row_key", "item_id", "size"]

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["item_tokens"], batch["tokens"], batch["positions"])
            tiles = [
                find_greedy_tiles(*(a.values.to_numpy() for a in row), min_match)
                for row in rows
            ]
            yield batch.select(passthrough_cols).append_column(
                "tiles", pa.array(tiles, tile_type)
            )

    with_size = pairs.withColumn("size", F.size("item_tokens"))
    null_tiles = F.lit(None).cast(
        "array<struct<item_start int, doc_start int, length int>>"
    )
    tiled = with_size.mapInArrow(
        tile_batches,
        with_size.select(*passthrough_cols, null_tiles.alias("tiles")).schema,
    )
    return tiled.withColumn(
        "coverage", _array_sum(F.col("tiles.length")) / F.col("size")
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)


def _tokenize(texts: pa.Array) -> Ragged:
    texts = pc.utf8_lower(texts)
    data = utf8_bytes(texts).values.tobytes()
    if data.translate(None, _OTHER_BYTES):
        texts = pc.replace_substring_regex(
            texts, r"[^\x00-\x7F\x{C0}-\x{4FF}\pL\pM\pN]", " "
        )
        texts = pc.replace_substring_regex(
            texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
        )
    return hash_words(texts, _ASCII_SEPARATORS)


def _compute_seeds(tokens: Ragged, min_match: int) -> tuple[np.ndarray, Ragged]:
    """Return each seed's start offset in the flattened tokens, and the seed hashes per text."""
    counts = np.maximum(tokens.sizes - min_match + 1, 0)
    starts = ranges(tokens.bounds[:-1], counts)
    hashes = RollingHash(tokens.values).between(starts, starts + min_match)
    return starts, Ragged.of_sizes(hashes, counts)


def _extract_excerpts(texts: pa.Array, bloom: np.ndarray, min_match: int) -> list:
    """Return the token positions, tokens and seeds of each text's Bloom filter hits."""
    tokens = _tokenize(texts)
    starts, seeds = _compute_seeds(tokens, min_match)
    hits = probe_bloom_filter(bloom, seeds.values)
    is_covered = np.zeros(len(tokens.values), bool)
    for offset in range(min_match):
        is_covered[starts[hits] + offset] = True
    covered = np.flatnonzero(is_covered)
    bounds = np.searchsorted(covered, tokens.bounds)
    positions = covered - np.repeat(tokens.bounds[:-1], np.diff(bounds))
    return [
        Ragged(positions.astype(np.int32), bounds).to_arrow(),
        Ragged(tokens.values[covered], bounds).to_arrow(),
        Ragged(
            seeds.values[hits], np.searchsorted(starts[hits], tokens.bounds)
        ).to_arrow(),
    ]
