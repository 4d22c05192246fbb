"""Bloom filter over 64-bit hashes, built with Spark and probed on the executors."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 28
_BITS_PER_HASH = 256
# Each probe reads the same hash at a different bit offset.
_PROBE_SHIFTS = (0, 18, 36)


def build_bloom_filter(hashes: DataFrame) -> np.ndarray:
    """Build a Bloom filter, as an array of 64-bit words, from a DataFrame with one bigint column.

    The filter is capped at 32 MB. Beyond a million hashes the false positive rate rises
    gradually. There are no false negatives.
    """
    num_bits = min(MAX_BITS, 1 << (_BITS_PER_HASH * (hashes.count() + 1)).bit_length())
    probes = [
        F.shiftrightunsigned("hash", shift).bitwiseAND(num_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    nonzero_words = (
        hashes.toDF("hash")
        .select(F.explode(F.array(*probes).cast("array<int>")).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("index"))
        .agg(F.expr("bit_or(shiftleft(1L, bit & 63))").alias("word"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.uint64)
    bitset[nonzero_words["index"].to_numpy()] = (
        nonzero_words["word"].to_numpy().view(np.uint64)
    )
    return bitset


def probe_bloom_filter(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter."""
    indices = np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bit_positions = (hashes >> shift) & (64 * len(bitset) - 1)
        is_set = (
            bitset[(bit_positions >> 6).view(np.int64)] >> (bit_positions & 63) & 1
        ).astype(bool)
        indices, hashes = indices[is_set], hashes[is_set]
    return indices
