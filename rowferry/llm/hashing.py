"""Vectorized 64-bit hashing of words and word n-grams over a block of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowferry.llm.blocks import Ragged, ranges, utf8_bytes

GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_words(texts: pa.Array, separators: str) -> Ragged:
    """Split each text on the given ASCII separators and hash its words, ignoring ASCII case."""
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    padded = utf8_bytes(pc.binary_join_element_wise(texts.cast(pa.string()), "", " "))
    data = padded.values.tobytes().translate(translation_table) + b" " * 8
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != _SPACE, prepend=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]

    # Read words in 8-byte chunks, salting each chunk with the number of bytes left in the word.
    chunk_counts = (ends - starts + 7) >> 3
    offsets = ranges(starts, chunk_counts, 8)
    remaining = np.repeat(ends, chunk_counts) - offsets
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[offsets]
    chunk_hashes = mix64(
        (chunks & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        + remaining.view(np.uint64) * GOLDEN_RATIO_64
    )
    hashes = np.add.reduceat(chunk_hashes, np.cumsum(chunk_counts) - chunk_counts)
    return Ragged(hashes, np.searchsorted(starts, padded.bounds))


class RollingHash:
    """Karp-Rabin hashing of any slice of a sequence of 64-bit values, in constant time per slice."""

    def __init__(self, values: np.ndarray):
        count = len(values) + 1
        powers = np.cumprod(np.full(count, _BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(count, pow(_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(count, np.uint64)
        np.cumsum(values.view(np.uint64) * powers[:-1], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )
