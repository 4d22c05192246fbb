"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017).

A sketch has t bins. Each round hashes every shingle into one bin, and each bin keeps the minimum
hash from the earliest round that filled it. A sketch is complete once all bins are filled, which
takes O(n + t log t) hashes on average. From round t on, each round assigns all shingles to a single
bin, so no bin is empty after 2t rounds. Two sketches match in a bin with probability equal to the
Jaccard similarity, and the number of matching bins satisfies Chernoff bounds.
"""

from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rowferry.llm.blocks import Ragged, ranges
from rowferry.llm.hashing import GOLDEN_RATIO_64, RollingHash, hash_words, mix64

_WHITESPACE = "\t\n\v\f\r "
_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and LSH banding parameters for near-duplicate detection.

    With the default bands, the false negative rate (no shared band) is 1 in 200,000 for a pair at
    exactly 75 percent similarity, and 1 in 20 billion at 85 percent.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    rows_per_band: int = 4

    def __post_init__(self):
        if min(astuple(self)) < 1 or self.percent > 100:
            raise ValueError("sizes must be positive, and percent from 1 to 100")

    def links(self, intersection_size, size, other_size):
        """Return whether two sets meet the Jaccard threshold. Accepts columns or arrays."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's sorted, distinct shingle hashes.

    A text with at least one but fewer than `shingle_words` words produces a single shingle.
    """
    words = hash_words(texts, _WHITESPACE)
    counts = np.maximum(words.sizes - shingle_words + 1, words.sizes > 0)
    starts = ranges(words.bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.sizes, shingle_words), counts)
    hashes, bounds = Ragged.of_sizes(
        RollingHash(words.values).between(starts, ends), counts
    )
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    is_first[bounds[:-1][counts > 0]] = True
    distinct_idx = np.flatnonzero(is_first)
    return Ragged(hashes[distinct_idx], np.searchsorted(distinct_idx, bounds))


def compute_fingerprints(sets: Ragged) -> list[bytes]:
    """Return a 128-bit fingerprint per set. Equal sets have equal fingerprints."""
    prefix_sums = np.zeros((len(sets.values) + 1, 2), np.uint64)
    prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(sets.values), np.cumsum(
        mix64(sets.values)
    )
    return [pair.tobytes() for pair in np.diff(prefix_sums[sets.bounds], axis=0)]


def compute_fast_sketches(sets: Ragged, num_bins: int) -> np.ndarray:
    """Return a matrix with one sketch per set. Rows for empty sets are not meaningful."""
    sketches = np.full((len(sets.sizes), num_bins), _EMPTY, np.uint64)
    round_bits = (2 * num_bins).bit_length()
    active_rows = np.flatnonzero(sets.sizes)
    sizes = sets.sizes[active_rows]
    shingles = sets.values
    row_starts = np.repeat(active_rows * num_bins, sizes)
    for round_idx in range(2 * num_bins):
        if not len(active_rows):
            break
        hashes = mix64(shingles + (round_idx + 1) * GOLDEN_RATIO_64 % (1 << 64))
        if round_idx < num_bins:
            bins = ((hashes & 0xFFFFFFFF) * num_bins >> 32).view(np.int64)
        else:
            bins = round_idx - num_bins
        ranks = hashes >> round_bits | round_idx << 64 - round_bits
        np.minimum.at(sketches.reshape(-1), row_starts + bins, ranks)

        has_empty_bins = (sketches[active_rows] == _EMPTY).any(axis=1)
        if not has_empty_bins.all():
            shingle_mask = np.repeat(has_empty_bins, sizes)
            shingles = shingles[shingle_mask]
            row_starts = row_starts[shingle_mask]
            active_rows = active_rows[has_empty_bins]
            sizes = sizes[has_empty_bins]
    return sketches


def compute_band_buckets(sets: Ragged, config: SimilarityConfig) -> Ragged:
    """Return one LSH bucket per band of each set's sketch."""
    bands, rows = config.bands, config.rows_per_band
    sketches = compute_fast_sketches(sets, bands * rows)
    salted_hashes = mix64(
        sketches + np.arange(bands * rows, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return Ragged.of_sizes(
        salted_hashes.reshape(-1, rows).sum(axis=1), [bands] * len(sketches)
    )
