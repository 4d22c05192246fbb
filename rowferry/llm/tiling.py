"""Greedy string tiling (Wise, 1993) between the tokens of a test item and a document."""

from collections import defaultdict
from typing import NamedTuple

import numpy as np

from rowferry.llm.hashing import RollingHash


class Tile(NamedTuple):
    """A matching token span, with its start offsets in the item and the document."""

    item_start: int
    doc_start: int
    length: int


class _TokenSequence:
    """Tokens and a mask of those already matched. Matches must be contiguous and unmarked."""

    def __init__(self, tokens: np.ndarray, positions: np.ndarray):
        self.tokens, self.positions = tokens, positions
        self.marked = np.zeros(len(tokens), bool)
        self._hashes = RollingHash(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and Karp-Rabin hashes of contiguous, unmarked windows."""
        marks = np.concatenate([[0], np.cumsum(self.marked)])
        spans = (
            self.positions[length - 1 :]
            - self.positions[: len(self.tokens) - length + 1]
        )
        starts = np.flatnonzero(
            (marks[length:] == marks[:-length]) & (spans == length - 1)
        )
        return starts, self._hashes.between(starts, starts + length)


def find_greedy_tiles(
    item_tokens: np.ndarray,
    doc_tokens: np.ndarray,
    doc_positions: np.ndarray,
    min_match: int,
) -> list[Tile]:
    """Find non-overlapping matches of at least `min_match` tokens, longest first.

    Ties are broken by earliest position in the item, then in the document. `doc_positions` gives
    each token's position in the original document, since `doc_tokens` may contain only excerpts.
    """
    item = _TokenSequence(item_tokens, np.arange(len(item_tokens)))
    doc = _TokenSequence(doc_tokens, doc_positions)
    tiles = []
    max_length = min(len(item_tokens), len(doc_tokens))
    while length := _longest_match_length(item, doc, min_match, max_length):
        tiles += _mark_matches(item, doc, length)
        max_length = min(length - 1, int((~item.marked).sum()))
    return tiles


def _longest_match_length(
    item: _TokenSequence, doc: _TokenSequence, low: int, high: int
) -> int:
    """Binary search [low, high] for the longest match length, returning 0 if there is none.

    The upper bound is tried first, so exact copies need only one iteration.
    """
    longest, length = 0, high
    while low <= high:
        if np.isin(doc.free_windows(length)[1], item.free_windows(length)[1]).any():
            longest, low = length, length + 1
        else:
            high = length - 1
        length = (low + high) // 2
    return longest


def _mark_matches(item: _TokenSequence, doc: _TokenSequence, length: int) -> list[Tile]:
    item_starts, item_hashes = item.free_windows(length)
    doc_starts, doc_hashes = doc.free_windows(length)
    shared = np.isin(doc_hashes, item_hashes)
    doc_starts_by_hash = defaultdict(list)
    for start, digest in zip(
        doc_starts[shared][::-1].tolist(), doc_hashes[shared][::-1].tolist()
    ):
        doc_starts_by_hash[digest].append(start)

    tiles = []
    for start, digest in zip(item_starts.tolist(), item_hashes.tolist()):
        item_span = slice(start, start + length)
        candidates = doc_starts_by_hash[digest]
        while candidates and not item.marked[item_span].any():
            doc_span = slice(candidates[-1], candidates.pop() + length)
            if (
                not doc.marked[doc_span].any()
                and (item.tokens[item_span] == doc.tokens[doc_span]).all()
            ):
                item.marked[item_span] = doc.marked[doc_span] = True
                tiles.append(Tile(start, int(doc.positions[doc_span.start]), length))
    return tiles
