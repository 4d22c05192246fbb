"""Linear-time byte-pair encoding (BPE) using a table of the last token of each prefix.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible,
meaning that the pair's concatenated text encodes to the same two tokens. Each prefix therefore has
a unique last token: the piece that ends there and is compatible with the preceding token. An
Aho-Corasick automaton finds the pieces ending at each position, and backtracking recovers the IDs.

Texts are split into segments at boundaries that no token can cross. Table construction is
vectorized across all distinct words in a block, advancing one character per segment at each step.
"""

import math
from collections.abc import Callable
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowferry.llm.blocks import Ragged, utf8_bytes
from rowferry.llm.hashing import GOLDEN_RATIO_64
from rowferry.llm.piece_model import BYTE, NORMAL, SPACE_MARKER, PieceModel

_SLOT_BITS = 20
# Segments longer than this are too rare to benefit from vectorization.
_MAX_STEPS = 64


class PrefixTableEncoder:
    """SentencePiece-compatible encoder: highest-scoring merge first, leftmost on ties."""

    def __init__(self, model: PieceModel):
        self._pieces = [piece.replace(SPACE_MARKER, " ") for piece in model.pieces]
        vocab = list(enumerate(zip(self._pieces, model.types)))
        self._ids = {
            piece: i for i, (piece, piece_type) in vocab if piece_type == NORMAL
        }
        self._scores = {piece: model.scores[i] for piece, i in self._ids.items()}
        byte_pieces = sorted(
            (piece, i) for i, (piece, piece_type) in vocab if piece_type == BYTE
        )
        self._byte_ids = np.int32([i for _, i in byte_pieces])
        self._dummy_prefix = model.dummy_prefix
        # Sentinel ID for "no token", used before a segment and for out-of-vocabulary characters.
        self._none = len(self._pieces)
        self._sizes = np.array([*map(len, self._pieces), 1])

        # A state is the longest text suffix that is a piece prefix. Piece IDs double as state IDs.
        prefixes = {piece[:end] for piece in self._ids for end in range(1, len(piece))}
        partial_pieces = ["", *(prefixes - self._ids.keys())]
        self._states = self._pieces + partial_pieces
        self._state_ids = self._ids | {
            text: i for i, text in enumerate(partial_pieces, self._none)
        }
        self._step = _MemoizedFunction(self._next_state)
        self._match = _MemoizedFunction(self._longest_piece)
        self._compatible = _MemoizedFunction(self._stay_apart)
        self._history = cache(self._merge_history)

        char_bigrams = {state[-2:] for state in self._state_ids if len(state) > 1}
        self._spans_words = any(left != " " == right for left, right in char_bigrams)
        self._may_touch = np.zeros(1 << _SLOT_BITS, bool)
        self._may_touch[
            _hash_to_slots(
                _pairs(*_code_points("".join(char_bigrams)).reshape(-1, 2).T)
            )
        ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text."""
        words, text_offsets = self._words(texts)
        encoded = pc.dictionary_encode(words)
        ids = self._encode_words(encoded.dictionary).to_arrow().take(encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words with their leading spaces, and each text's offset in the word array."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
        if self._dummy_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        data, offsets = utf8_bytes(texts)
        is_space = data == ord(" ")
        is_start = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_start[1:-1] = is_space[1:] > is_space[:-1]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers)
        return words, starts.searchsorted(offsets)

    def _encode_words(self, words: pa.Array) -> Ragged:
        code_points = _code_points(utf8_bytes(words).values.tobytes().decode())
        offsets = Ragged.of_sizes(code_points, pc.utf8_length(words).to_numpy()).bounds
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._may_touch[
            _hash_to_slots(_pairs(code_points[:-1], code_points[1:]))
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts, ends = boundaries[:-1], boundaries[1:]

        last_tokens = np.zeros(len(code_points), np.int32)
        is_token_end = np.zeros(len(code_points), bool)
        is_short = ends - starts <= _MAX_STEPS
        self._side_by_side(
            code_points, starts[is_short], ends[is_short], last_tokens, is_token_end
        )
        for segment in map(slice, starts[~is_short], ends[~is_short]):
            self._alone(
                code_points[segment], last_tokens[segment], is_token_end[segment]
            )

        positions = np.flatnonzero(is_token_end)
        tokens = last_tokens[positions]
        counts = np.ones(len(positions), np.int64)
        unknown = code_points[positions[tokens == self._none]]
        counts[tokens == self._none] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown, "right"
        )
        ids = np.repeat(tokens, counts)
        fallback_bytes = unknown.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[ids == self._none] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return Ragged(
            ids, Ragged.of_sizes(ids, counts).bounds[positions.searchsorted(offsets)]
        )

    def _side_by_side(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        last_tokens: np.ndarray,
        is_token_end: np.ndarray,
    ) -> None:
        """Fill the last-token table for a batch of segments, then backtrack to mark token ends."""
        longest_first = np.argsort((starts - ends).astype(np.int16), kind="stable")
        starts = starts[longest_first]
        ends = ends[longest_first]
        states = np.full(len(starts), self._none)
        for step, n_finished in enumerate(np.cumsum(np.bincount(ends - starts))[:-1]):
            positions = starts[: len(starts) - n_finished] + step
            states = self._step.of_all(states[: len(positions)], code_points[positions])
            pieces = self._match.of_all(states, 0)
            while len(positions):
                last_tokens[positions], sizes = pieces, self._sizes[pieces]
                prev_tokens = np.where(
                    sizes > step, self._none, last_tokens[positions - sizes]
                )
                rejected = np.flatnonzero(
                    self._compatible.of_all(prev_tokens, pieces) == 0
                )
                positions = positions[rejected]
                pieces = self._match.of_all(pieces[rejected], 1)

        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - self._sizes[last_tokens[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]

    def _alone(
        self, code_points: np.ndarray, last_tokens: np.ndarray, is_token_end: np.ndarray
    ) -> None:
        """Fill the last-token table and mark token ends for one long segment with a scalar loop."""
        state, table = self._none, [self._none]
        for code_point in code_points.tolist():
            state = self._step.of_one(state, code_point)
            piece = self._match.of_one(state, 0)
            while not self._compatible.of_one(table[-self._sizes[piece]], piece):
                piece = self._match.of_one(piece, 1)
            table.append(piece)

        last_tokens[:], end = table[1:], len(code_points)
        while end:
            is_token_end[end - 1] = True
            end -= self._sizes[table[end]]

    def _next_state(self, state: int, code_point: int) -> int:
        text = self._states[state] + chr(code_point)
        while text not in self._state_ids:
            text = text[1:]
        return self._state_ids[text]

    def _longest_piece(self, state: int, skip: int) -> int:
        """Find the longest piece that is a suffix of the state's text after `skip` characters."""
        text = self._states[state][skip:]
        while text and text not in self._ids:
            text = text[1:]
        return self._state_ids[text]

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Replay both tokens' merges and check that no cross-boundary merge takes priority."""
        if right_id == self._none:
            return True
        right = self._history(right_id)
        if left_id == self._none or not right:
            return bool(right)
        left, i, j = self._history(left_id), 0, 0
        while True:
            (left_score, _, left_symbol), (right_score, right_symbol, _) = (
                left[i],
                right[j],
            )
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _merge_history(self, token_id: int) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each merge step of a token.

        The history is empty if merging the token's characters does not produce the token.
        """
        symbols = list(self._pieces[token_id])
        history = []
        while True:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            best_score = max(scores, default=-math.inf)
            history.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return history if len(symbols) == 1 else []
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


class _MemoizedFunction:
    """Memoizes a function of two integers, keeping recent results in fixed-size caches."""

    def __init__(self, function: Callable[[int, int], int]):
        self._function = function
        self._keys = np.full(1 << _SLOT_BITS, -1)
        self._values = np.zeros(1 << _SLOT_BITS, np.int32)
        self.of_one = lru_cache(1 << 16)(function)

    def of_all(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        keys = _pairs(left, right)
        slots = _hash_to_slots(keys)
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            arguments = (part.tolist() for part in np.divmod(new_keys, 1 << 32))
            computed = np.fromiter(map(self._function, *arguments), np.int32)
            values[misses] = computed[inverse]
            new_slots, indices = np.unique(_hash_to_slots(new_keys), return_index=True)
            self._keys[new_slots], self._values[new_slots] = (
                new_keys[indices],
                computed[indices],
            )
        return values


def _pairs(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    return np.left_shift(left, 32, dtype=np.int64) | right


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _SLOT_BITS).view(np.int64)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)
