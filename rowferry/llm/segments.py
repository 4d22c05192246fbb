"""Candidate segment generation and segment-level feature extraction for PII detection.

Tokens are runs of letters, runs of digits and single punctuation marks. A candidate spans up to
`MAX_TOKENS` tokens on one line, is aligned to word boundaries, and contains an anchor: a digit, an
at sign, or a capitalized word after a title. Text without anchors has no candidates to score.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from rowferry.llm.blocks import ranges
from rowferry.llm.hashing import GOLDEN_RATIO_64, RollingHash, mix64

MAX_TOKENS = 24
FEATURE_BITS = 18

_MAX_SPACES = 6
_STARTS_PER_BATCH = 8192
_TITLES = (
    "mr",
    "mrs",
    "ms",
    "dr",
    "prof",
    "herr",
    "frau",
    "mme",
    "sra",
    "name",
    "dear",
)
_CONTEXT_WINDOW = 3
_SPACE, _LETTER, _DIGIT, _MARK, _LINE_BREAK = range(5)

ANCHOR_PREFILTER_PATTERN = (
    rf"(?i)[0-9@]|[\[(]at|(?:^|[^a-z])(?:{'|'.join(_TITLES)})[^a-z]"
)
"""An RE2 pattern that matches every text containing an anchor."""


class Tokens:
    """The tokens of a batch of texts, padded with newlines so context windows never cross texts."""

    def __init__(self, texts: Sequence[str]):
        padding = "\n" * _CONTEXT_WINDOW
        code_points = np.frombuffer(
            padding.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.text_starts = np.cumsum(
            [_CONTEXT_WINDOW, *(len(text) + _CONTEXT_WINDOW for text in texts)]
        )
        chars = code_points.view("U1")
        is_digit = (code_points >= ord("0")) & (code_points <= ord("9"))
        class_masks = {
            _LINE_BREAK: code_points == ord("\n"),
            _SPACE: np.strings.isspace(chars),
            _LETTER: np.strings.isalpha(chars),
            _DIGIT: is_digit,
        }
        classes = np.select(
            list(class_masks.values()), np.uint8(list(class_masks)), _MARK
        )
        bounds = np.flatnonzero(
            (np.diff(classes, prepend=_SPACE) != 0) | (classes >= _MARK)
        )
        is_token = classes[bounds] != _SPACE
        self.start = bounds[is_token]
        self.end = np.append(bounds[1:], len(code_points))[is_token]
        self.kind, self.length = classes[self.start], self.end - self.start
        self.glued = self.start == np.append(-1, self.end[:-1])
        self.capital = np.strings.isupper(chars[self.start])
        self.digits = (code_points[is_digit] - ord("0")).astype(np.int64)

        char_idx = ranges(self.start, self.length)
        char_offsets = (char_idx - np.repeat(self.start, self.length)).view(np.uint64)
        case_folded = np.where(
            classes[char_idx] == _LETTER,
            code_points[char_idx] | 0x20,
            code_points[char_idx],
        )
        self.word = np.add.reduceat(
            mix64(case_folded + char_offsets * GOLDEN_RATIO_64),
            _prefix_sums(self.length)[:-1],
        )
        punctuation = np.where(self.kind == _MARK, code_points[self.start], 0)
        self.outline = _combine_hashes(self.kind, punctuation, self.capital)
        capped_length = np.minimum(self.length, np.where(self.kind == _DIGIT, 20, 3))
        self.shape = _combine_hashes(
            self.outline, capped_length, np.strings.isupper(chars[self.end - 1])
        )


class Segments:
    """The candidate segments of a batch of texts, as half-open token ranges [start, end)."""

    def __init__(self, texts: Sequence[str]):
        self.tokens = tokens = Tokens(texts)
        is_word = tokens.kind == _LETTER
        is_number = tokens.kind == _DIGIT
        is_at_sign = self._is("@") | self._is("at") & tokens.glued & np.roll(
            self._is("[", "("), 1
        )
        follows_title = np.roll(self._is(*_TITLES), 1)
        follows_title |= np.roll(follows_title & self._is(".", ":", "is"), 1)
        is_alnum = is_word | is_number
        inside_word = is_alnum & tokens.glued & np.roll(is_alnum, 1)
        self._may_start = (is_alnum | self._is("+", "(")) & ~inside_word
        self._may_end_before = np.roll(is_alnum, 1) & ~inside_word

        self._digit_offsets = offsets = _prefix_sums(
            np.where(is_number, tokens.length, 0)
        )
        padded_digits = np.append(tokens.digits, [0, 0, 0])
        prefix_above_255 = (
            sum(padded_digits[offsets[:-1] + i] * 10 ** (2 - i) for i in range(3)) > 255
        )
        token_flags = {
            "anchors": is_number | is_at_sign | follows_title & tokens.capital,
            "line_breaks": tokens.kind == _LINE_BREAK,
            "spaces": ~tokens.glued,
            "at_signs": is_at_sign,
            "dots": self._is("."),
            "colons": self._is(":"),
            "marks": tokens.kind == _MARK,
            "capitalised": is_word & tokens.capital,
            "lower": is_word & ~tokens.capital,
            "numbers": is_number,
            "above_255": is_number
            & (tokens.length >= 3)
            & (prefix_above_255 | (tokens.length > 3)),
        }
        self._counts = {
            name: _prefix_sums(flags) for name, flags in token_flags.items()
        }
        doubled = sum(np.divmod(2 * tokens.digits, 10))
        parity = np.arange(len(tokens.digits)) % 2
        addends_by_parity = (
            np.where(parity == odd, doubled, tokens.digits) for odd in (0, 1)
        )
        self._luhn = np.stack([_prefix_sums(addends) for addends in addends_by_parity])
        self._shapes = RollingHash(_combine_hashes(tokens.shape, tokens.glued))
        self._outlines = RollingHash(_combine_hashes(tokens.outline, tokens.glued))

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start and end indices of all candidates in bounded batches, sorted by start."""
        last = len(self.tokens.start) - 1
        starts = np.flatnonzero(self._may_start)
        starts = starts[
            self._count("anchors", starts, np.minimum(starts + MAX_TOKENS, last)) > 0
        ]
        for offset in range(0, max(len(starts), 1), _STARTS_PER_BATCH):
            batch_starts = starts[offset : offset + _STARTS_PER_BATCH]
            counts = np.minimum(MAX_TOKENS, last - batch_starts)
            start = np.repeat(batch_starts, counts)
            end = ranges(batch_starts + 1, counts)
            is_valid = (
                self._may_end_before[end]
                & (self._count("anchors", start, end) > 0)
                & (self._count("line_breaks", start, end) == 0)
                & (self._count("spaces", start + 1, end) <= _MAX_SPACES)
            )
            yield start[is_valid], end[is_valid]

    def features(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return one row of hashed feature indices per candidate."""
        tokens = self.tokens
        adjacent = self.tokens.glued
        last = end - 1
        counts = {
            name: np.minimum(self._count(name, start, end), 8) for name in self._counts
        }
        num_spaces = self._count("spaces", start + 1, end)
        first_digit = self._digit_offsets[start]
        end_digit = self._digit_offsets[end]
        num_digits = np.minimum(end_digit - first_digit, 32)
        luhn = (
            self._luhn[end_digit % 2, end_digit]
            - self._luhn[end_digit % 2, first_digit]
        ) % 10
        has_words = counts["capitalised"] + counts["lower"] > 0
        outline = _combine_hashes(
            tokens.outline[start], self._outlines.between(start + 1, end)
        )
        composition = _combine_hashes(
            counts["capitalised"], counts["lower"], counts["numbers"], num_spaces
        )
        templates = [
            (np.zeros_like(start),),
            (outline,),
            (tokens.shape[start], self._shapes.between(start + 1, end)),
            (composition, counts["marks"]),
            (num_digits, has_words, (luhn == 0) & (num_digits >= 13)),
            (num_digits >= 13, has_words, luhn == 0),
            (
                counts["numbers"],
                counts["dots"],
                counts["above_255"] > 0,
                has_words,
                num_spaces,
            ),
            (counts["at_signs"], counts["dots"] > 0, counts["colons"], num_spaces),
            (tokens.shape[start], adjacent[start + 1], tokens.outline[start + 1]),
            (tokens.shape[last], adjacent[last], tokens.outline[last - 1]),
            (
                adjacent[start],
                tokens.outline[start - 1],
                adjacent[start] & adjacent[start - 1],
            ),
            (
                adjacent[end],
                tokens.outline[end],
                adjacent[end] & self._continues(end + 1),
            ),
            (tokens.word[start],),
            (tokens.word[last],),
            *((tokens.word[start - lag],) for lag in range(1, _CONTEXT_WINDOW + 1)),
            (tokens.word[start - 2], tokens.word[start - 1]),
        ]
        hashes = [
            _combine_hashes(np.full(len(start), i), *parts)
            for i, parts in enumerate(templates)
        ]
        return (np.stack(hashes, axis=1) >> 64 - FEATURE_BITS).astype(np.int32)

    def _is(self, *words: str) -> np.ndarray:
        targets = Tokens(words)
        return np.isin(self.tokens.word, targets.word[targets.kind != _LINE_BREAK])

    def _continues(self, token_idx: np.ndarray) -> np.ndarray:
        return self.tokens.glued[token_idx] & (self.tokens.kind[token_idx] < _MARK)

    def _count(self, name: str, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._counts[name][end] - self._counts[name][start]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of `values`, followed by the total."""
    return np.concatenate([[0], np.cumsum(values)])


def _combine_hashes(*parts: np.ndarray) -> np.ndarray:
    combined = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        combined = (combined + part.astype(np.uint64) + 1) * GOLDEN_RATIO_64
    return mix64(combined)
