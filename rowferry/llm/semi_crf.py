"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A labeling splits a text into entities of bounded length and single outside (O) tokens. Each entity
gets a segment-level score, plus a transition weight if it directly follows another entity. Outside
tokens score zero. Dynamic programming over segment ends selects boundaries and kinds jointly.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from rowferry.llm.pii_patterns import Span
from rowferry.llm.segments import FEATURE_BITS, Segments

_BATCH_SIZE = 128
_LEARNING_RATE = 0.5
# Keeps AdaGrad from taking full steps on the tiny gradients of rare features.
_INITIAL_ACCUMULATOR = 0.5

Example = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class SemiCrf:
    """Emission weights per hashed feature and kind, and transition weights per pair of kinds."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights[indices] for indices in features.T)


def decode(model: SemiCrf, texts: Sequence[str]) -> list[list[Span]]:
    """Return the entity spans of each text's highest-scoring labeling."""
    segments = Segments(texts)
    # Prune entities that cannot outscore outside tokens even with the best transitions on both sides.
    max_transition_bonus = sum(
        model.transitions.max(axis, initial=0) for axis in (0, 1)
    )
    candidates = []
    for starts, ends in segments.candidates():
        scores = model.scores(segments.features(starts, ends))
        rows, kinds = np.nonzero(scores + max_transition_bonus > 0)
        fields = (ends[rows], starts[rows], kinds, scores[rows, kinds])
        candidates += zip(*(field.tolist() for field in fields))

    tokens = segments.tokens
    spans = [[] for _ in texts]
    for start, end, kind in viterbi_decode(candidates, model.transitions):
        text_idx = tokens.text_starts.searchsorted(tokens.start[start], "right") - 1
        offset = tokens.text_starts[text_idx]
        char_range = int(tokens.start[start] - offset), int(
            tokens.end[end - 1] - offset
        )
        spans[text_idx].append(Span(model.kinds[kind], *char_range))
    return spans


def viterbi_decode(
    entities: Sequence[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return the Viterbi path through (end, start, kind, score) entities as (start, end, kind).

    A path stores its total score and a backpointer chain of entities. Ties keep the earlier end.
    """
    paths_by_end = {}
    ends = [-1]
    best_paths = [(0.0, None)]
    for end, start, kind, score in sorted(entities):
        adjacent_paths = (
            (total + float(transitions[prev_kind, kind]), backpointer)
            for prev_kind, (total, backpointer) in paths_by_end.get(start, {}).items()
        )
        best_nonadjacent = best_paths[bisect_left(ends, start) - 1]
        total, backpointer = max(
            [best_nonadjacent, *adjacent_paths], key=lambda prev_path: prev_path[0]
        )
        path = (total + score, (backpointer, (start, end, kind)))
        best_by_kind = paths_by_end.setdefault(end, {})
        if kind not in best_by_kind or path[0] > best_by_kind[kind][0]:
            best_by_kind[kind] = path
        if path[0] > best_paths[-1][0]:
            ends.append(end)
            best_paths.append(path)

    decoded, backpointer = [], best_paths[-1][1]
    while backpointer:
        backpointer, entity = backpointer
        decoded.append(entity)
    return decoded[::-1]


def train(examples: Sequence[Example], epochs: int) -> SemiCrf:
    """Maximize the conditional likelihood with AdaGrad, ignoring spans that are not candidates."""
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    weights = np.zeros((1 << FEATURE_BITS, len(kinds)), np.float32)
    model = SemiCrf(kinds, weights, np.zeros((len(kinds), len(kinds)), np.float32))
    parameters = (model.weights, model.transitions)
    accumulators = [np.full_like(param, _INITIAL_ACCUMULATOR) for param in parameters]
    lattices = [
        Lattice(batch, kinds) for batch in batched(examples, _BATCH_SIZE) if kinds
    ]
    for lattice in lattices * epochs:
        _, *gradients = lattice.gradients(model)
        update_indices = (lattice.used_features, slice(None))
        for param, accumulator, idx, gradient in zip(
            parameters, accumulators, update_indices, gradients
        ):
            accumulator[idx] += gradient**2
            param[idx] += _LEARNING_RATE * gradient / np.sqrt(accumulator[idx])
    return model


class Lattice:
    """The lattice of all possible labelings for a batch of examples, with their gold labels.

    Node i precedes token i. The state at a node is either the kind of the entity that ends there
    or the outside state, which has the last index.
    """

    def __init__(self, examples: Sequence[Example], kinds: Sequence[str]):
        segments = Segments([text for text, _ in examples])
        tokens = segments.tokens
        self.starts, self.ends = map(np.concatenate, zip(*segments.candidates()))
        self.features = segments.features(self.starts, self.ends)
        self.used_features, self._feature_slots = np.unique(
            self.features, return_inverse=True
        )

        bounds = tokens.start.searchsorted(tokens.text_starts)
        self._first_nodes = bounds[:-1]
        self._last_nodes = bounds[1:] - 1
        sizes = self._last_nodes - self._first_nodes
        depths = self.ends - bounds[bounds.searchsorted(self.starts, "right") - 1]
        self._layers = [
            (self._first_nodes[sizes >= depth] + depth, np.flatnonzero(depths == depth))
            for depth in range(1, sizes.max() + 1)
        ]

        char_ranges = zip(
            tokens.start[self.starts].tolist(), tokens.end[self.ends - 1].tolist()
        )
        candidate_by_range = {
            char_range: index for index, char_range in enumerate(char_ranges)
        }
        self._right = np.zeros((len(self.starts), len(kinds)))
        for offset, (_, spans) in zip(tokens.text_starts.tolist(), examples):
            for kind, start, end in spans:
                if (
                    index := candidate_by_range.get((offset + start, offset + end))
                ) is not None:
                    self._right[index, kinds.index(kind)] = 1
        gold_idx = np.flatnonzero(self._right.any(axis=1))
        adjacency = self.ends[gold_idx, None] == self.starts[gold_idx]
        self._right_transitions = (
            self._right[gold_idx].T @ adjacency @ self._right[gold_idx]
        )

    def gradients(self, model: SemiCrf) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log-likelihood and its gradients for `used_features` and the transitions."""
        scores = model.scores(self.features)
        exp_transitions = np.exp(np.pad(model.transitions.astype(np.float64), (0, 1)))
        # Forward pass: log weights per node and state, before (in) and after (out) the transition.
        alpha_in = np.full((self._last_nodes[-1] + 1, len(exp_transitions)), -np.inf)
        alpha_out = np.zeros_like(alpha_in)
        alpha_in[self._first_nodes, -1] = 0
        for nodes, segment_idx in self._layers:
            alpha_in[nodes, -1] = alpha_out[nodes - 1, -1]
            path_scores = alpha_out[self.starts[segment_idx], :-1] + scores[segment_idx]
            np.logaddexp.at(alpha_in[:, :-1], self.ends[segment_idx], path_scores)
            alpha_out[nodes] = _log_matmul(alpha_in[nodes], exp_transitions)

        # Backward pass: log weights of all path suffixes, before (in) and after (out) the transition.
        beta_in = np.zeros_like(alpha_in)
        beta_out = np.full_like(alpha_in, -np.inf)
        beta_out[self._last_nodes, -1] = 0
        for nodes, segment_idx in reversed(self._layers):
            beta_in[nodes] = _log_matmul(beta_out[nodes], exp_transitions.T)
            beta_out[nodes - 1, -1] = beta_in[nodes, -1]
            path_scores = scores[segment_idx] + beta_in[self.ends[segment_idx], :-1]
            np.logaddexp.at(beta_out[:, :-1], self.starts[segment_idx], path_scores)

        log_z = alpha_out[self._last_nodes, -1]
        node_log_z = log_z[self._last_nodes.searchsorted(np.arange(len(alpha_in)))][
            :, None
        ]
        marginals = np.exp(
            (alpha_out - node_log_z)[self.starts, :-1]
            + scores
            + beta_in[self.ends, :-1]
        )
        scale = alpha_out[:, -1:]
        expected_transitions = (
            np.exp(alpha_in - scale).T
            @ np.exp(beta_out + scale - node_log_z)
            * exp_transitions
        )

        residuals = np.repeat(
            (self._right - marginals).T, self.features.shape[1], axis=1
        )
        slots = self._feature_slots.ravel()
        num_features = len(self.used_features)
        feature_gradient = np.stack(
            [np.bincount(slots, residual, num_features) for residual in residuals],
            axis=1,
        )
        gold_score = (self._right * scores).sum() + (
            self._right_transitions * model.transitions
        ).sum()
        return (
            gold_score - log_z.sum(),
            feature_gradient,
            self._right_transitions - expected_transitions[:-1, :-1],
        )


def _log_matmul(log_rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    row_max = log_rows.max(axis=1, keepdims=True)
    return row_max + np.log(np.exp(log_rows - row_max) @ matrix)
