"""A semi-Markov conditional random field, based on Sarawagi and Cohen (2004).

A *segmentation* selects non-overlapping candidate segments of a token sequence and assigns each a kind (label). Its
score is the sum of each segment's feature weights for that kind, plus a transition weight for each pair of adjacent
segments. Tokens outside all segments score 0, so a segment's own weights also absorb its entry and exit costs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 18

_BATCH_SIZE = 32
_LEARNING_RATE = 0.5
_WEIGHT_DECAY = 1e-3

Segment = tuple[int, int, int]


class Candidates(NamedTuple):
    """Candidate segments, each with a start token index, an exclusive end index and a row of feature indices."""

    begin: np.ndarray
    end: np.ndarray
    features: np.ndarray


class TrainingExample(NamedTuple):
    """A short sequence's candidates and its ground-truth segments as (candidate index, kind), from left to right."""

    candidates: Candidates
    truth: list[tuple[int, int]]


class _Path(NamedTuple):
    score: float
    last: Segment | None = None
    earlier: _Path | None = None


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF with ``weights`` indexed by (feature, kind) and ``transitions`` by (previous kind, next kind)."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[TrainingExample],
        n_kinds: int,
        epochs: int = 3,
        seed: int = 0,
    ) -> SemiCrf:
        """Maximise the conditional likelihood of the ground-truth segmentations with AdaGrad."""
        model = cls(
            np.zeros((1 << FEATURE_BITS, n_kinds), np.float32),
            np.zeros((n_kinds, n_kinds), np.float32),
        )
        weight_sum_sq = np.full_like(model.weights, 0.1)
        transition_sum_sq = np.full_like(model.transitions, 0.1)
        valid_examples = [
            example for example in examples if len(example.candidates.end)
        ]
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            for batch_indices in batched(
                rng.permutation(len(valid_examples)), _BATCH_SIZE
            ):
                features, weight_grads, transition_grads = model.gradient(
                    [valid_examples[i] for i in batch_indices]
                )
                _apply_adagrad_update(
                    model.weights, weight_sum_sq, features, weight_grads
                )
                _apply_adagrad_update(
                    model.transitions,
                    transition_sum_sq,
                    np.arange(n_kinds),
                    transition_grads,
                )
        return model

    def scores(self, candidates: Candidates) -> np.ndarray:
        """Return the score of each candidate for each kind."""
        return self.weights[candidates.features.T].sum(axis=0)

    def decode(self, chunks: Iterable[Candidates]) -> list[Segment]:
        """Return the best segmentation as (begin, end, kind) tuples, using Viterbi decoding over segment boundaries.

        Segments that cannot improve the score even with the best transition on both sides are pruned. Few
        remain, so a sequence of any length can be streamed in ``chunks``.
        """
        prune_threshold = -2 * max(0.0, float(self.transitions.max()))
        segments_by_start = defaultdict(list)
        paths_by_end = defaultdict(list)
        for candidates in chunks:
            scores = self.scores(candidates)
            for row, kind in np.argwhere(scores > prune_threshold).tolist():
                segments_by_start[int(candidates.begin[row])].append(
                    (int(candidates.end[row]), kind, float(scores[row, kind]))
                )

        best_path = _Path(0.0)
        for boundary in sorted(
            {
                *segments_by_start,
                *(
                    end
                    for segments in segments_by_start.values()
                    for end, _, _ in segments
                ),
            }
        ):
            adjacent_paths = paths_by_end.pop(boundary, [])
            for end, kind, score in segments_by_start.get(boundary, ()):
                entries = [
                    (path.score + float(self.transitions[path.last[2], kind]), path)
                    for path in adjacent_paths
                ]
                entry_score, prev_path = max(
                    [(best_path.score, best_path), *entries], key=lambda entry: entry[0]
                )
                paths_by_end[end].append(
                    _Path(entry_score + score, (boundary, end, kind), prev_path)
                )
            best_path = max([best_path, *adjacent_paths], key=lambda path: path.score)

        segments, path = [], best_path
        while path.last:
            segments.append(path.last)
            path = path.earlier
        return segments[::-1]

    def gradient(
        self, examples: Sequence[TrainingExample]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active features and the negative log-likelihood gradients of their weights and the transitions."""
        sizes = [len(example.candidates.end) for example in examples]
        seq_ids = np.repeat(np.arange(len(examples)), sizes)
        begin, end, features = batch = Candidates(
            *map(np.concatenate, zip(*(ex.candidates for ex in examples)))
        )
        scores = self.scores(batch).astype(np.float64)
        max_end = end.max()
        alpha_in, alpha_end, log_z = _forward(
            seq_ids, begin, end, scores, self.transitions, max_end
        )
        beta_out, beta_begin, _ = _forward(
            seq_ids, max_end - end, max_end - begin, scores, self.transitions.T, max_end
        )

        score_grads = np.exp(
            alpha_in[begin, seq_ids]
            + scores
            + beta_out[max_end - end, seq_ids]
            - log_z[seq_ids, None]
        )
        pair_log_probs = (
            alpha_end[..., None]
            + self.transitions
            + beta_begin[::-1, :, None, :]
            - log_z[:, None, None]
        )
        transition_grads = np.exp(pair_log_probs).sum(axis=(0, 1))
        for offset, example in zip(np.cumsum(sizes) - sizes, examples):
            for row, kind in example.truth:
                score_grads[offset + row, kind] -= 1
            for (row, kind), (next_row, next_kind) in pairwise(example.truth):
                transition_grads[kind, next_kind] -= (
                    end[offset + row] == begin[offset + next_row]
                )

        active_features, codes = np.unique(features.ravel(), return_inverse=True)
        weight_grads = [
            np.bincount(codes, np.repeat(column, features.shape[1]))
            for column in score_grads.T
        ]
        return active_features, np.column_stack(weight_grads), transition_grads


def _forward(
    seq_ids: np.ndarray,
    begin: np.ndarray,
    end: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
    max_end: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward algorithm in log space, summing over segmentations of the tokens before each boundary.

    Returns the log-sums for entering a segment and for ending one, both indexed by (boundary, example, kind),
    and the log partition function of each example.
    """
    shape = (max_end + 1, seq_ids[-1] + 1, len(transitions))
    alpha_in = np.zeros(shape)
    alpha_end = np.full(shape, -np.inf)
    log_z = np.zeros(shape[1])
    for boundary in range(1, max_end + 1):
        if len(rows := np.flatnonzero(end == boundary)):
            group_starts = np.flatnonzero(np.diff(seq_ids[rows], prepend=-1))
            path_scores = alpha_in[begin[rows], seq_ids[rows]] + scores[rows]
            alpha_end[boundary, seq_ids[rows[group_starts]]] = np.logaddexp.reduceat(
                path_scores, group_starts
            )
        adjacent_scores = np.logaddexp.reduce(
            alpha_end[boundary, :, :, None] + transitions, axis=1
        )
        alpha_in[boundary] = np.logaddexp(log_z[:, None], adjacent_scores)
        log_z = np.logaddexp(log_z, np.logaddexp.reduce(alpha_end[boundary], axis=1))
    return alpha_in, alpha_end, log_z


def _apply_adagrad_update(
    weights: np.ndarray, grad_sum_sq: np.ndarray, rows: np.ndarray, grads: np.ndarray
) -> None:
    grads = grads + _WEIGHT_DECAY * weights[rows]
    grad_sum_sq[rows] += grads**2
    weights[rows] -= _LEARNING_RATE * grads / np.sqrt(grad_sum_sq[rows])
