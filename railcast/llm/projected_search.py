"""Approximate maximum inner product search over the rows of a single task, using random projections.

Based on Sun et al., "SRS: solving c-approximate nearest neighbor queries in high dimensional Euclidean space
with a tiny index" (2014). Under m Gaussian projections, a squared distance is scaled by a chi-squared variable
with m degrees of freedom. A query verifies candidates up to a squared projected distance of a chi-squared quantile
times its current k-th best squared distance, so any closer point is found with that quantile's probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 128
QUERY_BATCH_SIZE = 1_024

# Relative tolerance that keeps floating-point rounding from dropping ties in comparisons.
_EPSILON = 1e-9


class Matches(NamedTuple):
    """Search results as parallel arrays: query row index, neighbour ID and inner product."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    @classmethod
    def best(cls, partial_results: list[Matches], k: int) -> Matches:
        """Merge results and return the top ``k`` per query, sorted by query, descending score and ID."""
        query, vec_id, score = (
            np.concatenate(column) for column in zip(*partial_results)
        )
        order = np.lexsort((vec_id, -score, query))
        order = order[
            np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k
        ]
        return cls(query[order], vec_id[order], score[order])


@dataclass(frozen=True)
class Projection:
    """Projects vectors of norm up to ``max_norm`` to a low-dimensional space where high-scoring pairs tend to be close.

    Points are first mapped onto the unit sphere by adding a coordinate, so the nearest neighbour of a normalized
    query is the point with the largest inner product.
    """

    matrix: np.ndarray
    max_norm: float
    stretch: float

    @classmethod
    def draw(
        cls,
        n_dimensions: int,
        n_projections: int,
        max_norm: float,
        confidence: float,
        seed: int,
    ) -> Projection:
        """Sample a random projection under which each true neighbour is found with probability ``confidence``."""
        matrix = np.random.default_rng(seed).standard_normal(
            (n_dimensions + 1, n_projections)
        )
        return cls(matrix, max_norm, chi_squared_quantile(confidence, n_projections))

    def of_points(self, vectors: np.ndarray) -> np.ndarray:
        """Project the vectors to be indexed."""
        scaled = vectors / self.max_norm
        extra_coordinate = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1)))
        return np.einsum(
            "ij,jk->ik", np.column_stack([scaled, extra_coordinate]), self.matrix
        )

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize and project query vectors."""
        return np.einsum(
            "ij,jk->ik", vectors / _safe_norms(vectors)[:, None], self.matrix[:-1]
        )

    def reach(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return each query's squared search radius in the projected space, given its current k-th best score."""
        return self.stretch * (
            np.maximum(0, 2 - 2 * min_scores / (_safe_norms(queries) * self.max_norm))
            + _EPSILON
        )


class KdTree:
    """A complete k-d tree that splits ``points`` at the median of the highest-variance axis, up to ``depth`` levels.

    ``leaves`` lists the row indices in each leaf. ``low`` and ``high`` are the corners of the leaf bounding boxes,
    which together cover the whole space, or only the bounding box of the points if ``bounded``.
    """

    def __init__(self, points: np.ndarray, depth: int, bounded: bool):
        self.leaves = [np.arange(len(points))]
        self.low = (
            points.min(axis=0, keepdims=True)
            if bounded
            else np.full((1, points.shape[1]), -np.inf)
        )
        self.high = (
            points.max(axis=0, keepdims=True)
            if bounded
            else np.full((1, points.shape[1]), np.inf)
        )
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        for _ in range(min(depth, len(points).bit_length() - 1)):
            self._halve(points)

    def _halve(self, points: np.ndarray) -> None:
        axes, split_values, children = [], [], []
        for rows in self.leaves:
            axis = int(points[rows].var(axis=0).argmax())
            left, right = np.array_split(
                rows[np.argsort(points[rows, axis], kind="stable")], 2
            )
            axes.append(axis)
            split_values.append(points[left[-1], axis])
            children += [left, right]
        self.leaves, self.low, self.high = (
            children,
            self.low.repeat(2, axis=0),
            self.high.repeat(2, axis=0),
        )
        left_idx = 2 * np.arange(len(axes))
        self.high[left_idx, axes] = self.low[left_idx + 1, axes] = split_values
        self._levels.append((np.array(axes), np.array(split_values)))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index for each point."""
        node = np.zeros(len(points), np.int64)
        for axes, split_values in self._levels:
            node = 2 * node + (
                points[np.arange(len(points)), axes[node]] > split_values[node]
            )
        return node

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        squared_distances = np.zeros((len(points), len(self.low)))
        for value, low, high in zip(points.T[:, :, None], self.low.T, self.high.T):
            squared_distances += (value - np.clip(value, low, high)) ** 2
        return squared_distances


class PointIndex:
    """An index of vectors and their IDs, backed by a k-d tree over their projections."""

    def __init__(self, projection: Projection, ids: np.ndarray, vectors: np.ndarray):
        self._projection = projection
        self._ids = ids
        self._vectors = vectors
        self._tree = KdTree(
            projection.of_points(vectors),
            ((len(ids) - 1) // LEAF_SIZE).bit_length(),
            bounded=True,
        )
        self.n_verified = 0

    def search(
        self, ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> Matches:
        """Return up to ``k`` neighbours per query that meet its minimum score, excluding those with the query's ID.

        Each query visits leaves nearest first until none remain within its search radius. Queries advance together,
        doubling the number of leaves each round, so that those visiting the same leaf share one matrix multiplication.
        """
        min_scores = min_scores.copy()
        tolerance = _EPSILON * _safe_norms(queries) * self._projection.max_norm
        leaf_distances = self._tree.gaps(self._projection.of_queries(queries))
        leaf_rank = leaf_distances.argsort(axis=1, kind="stable").argsort(axis=1)
        top_k = Matches(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        n_visited = 0
        while True:
            in_radius = (
                leaf_distances <= self._projection.reach(queries, min_scores)[:, None]
            )
            should_visit = (
                in_radius & (leaf_rank >= n_visited) & (leaf_rank <= 2 * n_visited)
            )
            if not should_visit.any():
                return top_k
            thresholds = min_scores - tolerance
            leaf_matches = [
                self._verify(
                    self._tree.leaves[leaf],
                    np.flatnonzero(should_visit[:, leaf]),
                    ids,
                    queries,
                    thresholds,
                    k,
                )
                for leaf in np.flatnonzero(should_visit.any(axis=0))
            ]
            top_k = Matches.best([top_k, *leaf_matches], k)
            queries_with_k = np.flatnonzero(
                np.bincount(top_k.query, minlength=len(queries)) == k
            )
            min_scores[queries_with_k] = np.maximum(
                min_scores[queries_with_k],
                top_k.score[np.searchsorted(top_k.query, queries_with_k) + k - 1],
            )
            n_visited = 2 * n_visited + 1

    def _verify(
        self,
        leaf_rows: np.ndarray,
        query_rows: np.ndarray,
        ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ) -> Matches:
        self.n_verified += len(query_rows) * len(leaf_rows)
        query_idx, point_idx = np.nonzero(
            queries[query_rows] @ self._vectors[leaf_rows].T
            >= thresholds[query_rows, None]
        )
        is_not_self = ids[query_rows[query_idx]] != self._ids[leaf_rows[point_idx]]
        query_idx = query_rows[query_idx[is_not_self]]
        point_idx = leaf_rows[point_idx[is_not_self]]
        # Rescore each pair: matrix multiplication rounding depends on row position, but identical vectors must tie.
        scores = np.zeros(len(query_idx))
        for start in range(0, len(query_idx), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            scores[batch] = (
                queries[query_idx[batch]] * self._vectors[point_idx[batch]]
            ).sum(axis=1)
        return Matches.best([Matches(query_idx, self._ids[point_idx], scores)], k)


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the chi-squared quantile for ``dof`` degrees of freedom, or infinity if ``probability`` is 1."""
    if probability >= 1:
        return math.inf
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_squared_tail(middle, dof) > 1 - probability
            else (low, middle)
        )
    return high


def _chi_squared_tail(value: float, dof: int) -> float:
    half = value / 2
    powers = np.arange(dof % 2 / 2, dof / 2)
    series = sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return series + dof % 2 * math.erfc(math.sqrt(half))


def _safe_norms(queries: np.ndarray) -> np.ndarray:
    """Return L2 norms with 0 replaced by 1 for safe division. A zero vector scores 0 regardless of the divisor."""
    norms = np.linalg.norm(queries, axis=1)
    return np.where(norms > 0, norms, 1.0)
