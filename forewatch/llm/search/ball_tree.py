"""Batched branch-and-bound maximum inner product search on a ball tree (Ram and Gray, 2012)."""

from typing import NamedTuple

import numpy as np

# Pad bounds by this fraction of the maximum possible score to absorb floating-point error.
_SLACK = 1e-9
_EXACT_IN_DOUBLES = 2.0**52
_LARGEST_SCORE = np.iinfo(np.int64).max


class Ball(NamedTuple):
    """A tree node. Vectors at indices `members` lie within `radius` of `centre`.

    Leaf nodes have no children.
    """

    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: tuple["Ball", ...]


def build_tree(
    vectors: np.ndarray, leaf_size: int, indices: np.ndarray | None = None
) -> Ball:
    """Build a ball tree by recursive median splits along the axis between two distant pivots."""
    indices = np.arange(len(vectors)) if indices is None else indices
    points = vectors[indices].astype(float)
    centre = points.mean(axis=0)
    distances = np.linalg.norm(points - centre, axis=1)
    radius = distances.max() + _SLACK * (distances.max() + np.linalg.norm(centre))
    if len(indices) <= leaf_size:
        return Ball(centre, radius, indices, ())
    pivot_a = points[distances.argmax()]
    pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
    halves = np.array_split(indices[np.argsort(points @ (pivot_b - pivot_a))], 2)
    return Ball(
        centre,
        radius,
        indices,
        tuple(build_tree(vectors, leaf_size, h) for h in halves),
    )


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the query-by-vector score matrix. Integer scores are exact and saturate at 64 bits."""
    if queries.dtype.kind == "f":
        return queries @ vectors.T
    float_queries = queries.astype(float)
    float_vectors = vectors.astype(float)
    if _is_exact_in_float64(float_queries, float_vectors):
        return (float_queries @ float_vectors.T).astype(np.int64)
    exact_scores = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact_scores, -_LARGEST_SCORE, _LARGEST_SCORE).astype(np.int64)


def _is_exact_in_float64(queries: np.ndarray, vectors: np.ndarray) -> bool:
    """Check whether these integer vectors are small enough for exact float64 inner products."""
    score_bound = np.abs(queries).sum(axis=1).max(initial=0) * np.abs(vectors).max(
        initial=0
    )
    return score_bound < _EXACT_IN_DOUBLES


class TopKSearch:
    """Find each query's top `k` vectors, storing indices in `found` (-1 if none) and `scores`.

    Ties are broken by lowest index. Each query excludes the vector indices in the half-open range
    from `excluded_ranges[0]` to `excluded_ranges[1]`. A node is pruned if its upper bound is below
    the query's current k-th score or its entry in `min_scores`, the k-th score already known from
    other shards.
    """

    def __init__(
        self,
        queries: np.ndarray,
        excluded_ranges: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ):
        self._queries = queries
        self._own = excluded_ranges
        self._floor = min_scores
        self._directions = queries.astype(float)
        self._norms = np.linalg.norm(self._directions, axis=1)
        self._lowest = -np.inf if queries.dtype.kind == "f" else -_LARGEST_SCORE - 1
        self.scores = np.full((len(queries), k), self._lowest, queries.dtype)
        self.found = np.full((len(queries), k), -1)

    def run(self, vectors: np.ndarray, root: Ball) -> None:
        """Search the ball tree built over `vectors`."""
        query_idx = np.arange(len(self._queries))
        float_vectors = vectors.astype(float)
        # Check once for the whole tree to avoid a check and two casts at every leaf.
        if _is_exact_in_float64(self._directions, float_vectors):
            vectors = float_vectors
        self._visit(vectors, root, query_idx, self._bounds(root, query_idx))

    def _bounds(self, node: Ball, query_idx: np.ndarray) -> np.ndarray:
        float_queries = self._directions.take(query_idx, axis=0)
        return float_queries @ node.centre + self._norms[query_idx] * node.radius

    def _needed(self, query_idx: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[query_idx, -1], self._floor[query_idx])

    def _visit(
        self, vectors: np.ndarray, node: Ball, query_idx: np.ndarray, bounds: np.ndarray
    ) -> None:
        query_idx = query_idx[~(bounds < self._needed(query_idx))]
        if not len(query_idx):
            return
        if not node.children:
            self._scan(vectors, node.members, query_idx)
            return
        left, right = node.children
        left_bounds = self._bounds(left, query_idx)
        right_bounds = self._bounds(right, query_idx)
        # Each query visits the child with the higher upper bound first.
        left_first = left_bounds >= right_bounds
        self._visit(vectors, left, query_idx[left_first], left_bounds[left_first])
        self._visit(vectors, right, query_idx, right_bounds)
        self._visit(vectors, left, query_idx[~left_first], left_bounds[~left_first])

    def _scan(
        self, vectors: np.ndarray, leaf_idx: np.ndarray, query_idx: np.ndarray
    ) -> None:
        queries = self._directions if vectors.dtype.kind == "f" else self._queries
        scores = inner_products(queries.take(query_idx, axis=0), vectors[leaf_idx])
        eligible = scores >= self._needed(query_idx)[:, None]
        active_rows = np.flatnonzero(eligible.any(axis=1))
        if not len(active_rows):
            return
        query_idx, scores = query_idx[active_rows], scores[active_rows].astype(
            self.scores.dtype
        )
        excluded = (self._own[0, query_idx, None] <= leaf_idx) & (
            leaf_idx < self._own[1, query_idx, None]
        )
        eligible = eligible[active_rows] & ~excluded
        # Few vectors in a leaf are eligible for any given query, so sort only those.
        shortlist = np.argsort(~eligible, axis=1, kind="stable")[
            :, : eligible.sum(axis=1).max()
        ]
        scores, eligible = (
            np.take_along_axis(arr, shortlist, axis=1) for arr in (scores, eligible)
        )

        scores = np.hstack(
            [self.scores[query_idx], np.where(eligible, scores, self._lowest)]
        )
        indices = np.hstack(
            [self.found[query_idx], np.where(eligible, leaf_idx[shortlist], -1)]
        )
        top_k = np.lexsort((-indices, scores))[:, : -self.found.shape[1] - 1 : -1]
        self.scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)
        self.found[query_idx] = np.take_along_axis(indices, top_k, axis=1)
