"""Equal-average equal-variance nearest-neighbour search (Lee and Chen, 1994; Baek, 1997).

Each vector is reduced to its projection onto the diagonal (its scaled mean) and the norm of its
residual (its scaled standard deviation). The distance between two such pairs is a lower bound on
the distance between the vectors.
"""

from typing import NamedTuple

import numpy as np

# The squared distance between two vectors up to this norm fits in 64 bits.
MAX_NORM = 1.5e9
# Prune only when a bound is exceeded by this margin, which is far above its rounding error.
_PRUNING_TOLERANCE = 0.01


class CentroidAssignments(NamedTuple):
    """Each vector's nearest centroid and squared distance, and the number of distances computed."""

    cluster: np.ndarray
    distance: np.ndarray
    n_compared: int


def nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> CentroidAssignments:
    """Find the exact nearest centroid for each row, breaking ties by lowest index.

    Requires at least one centroid. Each vector scans the centroids by increasing difference in
    mean. It stops once the mean bound alone exceeds the best distance so far, and skips centroids
    that are pruned by the standard deviation bound.
    """
    projections, residuals = _project_onto_diagonal(vectors)
    centroid_projections, centroid_residuals = _project_onto_diagonal(centroids)
    mean_order = np.argsort(centroid_projections)
    sorted_projections = np.concatenate(
        [[-np.inf], centroid_projections[mean_order], [np.inf]]
    )
    upper = np.searchsorted(sorted_projections, projections)
    lower = upper - 1

    cluster_ids = np.zeros(len(vectors), np.int32)
    best_distance = np.full(len(vectors), np.iinfo(np.int64).max)
    active, n_compared = np.arange(len(vectors)), 0
    while len(active):
        upper_gap = sorted_projections[upper[active]] - projections[active]
        lower_gap = projections[active] - sorted_projections[lower[active]]
        gap = np.minimum(upper_gap, lower_gap)
        radius = np.sqrt(best_distance[active]) + _PRUNING_TOLERANCE
        in_range = gap <= radius
        active = active[in_range]
        use_upper = (upper_gap < lower_gap)[in_range]
        visited = mean_order[np.where(use_upper, upper[active], lower[active]) - 1]
        upper[active] += use_upper
        lower[active] -= ~use_upper

        is_candidate = (
            np.hypot(gap[in_range], residuals[active] - centroid_residuals[visited])
            <= radius[in_range]
        )
        rows = active[is_candidate]
        candidates = visited[is_candidate]
        difference = vectors[rows] - centroids[candidates]
        distance = np.einsum("ij,ij->i", difference, difference)
        is_better = (distance < best_distance[rows]) | (
            (distance == best_distance[rows]) & (candidates < cluster_ids[rows])
        )
        best_distance[rows[is_better]], cluster_ids[rows[is_better]] = (
            distance[is_better],
            candidates[is_better],
        )
        n_compared += len(rows)
    return CentroidAssignments(cluster_ids, best_distance, n_compared)


def _project_onto_diagonal(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scale = np.sqrt(vectors.shape[1])
    projections = scale * vectors.mean(axis=1)
    residuals = scale * vectors.std(axis=1)
    if (np.hypot(projections, residuals) > MAX_NORM).any():
        raise ValueError(
            f"a vector is longer than {MAX_NORM:g}, so its distances could overflow"
        )
    return projections, residuals
