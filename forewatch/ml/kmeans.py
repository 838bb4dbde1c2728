"""K-means for small k and low-dimensional data, with many initialisations sharing each pass.

A single run often ends in a poor local optimum, and MLlib would fit the runs sequentially.
"""

import json
import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class KMeansResult(NamedTuple):
    """Clusters in descending order of size. Points are assigned to the nearest of `centres`."""

    inertia: float
    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    def group(self, point: Column) -> Column:
        """Return the zero-based index of the point's cluster."""
        return _nearest(_squared_distances(point, self.centres[None], F.lit(0)))

    def distance(self, point: Column) -> Column:
        """Return the Euclidean distance from the point to the mean of its cluster."""
        return F.sqrt(
            _squared_distances(point, self.means[None], F.lit(0))[self.group(point)]
        )


def fit_kmeans(
    points_df: DataFrame,
    id_cols: Sequence[str],
    n_clusters: int,
    n_init: int = 32,
    max_iter: int = 30,
    tolerance: float = 1e-3,
) -> KMeansResult | None:
    """Cluster all rows by the array column `point` into `n_clusters` non-empty clusters.

    Returns fewer clusters if there are too few distinct points, and None for empty input. Runs
    are initialised with k-means++, using hashes of `id_cols` for randomness. A run continues while
    an iteration lowers its inertia by more than the relative `tolerance`. `points_df` is scanned
    once per iteration.
    """
    if min(n_clusters, n_init, max_iter) < 1:
        raise ValueError("need a group, a start and a round")
    centres = _init_centres(points_df, id_cols, n_clusters, n_init)
    best = None
    for _ in range(max_iter):
        if not len(centres):
            break
        sizes, means, costs = _compute_cluster_stats(points_df, centres)
        improvements = (sizes * ((means - centres) ** 2).sum(axis=2)).sum(axis=1)
        inertias = costs - improvements
        all_nonempty = sizes.all(axis=1)
        for run in np.flatnonzero(all_nonempty):
            if best is None or inertias[run] < best.inertia:
                order = run, np.argsort(-sizes[run], kind="stable")
                best = KMeansResult(
                    inertias[run], centres[order], means[order], sizes[order]
                )
        centres = means[all_nonempty & (improvements > tolerance * costs)]
    return best


def _init_centres(
    points_df: DataFrame, id_cols: Sequence[str], n_clusters: int, n_init: int
) -> np.ndarray:
    """Sample initial centres with k-means++, indexed by run and cluster.

    Each point is weighted by its squared distance to the nearest centre selected so far.
    """
    runs_df = _replicate_per_run(points_df, n_init)
    selected = []
    for step in range(n_clusters):
        weight = F.lit(1.0)
        if selected:
            centres = np.stack(selected, axis=1)
            weight = F.array_min(
                _squared_distances(F.col("point"), centres, F.col("run"))
            )
        uniform = (
            F.shiftrightunsigned(F.xxhash64(*id_cols, "run", F.lit(step)), 11) + 1
        ) / 2**53
        # Weighted sampling: an exponential variate is the minimum with probability proportional
        # to its rate.
        sample = F.min_by("point", F.try_divide(-F.ln(uniform), weight))
        new_centres = [
            point for _, point in sorted(runs_df.groupBy("run").agg(sample).collect())
        ]
        if not new_centres or None in new_centres:
            break
        selected.append(new_centres)
    return np.stack(selected, axis=1) if selected else np.empty(0)


def _compute_cluster_stats(
    points_df: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's cluster sizes, cluster means and sum of squared distances to centres."""
    n_runs, n_clusters, n_dims = centres.shape
    point = F.col("point")
    distances = F.col("distances")
    runs_df = _replicate_per_run(points_df, n_runs)
    distances_df = runs_df.withColumn(
        "distances", _squared_distances(point, centres, F.col("run"))
    )
    stats_df = distances_df.groupBy("run", _nearest(distances)).agg(
        F.count("*"),
        F.sum(F.array_min(distances)),
        *(F.avg(point[i]) for i in range(n_dims))
    )
    sizes = np.zeros((n_runs, n_clusters), int)
    means = centres.copy()
    costs = np.zeros(n_runs)
    for run, cluster, size, cost, *mean in sorted(stats_df.collect()):
        sizes[run, cluster], means[run, cluster] = size, mean
        costs[run] += cost
    return sizes, means, costs


def _replicate_per_run(points_df: DataFrame, n_runs: int) -> DataFrame:
    return points_df.withColumn(
        "run", F.explode(F.lit(np.arange(n_runs, dtype=np.int32)))
    )


def _squared_distances(point: Column, centres: np.ndarray, run: Column) -> Column:
    """Return the squared distances from the point to each centre of the given run.

    The centres are passed as a single literal so that iterations reuse the generated code.
    """
    _, n_clusters, n_dims = centres.shape
    coords = F.from_json(F.lit(json.dumps(centres.ravel().tolist())), "array<double>")

    def squared_distance(cluster: int) -> Column:
        diffs = [
            point[i] - coords[(run * n_clusters + cluster) * n_dims + i]
            for i in range(n_dims)
        ]
        return reduce(operator.add, (diff * diff for diff in diffs))

    return F.array(*map(squared_distance, range(n_clusters)))


def _nearest(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
