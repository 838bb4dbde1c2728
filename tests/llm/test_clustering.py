"""Tests for k-means clustering, checked against a brute-force nearest-centroid search."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forewatch.llm.clustering import assign_clusters, cluster_vectors
from forewatch.llm.clustering.nearest import nearest_centroids
from forewatch.sources.literal import create_local_df
from tests.llm.corpus import with_conflicting_columns


def pairwise_squared_distances(vectors, centroids):
    return ((vectors[:, None] - centroids) ** 2).sum(axis=2)


def reference_kmeans(rows, n_clusters, n_iterations, seed):
    """Return the final centroids and each row's (id, cluster, squared distance)."""

    def sampling_key(row):
        digest = (
            "z"
            if row[0] is None
            else hashlib.sha256(b"%d:%d" % (seed, row[0])).hexdigest()
        )
        return digest, row[1]

    vectors = np.array([vector for _, vector in rows])
    centroids = np.array(
        [vector for _, vector in sorted(rows, key=sampling_key)[:n_clusters]]
    )
    for _ in range(n_iterations):
        assignments = pairwise_squared_distances(vectors, centroids).argmin(axis=1)
        for cluster_id in set(assignments):
            members = vectors[assignments == cluster_id]
            centroids[cluster_id] = members.sum(axis=0) // len(members)
    distances = pairwise_squared_distances(vectors, centroids)
    return centroids, [
        (vec_id, d.argmin(), d.min()) for (vec_id, _), d in zip(rows, distances)
    ]


def table(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<long>")
    )


@settings(deadline=None)
@given(
    st.integers(0, 1_000),
    st.integers(1, 9),
    st.sampled_from([1, 3, 200, 10**8]),
    st.sampled_from([0, -(10**8), 3 * 10**8]),
)
def test_search_is_exact_with_ties_and_large_components(
    seed, dimensions, spread, centre
):
    rng = np.random.default_rng(seed)
    points = centre + rng.integers(-spread, spread + 1, (80, dimensions))
    centroids = points[rng.integers(0, 80, 1 + seed % 20)]
    actual = nearest_centroids(points, centroids)
    distances = pairwise_squared_distances(points, centroids)
    assert actual.cluster.tolist() == distances.argmin(axis=1).tolist()
    assert actual.distance.tolist() == distances.min(axis=1).tolist()


@pytest.mark.parametrize(
    "direction", [[1] * 8, [1, -1] * 4], ids=["means", "deviations"]
)
def test_each_bound_prunes_most_distance_computations(direction):
    rng = np.random.default_rng(0)
    centroids = 50 * rng.permutation(64)[:, None] * direction + rng.integers(
        -2, 3, (64, 8)
    )
    vectors = centroids.repeat(10, axis=0) + rng.integers(-5, 6, (640, 8))
    assert nearest_centroids(vectors, centroids).n_compared < 0.1 * 640 * 64


def test_rejects_vector_that_could_overflow():
    with pytest.raises(ValueError, match="overflow"):
        nearest_centroids(np.array([[2**40, 0]]), np.array([[0, 0]]))


@pytest.mark.parametrize(("n_clusters", "rounds"), [(7, 4), (3, 0), (500, 2)])
def test_matches_reference_kmeans_with_edge_case_rows(spark, n_clusters, rounds):
    points = np.random.default_rng(1).integers(-9, 6, (200, 3)).tolist()
    rows = [*enumerate(points), *((n, [-1, -1, -2]) for n in range(200, 300))]
    rows += [rows[0], (0, [4, 4, 4]), (None, [0, 0, 0]), (None, [0, 0, 1])]
    invalid_rows = [
        (-1, None),
        (-2, []),
        (-3, [1, None, 1]),
        (-4, [1, 2]),
        (-5, [1, 2, 3, 4]),
    ]
    vectors_df = table(spark, rows + invalid_rows).repartition(5)
    actual = cluster_vectors(vectors_df, 3, n_clusters, rounds, seed=2)

    centroids, members = reference_kmeans(rows, n_clusters, rounds, seed=2)
    assert actual.centroids.tolist() == centroids.tolist()
    assert Counter(map(tuple, actual.members.collect())) == Counter(members)
    assert Counter(
        map(tuple, assign_clusters(vectors_df, centroids).collect())
    ) == Counter(members)
    for row in actual.clusters().collect():
        distances = [
            distance for _, cluster, distance in members if cluster == row.cluster
        ]
        assert row[1:] == (
            len(distances),
            sum(distances),
            centroids[row.cluster].tolist(),
        )


def test_empty_input_has_no_clusters(spark):
    actual = cluster_vectors(table(spark, []), 3, 4)
    assert (
        len(actual.centroids),
        actual.members.count(),
        actual.clusters().count(),
    ) == (0, 0, 0)


def test_rejects_non_integer_vectors(spark):
    with pytest.raises(ValueError, match="integers"):
        cluster_vectors(
            create_local_df(spark, [], "vec_id long, embedding array<float>"), 3, 4
        )
