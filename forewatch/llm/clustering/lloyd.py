"""Lloyd's algorithm: each task assigns its vectors, and only per-cluster sums are shuffled."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType

from forewatch.functions.arrow import to_matrix
from forewatch.functions.numeric import BIG_COUNT_TYPE
from forewatch.llm.clustering.nearest import nearest_centroids
from forewatch.llm.support.batches import Batches, run_start_mask
from forewatch.sources.scratch import materialize


@dataclass(frozen=True)
class Clustering:
    """Centroids indexed by cluster, and each vector's id, `cluster` and squared `distance`."""

    centroids: np.ndarray
    members: DataFrame

    def clusters(self) -> DataFrame:
        """Return each non-empty `cluster` with its `size`, `cluster_inertia` and `centroid`.

        The inertia is the sum of the members' squared distances, or null on 64-bit overflow.
        """
        centroid_columns = {
            "cluster": np.arange(len(self.centroids), dtype=np.int32),
            "centroid": pa.array(self.centroids.tolist(), pa.list_(pa.int64())),
        }
        centroids = self.members.sparkSession.createDataFrame(
            pa.table(centroid_columns)
        )
        totals = self.members.groupBy("cluster").agg(
            F.count("*").alias("size"), F.try_sum("distance").alias("cluster_inertia")
        )
        return totals.join(F.broadcast(centroids), "cluster")


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    n_clusters: int,
    rounds: int = 10,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Clustering:
    """Cluster all integer vectors of length `dimensions` by squared Euclidean distance.

    The initial centroids are the vectors with the smallest SHA-256 of `<seed>:<id>`, in that order.
    Each round assigns every vector to its nearest centroid, breaking ties by lowest index, and
    updates each non-empty cluster's centroid to the floor of its mean. A final assignment follows.

    Vectors that are null, contain a null or have the wrong length are skipped; a norm above
    `MAX_NORM` raises an error. Duplicate rows each count. During initialisation, equal ids are
    ordered by vector and null ids sort last. With fewer vectors than clusters there is one centroid
    per vector, and empty input gives none. Other columns are ignored.
    """
    if min(dimensions, n_clusters) < 1 or rounds < 0:
        raise ValueError(
            "need a dimension, a cluster, and rounds that are not negative"
        )
    valid_vectors = materialize(
        _filter_valid_vectors(vectors, dimensions, id_column, vector_column)
    )
    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    hashed_vectors = valid_vectors.select(id_hash.alias("draw"), "vector")
    initial_rows = hashed_vectors.orderBy(F.asc_nulls_last("draw"), "vector").take(
        n_clusters
    )
    centroids = np.array([row.vector for row in initial_rows], np.int64).reshape(
        -1, dimensions
    )
    for _ in range(rounds):
        centroids, prev_centroids = (
            _update_centroids(valid_vectors, centroids),
            centroids,
        )
        if np.array_equal(centroids, prev_centroids):
            break
    members = assign_clusters(
        valid_vectors, centroids, "id", "vector"
    ).withColumnRenamed("id", id_column)
    return Clustering(centroids, materialize(members))


def assign_clusters(
    vectors: DataFrame,
    centroids: np.ndarray,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each valid vector's id, nearest `cluster` and squared `distance` without a shuffle."""

    def assign_batches(batches: Batches) -> Batches:
        for batch in batches:
            nearest = nearest_centroids(
                to_matrix(batch["vector"], centroids.shape[1]), centroids
            )
            columns = {
                "id": batch["id"],
                "cluster": nearest.cluster,
                "distance": nearest.distance,
            }
            yield pa.record_batch(columns)

    valid_vectors = _filter_valid_vectors(
        vectors, centroids.shape[1], id_column, vector_column
    )
    schema = f"id {valid_vectors.schema['id'].dataType.simpleString()}, cluster int, distance long"
    return valid_vectors.mapInArrow(assign_batches, schema).withColumnRenamed(
        "id", id_column
    )


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int, id_column: str, vector_column: str
) -> DataFrame:
    data_type = vectors.schema[vector_column].dataType
    if not (
        isinstance(data_type, ArrayType)
        and isinstance(data_type.elementType, IntegralType)
    ):
        raise ValueError(
            f"{vector_column} must hold arrays of integers; scale and round it first"
        )
    # The explode stops the optimiser from recomputing a derived vector for each filter predicate.
    vector_expr = F.explode(F.array(F.col(vector_column).cast("array<long>")))
    rows = vectors.select(F.col(id_column).alias("id"), vector_expr.alias("vector"))
    return rows.filter((F.size("vector") == dimensions) & ~F.exists("vector", F.isnull))


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one iteration, collecting only each cluster's component sums and size to the driver."""
    partial_sums = vectors.select("vector").mapInArrow(
        partial(_sums, centroids), "cell long, n long"
    )
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for flat_index, total in (
        partial_sums.groupBy("cell")
        .agg(F.sum(F.col("n").cast(BIG_COUNT_TYPE)))
        .collect()
    ):
        sums.flat[flat_index] = int(total)
    sizes = sums[:, -1:]
    return np.where(sizes > 0, sums[:, :-1] // np.maximum(sizes, 1), centroids).astype(
        np.int64
    )


def _sums(centroids: np.ndarray, batches: Batches) -> Batches:
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for batch in batches:
        vectors = to_matrix(batch["vector"], centroids.shape[1])
        cluster_ids = nearest_centroids(vectors, centroids).cluster
        order = np.argsort(cluster_ids)
        run_starts = np.flatnonzero(run_start_mask(cluster_ids[order]))
        sums[cluster_ids[order[run_starts]], :-1] += np.add.reduceat(
            vectors[order], run_starts
        )
        sums[:, -1] += np.bincount(cluster_ids, minlength=len(sums))
    yield pa.record_batch({"cell": np.flatnonzero(sums), "n": sums[sums != 0]})
