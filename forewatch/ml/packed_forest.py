"""A fitted forest stored as flat arrays, far smaller and faster to transfer than node objects."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.ml.base import with_score
from forewatch.ml.growing import TREE_SCHEMA, to_dense_matrix
from forewatch.ml.trees import DecisionTree, ForestScorer

_NODE_SCHEMA = (
    "tree long, node long, feature int, threshold double, left int, right int, value double,"
    " n_rows long"
)
# The driver holds several copies of collected data, so load the forest one partition at a time.
_LOAD_PARTITIONS = 16


class PackedForest(Model, MLWritable, MLReadable):
    """An ensemble of serialised trees whose score is the mean of their predicted probabilities."""

    def __init__(self, features: Sequence[str], packed_trees: Sequence[bytes]):
        super().__init__()
        self.features = list(features)
        self.packed_trees = list(packed_trees)
        self._broadcasts: dict[str, Broadcast] = {}

    def trees(self) -> Iterator[DecisionTree]:
        """Iterate over the trees, deserialising them lazily."""
        return map(DecisionTree.unpacked, self.packed_trees)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per `tree`, with its serialised bytes in `packed`."""
        broadcast_trees = self._shared(spark)

        def emit_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tree_id in _iter_ids(batches):
                yield pa.record_batch(
                    {"tree": [tree_id], "packed": [broadcast_trees.value[tree_id]]}
                )

        return spark.range(len(self.packed_trees)).mapInArrow(emit_trees, TREE_SCHEMA)

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per `tree` and `node`. Leaves have -1 as their feature and children."""
        broadcast_trees = self._shared(spark)

        def emit_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tree_id in _iter_ids(batches):
                tree = DecisionTree.unpacked(broadcast_trees.value[tree_id])
                node_ids = np.arange(len(tree.left))
                is_leaf = tree.left == node_ids
                columns = {
                    "tree": np.full_like(node_ids, tree_id),
                    "node": node_ids,
                    "feature": np.where(is_leaf, -1, tree.feature),
                    "threshold": pa.array(tree.threshold, mask=is_leaf),
                    "left": np.where(is_leaf, -1, tree.left),
                    "right": np.where(is_leaf, -1, tree.left + 1),
                    "value": tree.value,
                    "n_rows": tree.n_rows,
                }
                yield pa.record_batch(columns)

        return spark.range(len(self.packed_trees)).mapInArrow(emit_nodes, _NODE_SCHEMA)

    def importances(self) -> dict[str, float]:
        """Return each feature's mean decrease in Gini impurity, normalised to sum to 1."""
        tree_gains = (
            DecisionTree.part(packed, "gains") for packed in self.packed_trees
        )
        mean = np.mean([gains / (gains.sum() or 1) for gains in tree_gains], axis=0)
        return dict(
            zip(self.features, (mean / (mean.sum() or 1)).tolist(), strict=True)
        )

    def write(self) -> MLWriter:
        """Return a writer that saves the trees as a Parquet table."""
        return _PackedForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader for models saved with `write`."""
        return _PackedForestReader()

    def _shared(self, spark: SparkSession) -> Broadcast:
        sc = spark.sparkContext
        if sc.applicationId not in self._broadcasts:
            self._broadcasts[sc.applicationId] = sc.broadcast(self.packed_trees)
        return self._broadcasts[sc.applicationId]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        broadcast_trees = self._shared(dataset.sparkSession)
        n_features = len(self.features)

        @F.arrow_udf("double")
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = None
            for batch in batches:
                scorer = scorer or ForestScorer(broadcast_trees.value, n_features)
                yield pa.array(scorer.mean(to_dense_matrix(batch, n_features)))

        return with_score(dataset, predict_proba(feature_array(self.features)))


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the feature columns into a single array of doubles."""
    return F.array(*(F.col(name).cast("double") for name in features))


def _iter_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[int]:
    return (tree_id for batch in batches for tree_id in batch["id"].to_pylist())


class _PackedForestWriter(MLWriter):
    def __init__(self, model: PackedForest):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        model, spark = self._model, self.sparkSession
        metadata = {"features": model.features}
        DefaultParamsWriter.saveMetadata(model, path, spark, extraMetadata=metadata)
        model.to_table(spark).write.parquet(f"{path}/trees")


class _PackedForestReader(MLReader):
    def load(self, path: str) -> PackedForest:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        trees_df = self.sparkSession.read.schema(TREE_SCHEMA).parquet(f"{path}/trees")
        rows = trees_df.repartition(_LOAD_PARTITIONS).toLocalIterator()
        return PackedForest(
            metadata["features"], [bytes(packed) for _, packed in sorted(rows)]
        )
