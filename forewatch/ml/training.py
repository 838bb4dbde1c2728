"""Split by time, fit on the earlier windows and score the later ones."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.ml.forest import (
    DEFAULT_FOREST,
    BalancedForest,
    ForestModel,
    ForestSettings,
)
from forewatch.ml.logistic import BalancedLogisticRegression
from forewatch.ml.packed_forest import PackedForest
from forewatch.ml.scaling import ImputeAndScale
from forewatch.operators.features import (
    feature_names,
    scoring_features,
    window_features,
)
from forewatch.operators.metrics import holdout_metrics, per_class_metrics
from forewatch.operators.ordered import OrderedRows
from forewatch.operators.ranking import operating_points
from forewatch.operators.series import Series, latest_window_rows
from forewatch.operators.splits import (
    DEFAULT_TEST_FRACTION,
    is_test,
    is_training,
    split_by_time,
    split_positions,
)
from forewatch.sources.files import FileSystem
from forewatch.sources.literal import create_local_df
from forewatch.sources.scratch import materialize
from forewatch.spec import SeriesSpec

MODEL_TYPE_KEYS = ("model_type",)


def validate_model_type(model_type: str) -> None:
    """Raise ValueError unless `model_type` is `rf` (random forest) or `lr` (logistic model)."""
    if model_type not in ("rf", "lr"):
        raise ValueError(f"model type must be 'rf' or 'lr', not {model_type!r}")


def build_pipeline(
    model_type: str,
    features: Sequence[str],
    forest_settings: ForestSettings = DEFAULT_FOREST,
) -> Pipeline:
    """Build an unfitted pipeline for imputation, scaling and classification."""
    validate_model_type(model_type)
    if model_type == "lr":
        return Pipeline(stages=[BalancedLogisticRegression(features)])
    return Pipeline(
        stages=[ImputeAndScale(features), BalancedForest(features, forest_settings)]
    )


@dataclass(frozen=True)
class TrainingSet:
    """Windows with a chronological train/test split, and their feature and key column names."""

    windows: DataFrame
    features: Sequence[str]
    keys: Sequence[str]

    @classmethod
    def of(
        cls,
        windows_df: DataFrame,
        features: Sequence[str],
        keys: Sequence[str],
        test_fraction: float = DEFAULT_TEST_FRACTION,
        *,
        store: bool = True,
    ) -> Self:
        """Split and materialize labelled windows with arbitrary feature columns.

        If `store` is False, they are recomputed on each use, which suits wide windows of raw
        values.
        """
        split_df = split_by_time(windows_df, test_fraction)
        return cls(materialize(split_df) if store else split_df, features, keys)

    @classmethod
    def of_series(
        cls, series: Series, test_fraction: float = DEFAULT_TEST_FRACTION
    ) -> Self:
        """Build a training set from the default window features of a series."""
        spec = series.spec
        windows_df = window_features(series)
        return cls.of(windows_df, feature_names(spec.sensors), spec.keys, test_fraction)

    @classmethod
    def of_table(
        cls,
        windows_df: DataFrame,
        features: Sequence[str],
        keys: Sequence[str],
        test_fraction: float = DEFAULT_TEST_FRACTION,
    ) -> Self:
        """Build a training set from stored windows, first counted and ranked by `window_idx`."""
        ranked_df = (
            OrderedRows.of(windows_df.drop("n_windows"), keys, ["window_idx"])
            .numbered()
            .rows()
        )
        counted_df = ranked_df.withColumnRenamed("n_rows", "n_windows")
        split_df = split_by_time(counted_df, test_fraction, position="pos").drop("pos")
        return cls(materialize(split_df), features, keys)

    @property
    def train(self) -> DataFrame:
        """The training split: the earlier windows of each series."""
        return self.windows.filter(is_training())

    @property
    def test(self) -> DataFrame:
        """The test split: the later windows of each series."""
        return self.windows.filter(is_test())

    def split_positions(self) -> DataFrame:
        """Return the train/test split position of each series."""
        return split_positions(self.windows, self.keys)

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The window counts `n_train`, `n_test` and `n_test_positive`."""
        counts_df = self.windows.agg(
            F.count_if(is_training()).alias("n_train"),
            F.count_if(is_test()).alias("n_test"),
            F.count_if(is_test() & (F.col("label") == 1)).alias("n_test_positive"),
        )
        return counts_df.first().asDict()

    def with_sizes(self, df: DataFrame) -> DataFrame:
        """Add the counts in `sizes` as literal columns."""
        return df.withColumns(
            {name: F.lit(n).cast("long") for name, n in self.sizes.items()}
        )


@dataclass(frozen=True)
class TrainedModel:
    """A fitted pipeline and its training set. Test windows are scored on first use."""

    model_type: str
    pipeline: PipelineModel
    data: TrainingSet

    @cached_property
    def scored(self) -> DataFrame:
        """The test windows with `label`, `score` and `prediction`."""
        columns = [*self.data.keys, "window_idx", "label", "score", "prediction"]
        return materialize(self.pipeline.transform(self.data.test).select(columns))

    @cached_property
    def points(self) -> DataFrame:
        """The operating points of the test windows, keyed by `model_type`."""
        keyed_df = self.scored.withColumn("model_type", F.lit(self.model_type))
        return operating_points(keyed_df, MODEL_TYPE_KEYS)

    def metrics(self) -> DataFrame:
        """Return test ROC-AUC, plus precision, recall, F1 and support for the incident class."""
        return holdout_metrics(self.points, MODEL_TYPE_KEYS)

    def class_report(self) -> DataFrame:
        """Return precision, recall, F1 and support for both classes, with their averages."""
        return per_class_metrics(self.scored)

    def top_features(self, count: int = 10) -> DataFrame:
        """Return a forest's top `count` features by importance; empty for the logistic model."""
        classifier = self.pipeline.stages[-1]
        is_forest = isinstance(classifier, ForestModel | PackedForest)
        importances = classifier.importances() if is_forest else {}
        top_names = sorted(importances, key=lambda name: (-importances[name], name))[
            :count
        ]
        rows = [
            (rank, name, importances[name])
            for rank, name in enumerate(top_names, start=1)
        ]
        schema = "rank int, feature string, importance double"
        return create_local_df(self.data.windows.sparkSession, rows, schema)


def train(
    data: TrainingSet,
    model_type: str = "rf",
    forest_settings: ForestSettings = DEFAULT_FOREST,
) -> TrainedModel:
    """Fit imputation, scaling and the classifier on the training windows only."""
    pipeline = build_pipeline(model_type, data.features, forest_settings)
    return TrainedModel(model_type, pipeline.fit(data.train), data)


@dataclass(frozen=True)
class RiskModel:
    """A fitted pipeline bundled with the sensors and window size needed for scoring."""

    pipeline: PipelineModel
    spec: SeriesSpec

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to `path`, which must not already contain a model."""
        self.pipeline.save(f"{path}/pipeline")
        FileSystem(spark, path).create_text(
            path, "series.json", json.dumps(asdict(self.spec))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        spec = json.loads(FileSystem(spark, path).read_text(f"{path}/series.json"))
        return cls(PipelineModel.load(f"{path}/pipeline"), SeriesSpec(**spec))

    def newest_windows(self, readings_df: DataFrame) -> DataFrame:
        """Return the latest window's features and `n_rows` for each series that has a window."""
        is_last = F.col("n_rows") - F.col("pos") == 1
        return materialize(
            scoring_features(
                latest_window_rows(readings_df, self.spec), is_last, ["n_rows"]
            )
        )

    def current_risk(self, readings_df: DataFrame) -> DataFrame:
        """Return the `score` of the latest window of each series."""
        scored_df = self.pipeline.transform(self.newest_windows(readings_df))
        return scored_df.select(*self.spec.keys, self.spec.time, "n_rows", "score")
