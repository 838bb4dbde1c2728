"""End-to-end pipeline: window the readings, extract features, train and evaluate a model."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from forewatch.functions.scores import DEFAULT_THRESHOLD, validate_thresholds
from forewatch.ml.forest import DEFAULT_FOREST, ForestSettings
from forewatch.ml.training import (
    MODEL_TYPE_KEYS,
    TrainedModel,
    TrainingSet,
    validate_model_type,
    train,
)
from forewatch.operators.features import make_feature_function, feature_names
from forewatch.operators.metrics import (
    QUALITY_COLUMNS,
    chosen_and_default_threshold_tables,
    threshold_table,
)
from forewatch.operators.series import (
    Series,
    incident_rate,
    intake,
    series_lengths,
    short_series,
)
from forewatch.operators.splits import (
    DEFAULT_TEST_FRACTION,
    validate_test_fraction,
    split_by_time,
)
from forewatch.operators.windows import label_balance, labelled_windows
from forewatch.sources.scratch import materialize
from forewatch.spec import SeriesSpec


@dataclass(frozen=True)
class EarlyWarning:
    """A trained model with its input series, series lengths and alert threshold."""

    series: Series
    lengths: DataFrame
    model: TrainedModel
    threshold: float

    def quality(self) -> DataFrame:
        """Return one row with the metrics and alert breakdown at the configured threshold."""
        return self._presented(self._measured[0])

    def threshold_comparison(
        self, thresholds: Sequence[float] | None = None
    ) -> DataFrame:
        """Return quality metrics per threshold (0.1 to 0.9 by default), in ascending order."""
        if thresholds is None:
            return self._presented(self._measured[1])
        return self._presented(
            threshold_table(self.model.points, MODEL_TYPE_KEYS, thresholds)
        )

    def input_reports(self) -> dict[str, DataFrame]:
        """Return input reports: too-short series, row count and incident rate, class balance."""
        return {
            "short_series": short_series(self.series, self.lengths),
            "incident_rate": incident_rate(self.lengths),
            "class_balance": label_balance(self.model.data.windows),
        }

    @cached_property
    def _measured(self) -> tuple[DataFrame, DataFrame]:
        return chosen_and_default_threshold_tables(
            self.model.points, MODEL_TYPE_KEYS, self.threshold
        )

    def _presented(self, metrics_df: DataFrame) -> DataFrame:
        columns = ["threshold", "n_train", "n_test", *QUALITY_COLUMNS]
        report_df = self.model.data.with_sizes(metrics_df).select(columns)
        return report_df.repartition(1).sortWithinPartitions("threshold")


def train_model(
    readings: DataFrame,
    spec: SeriesSpec,
    model_type: str = "rf",
    test_fraction: float = DEFAULT_TEST_FRACTION,
    forest: ForestSettings = DEFAULT_FOREST,
) -> TrainedModel:
    """Train a model on `readings` and return it with both splits, split indices and scores."""
    spec.validate(readings)
    validate_model_type(model_type)
    validate_test_fraction(test_fraction)
    return train(
        TrainingSet.of_series(intake(readings, spec), test_fraction), model_type, forest
    )


def train_from_features(
    features_df: DataFrame,
    keys: Sequence[str] = (),
    model_type: str = "rf",
    test_fraction: float = DEFAULT_TEST_FRACTION,
    forest: ForestSettings = DEFAULT_FOREST,
    feature_cols: Sequence[str] | None = None,
) -> TrainedModel:
    """Train a model on a precomputed feature table, which need not be sorted.

    The table must contain `keys`, `window_idx` and `label`. `feature_cols` defaults to the
    columns named like `sensor__statistic`.
    """
    validate_model_type(model_type)
    validate_test_fraction(test_fraction)
    feature_cols = (
        [name for name in features_df.columns if "__" in name]
        if feature_cols is None
        else feature_cols
    )
    missing_cols = {*keys, "window_idx", "label", *feature_cols} - set(
        features_df.columns
    )
    if missing_cols or not feature_cols:
        raise ValueError(
            f"the feature table lacks {', '.join(sorted(missing_cols)) or 'features'}"
        )
    return train(
        TrainingSet.of_table(features_df, feature_cols, keys, test_fraction),
        model_type,
        forest,
    )


def run_early_warning(
    readings: DataFrame,
    spec: SeriesSpec,
    model_type: str = "rf",
    test_fraction: float = DEFAULT_TEST_FRACTION,
    threshold: float = DEFAULT_THRESHOLD,
    forest: ForestSettings = DEFAULT_FOREST,
) -> EarlyWarning:
    """Train on the earlier windows of `readings` and hold out the later ones.

    `spec` defines the columns, window size and horizon. All arguments are validated before any
    data is read. Single-class training data is also rejected.
    """
    spec.validate(readings)
    validate_model_type(model_type)
    validate_test_fraction(test_fraction)
    validate_thresholds(threshold)

    # Derive windows and series lengths from one materialized table to scan the readings only once.
    series = intake(readings, spec)
    labelled_df = labelled_windows(
        series, make_feature_function(spec.sensors), every_row=True
    )
    materialized_df = materialize(split_by_time(labelled_df, test_fraction))
    windows_df = materialized_df.filter("is_window").drop("is_window", "flag")
    training_set = TrainingSet(windows_df, feature_names(spec.sensors), spec.keys)
    lengths_df = series_lengths(materialized_df, replace(spec, label="flag"))
    return EarlyWarning(
        series, lengths_df, train(training_set, model_type, forest), threshold
    )
