"""Jobs that build labelled sliding windows, train/test splits and class weights."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from forewatch.operators.series import short_series
from forewatch.operators.splits import (
    DEFAULT_TEST_FRACTION,
    is_training,
    split_at_global_cutoff,
    split_by_time,
    with_class_weights,
)
from forewatch.operators.window_dataset import WindowDataset
from forewatch.operators.windows import (
    label_balance_by_shape,
    flattened_windows,
    label_balance,
    labels_by_horizon,
    raw_windows,
    window_labels,
)
from forewatch.plans.common import (
    CANDIDATE_HORIZONS,
    CANDIDATE_WINDOWS,
    JobOutput,
    load_asset_series,
    clears_scratch,
)
from forewatch.sources.scratch import keeps_only_result
from forewatch.sources.tables import READINGS


@clears_scratch
def window_dataset_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window: int = READINGS.window,
    horizon: int = READINGS.horizon,
) -> DataFrame:
    """Write all labelled windows of raw readings, with sensors, window and horizon as metadata."""
    output = JobOutput(spark, out_dir)
    with load_asset_series(spark, data_dir, window, horizon).cached() as series:
        windows = output.publish(
            "windows",
            raw_windows(series).drop("n_windows"),
            {"short_series": short_series(series)},
            spec=asdict(series.spec),
        )
    output.report(class_balance=label_balance(windows))
    return windows


def window_dataset_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, dataset: str = ""
) -> DataFrame:
    """Compute summary features and flattened vectors using only a stored window dataset.

    `dataset` is the dataset path; if omitted, the dataset is first built from the readings.
    """
    if not dataset:
        output = JobOutput(spark, out_dir)
        window_dataset_build(spark, data_dir, output.folder)
        dataset = output.path("windows")
    return (
        WindowDataset.load(spark, dataset)
        .with_features()
        .with_flat_values()
        .model_input()
    )


def flat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each labelled window into one vector, for models that take raw readings."""
    return flattened_windows(load_asset_series(spark, data_dir)).drop("ts", "n_windows")


def horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each window for every candidate horizon and add the steps to the next incident."""
    return labels_by_horizon(load_asset_series(spark, data_dir), CANDIDATE_HORIZONS)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows of each class for the candidate window sizes and horizons."""
    return label_balance_by_shape(
        load_asset_series(spark, data_dir), CANDIDATE_WINDOWS, CANDIDATE_HORIZONS
    )


def chronological_split(
    spark: SparkSession, data_dir: str, *, test_fraction: float = DEFAULT_TEST_FRACTION
) -> DataFrame:
    """Assign each asset's earlier windows to the training split and later ones to the test split."""
    windows = window_labels(load_asset_series(spark, data_dir))
    return split_by_time(windows, test_fraction).drop("n_windows", "horizon_end")


@keeps_only_result
def purged_clock_split(
    spark: SparkSession, data_dir: str, *, test_fraction: float = DEFAULT_TEST_FRACTION
) -> DataFrame:
    """Split all assets at one cutoff time, purging training windows whose horizon reaches it."""
    windows = window_labels(load_asset_series(spark, data_dir)).drop("n_windows")
    return split_at_global_cutoff(windows, "ts", test_fraction)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add balanced class weights to the training windows to compensate for rare incidents."""
    train_df = split_by_time(window_labels(load_asset_series(spark, data_dir))).filter(
        is_training()
    )
    return with_class_weights(train_df.select("asset_id", "window_idx", "label"))
