"""Jobs that build, refresh, profile and preprocess feature tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.functions import statistics
from forewatch.ml.scaling import ImputeAndScale, ImputeAndScaleModel
from forewatch.ml.training import TrainingSet
from forewatch.operators.features import window_features
from forewatch.operators.incremental import FeatureTable
from forewatch.operators.profiles import (
    distribution_shift,
    approx_profile,
    exact_profile,
    single_feature_auc,
)
from forewatch.operators.series import intake, short_series
from forewatch.operators.splits import is_training, split_by_time
from forewatch.plans.common import (
    FEATURES,
    JobOutput,
    load_asset_series,
    clears_scratch,
)
from forewatch.sources.events import ALL_EVENTS, USER_EVENTS, load_event_readings
from forewatch.sources.scratch import keeps_only_result
from forewatch.sources.tables import READINGS, read_table

_SPLIT_WINDOW = ["asset_id", "window_idx", "split"]


@clears_scratch
def feature_table_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window: int = READINGS.window,
    horizon: int = READINGS.horizon,
) -> DataFrame:
    """Write the training table, with six statistics per sensor and a label for each window."""
    with load_asset_series(spark, data_dir, window, horizon).cached() as series:
        features_df = window_features(series).drop("n_windows")
        reports = {"short_series": short_series(series)}
        return JobOutput(spark, out_dir).publish("features", features_df, reports)


@clears_scratch
def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: str = "2024-03-04",
) -> DataFrame:
    """Build a feature table from readings received before `since`, then refresh it incrementally."""
    readings_df = read_table(spark, data_dir, "readings")
    is_new = F.to_date("received_at") >= date.fromisoformat(since)
    table = FeatureTable(spark, JobOutput(spark, out_dir).path("features"), READINGS)
    table.build(readings_df.filter(~is_new))
    table.refresh(readings_df.filter(is_new), batch=since)
    return table.read(batch=since)


def custom_window_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window features with custom statistics: median, z-score and autocorrelation."""
    custom_stats = {
        "median": statistics.median,
        "zscore": statistics.newest_zscore,
        "autocorr": statistics.autocorrelation,
    }
    return window_features(load_asset_series(spark, data_dir), custom_stats).drop(
        "ts", "n_windows", "label"
    )


def single_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features and labels for all events as a single series with no partition key."""
    return window_features(
        intake(load_event_readings(spark, data_dir), ALL_EVENTS)
    ).drop("n_windows")


def event_window_features(
    spark: SparkSession,
    data_dir: str,
    *,
    window: int = USER_EVENTS.window,
    horizon: int = USER_EVENTS.horizon,
) -> DataFrame:
    """Build per-user features and labels from event values and the time between events."""
    spec = replace(USER_EVENTS, window=window, horizon=horizon)
    series = intake(
        load_event_readings(spark, data_dir).dropna(subset=["user_id"]), spec
    )
    return window_features(series.with_gap_sensor("gap_s")).drop("n_windows")


def feature_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each feature's count, mean, standard deviation, exact quartiles, min and max."""
    windows_df = window_features(load_asset_series(spark, data_dir))
    # The label is never null, so its count equals the table's row count.
    summary_df = exact_profile(windows_df, [*FEATURES, "label"])
    is_label = F.col("feature") == "label"
    profile_df = summary_df.filter(~is_label)
    stat_cols = profile_df.drop("feature", "n_values").columns
    JobOutput(spark, out_dir).report(
        feature_table=summary_df.filter(is_label).select(
            F.col("n_values").alias("n_windows"),
            F.lit(len(FEATURES)).alias("n_features"),
            F.lit(list(FEATURES)).alias("columns"),
        ),
        profile=profile_df.withColumns(
            {name: F.round(name, 3) for name in stat_cols}
        ).coalesce(1),
    )
    return profile_df


def _load_split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_by_time(window_features(load_asset_series(spark, data_dir)))


def feature_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's quartiles on the training split in a single pass."""
    return approx_profile(
        _load_split_features(spark, data_dir).filter(is_training()), FEATURES
    )


@keeps_only_result
def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC-AUC on the training split."""
    return single_feature_auc(
        _load_split_features(spark, data_dir).filter(is_training()), FEATURES
    )


@keeps_only_result
def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution shift between the training and test splits."""
    return distribution_shift(_load_split_features(spark, data_dir), FEATURES)


def _fit_scales(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, ImputeAndScaleModel]:
    training_set = TrainingSet.of_series(load_asset_series(spark, data_dir))
    model = ImputeAndScale(FEATURES).fit(training_set.train)
    JobOutput(spark, out_dir).publish("scales", model.to_table(spark))
    return training_set.windows, model


def median_impute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing features with the training medians, and save the medians for scoring."""
    windows_df, model = _fit_scales(spark, data_dir, out_dir)
    return model.fill(windows_df).select(*_SPLIT_WINDOW, "n_filled", *FEATURES)


def standardize_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute and standardize features using training statistics, and save those statistics."""
    windows_df, model = _fit_scales(spark, data_dir, out_dir)
    return model.transform(windows_df).select(*_SPLIT_WINDOW, *FEATURES)
