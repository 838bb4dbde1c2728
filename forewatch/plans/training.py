"""Jobs that train incident models on sensor readings and compare training approaches."""

from dataclasses import replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forewatch.concurrency import run_concurrently
from forewatch.functions.scores import DEFAULT_THRESHOLD
from forewatch.ml.experiments import (
    leave_one_sensor_out,
    search_window_shapes,
    walk_forward,
)
from forewatch.ml.hazard import HazardEstimator
from forewatch.ml.logistic import BalancedLogisticRegression
from forewatch.ml.per_series import fit_per_series, score_per_series
from forewatch.ml.release import BY_SPLIT, calibrated_points, prepare_release
from forewatch.ml.training import RiskModel, TrainedModel, TrainingSet, train
from forewatch.operators.features import (
    features_with_steps_to_incident,
    window_features,
)
from forewatch.operators.metrics import threshold_table
from forewatch.operators.splits import (
    DEFAULT_TEST_FRACTION,
    is_test,
    is_training,
    split_by_time,
    with_tuning_split,
)
from forewatch.operators.windows import raw_value_columns, raw_value_names
from forewatch.pipeline import run_early_warning, train_from_features, train_model
from forewatch.plans.common import (
    CANDIDATE_HORIZONS,
    CANDIDATE_WINDOWS,
    FEATURES,
    MAX_TRAINING_ROWS,
    JobOutput,
    load_asset_series,
    clears_scratch,
    make_forest_settings,
    train_default_forest,
)
from forewatch.plans.features import feature_table_build
from forewatch.sources.events import ALL_EVENTS, load_event_readings
from forewatch.sources.scratch import keeps_only_result
from forewatch.sources.store import StoredTable
from forewatch.sources.tables import READINGS, read_table


@clears_scratch
def early_warning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str = "rf",
    window: int = READINGS.window,
    horizon: int = READINGS.horizon,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    threshold: float = DEFAULT_THRESHOLD,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train a model from raw readings and compare its alert metrics at nine thresholds.

    Also reports the metrics at the chosen threshold, the series that are too short, the incident
    rate and the class balance.
    """
    spec = replace(READINGS, window=window, horizon=horizon)
    readings = read_table(spark, data_dir, "readings")
    forest_settings = make_forest_settings(max_training_rows)
    run = run_early_warning(
        readings, spec, model, test_fraction, threshold, forest_settings
    )
    reports = {**run.input_reports(), "quality": run.quality()}
    return JobOutput(spark, out_dir).publish(
        "thresholds", run.threshold_comparison(), reports
    )


def early_warning_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run `early_warning` as a fast, low-threshold logistic baseline and return its metrics."""
    output = JobOutput(spark, out_dir)
    early_warning(
        spark, data_dir, output.folder, model="lr", window=20, horizon=5, threshold=0.3
    )
    return output.table("reports/quality").read()


@keeps_only_result
def single_series_early_warning(
    spark: SparkSession, data_dir: str, *, model: str = "lr"
) -> DataFrame:
    """Run the early warning pipeline on all events as a single series to predict severe errors."""
    run = run_early_warning(load_event_readings(spark, data_dir), ALL_EVENTS, model)
    return run.threshold_comparison()


@keeps_only_result
def model_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str = "rf",
    window: int = READINGS.window,
    horizon: int = READINGS.horizon,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Split by time, fit a model and score every held-out window.

    Reports test metrics, per-class metrics and, for a random forest, the top ten features. To get
    the fitted pipeline, both splits and the split positions, call `train_model` directly.
    """
    spec = replace(READINGS, window=window, horizon=horizon)
    readings = read_table(spark, data_dir, "readings")
    trained = train_model(
        readings, spec, model, test_fraction, make_forest_settings(max_training_rows)
    )
    JobOutput(spark, out_dir).report(**_build_training_reports(trained))
    return trained.scored


@clears_scratch
def feature_table_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = "",
    model: str = "lr",
    test_fraction: float = DEFAULT_TEST_FRACTION,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train and evaluate a model from a stored feature table, without reloading the readings.

    `table` is the feature table path; if omitted, the table is built first. To get the fitted
    pipeline, both splits and the split positions, call `train_from_features` directly.
    """
    output = JobOutput(spark, out_dir)
    if not table:
        feature_table_build(spark, data_dir, output.folder)
    features_df = StoredTable(spark, table or output.path("features")).read()
    forest_settings = make_forest_settings(max_training_rows)
    trained = train_from_features(
        features_df, READINGS.keys, model, test_fraction, forest_settings
    )
    columns = [
        "asset_id",
        "window_idx",
        "ts",
        "split_index",
        "label",
        "score",
        "prediction",
    ]
    scores = trained.pipeline.transform(trained.data.test).select(columns)
    return output.publish("scores", scores, _build_training_reports(trained))


def _build_training_reports(trained: TrainedModel) -> dict[str, DataFrame]:
    return {
        "metrics": trained.metrics(),
        "classes": trained.class_report(),
        "top_features": trained.top_features(),
        "split_positions": trained.data.split_positions(),
    }


@clears_scratch
def calibrated_model_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train and calibrate a random forest, tune its threshold and save the result as one model.

    Returns the tuning and test windows scored by the saved model. Reports the thresholds compared
    on the tuning split and the metrics of the selected threshold on the test split.
    """
    output = JobOutput(spark, out_dir)
    data = TrainingSet.of_series(load_asset_series(spark, data_dir))
    data = replace(data, windows=with_tuning_split(data.windows))
    release = prepare_release(data, forest=make_forest_settings(max_training_rows))
    model_path = output.path(f"models/{uuid4().hex}")
    RiskModel(release.pipeline, READINGS).save(spark, model_path)

    scored_df = RiskModel.load(spark, model_path).pipeline.transform(
        data.windows.filter(~is_training())
    )
    result_cols = ["label", "score", "calibrated", "threshold", "alert"]
    scored_df = scored_df.select("asset_id", "window_idx", "split", *result_cols)
    reports = {"tuning_thresholds": release.tuning_thresholds}
    published_df = output.publish("scores", scored_df, reports, model=model_path)
    test_points = calibrated_points(published_df.filter(is_test()))
    output.report(
        test_quality=threshold_table(test_points, BY_SPLIT, [release.threshold])
    )
    return published_df


@keeps_only_result
def time_to_incident_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk at each horizon step and the expected steps to incident per test window."""
    windows = features_with_steps_to_incident(load_asset_series(spark, data_dir))
    data = TrainingSet.of(windows, FEATURES, READINGS.keys)
    forecast = (
        HazardEstimator(FEATURES, READINGS.horizon).fit(data.train).transform(data.test)
    )
    return forecast.select(
        "asset_id", "window_idx", "steps_to_incident", "risk", "expected_steps"
    )


def logistic_training(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the training job with the logistic regression baseline."""
    return model_training(spark, data_dir, out_dir, model="lr")


def logistic_coefficients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the fitted logistic regression as a coefficient table for external scoring."""
    train_df = split_by_time(
        window_features(load_asset_series(spark, data_dir))
    ).filter(is_training())
    model = BalancedLogisticRegression(FEATURES).fit(train_df)
    return JobOutput(spark, out_dir).publish("model_terms", model.to_table(spark))


@clears_scratch
def forest_feature_importances(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return the top `count` features by random forest feature importance."""
    return train_default_forest(spark, data_dir, max_training_rows).top_features(count)


@keeps_only_result
def raw_window_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression on raw window values instead of summary statistics."""
    windows = raw_value_columns(load_asset_series(spark, data_dir))
    data = TrainingSet.of(
        windows, raw_value_names(READINGS), READINGS.keys, store=False
    )
    return train(data, "lr").scored


@keeps_only_result
def forest_vs_logistic(
    spark: SparkSession, data_dir: str, *, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Compare both classifiers on the same split to check if the forest justifies its cost."""
    data = TrainingSet.of_series(load_asset_series(spark, data_dir))

    def train_and_evaluate(model_type: str) -> DataFrame:
        return train(
            data, model_type, make_forest_settings(max_training_rows)
        ).metrics()

    rf_metrics, lr_metrics = run_concurrently(
        spark, [partial(train_and_evaluate, "rf"), partial(train_and_evaluate, "lr")]
    )
    metrics_df = rf_metrics.unionByName(lr_metrics)
    metric_cols = ["roc_auc", "precision", "recall", "f1"]
    return data.with_sizes(metrics_df).select("model_type", *data.sizes, *metric_cols)


@clears_scratch
def walk_forward_validation(
    spark: SparkSession, data_dir: str, *, blocks: int = 5
) -> DataFrame:
    """Train on expanding history and test on each later block to measure model degradation."""
    return walk_forward(load_asset_series(spark, data_dir), blocks)


@clears_scratch
def window_horizon_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search the candidate window sizes and horizons to choose a lookback and lead time."""
    series = load_asset_series(spark, data_dir)
    return search_window_shapes(series, CANDIDATE_WINDOWS, CANDIDATE_HORIZONS)


@clears_scratch
def sensor_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sensor importance by refitting with one sensor left out at a time."""
    return leave_one_sensor_out(load_asset_series(spark, data_dir))


@keeps_only_result
def per_asset_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and store one logistic regression per asset, then score that asset's held-out windows."""
    data = TrainingSet.of_series(load_asset_series(spark, data_dir))
    models, unfitted_assets = fit_per_series(data)
    published_models = JobOutput(spark, out_dir).publish(
        "models", models, {"unfitted_assets": unfitted_assets}
    )
    return score_per_series(data, published_models)
