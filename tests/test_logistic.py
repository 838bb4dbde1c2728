"""Tests that every logistic regression job reaches the same optimum as a reference solver."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from forewatch import LinearModel, SeriesSpec, TrainingSet, build_pipeline, intake
from forewatch.ml.linear import Term
from forewatch.ml.per_series import fit_per_series, score_per_series
from forewatch.ml.scaling import ImputeAndScale, FeatureScale
from forewatch.operators.splits import with_class_weights
from forewatch.plans import recordings, training
from forewatch.plans.common import FEATURES, JobOutput
from forewatch.plans.features_sql import SINGLE_SERIES_FEATURES
from forewatch.plans.recordings_sql import RECORDING_WINDOWS
from forewatch.plans.windows_sql import FLAT_WINDOWS
from forewatch.sources.literal import create_local_df
from forewatch.sources.tables import SENSORS
from tests.brute_force import (
    predict_logistic_scores,
    fit_logistic_terms,
    roc_auc,
    build_window_table,
)
from tests.compare import run_sql
from tests.support import override_chunk_size, collect_sorted_tuples

WINDOW_KEY = ["asset_id", "window_idx"]


@pytest.fixture(scope="module")
def windows(awkward_tables):
    return build_window_table(awkward_tables)


def split_train_test(windows):
    return windows[windows.split == "train"], windows[windows.split == "test"]


def assert_scores(result, test, expected):
    result = result.toPandas().sort_values(WINDOW_KEY)
    np.testing.assert_array_equal(
        result[[*WINDOW_KEY, "label"]], test[[*WINDOW_KEY, "label"]]
    )
    np.testing.assert_allclose(result.score, expected, atol=1e-7)


def expected_trial_metrics(train, test, features=FEATURES):
    auc = roc_auc(test.label, predict_logistic_scores(train, test, features))
    return pytest.approx((len(train), len(test), test.label.sum(), auc))


def test_scaler_is_fitted_on_imputed_training_values(spark):
    schema = "x double, constant double, absent double, label int"
    train = create_local_df(
        spark, [(x, 0.1, None, 0) for x in (1, 2, 3, 4, None)], schema
    )
    model = ImputeAndScale(["x", "constant", "absent"]).fit(train)
    assert model.scales == [
        FeatureScale("x", 2.5, 2.5, 1),
        FeatureScale("constant", 0.1, 0.1, 1),
        FeatureScale("absent", 0, 0, 1),
    ]
    test = create_local_df(spark, [(None, 0.1, None, 0), (10, None, 3, 1)], schema)
    assert collect_sorted_tuples(model.transform(test)) == [
        (0, 0, 0, 0),
        (7.5, 0, 3, 1),
    ]


def test_coefficients_match_mllib(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal([5, 0], [1, 9], (400, 2)), columns=["x", "y"])
    df = spark.createDataFrame(pdf.assign(label=1 * (pdf.x + rng.normal(size=400) > 6)))
    df = df.coalesce(1)
    [model] = build_pipeline("lr", ["x", "y"]).fit(df).stages

    scaled_df = with_class_weights(ImputeAndScale(["x", "y"]).fit(df).transform(df))
    assembled_df = VectorAssembler(
        inputCols=["x", "y"], outputCol="features"
    ).transform(scaled_df)
    params = {
        "regParam": 1 / 400,
        "standardization": False,
        "weightCol": "weight",
        "tol": 1e-10,
    }
    mllib_model = LogisticRegression(**params).fit(assembled_df)
    expected = [*mllib_model.coefficients, mllib_model.intercept]
    assert [term.weight for term in model.terms] == pytest.approx(expected, abs=1e-5)


def test_model_supports_1000_features_with_special_characters_in_names(spark):
    names = [f"it's {n} °C" for n in range(1_000)]
    model = LinearModel(Term(name, 0.0, 0.0, 1.0, 0.001) for name in names)
    df = spark.range(1).selectExpr(*(f"double(id + 1) AS `{name}`" for name in names))
    assert df.select(model.log_odds()).first()[0] == pytest.approx(1)
    small_model = LinearModel(model.terms[:2])
    assert collect_sorted_tuples(small_model.explain_alerts(df, [], count=1)) == [
        (1, names[0], 0.001, False)
    ]


def test_null_key_is_treated_as_its_own_series(spark):
    rows = [(key, n, n % 5, int(n % 5 == 0)) for key in ("a", None) for n in range(43)]
    readings = create_local_df(
        spark, rows, "key string, ts int, x double, incident int"
    )
    dataset = TrainingSet.of_series(
        intake(readings, SeriesSpec("x", keys="key", window=3, horizon=1))
    )
    scores = score_per_series(dataset, fit_per_series(dataset)[0])
    assert dict(scores.groupBy("key").count().collect()) == {"a": 8, None: 8}


def test_training_job(spark, awkward_tables, windows, tmp_path):
    train, test = split_train_test(windows)
    expected = predict_logistic_scores(train, test, FEATURES)
    assert_scores(
        training.logistic_training(spark, awkward_tables, str(tmp_path)), test, expected
    )
    metrics = JobOutput(spark, str(tmp_path)).table("reports/metrics").read().first()
    assert metrics.roc_auc == pytest.approx(roc_auc(test.label, expected))


def test_published_coefficients_round_trip(spark, awkward_tables, windows):
    coefficients_df = training.logistic_coefficients(spark, awkward_tables)
    terms = pd.DataFrame(
        LinearModel.from_table(coefficients_df, FEATURES).terms
    ).set_index("feature")
    expected = fit_logistic_terms(split_train_test(windows)[0], FEATURES)
    np.testing.assert_allclose(terms.loc[expected.index], expected, atol=1e-7)


def test_early_warning_job_metrics_and_reports(spark, awkward_tables, tmp_path):
    train, test = split_train_test(
        build_window_table(awkward_tables, size=20, horizon=5)
    )
    scores = predict_logistic_scores(train, test, FEATURES)
    [row] = training.early_warning_logistic(
        spark, awkward_tables, str(tmp_path)
    ).collect()
    assert row[:5] == (
        0.3,
        len(train),
        len(test),
        test.label.sum(),
        (scores >= 0.3).sum(),
    )
    assert row.roc_auc == pytest.approx(roc_auc(test.label, scores), abs=5e-5)

    output = JobOutput(spark, str(tmp_path))
    assert collect_sorted_tuples(output.table("reports/short_series").read()) == [
        (0, 1)
    ]
    assert output.table("reports/incident_rate").read().first().n_rows == 660
    assert output.table("reports/class_balance").read().first().n_windows == len(
        train
    ) + len(test)
    thresholds = [row.threshold for row in output.table("thresholds").read().collect()]
    assert thresholds == [n / 10 for n in range(1, 10)]


def assert_threshold_comparison(result, windows, n_windows, features):
    is_train = windows.window_idx < 4 * n_windows // 5
    train = windows[is_train]
    test = windows[~is_train]
    scores = predict_logistic_scores(train, test, features)
    assert [row[:5] for row in result.collect()] == [
        (n / 10, len(train), len(test), test.label.sum(), (scores >= n / 10).sum())
        for n in range(1, 10)
    ]


def test_early_warning_job_on_single_unkeyed_series(spark, small_tables):
    windows = run_sql(SINGLE_SERIES_FEATURES, small_tables).to_pandas()
    result = training.single_series_early_warning(spark, small_tables)
    assert_threshold_comparison(
        result, windows, len(windows), list(windows.filter(like="__"))
    )


def test_early_warning_job_on_recordings(spark, awkward_tables):
    windows = run_sql(RECORDING_WINDOWS, awkward_tables).to_pandas()
    result = recordings.recording_early_warning(spark, awkward_tables)
    assert_threshold_comparison(result, windows, windows.n_windows, FEATURES)


def test_raw_windows_as_features(spark, awkward_tables, windows):
    flat_windows = (
        run_sql(FLAT_WINDOWS, awkward_tables).to_pandas().sort_values(WINDOW_KEY)
    )
    raw_features = pd.DataFrame(flat_windows.flat_values.tolist()).add_prefix("value_")
    train, test = split_train_test(windows.join(raw_features))
    expected = predict_logistic_scores(train, test, list(raw_features))
    assert_scores(training.raw_window_logistic(spark, awkward_tables), test, expected)


def test_walk_forward_validation(spark, awkward_tables, windows):
    fold = 5 * windows.window_idx // windows.n_windows
    result = collect_sorted_tuples(
        training.walk_forward_validation(spark, awkward_tables)
    )
    assert {row[:2]: row[2:] for row in result} == {
        (last_train_fold, test_fold): expected_trial_metrics(
            windows[fold <= last_train_fold], windows[fold == test_fold]
        )
        for test_fold in range(5)
        for last_train_fold in range(test_fold)
    }


def test_sensor_ablation(spark, awkward_tables, windows):
    result = collect_sorted_tuples(training.sensor_ablation(spark, awkward_tables))
    assert {row[0]: row[1:] for row in result} == {
        dropped_sensor: expected_trial_metrics(
            *split_train_test(windows),
            [name for name in FEATURES if not name.startswith(dropped_sensor)],
        )
        for dropped_sensor in ("none", *SENSORS)
    }


def test_window_and_horizon_search(spark, awkward_tables):
    result = collect_sorted_tuples(
        training.window_horizon_search(spark, awkward_tables)
    )
    assert {row[:2]: row[2:] for row in result} == {
        (size, horizon): expected_trial_metrics(
            *split_train_test(build_window_table(awkward_tables, size, horizon))
        )
        for size in (20, 30, 60)
        for horizon in (5, 10)
    }


@pytest.mark.parametrize(
    "chunk_rows", [None, 8], ids=["in_tasks", "long_series_spread"]
)
def test_per_asset_models(spark, awkward_tables, windows, tmp_path, chunk_rows):
    with override_chunk_size(spark, chunk_rows):
        result = training.per_asset_models(spark, awkward_tables, str(tmp_path))
    asset_splits = [split_train_test(group) for _, group in windows.groupby("asset_id")]
    trainable_splits = [
        (train, test) for train, test in asset_splits if train.label.nunique() == 2
    ]
    expected = np.concatenate(
        [predict_logistic_scores(*split, FEATURES) for split in trainable_splits]
    )
    assert_scores(result, pd.concat(test for _, test in trainable_splits), expected)
    unfitted_df = (
        JobOutput(spark, str(tmp_path)).table("reports/unfitted_assets").read()
    )
    assert collect_sorted_tuples(unfitted_df) == [(4, 0, 0)]
