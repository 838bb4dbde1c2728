"""Tests for random forest training on synthetic signals, persistence and score attribution."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from forewatch import SeriesSpec, run_early_warning, train
from forewatch.plans import scoring, training
from forewatch.plans.common import FEATURES, JobOutput
from tests.brute_force import (
    predict_logistic_scores,
    minimise_log_loss,
    roc_auc,
    sigmoid,
    build_window_table,
)
from tests.support import collect_sorted_tuples

SPEC = SeriesSpec(sensors=["signal", "noise"], order_by=["step"], window=10, horizon=5)


@pytest.fixture(scope="module")
def readings(spark):
    """Return a single unkeyed series whose signal ramps up before each incident."""
    rng = np.random.default_rng(0)
    step = np.arange(3_000)
    ramp = np.clip((step % 150 - 110) / 30, 0, 1)
    data = {
        "step": step,
        "signal": 5 * ramp + rng.normal(size=len(step)),
        "noise": rng.normal(size=len(step)),
        "incident": step % 150 >= 140,
    }
    return spark.createDataFrame(pd.DataFrame(data))


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"model_type": "svm"}, "model type"),
        ({"threshold": 0}, "threshold"),
        ({"test_fraction": 1}, "test fraction"),
        ({"model_type": "rf"}, "both classes"),
        ({"model_type": "lr"}, "both classes"),
    ],
)
def test_rejects_invalid_options_and_single_class_data(readings, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        run_early_warning(readings.where("step < 100"), SPEC, **options)


def test_attributions_sum_to_score_for_every_test_window(spark, awkward_tables):
    result = scoring.forest_score_attribution(spark, awkward_tables).toPandas()
    by_window = result.groupby(["asset_id", "window_idx"])
    assert len(by_window) == (build_window_table(awkward_tables).split == "test").sum()
    assert set(by_window.feature.agg(frozenset)) == {frozenset(FEATURES)}
    total = by_window.contribution.sum() + by_window.base_value.first()
    np.testing.assert_allclose(total, by_window.score.first(), atol=1e-9)


def test_training_job_on_typical_data(spark, medium_tables, tmp_path):
    scored = training.model_training(spark, medium_tables, str(tmp_path)).toPandas()
    assert len(scored) == (build_window_table(medium_tables).split == "test").sum()
    assert roc_auc(scored.label, scored.score) >= 0.85
    assert (scored.prediction == (scored.score > 0.5)).all()
    top_features = collect_sorted_tuples(
        JobOutput(spark, str(tmp_path)).table("reports/top_features").read()
    )
    assert not any(name.startswith("sensor_d") for _, name, _ in top_features[:5])


def test_early_warning_job_evaluates_every_test_window(spark, awkward_tables):
    metrics = training.early_warning(spark, awkward_tables).toPandas()
    test = build_window_table(awkward_tables).query("split == 'test'")
    assert metrics.threshold.tolist() == [n / 10 for n in range(1, 10)]
    assert (metrics.filter(regex="^(true|false)_").sum(axis=1) == len(test)).all()
    assert (metrics.n_positive == test.label.sum()).all()
    assert metrics.recall.is_monotonic_decreasing
    assert metrics.roc_auc.min() >= 0.85


def test_feature_importances_are_ranked(spark, awkward_tables):
    ranks, names, importances = zip(
        *collect_sorted_tuples(
            training.forest_feature_importances(spark, awkward_tables)
        )
    )
    assert ranks == tuple(range(1, 11))
    assert len(set(names) & set(FEATURES)) == 10
    assert list(importances) == sorted(importances, reverse=True)
    assert 10 / 24 <= sum(importances) <= 1


def test_forest_and_logistic_are_compared_on_same_split(spark, awkward_tables):
    windows = build_window_table(awkward_tables)
    train_windows, test_windows = (
        windows[windows.split == split] for split in ("train", "test")
    )
    linear, forest = sorted(
        training.forest_vs_logistic(spark, awkward_tables).collect()
    )
    assert (
        linear[1:4]
        == forest[1:4]
        == (len(train_windows), len(test_windows), test_windows.label.sum())
    )
    expected = roc_auc(
        test_windows.label,
        predict_logistic_scores(train_windows, test_windows, FEATURES),
    )
    assert linear.roc_auc == pytest.approx(expected)
    assert forest.roc_auc >= 0.85


def test_latest_risk_covers_every_series_with_a_full_window(spark, awkward_tables):
    risk = scoring.saved_forest_latest_risk(spark, awkward_tables).toPandas()
    assert dict(zip(risk.asset_id, risk.n_rows)) == {
        1: 400,
        2: 90,
        -3: 60,
        4: 40,
        5: 39,
        6: 30,
    }
    assert risk.score.between(0, 1).all()
    np.testing.assert_allclose(risk.score, risk.score_before_save, atol=1e-12, rtol=0)


def test_release_is_calibrated_and_tuned_without_test_leakage(
    spark, small_tables, tmp_path
):
    actual = training.calibrated_model_release(
        spark, small_tables, str(tmp_path)
    ).toPandas()
    windows = build_window_table(small_tables)
    holdout = windows[windows.window_idx >= 4 * windows.split_index // 5]
    actual = actual.sort_values(["asset_id", "window_idx"])
    assert actual.split.tolist() == holdout.split.replace("train", "tune").tolist()

    tune = actual[actual.split == "tune"]
    n_positive = tune.label.sum()
    n_negative = (1 - tune.label).sum()
    targets = np.where(
        tune.label, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    slope, intercept = minimise_log_loss(
        tune.score, targets, np.ones(len(tune)), penalty=0
    )
    np.testing.assert_allclose(
        actual.calibrated, sigmoid(slope * actual.score + intercept), atol=1e-6
    )

    def f1(threshold):
        is_alert = tune.calibrated >= threshold
        return 2 * tune.label[is_alert].sum() / (is_alert.sum() + n_positive)

    best_threshold = max((tenths / 10 for tenths in range(9, 0, -1)), key=f1)
    assert (
        set(actual.threshold) == {best_threshold}
        and (actual.alert == (actual.calibrated >= best_threshold)).all()
    )
    output = JobOutput(spark, str(tmp_path))
    assert output.table("reports/tuning_thresholds").read().count() == 9
    [metrics] = output.table("reports/test_quality").read().collect()
    assert (metrics.threshold, metrics.n_alerts) == (
        best_threshold,
        actual.alert[actual.split == "test"].sum(),
    )
