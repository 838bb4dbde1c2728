"""Test training from a stored feature table and time-to-incident forecasting."""

import numpy as np
import pytest

from forewatch import train_from_features
from forewatch.ml.hazard import HazardEstimator
from forewatch.plans import training, windows_sql
from forewatch.plans.common import FEATURES, JobOutput
from forewatch.sources.literal import create_local_df
from tests.brute_force import predict_logistic_scores, roc_auc, build_window_table
from tests.compare import run_sql
from tests.support import collect_sorted_tuples

WINDOW_KEY = ["asset_id", "window_idx"]


def test_training_from_feature_table_matches_training_from_readings(
    spark, awkward_tables, tmp_path
):
    actual = training.feature_table_training(
        spark, awkward_tables, str(tmp_path)
    ).toPandas()
    actual = actual.sort_values(WINDOW_KEY)
    windows_pdf = build_window_table(awkward_tables)
    train_pdf, test_pdf = (
        windows_pdf[windows_pdf.split == split] for split in ("train", "test")
    )
    passthrough_cols = [*WINDOW_KEY, "ts", "split_index", "label"]
    assert (
        actual[passthrough_cols].to_numpy().tolist()
        == test_pdf[passthrough_cols].to_numpy().tolist()
    )
    np.testing.assert_allclose(
        actual.score, predict_logistic_scores(train_pdf, test_pdf, FEATURES), atol=1e-6
    )
    [metrics] = (
        JobOutput(spark, str(tmp_path)).table("reports/metrics").read().collect()
    )
    assert metrics.roc_auc == pytest.approx(roc_auc(actual.label, actual.score))


def test_stored_windows_are_split_by_rank_even_with_gaps(spark):
    rows = [(n * n, n % 2, n % 2) for n in range(10, 0, -1)]
    features_df = create_local_df(
        spark, rows, "window_idx long, x__last double, label int"
    )
    training_result = train_from_features(features_df, model_type="lr")
    assert [row[0] for row in collect_sorted_tuples(training_result.scored)] == [
        81,
        100,
    ]
    assert collect_sorted_tuples(training_result.data.split_positions()) == [(10, 8)]
    with pytest.raises(ValueError, match="lacks label"):
        train_from_features(features_df.drop("label"))
    with pytest.raises(ValueError, match="model type"):
        train_from_features(features_df, model_type="svm")


def test_forecast_is_monotonic_in_horizon_and_beats_base_rate(spark, medium_tables):
    actual = (
        training.time_to_incident_forecast(spark, medium_tables)
        .toPandas()
        .sort_values(WINDOW_KEY)
    )
    horizon_labels_pdf = run_sql(windows_sql.HORIZON_LABELS, medium_tables).to_pandas()
    windows_pdf = build_window_table(medium_tables).merge(
        horizon_labels_pdf, on=WINDOW_KEY
    )
    steps = windows_pdf.steps_to_incident.where(windows_pdf.steps_to_incident <= 10)
    np.testing.assert_array_equal(
        actual.steps_to_incident, steps[windows_pdf.split == "test"]
    )

    risk = np.stack(actual.risk)
    increments = np.diff(risk, prepend=0)
    assert increments.min() >= 0 and risk.max() <= 1
    np.testing.assert_allclose(
        actual.expected_steps.fillna(0) * risk[:, -1], increments @ range(1, 11)
    )
    assert actual.expected_steps.corr(actual.steps_to_incident) > 0.2
    for step, forecast in enumerate(risk.T, start=1):
        outcome = actual.steps_to_incident <= step
        base_rate = (steps <= step)[windows_pdf.split == "train"].mean()
        assert roc_auc(outcome, forecast) > 0.85
        assert ((forecast - outcome) ** 2).mean() < ((base_rate - outcome) ** 2).mean()


@pytest.mark.parametrize(("steps", "risk"), [(None, [0, 0, 0]), (2, [0, 1, 1])])
def test_forecast_trained_on_constant_outcome_predicts_that_outcome(spark, steps, risk):
    windows_df = create_local_df(
        spark, [(1.0, steps), (None, steps)], "x double, steps_to_incident long"
    )
    forecast = (
        HazardEstimator(["x"], horizon=3).fit(windows_df).transform(windows_df).first()
    )
    assert (forecast.risk, forecast.expected_steps) == (risk, steps)
