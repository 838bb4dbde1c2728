"""Test windows, labels, features and splits on a series small enough to verify by hand."""

import math
from dataclasses import replace

import numpy as np
import pytest

from forewatch import (
    DEFAULT_STATISTICS,
    SeriesSpec,
    flattened_windows,
    intake,
    raw_windows,
    scoring_features,
    window_features,
)
from forewatch.operators.series import audit_series, validate_audit_report, short_series
from forewatch.operators.splits import split_by_time, with_class_weights
from forewatch.sources.literal import create_local_df
from tests.support import column, setting, collect_sorted_tuples

SPEC = SeriesSpec(sensors=["x", "z"], order_by=["step"], window=3, horizon=2)
INCREASING_VALUES = [1, 2, 4, 7, 11, 16, 22, 29]


def readings(spark, values=INCREASING_VALUES):
    rows = [(step, x, 5, int(step == 5)) for step, x in enumerate(values)]
    return create_local_df(
        spark, reversed(rows), "step long, x double, z int, incident int"
    )


def test_features_and_labels(spark, any_chunking):
    features_df = window_features(intake(readings(spark), SPEC))
    rows = collect_sorted_tuples(features_df.drop("step", "n_windows"))
    z_stats = [5, 0, 5, 5, 5, 0]
    expected = [
        [0, 2.333333, 1.247219, 1, 4, 4, 1.5, *z_stats, 0],
        [1, 4.333333, 2.054805, 2, 7, 7, 2.5, *z_stats, 1],
        [2, 7.333333, 2.867442, 4, 11, 11, 3.5, *z_stats, 1],
        # This window ends on the incident row, so the incident is outside its horizon.
        [3, 11.333333, 3.681787, 7, 16, 16, 4.5, *z_stats, 0],
    ]
    np.testing.assert_allclose(rows, expected, rtol=1e-6)


@pytest.mark.parametrize("missing", [None, math.nan, -math.inf])
def test_missing_value_propagates_to_all_statistics_except_last(spark, missing):
    features_pdf = window_features(
        intake(readings(spark, [1, 2, missing, *INCREASING_VALUES[3:]]), SPEC)
    ).toPandas()
    features_pdf = features_pdf.sort_values("window_idx")
    for stat in ("mean", "std", "min", "max", "slope"):
        assert features_pdf[f"x__{stat}"].isna().tolist() == [True, True, True, False]
    assert features_pdf["x__last"].isna().tolist() == [True, False, False, False]


def test_single_row_window_has_zero_slope_even_if_value_is_missing(spark):
    spec = replace(SPEC, window=1, horizon=1)
    features_df = window_features(intake(readings(spark, [1, None, 3, 4]), spec))
    assert column(features_df, "x__std", by="step") == [0, None, 0]
    assert column(features_df, "x__slope", by="step") == [0, 0, 0]


@pytest.mark.parametrize(
    ("window", "n_windows", "too_short"), [(6, 1, []), (7, 0, [(8,)])]
)
def test_minimum_series_length_is_window_plus_horizon(
    spark, window, n_windows, too_short
):
    series = intake(readings(spark), replace(SPEC, window=window))
    assert window_features(series).count() == n_windows
    assert collect_sorted_tuples(short_series(series)) == too_short


def test_windows_span_arrow_batches(spark):
    series = intake(readings(spark), replace(SPEC, window=5))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 2):
        assert column(scoring_features(series), "x__mean", by="step") == [5, 8, 12, 17]


def test_raw_windows_preserve_null_positions(spark):
    series = intake(readings(spark, [1, None, 4, 7, 11]), SPEC)
    assert raw_windows(series).first().window_values == [[1, 5], [None, 5], [4, 5]]
    assert flattened_windows(series).first().flat_values == [1, 5, None, 5, 4, 5]


def test_supports_custom_statistics(spark):
    statistics = {
        **DEFAULT_STATISTICS,
        "range": lambda windows: np.ptp(windows, axis=1),
    }
    features_df = window_features(intake(readings(spark), SPEC), statistics)
    assert features_df.columns[8:11] == ["x__slope", "x__range", "z__mean"]
    assert column(features_df, "x__range", by="step") == [3, 5, 7, 9]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"sensors": ["x", "y"], "label": "gone", "window": 0}, "sensor columns: y"),
        ({"label": "gone", "window": 0}, "label columns: gone"),
        ({"window": 0, "horizon": 0}, "window must"),
        ({"horizon": 0}, "horizon must"),
        ({"keys": ["site"]}, "key columns: site"),
        ({"sensors": []}, "at least one sensor"),
    ],
)
def test_invalid_spec_reports_first_error(spark, change, complaint):
    with pytest.raises(ValueError, match=complaint):
        intake(readings(spark), replace(SPEC, **change))


@pytest.mark.parametrize("name", ["pos", "flow.rate"])
def test_rejects_reserved_or_dotted_sensor_names(spark, name):
    with pytest.raises(ValueError, match="rename"):
        intake(
            readings(spark).withColumnRenamed("x", name), replace(SPEC, sensors=[name])
        )


def test_audit_validation_rejects_invalid_series(spark):
    df = readings(spark)
    validate_audit_report(audit_series(df, SPEC), SPEC)
    for expected_error, invalid_df in {
        "shorter than 5": df.limit(4),
        "labels other than": df.withColumn("incident", df.incident * 2),
        "tie in the order": df.union(df),
    }.items():
        with pytest.raises(ValueError, match=expected_error):
            validate_audit_report(audit_series(invalid_df, SPEC), SPEC)


# In double precision, 90 * (1 - 0.3) is slightly less than 63.
@pytest.mark.parametrize(
    ("total", "fraction", "n_train"), [(9961, 0.2, 7968), (90, 0.3, 62)]
)
def test_split_position(spark, total, fraction, n_train):
    windows_df = spark.range(total).selectExpr(
        "id AS window_idx", f"{total} AS n_windows"
    )
    assert (
        split_by_time(windows_df, fraction).where("split = 'train'").count() == n_train
    )


@pytest.mark.parametrize("fraction", [0, 1, -0.1, math.nan])
def test_split_rejects_invalid_test_fraction(spark, fraction):
    with pytest.raises(ValueError, match="test fraction"):
        split_by_time(spark.range(1), fraction)


@pytest.mark.parametrize(
    ("labels", "weights"), [([0, 0, 0, 0, 1], [0.625] * 4 + [2.5]), ([1, 1], [1, 1])]
)
def test_class_weights(spark, labels, weights):
    df = create_local_df(spark, zip(labels), "label int")
    assert column(with_class_weights(df), "weight", by="label") == weights
