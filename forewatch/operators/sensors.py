"""Sensor analysis: pre-incident profiles, lagged correlations and rolling z-score outliers."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from forewatch.functions.arrow import to_list_array, nullable
from forewatch.operators.series import Series
from forewatch.operators.sliding import (
    WindowFunction,
    double_fields,
    apply_sliding_window,
)


def onset_profile(series: Series, lookback: int = 50) -> DataFrame:
    """Compute each sensor's mean and standard deviation at each offset before incident onset."""
    spec = series.spec
    window_size = lookback + 1
    rows = series.ordered.neighbourhoods(
        max(lookback, 1),
        0,
        lambda window_spec: {
            "_onset": F.col(spec.label) > F.lag(spec.label).over(window_spec)
        },
    )
    newest_first = WindowFunction(
        [StructField(sensor, ArrayType(DoubleType())) for sensor in spec.sensors],
        lambda windows: (
            to_list_array(nullable(sensor[:, ::-1].ravel()), window_size)
            for sensor in windows
        ),
    )
    onset_windows = apply_sliding_window(
        rows, spec.sensors, window_size, newest_first, at=F.col("_onset"), keep=[]
    )
    values = onset_windows.unpivot([], list(spec.sensors), "sensor", "values").select(
        "sensor", F.posexplode("values").alias("rows_before", "value")
    )
    return (
        values.dropna(subset=["value"])
        .groupBy("sensor", "rows_before")
        .agg(
            F.count("*").alias("n_values"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("std"),
        )
    )


def lag_correlations(
    series: Series, leader: str, max_lag: int, min_pairs: int
) -> DataFrame:
    """Correlate every other sensor with lagged values of `leader`, per series and lag."""
    spec = series.spec
    lags = range(max_lag + 1)
    followers = [sensor for sensor in spec.sensors if sensor != leader]
    lagged = series.ordered.with_neighbours(
        max_lag,
        0,
        lambda window_spec: {
            "_past": F.array(*(F.lag(leader, n).over(window_spec) for n in lags))
        },
    )
    pairs = lagged.rows().select(
        *spec.keys, *followers, F.posexplode("_past").alias("lag_rows", "_led")
    )

    def build_correlation_struct(follower: str) -> Column:
        x = F.when(F.col(follower).isNotNull(), F.col("_led"))
        y = F.col(follower)
        # Merging partial variances introduces rounding error, so detect constants with min/max.
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.struct(
            F.lit(follower).alias("follower"),
            F.count(y).alias("n_pairs"),
            F.when(both_vary, correlation).alias("correlation"),
        )

    correlations = (
        pairs.dropna(subset=["_led"])
        .groupBy(*spec.keys, "lag_rows")
        .agg(F.array(*map(build_correlation_struct, followers)).alias("_followers"))
        .select(*spec.keys, "lag_rows", F.inline("_followers"))
    )
    return correlations.filter(F.col("n_pairs") >= min_pairs).select(
        *spec.keys, "follower", "lag_rows", "n_pairs", "correlation"
    )


def find_zscore_outliers(
    series: Series, baseline_rows: int = 30, min_values: int = 20, limit: float = 4.0
) -> DataFrame:
    """Return values more than `limit` standard deviations from the mean of the preceding rows."""
    spec = series.spec

    def compute_baselines(windows: Sequence[np.ndarray]) -> Iterator[pa.Array]:
        for sensor in windows:
            yield from map(nullable, _baseline_stats(sensor[:, :-1], min_values))

    baseline_names = [
        f"_{sensor}_{stat}" for sensor in spec.sensors for stat in ("mean", "std")
    ]
    rows = apply_sliding_window(
        series.ordered.neighbourhoods(baseline_rows, 0, lambda window_spec: {}),
        spec.sensors,
        baseline_rows + 1,
        WindowFunction(double_fields(baseline_names), compute_baselines),
        at=F.col("pos") >= min_values,
        keep=[*spec.keys, spec.time, *spec.sensors],
    )

    def build_zscore_struct(sensor: str) -> Column:
        value = F.col(sensor)
        mean = F.col(f"_{sensor}_mean")
        std = F.col(f"_{sensor}_std")
        return F.struct(
            F.lit(sensor).alias("sensor"),
            value.alias("value"),
            mean.alias("baseline_mean"),
            std.alias("baseline_std"),
            F.try_divide(value - mean, std).alias("zscore"),
        )

    zscores = rows.select(
        *spec.keys,
        spec.time,
        F.inline(F.array(*map(build_zscore_struct, spec.sensors))),
    )
    return zscores.filter(F.abs("zscore") > limit)


def _baseline_stats(
    windows: np.ndarray, min_values: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and std of each window's non-NaN values; std is NaN if there are too few."""
    is_missing = np.isnan(windows)
    count = windows.shape[1] - is_missing.sum(axis=1)
    minimum = np.fmin.reduce(windows, axis=1)
    shifted = np.where(is_missing, 0.0, windows - minimum[:, None])
    shifted_mean = shifted.sum(axis=1) / count
    deviations = np.where(is_missing, 0.0, shifted - shifted_mean[:, None])
    std = np.sqrt(np.einsum("ij,ij->i", deviations, deviations) / count)
    return minimum + shifted_mean, np.where(count >= min_values, std, np.nan)
