"""Sensor signal jobs: filtering, fault and outlier detection, and cross-sensor correlation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.functions.clock import HOUR
from forewatch.functions.scores import is_alert
from forewatch.ml import failure_modes
from forewatch.ml.isolation import flag_anomalies
from forewatch.operators.long_range import trailing_means
from forewatch.operators.offsets import detect_level_shifts, remove_shifts
from forewatch.operators.runs import find_fault_runs
from forewatch.operators.sensors import (
    lag_correlations,
    onset_profile,
    find_zscore_outliers,
)
from forewatch.operators.series import clean_rows, intake
from forewatch.operators.signals import decayed_sums
from forewatch.plans.common import (
    JobOutput,
    load_asset_series,
    clears_scratch,
    load_stored_model,
)
from forewatch.sources.scratch import keeps_only_result, materialize
from forewatch.sources.tables import READINGS, SENSORS, read_table

# The leading sensor, which the other sensors lag.
UPSTREAM_SENSOR = "sensor_b"


def recursive_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially decayed sums of the upstream sensor, with fast and slow decay."""
    decay_factors = {"filtered": 0.7, "filtered_slow": 0.999}
    return decayed_sums(
        load_asset_series(spark, data_dir), UPSTREAM_SENSOR, decay_factors
    )


def long_range_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's trailing 1-, 8- and 24-hour mean for every reading."""
    window_durations = {f"{hours}h": hours * HOUR for hours in (1, 8, 24)}
    return trailing_means(load_asset_series(spark, data_dir), window_durations)


def pre_incident_profile(
    spark: SparkSession, data_dir: str, *, lookback: int = 50
) -> DataFrame:
    """Compute each sensor's average profile over the `lookback` rows before incident onset."""
    return onset_profile(load_asset_series(spark, data_dir), lookback)


def sensor_lag_correlation(
    spark: SparkSession, data_dir: str, *, max_lag: int = 5
) -> DataFrame:
    """Compute lagged correlations between the upstream sensor and the other sensors, per asset."""
    return lag_correlations(
        load_asset_series(spark, data_dir), UPSTREAM_SENSOR, max_lag, min_pairs=30
    )


def sensor_fault_runs(
    spark: SparkSession, data_dir: str, *, min_rows: int = 5
) -> DataFrame:
    """Find runs of missing or stuck sensor values, which make the sensor's features unreliable."""
    return find_fault_runs(load_asset_series(spark, data_dir), min_rows)


def zscore_prefilter(
    spark: SparkSession, data_dir: str, *, limit: float = 4.0
) -> DataFrame:
    """Return the sensor values whose absolute rolling z-score exceeds `limit`."""
    return find_zscore_outliers(load_asset_series(spark, data_dir), limit=limit)


@keeps_only_result
def isolation_forest_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score readings with an isolation forest over all sensors and flag the top 1% as anomalies."""
    series = clean_rows(read_table(spark, data_dir, "readings"), READINGS)
    readings = series.select("reading_id", "asset_id", "ts", *SENSORS)
    return flag_anomalies(readings, SENSORS, "reading_id").drop(*SENSORS)


@clears_scratch
def sensor_offset_correction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove persistent sensor level shifts from `drifting_readings` and write the result.

    A model could otherwise mistake a sensor recalibration for an upcoming incident. The raw
    incident flag is preserved, and each shift is reported with its timestamp and magnitude.
    """
    readings = read_table(spark, data_dir, "drifting_readings")
    series = intake(readings.withColumn("sent_flag", F.col("incident")), READINGS)
    offset_cols = [f"{name}__offset" for name in SENSORS]
    raw_flag = F.col("sent_flag").alias("incident")
    with series.cached():
        shifts = materialize(detect_level_shifts(series))
        corrected = remove_shifts(series.rows(), READINGS, shifts)
        result = corrected.select("asset_id", "ts", *SENSORS, *offset_cols, raw_flag)
        return JobOutput(spark, out_dir).publish(
            "corrected_series", result, {"shifts": shifts}
        )


@clears_scratch
def failure_mode_discovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, n_modes: int = 3
) -> DataFrame:
    """Cluster incidents in `drifting_readings` into failure modes by pre-onset sensor slopes.

    Reports each mode's size, slopes, recall under the stored model and daily incident count.
    """
    series = intake(read_table(spark, data_dir, "drifting_readings"), READINGS)
    columns = ["asset_id", "ts", *failure_modes.slope_feature_names(READINGS)]
    warned = is_alert(load_stored_model(spark, data_dir).probability()).alias("warned")
    onsets = materialize(failure_modes.lead_ups(series).select(*columns, warned))
    clustered = failure_modes.with_failure_modes(onsets, READINGS, n_modes)
    reports = {
        "mode_profiles": failure_modes.mode_profiles(clustered, READINGS),
        "daily_onsets": failure_modes.daily_onsets(clustered, READINGS),
    }
    result = clustered.select(*columns, "failure_mode", "distance", "warned")
    return JobOutput(spark, out_dir).publish("failure_modes", result, reports)
