"""Jobs that process portable logger recordings and their annotated incident intervals."""

from pyspark.sql import DataFrame, SparkSession

from forewatch.operators.intervals import DEFAULT_LEAD_UP, label_samples
from forewatch.operators.series import (
    incident_rate,
    series_lengths,
    with_finite_sensors,
)
from forewatch.operators.signals import LagTerm, lagged_sums
from forewatch.pipeline import run_early_warning
from forewatch.plans.common import JobOutput, clears_scratch
from forewatch.sources.csv_series import export_series
from forewatch.sources.loggers import RECORDINGS, untimed_runs, with_timestamps
from forewatch.sources.scratch import materialize
from forewatch.sources.tables import SENSORS, read_table

_SAMPLE = ["run_id", "sample_no"]

# Expected values of sensors a and c, as weighted sums of upstream sensors and the lead-up ramp.
EXPECTED_CHANNELS = {
    "channel_a": [LagTerm("sensor_b", 3, 0.6), LagTerm("ramp", 0, 2.5)],
    "channel_c": [
        LagTerm("sensor_a", 0, 0.5),
        LagTerm("sensor_b", 0, 0.3),
        LagTerm("ramp", 0, 1.8),
    ],
}


def _labelled_samples(
    spark: SparkSession, data_dir: str, *sensors: str, lead_up: int = DEFAULT_LEAD_UP
) -> DataFrame:
    samples = read_table(spark, data_dir, "logger_samples").select(*_SAMPLE, *sensors)
    samples = samples.dropDuplicates(_SAMPLE)
    intervals = read_table(spark, data_dir, "logger_intervals")
    return label_samples(samples, intervals, ["run_id"], "sample_no", lead_up)


@clears_scratch
def labelled_series_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add timestamps and incident flags to logger samples, export to CSV and read them back."""
    runs = read_table(spark, data_dir, "logger_runs")
    samples = with_finite_sensors(
        _labelled_samples(spark, data_dir, *SENSORS), RECORDINGS
    )
    series = with_timestamps(samples, runs).select(*_SAMPLE, "ts", *SENSORS, "incident")
    output = JobOutput(spark, out_dir)
    exported = export_series(series, output.path("export"))
    output.report(
        untimed_runs=untimed_runs(read_table(spark, data_dir, "logger_samples"), runs),
        incident_rate=incident_rate(series_lengths(exported, RECORDINGS)),
        first_rows=exported.orderBy(_SAMPLE).limit(5),
    )
    return exported


def recording_early_warning(
    spark: SparkSession, data_dir: str, *, model: str = "lr"
) -> DataFrame:
    """Run the early warning pipeline on the recordings, labelled from the incident intervals."""
    samples = materialize(_labelled_samples(spark, data_dir, *SENSORS).drop("ramp"))
    return run_early_warning(samples, RECORDINGS, model).threshold_comparison()


def leadup_ramp(
    spark: SparkSession, data_dir: str, *, lead_up: int = DEFAULT_LEAD_UP
) -> DataFrame:
    """Label each sample with a ramp that rises from 0 to 1 as the next incident approaches."""
    return _labelled_samples(spark, data_dir, lead_up=lead_up)


def lagged_channel_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the expected downstream channels from current and lagged sensors and the ramp."""
    samples = _labelled_samples(spark, data_dir, "sensor_a", "sensor_b")
    return lagged_sums(samples, ["run_id"], "sample_no", EXPECTED_CHANNELS)
