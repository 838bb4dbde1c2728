"""Derive timestamps for portable data loggers, which record only sample numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewatch.functions.clock import sample_timestamp, step_seconds
from forewatch.operators.lookups import lookup_join
from forewatch.sources.tables import SENSORS
from forewatch.spec import SeriesSpec

# Series spec for labelled logger samples.
RECORDINGS = SeriesSpec(sensors=SENSORS, keys=("run_id",), order_by=("sample_no",))

# Defaults for runs with a missing start time or sampling interval.
DEFAULT_START = "2023-01-01 00:00:00"
DEFAULT_STEP = "1min"


def _get_run_timing(runs: DataFrame) -> DataFrame:
    return runs.select(
        "run_id",
        F.coalesce("start_time", F.lit(DEFAULT_START).cast("timestamp_ntz")).alias(
            "_start"
        ),
        step_seconds(F.coalesce("freq", F.lit(DEFAULT_STEP))).alias("_step"),
    )


def with_timestamps(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `ts` to the samples, dropping those whose run is unknown or has an unparseable `freq`."""
    joined_df = lookup_join(
        samples, _get_run_timing(runs).dropna(subset=["_step"]), ["run_id"]
    )
    timestamp = sample_timestamp(F.col("_start"), F.col("sample_no"), F.col("_step"))
    return joined_df.select(*samples.columns, timestamp.alias("ts"))


def untimed_runs(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the runs that `with_timestamps` drops, with the reason in `problem`."""
    sample_counts = samples.groupBy("run_id").agg(F.count("*").alias("n_samples"))
    problem = F.when(F.col("_start").isNull(), "unknown_run").otherwise(
        "unreadable_freq"
    )
    return (
        sample_counts.join(_get_run_timing(runs), "run_id", "full")
        .filter(F.col("_step").isNull())
        .select(
            "run_id",
            F.zeroifnull("n_samples").alias("n_samples"),
            problem.alias("problem"),
        )
    )
