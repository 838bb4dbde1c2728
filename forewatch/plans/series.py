"""Jobs that ingest readings into clean time series and validate, summarise and label them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.functions.numeric import flag
from forewatch.operators.incremental import merge_daily_arrivals
from forewatch.operators.intervals import with_ticket_coverage
from forewatch.operators.metrics import ConfusionMatrix
from forewatch.operators.resample import resample
from forewatch.operators.runs import find_incident_runs
from forewatch.operators.series import (
    audit_series,
    clean_rows,
    intake,
    preview_series,
    validate_audit_report,
    summarise_series,
)
from forewatch.plans.common import JobOutput, load_asset_series, clears_scratch
from forewatch.sources.csv_series import build_line_schema, parse_lines
from forewatch.sources.scratch import keeps_only_result, materialize
from forewatch.sources.tables import READINGS, SENSORS, read_table
from forewatch.spec import SeriesSpec


@clears_scratch
def series_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write readings as clean, row-numbered series and quarantine those with a null timestamp."""
    readings = read_table(spark, data_dir, "readings")
    columns = ["asset_id", "pos", "ts", "reading_id", *SENSORS, "incident"]
    series = intake(readings, READINGS).rows().select(columns)
    null_ts_rows = readings.filter(F.col("ts").isNull())
    return JobOutput(spark, out_dir).publish(
        "series", series, {"quarantine": null_ts_rows}
    )


def csv_series_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse uploaded CSV lines into a series table and quarantine malformed lines with a reason."""
    is_valid = F.col("status") == "ok"
    lines = parse_lines(read_table(spark, data_dir, "export_lines"), SENSORS)
    lines = materialize(
        lines.withColumn("raw_line", F.when(~is_valid, F.col("raw_line")))
    )
    fields = build_line_schema(SENSORS).names
    malformed = lines.filter(~is_valid).select(
        "line_id", "file_name", "line_no", "raw_line", F.col("status").alias("reason")
    )
    series = lines.filter(is_valid).select("line_id", "asset_id", *fields)
    JobOutput(spark, out_dir).publish("series", series, {"quarantine": malformed})
    return lines.select("line_id", "asset_id", "status", *fields)


@clears_scratch
def series_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert daily batches of readings, including late and corrected rows, into a series table."""
    readings = read_table(spark, data_dir, "readings")
    path = JobOutput(spark, out_dir).path("series")
    return merge_daily_arrivals(
        spark, path, readings, READINGS, arrival="received_at"
    ).read()


def series_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: SeriesSpec = READINGS,
    strict: bool = False
) -> DataFrame:
    """Validate each asset's series before windowing; if `strict`, raise on an invalid series."""
    assets = read_table(spark, data_dir, "assets")
    report = audit_series(read_table(spark, data_dir, "readings"), spec, assets)
    if strict:
        report = materialize(report)
        validate_audit_report(report.filter(F.col("n_raw") > 0), spec)
    return report


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's series length, time range, incident count and incident rate."""
    return summarise_series(load_asset_series(spark, data_dir))


def series_preview(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the first `count` rows of each asset's series."""
    return preview_series(read_table(spark, data_dir, "readings"), READINGS, count)


def incident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive incident intervals from the per-row flag, with the gap since the previous incident."""
    return find_incident_runs(load_asset_series(spark, data_dir))


def regular_grid_resample(
    spark: SparkSession, data_dir: str, *, minutes: int = 5, carry_slots: int = 3
) -> DataFrame:
    """Resample each asset's series to a fixed interval, forward-filling up to `carry_slots`."""
    readings = read_table(spark, data_dir, "readings")
    return resample(readings, READINGS, timedelta(minutes=minutes), carry_slots)


@keeps_only_result
def ticket_interval_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label readings from incident tickets, keeping the feed's incident flag for comparison."""
    series = clean_rows(read_table(spark, data_dir, "readings"), READINGS)
    feed_flags = series.select("asset_id", "ts", F.col("incident").alias("feed_flag"))
    tickets = read_table(spark, data_dir, "incident_tickets")
    ticket_flag = flag(F.col("n_tickets") > 0).alias("ticket_flag")
    return with_ticket_coverage(feed_flags, tickets, ["asset_id"], "ts").select(
        "asset_id", "ts", ticket_flag, "n_tickets", "first_ticket_id", "feed_flag"
    )


@keeps_only_result
def ticket_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ticket-based labels per asset, using the feed's incident flag as ground truth."""
    labelled = ticket_interval_labels(spark, data_dir).withColumnRenamed(
        "feed_flag", "label"
    )
    confusion_matrix = ConfusionMatrix.of_rows(F.col("ticket_flag"))
    return labelled.groupBy("asset_id").agg(
        *confusion_matrix.named(),
        confusion_matrix.precision().alias("precision"),
        confusion_matrix.recall().alias("recall"),
    )
