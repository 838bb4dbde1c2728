"""Streaming jobs, run by replaying stored tables as file streams.

The query is stopped and restarted from its checkpoint between batches of files. To run a job on a
live feed instead, pass streams from `read_table_stream` to its `start` method.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.functions.clock import to_micros
from forewatch.plans.common import JobOutput, load_stored_model
from forewatch.sources.replay import replay
from forewatch.streaming.alerts import AlertEpisodes, AlertTicketMatch
from forewatch.streaming.base import StreamJob
from forewatch.streaming.daily_review import DailyReview
from forewatch.streaming.features import FeatureStore, LiveFeatures, LongRangeStats
from forewatch.streaming.ingest import SeriesIngest
from forewatch.streaming.monitoring import ScoreMonitor, ThresholdMetrics
from forewatch.streaming.retraining import AdaptiveScoring
from forewatch.streaming.scoring import LiveLabels, LiveScoring


def _run(
    job: StreamJob, data_dir: str, order_by_table: Mapping[str, Column]
) -> DataFrame:
    replay(job.spark, data_dir, order_by_table, f"{job.folder}/feeds", job.start)
    return job.result()


def _readings_by_arrival() -> dict[str, Column]:
    return {"readings": to_micros(F.col("received_at"))}


def _readings_by_id() -> dict[str, Column]:
    return {"readings": F.col("reading_id")}


def _scores_by_arrival() -> dict[str, Column]:
    return {"score_log": to_micros(F.col("logged_at"))}


def stream_series_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the readings stream exactly once, quarantining late and null-timestamp rows."""
    job = SeriesIngest(spark, JobOutput(spark, out_dir).folder)
    return _run(job, data_dir, _readings_by_arrival())


def stream_window_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute window features in event-time order, accepting readings up to one hour late."""
    job = LiveFeatures(spark, JobOutput(spark, out_dir).folder)
    return _run(job, data_dir, _readings_by_arrival())


def stream_feature_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table with each asset's current features, ready for scoring."""
    job = FeatureStore(spark, JobOutput(spark, out_dir).folder)
    return _run(job, data_dir, _readings_by_arrival())


def stream_long_range_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute statistics per asset and sensor over eight-hour windows that slide hourly."""
    job = LongRangeStats(spark, JobOutput(spark, out_dir).folder)
    return _run(job, data_dir, _readings_by_arrival())


def stream_scoring_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each new reading on arrival with the stored model and raise alerts."""
    job = LiveScoring(
        spark, JobOutput(spark, out_dir).folder, load_stored_model(spark, data_dir)
    )
    return _run(job, data_dir, _readings_by_id())


def stream_horizon_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit each window's label as soon as its prediction horizon has passed."""
    job = LiveLabels(spark, JobOutput(spark, out_dir).folder)
    return _run(job, data_dir, _readings_by_id())


def stream_score_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor each model's hourly score distribution and invalid score count."""
    job = ScoreMonitor(spark, JobOutput(spark, out_dir).folder)
    return _run(job, data_dir, _scores_by_arrival())


def stream_threshold_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each model's daily precision and recall at nine thresholds."""
    job = ThresholdMetrics(spark, JobOutput(spark, out_dir).folder)
    return _run(job, data_dir, _scores_by_arrival())


def stream_alert_episodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize live alerts into episodes so that operators are paged once per burst."""
    job = AlertEpisodes(spark, JobOutput(spark, out_dir).folder)
    return _run(job, data_dir, _scores_by_arrival())


def stream_alert_ticket_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join live alerts to incoming incident tickets to identify true positives."""
    job = AlertTicketMatch(spark, JobOutput(spark, out_dir).folder)
    return _run(
        job, data_dir, _scores_by_arrival() | {"incident_tickets": F.col("ticket_id")}
    )


def drift_triggered_retraining(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the stream, retrain on drift or degraded performance, and keep the better model.

    Returns each score with the model version that produced it, and reports each batch's decision.
    """
    output = JobOutput(spark, out_dir)
    job = AdaptiveScoring(spark, output.folder, load_stored_model(spark, data_dir))
    scores = _run(job, data_dir, _readings_by_id())
    output.report(decisions=job.decisions())
    return scores


def retraining_decisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the serving model daily on `drifting_readings` and log each retraining decision."""
    output = JobOutput(spark, out_dir)
    job = DailyReview(spark, output.folder, load_stored_model(spark, data_dir))
    decisions = _run(job, data_dir, {"drifting_readings": F.unix_date(job.period())})
    output.report(promoted_models=job.models())
    return decisions
