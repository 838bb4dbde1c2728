"""Jobs that monitor deployed models for errors, alert lead time and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.functions.scores import DEFAULT_THRESHOLD
from forewatch.operators import alerts, monitoring
from forewatch.operators.metrics import threshold_table
from forewatch.operators.ranking import approx_roc_auc, operating_points
from forewatch.operators.score_log import (
    MODEL,
    backfill_labels,
    latest_scores,
    labelled_scores,
    valid_scores,
)
from forewatch.plans.common import JobOutput, clears_scratch
from forewatch.sources.scratch import keeps_only_result
from forewatch.sources.store import StoredTable
from forewatch.sources.tables import READINGS, read_table

_MODEL_PERIOD = [*MODEL, "period"]


@clears_scratch
def score_label_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a copy of the score log with missing labels backfilled from later readings."""
    target_table = StoredTable(
        spark, JobOutput(spark, out_dir).path("labelled_log"), F.to_date("ts")
    )
    score_log_df, readings_df = (
        read_table(spark, data_dir, name) for name in ("score_log", "readings")
    )
    backfill_labels(target_table, score_log_df, readings_df, READINGS)
    return target_table.read()


@keeps_only_result
def metrics_by_segment(
    spark: SparkSession, data_dir: str, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each model's alert quality by site and by asset type."""
    scores_df = labelled_scores(read_table(spark, data_dir, "score_log"), "asset_id")
    assets_df = read_table(spark, data_dir, "assets")
    group_keys = [*MODEL, "dimension", "segment"]
    points_df = operating_points(
        monitoring.explode_segments(scores_df, assets_df, ["site", "asset_type"]),
        group_keys,
    )
    metric_cols = [
        "n_windows",
        "n_positive",
        "n_alerts",
        "precision",
        "recall",
        "roc_auc",
    ]
    return threshold_table(points_df, group_keys, [threshold]).select(
        *group_keys, *metric_cols
    )


@keeps_only_result
def incident_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each model alerted in the hour before each incident, and the lead time."""
    scores_df = valid_scores(read_table(spark, data_dir, "score_log"), "asset_id", "ts")
    return alerts.compute_lead_times(
        scores_df, read_table(spark, data_dir, "incident_tickets")
    )


@keeps_only_result
def noisiest_assets(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return each model's top `count` assets by number of false alert bursts."""
    scores_df = latest_scores(read_table(spark, data_dir, "score_log"))
    return alerts.top_noisy_assets(alerts.count_bursts(scores_df), count)


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models on shared windows, reporting where alerts differ and which is correct."""
    return monitoring.compute_model_disagreement(
        latest_scores(read_table(spark, data_dir, "score_log"))
    )


def score_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's daily score drift against its first week, without requiring labels."""
    return monitoring.daily_drift(
        valid_scores(read_table(spark, data_dir, "score_log"), "ts")
    )


@keeps_only_result
def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC per day and overall from histograms, to within 0.002."""
    scores_df = labelled_scores(read_table(spark, data_dir, "score_log"), "ts")
    return approx_roc_auc(
        monitoring.with_daily_and_overall_periods(scores_df), _MODEL_PERIOD
    )


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles and the number of alerting assets per day and overall."""
    scores_df = valid_scores(read_table(spark, data_dir, "score_log"), "asset_id", "ts")
    period_scores_df = monitoring.with_daily_and_overall_periods(scores_df)
    return monitoring.score_sketches(
        period_scores_df, _MODEL_PERIOD, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
