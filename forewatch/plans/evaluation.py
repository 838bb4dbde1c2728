"""Jobs that evaluate the logged predictions of deployed models and select alert thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.functions.scores import DEFAULT_THRESHOLD, validate_thresholds
from forewatch.operators import metrics, policies
from forewatch.operators.jackknife import jackknife_intervals
from forewatch.operators.ranking import compute_curves, operating_points
from forewatch.operators.score_log import (
    MODEL,
    flag_alerts,
    has_label,
    labelled_scores,
    deduplicate_log,
    count_unusable,
)
from forewatch.plans.common import JobOutput, clears_scratch
from forewatch.sources.scratch import keeps_only_result
from forewatch.sources.tables import read_table


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_scores(read_table(spark, data_dir, "score_log"))


def _load_operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return operating_points(_load_labelled_scores(spark, data_dir), MODEL)


@clears_scratch
def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compare each model's alert quality at the nine default thresholds.

    Also writes reports with the metrics at `threshold` and the number of unusable log rows.
    """
    validate_thresholds(threshold)
    quality_df, comparison_df = metrics.chosen_and_default_threshold_tables(
        _load_operating_points(spark, data_dir), MODEL, threshold
    )
    unusable_counts_df = count_unusable(read_table(spark, data_dir, "score_log"))
    published_df = JobOutput(spark, out_dir).publish(
        "thresholds",
        comparison_df.drop("n_windows"),
        {"quality": quality_df, "unusable_rows": unusable_counts_df},
    )
    return published_df.orderBy(*MODEL, "threshold")


def alert_flags(
    spark: SparkSession, data_dir: str, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Derive an alert flag and a predicted class from each logged probability."""
    return flag_alerts(read_table(spark, data_dir, "score_log"), threshold)


def alert_breakdown_by_asset(
    spark: SparkSession, data_dir: str, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the alert breakdown per model and asset. An invalid score counts as no alert."""
    labelled_df = read_table(spark, data_dir, "score_log").filter(has_label())
    group_keys = [*MODEL, "asset_id"]
    scores_df = deduplicate_log(
        labelled_df, *group_keys, "score", F.col("true_label").alias("label")
    )
    return metrics.alert_breakdown(scores_df, group_keys, threshold)


@keeps_only_result
def holdout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC-AUC and its positive-class precision, recall and F1."""
    return metrics.holdout_metrics(_load_operating_points(spark, data_dir), MODEL)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, accuracy and averages."""
    return metrics.per_class_metrics(_load_labelled_scores(spark, data_dir), MODEL)


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves."""
    return compute_curves(_load_operating_points(spark, data_dir), MODEL)


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model's calibration by comparing scores with the incident rate in ten bins."""
    return metrics.compute_reliability(_load_labelled_scores(spark, data_dir), MODEL)


@clears_scratch
def policy_threshold_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare alert quality at each policy's threshold, and report invalid thresholds."""
    policies_df = read_table(spark, data_dir, "alert_policies")
    reports = {
        "unusable_policies": policies_df.filter(
            ~policies.is_valid_fraction("threshold")
        )
    }
    quality_df = policies.quality_by_policy(
        _load_operating_points(spark, data_dir), MODEL, policies_df
    )
    published_df = JobOutput(spark, out_dir).publish(
        "policy_quality", quality_df, reports
    )
    return published_df.orderBy(*MODEL, "threshold", "policy_id")


@keeps_only_result
def threshold_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest threshold that meets the target recall, per model and policy."""
    policies_df = read_table(spark, data_dir, "alert_policies")
    return policies.highest_threshold_for_recall(
        _load_operating_points(spark, data_dir), MODEL, policies_df
    )


@keeps_only_result
def threshold_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold with the lowest miss and false alarm cost, per model and policy."""
    policies_df = read_table(spark, data_dir, "alert_policies")
    return policies.min_cost_threshold(
        _load_operating_points(spark, data_dir), MODEL, policies_df
    )


@keeps_only_result
def quality_confidence_intervals(
    spark: SparkSession, data_dir: str, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute 95% confidence intervals for each model's precision, recall, F1 and ROC-AUC.

    The jackknife resamples by asset, because an asset's windows overlap and are not independent.
    """
    scores_df = labelled_scores(read_table(spark, data_dir, "score_log"), "asset_id")
    intervals_df = jackknife_intervals(scores_df, MODEL, "asset_id", threshold)
    return intervals_df.withColumnRenamed("n_units", "n_assets")
