"""Jobs for batch scoring with a trained model, score explanation and calibration."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.functions.scores import DEFAULT_THRESHOLD, alert
from forewatch.ml import calibration
from forewatch.ml.attribution import explain_scores
from forewatch.ml.training import RiskModel
from forewatch.operators.features import scoring_features
from forewatch.operators.reconciliation import reconcile_alerts
from forewatch.operators.score_log import MODEL, labelled_scores
from forewatch.operators.windows import with_steps_to_incident
from forewatch.plans.common import (
    MAX_TRAINING_ROWS,
    JobOutput,
    load_asset_series,
    clears_scratch,
    load_stored_model,
    train_default_forest,
)
from forewatch.sources.scratch import keeps_only_result
from forewatch.sources.tables import READINGS, read_table


def stored_model_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score the full history with the stored linear model, including unlabelled windows."""
    alert_flag = alert(F.col("score"), threshold).alias("alert")
    windows = scoring_features(load_asset_series(spark, data_dir))
    scored = load_stored_model(spark, data_dir).transform(windows)
    scores = scored.select("asset_id", "window_idx", "ts", "score", alert_flag)
    return JobOutput(spark, out_dir).publish("scores", scores)


@clears_scratch
def live_alert_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Reconcile the stored model's live alerts with history, including late and corrected rows.

    Writes withdrawn and missed alerts to `changed_alerts` and reports counts by cause and verdict.
    """
    output = JobOutput(spark, out_dir)
    score = load_stored_model(spark, data_dir).probability()
    readings = read_table(spark, data_dir, "readings")
    audit = output.publish(
        "reconciliation", reconcile_alerts(readings, READINGS, score, threshold)
    )
    counts = audit.groupBy("cause", "verdict").agg(F.count("*").alias("n_windows"))
    changed_alerts = audit.filter(F.col("verdict").isin("withdrawn", "missed"))
    output.publish("changed_alerts", changed_alerts, {"causes_and_verdicts": counts})
    return audit


def alert_explanations(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the top `count` contributing features for each alert of the stored linear model."""
    windows = scoring_features(load_asset_series(spark, data_dir))
    return load_stored_model(spark, data_dir).explain_alerts(
        windows, ["asset_id", "ts"], count
    )


def recall_by_lead(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: int = 50,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the stored model's alert rate by lead time, in rows until the next incident."""
    series = with_steps_to_incident(load_asset_series(spark, data_dir))
    before_onset = (F.col("incident") == 0) & (F.col("steps_to_incident") <= lookback)
    windows = scoring_features(series, before_onset, keep=["steps_to_incident"])
    alert_flag = alert(F.col("score"), threshold)
    scored = load_stored_model(spark, data_dir).transform(windows)
    return scored.groupBy("steps_to_incident").agg(
        F.count("*").alias("n_windows"),
        F.sum(alert_flag).alias("n_alerts"),
        F.avg(alert_flag).alias("alert_rate"),
        F.avg("score").alias("mean_score"),
    )


@clears_scratch
def saved_forest_latest_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train, save and reload the random forest, then score each asset's latest window.

    The result includes `score_before_save` so that the save/load round trip can be verified.
    """
    output = JobOutput(spark, out_dir)
    path = output.path(f"models/{uuid4().hex}")
    trained = train_default_forest(spark, data_dir, max_training_rows)
    RiskModel(trained.pipeline, READINGS).save(spark, path)

    loaded = RiskModel.load(spark, path)
    latest = loaded.newest_windows(read_table(spark, data_dir, "readings"))
    pre_save = trained.pipeline.transform(latest).withColumnRenamed(
        "score", "score_before_save"
    )
    # A sort-merge join lets both models score concurrently, which a broadcast join would prevent.
    risk = (
        loaded.pipeline.transform(latest)
        .select("asset_id", "ts", "n_rows", "score")
        .join(
            pre_save.select("asset_id", "score_before_save").hint("merge"), "asset_id"
        )
        .withColumn("alert", alert(F.col("score")))
    )
    return output.publish("risk", risk, model=path)


@keeps_only_result
def forest_score_attribution(
    spark: SparkSession, data_dir: str, *, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Decompose each held-out forest score into a base value and per-feature Shapley values."""
    return explain_scores(train_default_forest(spark, data_dir, max_training_rows))


def _calibration_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    scored = labelled_scores(read_table(spark, data_dir, "score_log"), "ts")
    train, test = calibration.temporal_train_test_split(
        scored, MODEL, ["ts", "score_id"]
    )
    true_label = F.col("label").alias("true_label")
    return train, test.select("score_id", "model_name", "score", true_label)


@keeps_only_result
def platt_calibration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save Platt scaling per model on earlier scores, then calibrate later scores."""
    train, test = _calibration_split(spark, data_dir)
    sigmoids = JobOutput(spark, out_dir).publish(
        "sigmoids", calibration.fit_platt(train, MODEL)
    )
    return calibration.apply_platt(test, sigmoids, MODEL)


@keeps_only_result
def isotonic_calibration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save isotonic regression per model on earlier scores, then calibrate later scores."""
    train, test = _calibration_split(spark, data_dir)
    steps = JobOutput(spark, out_dir).publish(
        "steps", calibration.fit_isotonic(train, MODEL)
    )
    return calibration.apply_isotonic(test, steps, MODEL)
