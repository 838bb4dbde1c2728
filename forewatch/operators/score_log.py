"""Read the prediction log of deployed models and backfill its labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.functions.numeric import flag
from forewatch.functions.scores import (
    DEFAULT_THRESHOLD,
    alert,
    is_probability,
    predicted_class,
)
from forewatch.operators.groups import get_latest_rows
from forewatch.operators.joins import null_safe_join
from forewatch.operators.ordered import Frame, as_of_join, running_min
from forewatch.operators.series import Series, intake
from forewatch.sources.scratch import materialize
from forewatch.sources.store import StoredTable
from forewatch.spec import SeriesSpec

MODEL = ("model_name",)
# Columns that identify a logged prediction and the window it scores.
PREDICTION = ("score_id", "model_name", "asset_id", "ts")


def has_label() -> Column:
    """Return whether a logged prediction has a ground-truth label."""
    return F.col("true_label").isin(0, 1)


def is_usable() -> Column:
    """Return whether a logged prediction can be evaluated: it has a valid score and a label."""
    return is_probability(F.col("score")) & has_label()


def deduplicate_log(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `score_id` and the given columns, dropping duplicates caused by redelivery."""
    return log.select("score_id", *columns).distinct()


def valid_scores(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the model and score of each prediction with a valid score, labelled or not."""
    return deduplicate_log(
        log.filter(is_probability(F.col("score"))), "model_name", "score", *columns
    )


def labelled_scores(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the model, score and `label` of each prediction that can be evaluated."""
    return valid_scores(
        log.filter(has_label()), F.col("true_label").alias("label"), *columns
    )


def latest_scores(log: DataFrame) -> DataFrame:
    """Like `labelled_scores`, but keep only the latest prediction per model and window."""
    rows = log.filter(is_usable()).select(
        *PREDICTION, "score", F.col("true_label").alias("label")
    )
    return get_latest_rows(rows, ["model_name", "asset_id", "ts"], "score_id")


def count_unusable(log: DataFrame) -> DataFrame:
    """Count the logged rows that cannot be evaluated, by model and reason."""

    def count_failing(condition: Column) -> Column:
        return F.count("*") - F.count_if(condition)

    return log.groupBy(*MODEL).agg(
        F.count("*").alias("n_logged"),
        count_failing(is_usable()).alias("n_unusable"),
        count_failing(is_probability(F.col("score"))).alias("n_bad_score"),
        count_failing(has_label()).alias("n_unlabelled"),
    )


def flag_alerts(log: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Return each prediction with its alert and predicted class; invalid scores become null."""
    score = F.col("score")
    rows = deduplicate_log(
        log, *PREDICTION[1:], F.when(is_probability(score), score).alias("score")
    )
    alert_columns = {
        "alert": alert(score, threshold),
        "prediction": predicted_class(score),
    }
    return rows.withColumns(alert_columns)


def with_outcomes(predictions: DataFrame, series: Series) -> DataFrame:
    """Add `label` from the rows after each prediction; null until the horizon is complete."""
    spec = series.spec
    lookahead = spec.horizon - 1
    horizons = series.ordered.with_neighbours(
        0,
        lookahead,
        lambda rows: {"_label": F.max(spec.label).over(rows.rowsBetween(0, lookahead))},
    )
    complete_horizons = horizons.rows().filter(
        F.col("pos") + lookahead < F.col("n_rows")
    )
    joined = as_of_join(
        predictions,
        complete_horizons.select(*spec.keys, spec.time, "_label"),
        spec.keys,
        spec.time,
        _next=running_min(F.struct(spec.time, "_label"), Frame.LATER),
    )
    return joined.select(*predictions.columns, F.col("_next._label").alias("label"))


def backfill_labels(
    target_table: StoredTable, log: DataFrame, readings: DataFrame, spec: SeriesSpec
) -> None:
    """Upsert into `target_table` the predictions that are new or whose label has changed.

    Late-arriving readings can change a derived label, but only within their own series. Each run
    therefore processes the new predictions, plus the unlabelled ones in series with new readings.
    """
    keys = list(spec.keys)
    watermarks = target_table.properties()
    is_new_score, score_watermark = _filter_since_watermark(
        log, "score_id", watermarks.get("scores")
    )
    is_new_reading, reading_watermark = _filter_since_watermark(
        readings, spec.version, watermarks.get("readings")
    )
    if (score_watermark, reading_watermark) == (
        watermarks.get("scores"),
        watermarks.get("readings"),
    ):
        return

    def semi_join_on_keys(rows: DataFrame, other: DataFrame) -> DataFrame:
        return null_safe_join(rows, other.select(keys).distinct(), keys, "left_semi")

    is_unlabelled = flag(has_label()) == 0
    to_relabel = semi_join_on_keys(
        log.filter(~is_new_score & is_unlabelled), readings.filter(is_new_reading)
    )
    to_process = log.filter(is_new_score).union(to_relabel)
    to_process = materialize(deduplicate_log(to_process, *PREDICTION[1:], "true_label"))
    logged_labels = to_process.filter(has_label()).select(
        *PREDICTION,
        F.col("true_label").alias("label"),
        F.lit("logged").alias("label_source")
    )
    unlabelled = to_process.filter(is_unlabelled).select(*PREDICTION)
    derived_labels = with_outcomes(
        unlabelled, intake(semi_join_on_keys(readings, unlabelled), spec)
    )
    label_source = F.when(F.col("label").isNull(), "pending").otherwise("derived")
    changes = logged_labels.unionByName(
        derived_labels.withColumn("label_source", label_source)
    )
    if target_table.exists():
        changes = changes.subtract(
            target_table.read(target_table.partitions_of(to_process))
        )
    target_table.upsert(
        changes, ["score_id"], scores=score_watermark, readings=reading_watermark
    )


def _filter_since_watermark(
    rows: DataFrame, serial: str, watermark: list[int] | None
) -> tuple[Column, list[int]]:
    """Return a predicate for rows after `watermark`, and the next watermark (max id, row count).

    Ids normally increase in arrival order. If the row count shows that a lower id arrived late,
    all rows are treated as new.
    """
    max_id, n_seen = watermark or (None, 0)
    is_new = F.coalesce(F.col(serial) > F.lit(max_id), F.lit(True))
    n_old, *next_watermark = rows.agg(
        F.count_if(~is_new), F.max(serial), F.count("*")
    ).first()
    return is_new if n_old == n_seen else F.lit(True), next_watermark
