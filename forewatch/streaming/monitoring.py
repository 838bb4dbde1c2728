"""Streaming aggregates of score distributions and alert quality from the live score log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.functions.clock import HOUR, floor_time
from forewatch.functions.scores import DEFAULT_THRESHOLDS
from forewatch.operators.metrics import (
    ConfusionMatrix,
    confusion_counts_by_threshold,
    with_rates,
)
from forewatch.operators.monitoring import score_health_aggregates
from forewatch.operators.score_log import is_usable
from forewatch.streaming.base import StatefulJob, deduplicate_stream


class _RunningTotals(StatefulJob):
    """Aggregates deduplicated predictions by model and `period`, and upserts the changed rows."""

    period: str

    def __init__(
        self, spark: SparkSession, folder: str, remember: timedelta | None = None
    ):
        super().__init__(spark, folder)
        self.remember = remember
        self._totals = self.table("totals", F.trunc(F.to_date(self.period), "month"))

    def _once_each(self, score_log_df: DataFrame) -> DataFrame:
        return deduplicate_stream(score_log_df, "score_id", "logged_at", self.remember)

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        """Upsert the aggregates that this batch changed."""
        self._totals.upsert(batch_df, ["model_name", self.period], batch_name)

    def result(self) -> DataFrame:
        """Return the current totals."""
        return self._totals.read()


class ScoreMonitor(_RunningTotals):
    """Tracks hourly score statistics per model, including invalid scores."""

    period = "hour_start"

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Deduplicate the scores and aggregate them by model and hour."""
        hour = floor_time(F.col("ts"), HOUR).alias(self.period)
        return (
            self._once_each(*streams)
            .groupBy("model_name", hour)
            .agg(*score_health_aggregates())
        )


class ThresholdMetrics(_RunningTotals):
    """Tracks each model's daily confusion counts, precision and recall at the default thresholds."""

    period = "score_date"

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Deduplicate the usable scores and compute metrics by model, day and threshold."""
        (score_log_df,) = streams
        scored_df = self._once_each(score_log_df.filter(is_usable())).withColumnRenamed(
            "true_label", "label"
        )
        daily_df = scored_df.groupBy(
            "model_name", F.to_date("ts").alias(self.period)
        ).agg(
            confusion_counts_by_threshold(
                ConfusionMatrix.of_rows, DEFAULT_THRESHOLDS
            ).alias("outcomes")
        )
        counts_df = daily_df.select("model_name", self.period, F.inline("outcomes"))
        return with_rates(counts_df).select(*counts_df.columns, "precision", "recall")
