"""Streaming jobs that sessionize alerts into episodes and match alerts to incident tickets."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.functions.clock import HOUR
from forewatch.functions.scores import is_alert
from forewatch.operators.alerts import DEFAULT_NOTICE, match_tickets, merge_episodes
from forewatch.operators.score_log import PREDICTION
from forewatch.sources.buckets import get_bucket_count, key_bucket
from forewatch.sources.store import StoredTable
from forewatch.streaming.base import (
    WatermarkedJob,
    StatefulJob,
    BatchResult,
    StreamJob,
    deduplicate_stream,
)


class AlertEpisodes(StatefulJob, WatermarkedJob):
    """Merges alerts at most `max_gap` apart into one episode, so operators are paged only once."""

    arrival = "logged_at"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lateness: timedelta = HOUR,
        max_gap: timedelta = timedelta(minutes=15),
    ):
        super().__init__(spark, folder, lateness)
        self.max_gap = max_gap

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Filter to on-time alerts and deduplicate them by `score_id`."""
        alerts_df = super().prepare(*streams).filter(is_alert(F.col("score")))
        return deduplicate_stream(alerts_df, "score_id", self.arrival, self.lateness)

    def pieces(self, batch_df: DataFrame) -> DataFrame:
        """Convert each alert to a single-alert episode."""
        return batch_df.select(
            "model_name",
            "asset_id",
            F.col("ts").alias("first_ts"),
            F.col("ts").alias("last_ts"),
            F.lit(1).cast("long").alias("n_alerts"),
            F.col("score").alias("peak_score"),
        )

    def step(
        self, input_df: DataFrame, prev_watermark: Column, watermark: Column
    ) -> BatchResult:
        """Merge episodes, keeping as state those that a later alert could still extend or join."""
        episodes_df = merge_episodes(input_df, self.max_gap)
        is_closed = F.col("last_ts") + self.max_gap < watermark
        return BatchResult(
            results=episodes_df,
            is_final=is_closed,
            carry=episodes_df.filter(~is_closed),
        )


class AlertTicketMatch(StreamJob):
    """Matches each alert to the first ticket that starts within `notice` after it.

    Tickets are entered manually and can be arbitrarily late, so no watermark could bound a
    stream-stream join. Instead, both sides are stored partitioned by day and asset bucket. Each
    batch reads and rewrites only the affected partitions, and rematches only the assets it contains.
    """

    def __init__(
        self, spark: SparkSession, folder: str, notice: timedelta = DEFAULT_NOTICE
    ):
        super().__init__(spark, folder)
        self.notice = notice
        properties = StoredTable(spark, f"{folder}/tickets").properties()
        self._n_buckets = properties.get("buckets", get_bucket_count(spark))
        bucket = key_bucket(["asset_id"], self._n_buckets)
        self._tickets = self.table("tickets", F.concat_ws("_", "day", bucket))
        self._matches = self.table("matches", F.concat_ws("_", F.to_date("ts"), bucket))

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Union alerts and tickets, exploding each ticket to every alert `day` it could match."""
        score_log_df, tickets_df = streams
        alerts_df = score_log_df.filter(is_alert(F.col("score")))
        valid_tickets_df = tickets_df.select(
            "ticket_id", "asset_id", "started_at"
        ).dropna()
        days = F.sequence(
            F.to_date(F.col("started_at") - self.notice), F.to_date("started_at")
        )
        return alerts_df.select(*PREDICTION, F.to_date("ts").alias("day")).unionByName(
            valid_tickets_df.withColumn("day", F.explode(days)),
            allowMissingColumns=True,
        )

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        """Upsert the new tickets, then rewrite the matches in the affected partitions."""
        if batch_name in self._matches.batches():
            return
        new_tickets_df = batch_df.select(
            "ticket_id", "asset_id", "started_at", "day"
        ).dropna()
        self._tickets.upsert(
            new_tickets_df, ["ticket_id", "day"], batch_name, buckets=self._n_buckets
        )

        partitions = self._tickets.partitions_of(batch_df)
        alerts_df = batch_df.select(*PREDICTION).dropna()
        existing_df = self._matches.read(partitions, or_like=alerts_df)
        batch_assets_df = batch_df.select("asset_id").distinct()
        prior_alerts_df = existing_df.join(
            batch_assets_df, "asset_id", "left_semi"
        ).select(*PREDICTION)
        tickets_df = self._tickets.read(partitions).join(
            batch_assets_df, "asset_id", "left_semi"
        )
        matches_df = match_tickets(
            alerts_df.union(prior_alerts_df).distinct(), tickets_df, self.notice
        ).unionByName(
            existing_df.join(batch_assets_df, "asset_id", "left_anti"),
            allowMissingColumns=True,
        )
        self._matches.replace_partitions(
            self._matches.clustered(matches_df), partitions, batch_name
        )

    def result(self) -> DataFrame:
        """Return all processed alerts, each with its current best ticket match."""
        return self._matches.read()
