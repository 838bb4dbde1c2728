"""Exactly-once ingestion of the live reading feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.functions.clock import HOUR
from forewatch.operators.series import with_finite_sensors
from forewatch.sources.tables import READINGS
from forewatch.streaming.base import StatefulJob, deduplicate_stream


class SeriesIngest(StatefulJob):
    """Appends on-time readings to `series`, and late or null-timestamp ones to `quarantine`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lateness: timedelta = HOUR,
        remember: timedelta | None = None,
    ):
        super().__init__(spark, folder)
        self.lateness = lateness
        self.remember = remember

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Deduplicate and clean the readings, and add a `route` column."""
        (readings_df,) = streams
        route = (
            F.when(F.col("ts").isNull(), "no_ts")
            .when(F.col("received_at") > F.col("ts") + self.lateness, "late")
            .otherwise("on_time")
        )
        deduplicated_df = deduplicate_stream(
            readings_df, "reading_id", "received_at", self.remember
        )
        other_cols = readings_df.drop("reading_id").columns
        cleaned_df = with_finite_sensors(deduplicated_df, READINGS)
        return cleaned_df.select("reading_id", route.alias("route"), *other_cols)

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        """Append each row to `series` or `quarantine` according to its route."""
        is_on_time = F.col("route") == "on_time"
        self.table("series").append(batch_df.filter(is_on_time), batch_name)
        self.table("quarantine").append(batch_df.filter(~is_on_time), batch_name)

    def result(self) -> DataFrame:
        """Return all ingested readings, including quarantined ones."""
        return self.table("series").read().unionByName(self.table("quarantine").read())
