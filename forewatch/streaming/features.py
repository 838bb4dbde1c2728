"""Window features and long-range statistics on the live reading feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.functions.clock import HOUR, floor_time
from forewatch.operators.features import (
    make_feature_function,
    feature_names,
    scoring_features,
)
from forewatch.operators.groups import get_latest_rows, top_n_per_group
from forewatch.operators.ordered import OrderedRows
from forewatch.operators.series import clean_values, intake
from forewatch.operators.sliding import apply_sliding_window
from forewatch.sources.buckets import BucketedParquet
from forewatch.sources.scratch import materialize
from forewatch.sources.tables import READINGS
from forewatch.spec import SeriesSpec
from forewatch.streaming.base import (
    WatermarkedJob,
    BatchResult,
    StreamJob,
    parse_batch_id,
)


class LiveFeatures(WatermarkedJob):
    """Computes features for every window, applying late data and corrections by event time."""

    arrival = "received_at"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lateness: timedelta = HOUR,
        spec: SeriesSpec = READINGS,
    ):
        super().__init__(spark, folder, lateness)
        self.spec = spec
        self._history = BucketedParquet(spark, f"{folder}/history", spec.keys)

    def pieces(self, batch_df: DataFrame) -> DataFrame:
        """Return the readings without the arrival time column."""
        return batch_df.drop(self.arrival)

    def step(
        self, input_df: DataFrame, prev_watermark: Column, watermark: Column
    ) -> BatchResult:
        """Compute window features, keeping non-final rows and their lookback rows as state.

        Finalized lookback rows are stored by key, so a series with no new or non-final rows is
        not reprocessed.
        """
        series = intake(input_df, self.spec)
        event_time = F.col("ts")
        lookback = self.spec.window - 1
        with_last_used = series.ordered.with_neighbours(
            0,
            lookback,
            lambda window_spec: {
                "_last_used": F.lead(event_time, lookback).over(window_spec)
            },
        )
        is_needed = F.coalesce(F.col("_last_used") >= watermark, F.lit(True))
        return BatchResult(
            results=scoring_features(series, event_time >= prev_watermark).drop(
                "window_idx"
            ),
            is_final=event_time < watermark,
            carry=materialize(
                with_last_used.rows().filter(is_needed).select(input_df.columns)
            ),
        )

    def put_aside(
        self, state_df: DataFrame, watermark: Column, batch_name: str
    ) -> DataFrame:
        """Move rows older than the watermark to the history table and return the rest."""
        affected = self._history.touched_by(state_df, parse_batch_id(batch_name))
        self._history.replace(affected, state_df.filter(F.col("ts") < watermark))
        return state_df.filter(F.col("ts") >= watermark)

    def recall(self, input_df: DataFrame, batch_name: str) -> DataFrame:
        """Add the stored history of each series present in `input_df`."""
        affected = self._history.touched_by(input_df, parse_batch_id(batch_name))
        return input_df.union(self._history.rows_of(affected, input_df))


class FeatureStore(StreamJob):
    """Maintains one row per series with its latest window's features. Input may be out of order.

    Each row also stores that window's readings, which is the only state later batches need.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: SeriesSpec = READINGS):
        super().__init__(spark, folder)
        self.spec = spec
        self._features = feature_names(spec.sensors)
        self._held = [spec.time, spec.version, *spec.sensors]
        self._store = BucketedParquet(spark, f"{folder}/features", spec.keys)

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        """Recompute features only for the series that have a reading in this batch."""
        keys = list(self.spec.keys)
        new_df = clean_values(batch_df, self.spec).select(*keys, *self._held)
        affected = self._store.touched_by(new_df, parse_batch_id(batch_name))
        nested_df = new_df.select(
            *keys, F.array(F.struct(*self._held)).alias("readings")
        )
        existing_df = self._store.rows_of(affected, nested_df).select(
            *keys, F.inline("readings")
        )
        self._store.replace(
            affected, self._current(self._newest(new_df.union(existing_df)))
        )

    def result(self) -> DataFrame:
        """Return the latest features per series, or nulls if a series is shorter than a window."""
        is_complete = F.col("n_held") == self.spec.window
        feature_cols = (
            F.when(is_complete, F.col(name)).alias(name) for name in self._features
        )
        return self._store.read().select(
            *self.spec.keys, self.spec.time, "n_held", *feature_cols
        )

    def _newest(self, readings_df: DataFrame) -> DataFrame:
        spec = self.spec
        deduplicated_df = get_latest_rows(
            readings_df, [*spec.keys, spec.time], spec.version
        )
        return top_n_per_group(
            deduplicated_df, spec.keys, [F.desc(spec.time)], spec.window
        ).drop("rank")

    def _current(self, latest_df: DataFrame) -> DataFrame:
        spec, lookback = self.spec, self.spec.window - 1
        readings_list = F.collect_list(F.struct(*self._held))
        # Each series has at most one window of rows here, so none needs to be split.
        ordered = OrderedRows(spec.keys, [spec.time], whole=latest_df).numbered()
        with_readings = ordered.neighbourhoods(
            lookback,
            0,
            lambda window_spec: {
                "readings": readings_list.over(window_spec.rowsBetween(-lookback, 0))
            },
        )
        is_latest = F.col("pos") + 1 == F.col("n_rows")
        keep_cols = [
            *spec.keys,
            spec.time,
            F.col("n_rows").cast("int").alias("n_held"),
            F.when(is_latest, F.col("readings")).alias("readings"),
        ]
        feature_fn = make_feature_function(spec.sensors)
        return apply_sliding_window(
            with_readings,
            spec.sensors,
            spec.window,
            feature_fn,
            at=is_latest,
            keep=keep_cols,
        )


class LongRangeStats(WatermarkedJob):
    """Computes each sensor's count, mean, min and max over multi-hour windows that slide hourly."""

    arrival = "received_at"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lateness: timedelta = HOUR,
        period_hours: int = 8,
    ):
        super().__init__(spark, folder, lateness)
        self.period = period_hours * HOUR

    def pieces(self, batch_df: DataFrame) -> DataFrame:
        """Convert each reading to a partial aggregate with the same schema as the hourly ones."""
        partial_aggs = []
        for sensor in READINGS.sensors:
            value = F.col(sensor)
            partial_aggs.append(value.isNotNull().cast("long").alias(f"{sensor}_count"))
            partial_aggs += [
                value.alias(f"{sensor}_{stat}") for stat in ("sum", "min", "max")
            ]
        return clean_values(batch_df, READINGS).select(
            "asset_id", "ts", "reading_id", *partial_aggs
        )

    def step(
        self, input_df: DataFrame, prev_watermark: Column, watermark: Column
    ) -> BatchResult:
        """Aggregate by period, compacting state to hourly rows once corrections cannot arrive."""
        merge_fns = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}
        agg_exprs = [
            merge_fn(f"{sensor}_{stat}").alias(f"{sensor}_{stat}")
            for sensor in READINGS.sensors
            for stat, merge_fn in merge_fns.items()
        ]
        hour = floor_time(F.col("ts"), HOUR)
        period_start = F.col("period_start")
        group_ts = (
            F.when(hour + HOUR <= watermark, hour).otherwise(F.col("ts")).alias("ts")
        )
        compacted_df = materialize(
            get_latest_rows(input_df, ["asset_id", "ts"], "reading_id")
            .groupBy("asset_id", group_ts)
            .agg(F.max("reading_id").alias("reading_id"), *agg_exprs)
        )

        period_starts = F.sequence(
            F.col("hour") - (self.period - HOUR), "hour", F.lit(HOUR)
        )
        hourly_df = compacted_df.groupBy("asset_id", hour.alias("hour")).agg(*agg_exprs)
        periods_df = (
            hourly_df.withColumn("period_start", F.explode(period_starts))
            .filter(period_start + self.period > prev_watermark)
            .groupBy("asset_id", period_start)
            .agg(*agg_exprs)
            .select(
                "asset_id",
                F.inline(F.array(*map(_period_statistics, READINGS.sensors))),
            )
        )
        return BatchResult(
            results=periods_df.filter(F.col("n_values") > 0),
            is_final=period_start + self.period <= watermark,
            carry=compacted_df.filter(hour + self.period > watermark),
        )


def _period_statistics(sensor: str) -> Column:
    return F.struct(
        F.lit(sensor).alias("sensor"),
        "period_start",
        F.col(f"{sensor}_count").alias("n_values"),
        F.try_divide(f"{sensor}_sum", f"{sensor}_count").alias("mean"),
        F.col(f"{sensor}_min").alias("min"),
        F.col(f"{sensor}_max").alias("max"),
    )
