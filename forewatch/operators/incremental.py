"""Incremental updates of stored series and features for new, late and corrected readings."""

from collections import defaultdict
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from forewatch.operators.features import make_feature_function, feature_names
from forewatch.operators.joins import null_safe_join
from forewatch.operators.ordered import IS_OWN_ROW_COL
from forewatch.operators.series import clean_rows, intake, with_finite_sensors
from forewatch.operators.sliding import apply_sliding_window
from forewatch.operators.windows import horizon_label, is_labelled
from forewatch.sources.scratch import materialize, make_scratch_path
from forewatch.sources.store import StoredTable
from forewatch.spec import SeriesSpec

# Up to this many days, each task writes one file per day; above it, rows are repartitioned first.
_MAX_DAYS_WRITTEN_IN_PLACE = 32


def merge_daily_arrivals(
    spark: SparkSession, path: str, readings: DataFrame, spec: SeriesSpec, arrival: str
) -> StoredTable:
    """Upsert readings into the series table at `path`, one batch per `arrival` date.

    Each batch is committed under its date and a digest of its rows. A rerun therefore resumes at
    the first uncommitted batch, and merges a date again if it has received more rows. A batch
    rewrites only the partitions for its rows' event dates.
    """
    spec.validate(readings)
    primary_key = [*spec.keys, *spec.order_by]
    value_cols = [spec.version, *spec.sensors, spec.label]
    event_date = F.to_date(spec.time)
    load_date = F.col("first_load_date")
    table = StoredTable(spark, path, partition_by=event_date)
    arrivals = with_finite_sensors(readings.dropna(subset=[spec.time]), spec).select(
        *primary_key,
        *value_cols,
        F.to_date(arrival).alias("first_load_date"),
        F.to_date(arrival).alias("winner_load_date"),
    )
    if not table.exists():
        table.replace(arrivals.limit(0))

    # Partition by load date once, so that each batch reads only its own rows.
    staging = StoredTable(spark, make_scratch_path(spark), partition_by=load_date)
    digests = arrivals.groupBy(load_date.cast("string")).agg(_digest(spec)).collect()
    commit_names = {day: f"{day}@{digest}" for day, digest in digests}
    committed = set(table.batches())
    is_pending = load_date.cast("string").isin(
        [day for day in commit_names if commit_names[day] not in committed]
    )
    staging.replace(staging.clustered(arrivals.filter(is_pending)))
    partitions_by_batch = defaultdict(set)
    date_pairs = staging.read().select(
        load_date.cast("string"), event_date.cast("string")
    )
    for batch, day in date_pairs.distinct().collect():
        partitions_by_batch[batch].add(day)

    merge_aggs = [
        *(F.max_by(name, spec.version).alias(name) for name in value_cols),
        F.min(load_date).alias("first_load_date"),
        F.max_by("winner_load_date", spec.version).alias("winner_load_date"),
    ]
    for batch, partitions in sorted(partitions_by_batch.items()):
        combined_df = table.read(partitions).unionByName(staging.read([batch]))
        latest_df = combined_df.groupBy(primary_key).agg(*merge_aggs)
        table.replace_partitions(latest_df, partitions, commit_names[batch])
    return table


def _digest(spec: SeriesSpec) -> Column:
    """Return an order-independent checksum aggregate that changes when a row is added."""
    row_hash = F.xxhash64(*spec.keys, *spec.order_by, spec.version)
    return F.concat_ws("-", F.count("*"), F.hex(F.bit_xor(row_hash)))


class FeatureTable:
    """Window features and their cleaned source series, stored under one directory.

    Both are partitioned by day. A third, small table holds daily row counts per series, so that a
    refresh can determine which partitions it needs without scanning the history.
    """

    FIRST_BUILD = "first_build"

    def __init__(self, spark: SparkSession, path: str, spec: SeriesSpec):
        if spec.version is None or len(spec.order_by) > 1:
            raise ValueError(
                "a feature table needs series ordered by time alone, with a version"
            )
        self._spec = spec
        self._identity = [*spec.keys, spec.time]
        self._day = F.to_date(spec.time)
        self._series = StoredTable(spark, f"{path}/series", partition_by=self._day)
        self._day_sizes = StoredTable(spark, f"{path}/day_sizes")
        self._windows = StoredTable(spark, f"{path}/windows", partition_by=self._day)

    def build(self, readings: DataFrame) -> None:
        """Write the initial readings and all their windows. Later calls upsert new readings."""
        batch = self.FIRST_BUILD
        commit_name = self._commit_name(readings, self.FIRST_BUILD)
        if self._windows.exists():
            self._take_in(readings, batch, commit_name)
            return
        days = self._days_of(readings)
        self._series.replace(
            self._laid_out(self._stamped(readings, batch), days), commit_name
        )
        self._day_sizes.replace(
            self._count_days(self._series.read(), batch), commit_name
        )
        flagged_df = self._marked(
            self._series.read().withColumn("created_in", F.lit(batch)), batch
        )
        self._windows.replace(
            self._laid_out(self._affected_windows(flagged_df, batch), days), commit_name
        )

    def refresh(self, readings: DataFrame, batch: str) -> None:
        """Upsert readings and recompute only the windows whose rows or label horizon include one.

        The series is committed first and records which rows the batch changed, so the refresh
        can be retried after a failure at any point, or rerun with more rows under the same name.
        """
        self._take_in(readings, batch, self._commit_name(readings, batch))

    def read(self, batch: str) -> DataFrame:
        """Return all windows, each with the `change` made by `batch`, which must be the latest."""
        change_type = (
            F.when(F.col("created_in") == batch, "inserted")
            .when(F.col("updated_in") == batch, "updated")
            .otherwise("unchanged")
        )
        value_cols = [*feature_names(self._spec.sensors), "label"]
        return self._windows.read().select(
            *self._identity, change_type.alias("change"), *value_cols
        )

    def _commit_name(self, readings: DataFrame, batch: str) -> str:
        return f"{batch}@{readings.agg(_digest(self._spec)).first()[0]}"

    def _take_in(self, readings: DataFrame, batch: str, commit_name: str) -> None:
        if commit_name in self._windows.batches():
            return
        days = self._days_of(readings)
        merged_df = self._keep_winners(
            self._series.read(days), self._stamped(readings, batch)
        )
        self._series.replace_partitions(
            self._laid_out(merged_df, days), days, commit_name
        )

        unchanged_counts = self._day_sizes.read().filter(~F.col("day").isin(days))
        updated_counts = self._count_days(self._series.read(days), batch)
        self._day_sizes.replace(
            updated_counts.unionByName(unchanged_counts), commit_name
        )

        self._merge_windows(
            self._marked(self._rows_near_changes(batch), batch), batch, commit_name
        )

    def _merge_windows(
        self, flagged_df: DataFrame, batch: str, commit_name: str
    ) -> None:
        """Upsert the affected windows into the windows table.

        Features are several times as wide as readings, so only the new windows' keys are joined.
        """
        affected_keys = materialize(
            flagged_df.filter(F.col(IS_OWN_ROW_COL) & F.col("_affected")).select(
                self._identity
            )
        )
        days = self._windows.partitions_of(affected_keys)
        unchanged_df = null_safe_join(
            self._windows.read(days), affected_keys, self._identity, "left_anti"
        )
        merged_df = self._affected_windows(flagged_df, batch).unionByName(unchanged_df)
        self._windows.replace_partitions(
            self._laid_out(merged_df, days), days, commit_name
        )

    def _days_of(self, readings: DataFrame) -> set[str]:
        return self._series.partitions_of(readings.dropna(subset=[self._spec.time]))

    def _laid_out(self, df: DataFrame, days: set[str]) -> DataFrame:
        return (
            df
            if len(days) <= _MAX_DAYS_WRITTEN_IN_PLACE
            else self._series.clustered(df)
        )

    def _stamped(self, readings: DataFrame, batch: str) -> DataFrame:
        spec = self._spec
        columns = [*self._identity, spec.version, *spec.sensors, spec.label]
        return clean_rows(readings, spec).select(
            *columns, F.lit(batch).alias("loaded_in")
        )

    def _keep_winners(self, stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        stored = F.col("held")
        incoming = F.col("offered")
        version_col = self._spec.version
        is_newer = stored.isNull() | (incoming[version_col] > stored[version_col])
        latest = F.when(is_newer, incoming).otherwise(stored).alias("winner")
        return self._paired(stored_df, incoming_df).select(latest).select("winner.*")

    def _paired(self, stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Full outer join stored (`held`) and incoming (`offered`) row structs on keys and time."""
        stored_structs = stored_df.select(
            *self._identity, F.struct(*incoming_df.columns).alias("held")
        )
        incoming_structs = incoming_df.select(
            *self._identity, F.struct(*incoming_df.columns).alias("offered")
        )
        return null_safe_join(stored_structs, incoming_structs, self._identity, "full")

    def _count_days(self, df: DataFrame, batch: str) -> DataFrame:
        return df.groupBy(*self._spec.keys, self._day.cast("string").alias("day")).agg(
            F.count("*").alias("n_rows"),
            F.when(F.max(F.col("loaded_in") == batch), batch).alias("changed_in"),
        )

    def _rows_near_changes(self, batch: str) -> DataFrame:
        """Return each series' rows for the days within one window span of a day the batch changed.

        Other days are skipped. Windows that cross the resulting gaps contain no changed row.
        `created_in` is the batch that first stored the window ending on a row, or else this batch.
        """
        keys = self._spec.keys
        n_rows = F.col("n_rows")
        end_pos = F.col("end")
        is_changed = F.col("changed_in") == batch
        # One row per day, so a series' partition stays small however dense the series is.
        asc_window, desc_window = (
            Window.partitionBy(*keys).orderBy(sort("day")) for sort in (F.asc, F.desc)
        )
        rows_since_change = (end_pos - n_rows) - F.max(
            F.when(is_changed, end_pos)
        ).over(asc_window)
        rows_until_change = (
            F.min(F.when(is_changed, end_pos - n_rows)).over(desc_window) - end_pos
        )
        nearby_days = materialize(
            self._day_sizes.read()
            .withColumn("end", F.sum(n_rows).over(asc_window))
            .withColumn("rows_between", F.least(rows_since_change, rows_until_change))
            .filter(F.col("rows_between") < self._spec.span - 1)
            .select(*keys, "day")
        )
        days = {day for (day,) in nearby_days.select("day").distinct().collect()}
        series_df = self._series.read(days).withColumn("day", self._day.cast("string"))
        nearby_df = null_safe_join(
            series_df, nearby_days, nearby_days.columns, "left_semi"
        ).drop("day")
        created_in_df = self._windows.read(days).select(*self._identity, "created_in")
        nearby_df = null_safe_join(nearby_df, created_in_df, self._identity, "left")
        return materialize(nearby_df.fillna({"created_in": batch}))

    def _marked(self, df: DataFrame, batch: str) -> DataFrame:
        """Prepare rows for windowing; set `_affected` if the window or horizon has a batch row."""
        spec = replace(self._spec, version=None)
        lookback = spec.window - 1
        is_changed = F.col("loaded_in") == batch

        def build_window_columns(window: WindowSpec) -> dict[str, Column]:
            until_horizon = window.rowsBetween(Window.unboundedPreceding, spec.horizon)
            return {
                "label": horizon_label(spec.label, spec.horizon, window),
                "_last_change": F.max(F.when(is_changed, F.col("pos"))).over(
                    until_horizon
                ),
            }

        windowed_df = intake(df, spec).ordered.neighbourhoods(
            lookback, spec.horizon, build_window_columns
        )
        is_affected = is_labelled(spec) & (
            F.col("_last_change") >= F.col("pos") - lookback
        )
        return windowed_df.withColumn("_affected", is_affected)

    def _affected_windows(self, flagged_df: DataFrame, batch: str) -> DataFrame:
        spec = self._spec
        keep_cols = [*self._identity, "label", "created_in"]
        feature_fn = make_feature_function(spec.sensors)
        is_affected = F.col("_affected")
        windows = apply_sliding_window(
            flagged_df,
            spec.sensors,
            spec.window,
            feature_fn,
            at=is_affected,
            keep=keep_cols,
        )
        value_cols = ["label", *feature_names(spec.sensors), "created_in"]
        return windows.select(
            *self._identity, *value_cols, F.lit(batch).alias("updated_in")
        )
