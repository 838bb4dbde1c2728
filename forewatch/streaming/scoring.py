"""Streaming jobs that emit append-only scores and labels with no delay."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.functions.scores import DEFAULT_THRESHOLD, alert, validate_thresholds
from forewatch.ml.linear import LinearModel
from forewatch.operators.features import scoring_features
from forewatch.operators.ordered import OrderedRows, Frame, running_max, running_min
from forewatch.operators.series import Series, clean_values
from forewatch.operators.windows import horizon_label, is_labelled
from forewatch.sources.buckets import BucketedParquet
from forewatch.sources.tables import READINGS
from forewatch.spec import SeriesSpec
from forewatch.streaming.base import StreamJob, parse_batch_id


class MonotonicTimeJob(StreamJob):
    """Base job that processes readings in id order with strictly increasing event time per series.

    A reading is accepted only if it is later than all previously accepted ones, so duplicates,
    corrections and out-of-order readings are dropped. The last few accepted rows of each series are
    kept as state, and each batch processes only the series it contains.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: SeriesSpec = READINGS):
        super().__init__(spark, folder)
        self.spec = spec
        self._carry = BucketedParquet(spark, f"{folder}/carry", spec.keys)

    def period(self) -> Column:
        """Return a new row's period, for feeds ordered by period first and then by id."""
        return F.lit(0)

    @abstractmethod
    def emit(self, accepted: Series, batch: str) -> None:
        """Write results for the accepted rows. Must be idempotent, as a batch may be replayed.

        `is_new` distinguishes this batch's rows from state rows, and `serial` numbers the accepted
        rows of a series across all batches. Only new rows have a `period`.
        """

    def process(self, batch_df: DataFrame, batch: str) -> None:
        """Emit the batch's results, then save the state needed by the next batch."""
        spec = self.spec
        columns = [
            *spec.keys,
            spec.time,
            spec.version,
            *spec.sensors,
            spec.label,
            "serial",
        ]
        new_df = clean_values(batch_df, spec).withColumn(
            "serial", F.lit(None).cast("long")
        )
        affected = self._carry.touched_by(new_df, parse_batch_id(batch))
        state_df = self._carry.rows_of(affected, new_df.select(columns))
        new_df = new_df.select(*columns, self.period().alias("period"))
        candidates_df = new_df.unionByName(state_df, allowMissingColumns=True)
        with self._accept(candidates_df).cached() as accepted:
            self.emit(accepted, batch)
            is_retained = F.col("n_rows") - F.col("pos") < spec.span
            self._carry.replace(
                affected, accepted.rows().filter(is_retained).select(columns)
            )

    def _accept(self, df: DataFrame) -> Series:
        spec = self.spec
        time = F.col(self.spec.time)
        serial = F.col("serial")
        is_in_order = F.coalesce(time > F.col("_latest"), F.lit(True))
        sort_key = F.coalesce(serial, F.col(spec.version))
        flagged_df = df.withColumns({"is_new": serial.isNull(), "_turn": sort_key})
        ordered = (
            OrderedRows.of(flagged_df, spec.keys, ["is_new", "period", "_turn"])
            .latest(spec.version)
            .running(
                _latest=running_max(time, Frame.EARLIER),
                _first=running_min(serial, Frame.ALL),
            )
            .transform(lambda part: part.filter(is_in_order))
            .stored()
            .numbered()
            .transform(
                lambda part: part.withColumn(
                    "serial", F.zeroifnull("_first") + part.pos
                )
            )
        )
        return Series(spec, ordered)


class LiveScoring(MonotonicTimeJob):
    """Scores each accepted reading in the batch it arrives in."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: LinearModel,
        threshold: float = DEFAULT_THRESHOLD,
        spec: SeriesSpec = READINGS,
    ):
        validate_thresholds(threshold)
        super().__init__(spark, folder, spec)
        self.model = model
        self.threshold = threshold

    def emit(self, accepted: Series, batch: str) -> None:
        """Append a score and an alert flag for every new row that completes a window."""
        spec = self.spec
        features_df = scoring_features(accepted, F.col("is_new"), keep=[spec.version])
        alert_col = alert(F.col("score"), self.threshold).alias("alert")
        columns = [spec.version, *spec.keys, spec.time, "score", alert_col]
        self.table("scores").append(
            self.model.transform(features_df).select(*columns), batch
        )

    def result(self) -> DataFrame:
        """Return all scores emitted so far."""
        return self.table("scores").read()


class LiveLabels(MonotonicTimeJob):
    """Emits each window's label when the reading that completes its horizon (`closed_by`) arrives."""

    def emit(self, accepted: Series, batch: str) -> None:
        """Append labels for the windows whose horizon is completed by this batch."""
        spec = self.spec
        labelled = accepted.ordered.with_neighbours(
            0,
            spec.horizon,
            lambda window_spec: {
                "label": horizon_label(spec.label, spec.horizon, window_spec),
                "closed_by": F.lead(spec.version, spec.horizon).over(window_spec),
                "_closes_now": F.lead("is_new", spec.horizon).over(window_spec),
            },
        )
        window_idx = (F.col("serial") - (spec.window - 1)).alias("window_idx")
        closed_df = labelled.rows().filter(is_labelled(spec) & F.col("_closes_now"))
        labels_df = closed_df.select(
            *spec.keys, window_idx, spec.time, "label", "closed_by"
        )
        self.table("labels").append(labels_df, batch)

    def result(self) -> DataFrame:
        """Return all labels emitted so far."""
        return self.table("labels").read()
