"""Detect permanent level shifts in sensor baselines and remove the resulting offsets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.operators.lookups import lookup_join
from forewatch.operators.ordered import (
    Frame,
    RunningAggregate,
    running_max,
    running_min,
    running_sum,
)
from forewatch.operators.series import Series
from forewatch.spec import SeriesSpec

# Splits whose gains are within this relative tolerance are tied, to allow for rounding error.
_TIE_TOLERANCE = 1e-12


def detect_level_shifts(
    series: Series, lead_up: int = 50, min_side: int = 30
) -> DataFrame:
    """Return the time and size (`shift`) of the level shift, if any, per series and `sensor`.

    Rows with an incident, and the `lead_up` rows before each, are excluded. The remaining values
    are split at the single change point that minimises the squared error around the two segment
    means, with at least `min_side` values per segment. Ties go to the earliest split. A shift is
    reported only if the difference between the means exceeds the root mean square of the
    residuals. Its time is that of the first value in the second segment.
    """
    if lead_up < 0 or min_side < 1:
        raise ValueError("lead_up must not be negative, and a side needs a value")
    spec, pos = series.spec, F.col("pos")
    incident_pos = F.when(F.col(spec.label) == 1, pos)
    is_incident_free = F.coalesce(
        F.least(incident_pos, "_next") - pos > lead_up, F.lit(True)
    )
    ordered = series.ordered.running(_next=running_min(incident_pos, Frame.LATER))
    ordered = ordered.transform(lambda df: df.filter(is_incident_free))

    searches = [_ChangePointSearch(sensor, min_side) for sensor in spec.sensors]
    for build_aggs in (
        _ChangePointSearch.totals,
        _ChangePointSearch.deviations,
        _ChangePointSearch.best_gain,
    ):
        columns = {
            name: agg for search in searches for name, agg in build_aggs(search).items()
        }
        ordered = ordered.stored().running(**columns)
    best_splits = F.array_compact(
        F.array(*(search.best_cut(spec.time) for search in searches))
    )
    candidates_df = ordered.rows().select(
        *spec.keys, pos, F.explode(best_splits).alias("cut")
    )
    earliest_df = candidates_df.groupBy(*spec.keys, "cut.sensor").agg(
        F.min_by("cut", pos).alias("cut")
    )
    return earliest_df.filter("cut.counts").select(*spec.keys, "cut.*").drop("counts")


def remove_shifts(df: DataFrame, spec: SeriesSpec, shifts: DataFrame) -> DataFrame:
    """Subtract each detected level shift from its start time on, and add it as `<sensor>__offset`."""
    # A constant join key covers series that have no key columns.
    keys = [*spec.keys, "_any"]
    dummy_key = F.lit(0).alias("_any")
    time = F.col(spec.time)
    shift_struct = F.struct(time.alias("since"), "shift")
    shift_aggs = (
        F.max(F.when(F.col("sensor") == name, shift_struct)).alias(name)
        for name in spec.sensors
    )
    lookup_df = (
        shifts.select("*", dummy_key)
        .groupBy(keys)
        .agg(F.struct(*shift_aggs).alias("_moves"))
    )
    joined_df = lookup_join(df.select("*", dummy_key), lookup_df, keys, "left")

    def get_offset(sensor: str) -> Column:
        sensor_shift = F.col("_moves")[sensor]
        return F.when(time >= sensor_shift.since, sensor_shift.shift).otherwise(0.0)

    corrected = {name: F.col(name) - get_offset(name) for name in spec.sensors}
    offsets = {f"{name}__offset": get_offset(name) for name in spec.sensors}
    return joined_df.withColumns(corrected | offsets).drop("_any", "_moves")


class _ChangePointSearch:
    """Evaluates a split before every value of one sensor, in three passes of running aggregates.

    Values are mean-centred first to avoid losing precision when the baseline is large.
    """

    def __init__(self, sensor: str, min_side: int):
        self._sensor = sensor
        self._value = F.col(sensor)
        self._min_side = min_side

    def totals(self) -> dict[str, RunningAggregate]:
        return self._named(
            n=running_sum(self._value.isNotNull().cast("long"), Frame.ALL),
            sum=running_sum(self._value, Frame.ALL),
            lowest=running_min(self._value, Frame.ALL),
            highest=running_max(self._value, Frame.ALL),
        )

    def deviations(self) -> dict[str, RunningAggregate]:
        centred = self._value - F.try_divide(self["sum"], self["n"])
        return self._named(
            n_earlier=running_sum(self._value.isNotNull().cast("long"), Frame.EARLIER),
            earlier=running_sum(centred, Frame.EARLIER),
            overall=running_sum(centred, Frame.ALL),
            squares=running_sum(centred * centred, Frame.ALL),
        )

    def best_gain(self) -> dict[str, RunningAggregate]:
        return self._named(best=running_max(self._gain(), Frame.ALL))

    def best_cut(self, time_col: str) -> Column:
        """Return the split before this row if its gain ties for the maximum, otherwise null."""
        gain, shift = self._gain(), self._shift()
        residual_ss = self["squares"] - self["overall"] ** 2 / self["n"] - gain
        is_significant = (self["lowest"] < self["highest"]) & (
            shift * shift > residual_ss / self["n"]
        )
        fields = F.lit(self._sensor).alias("sensor"), time_col, shift.alias("shift")
        is_best = gain >= self["best"] * (1 - _TIE_TOLERANCE)
        return F.when(is_best, F.struct(*fields, is_significant.alias("counts")))

    def _shift(self) -> Column:
        later_mean = (self["overall"] - self["earlier"]) / (
            self["n"] - self["n_earlier"]
        )
        return later_mean - self["earlier"] / self["n_earlier"]

    def _gain(self) -> Column:
        """Return the split's reduction in squared error, or null if the split is not allowed."""
        n_earlier = self["n_earlier"]
        n_later = self["n"] - self["n_earlier"]
        is_allowed = self._value.isNotNull() & (
            F.least(n_earlier, n_later) >= self._min_side
        )
        return F.when(is_allowed, self._shift() ** 2 * n_earlier * n_later / self["n"])

    def _named(self, **aggregates: RunningAggregate) -> dict[str, RunningAggregate]:
        return {f"_{self._sensor}_{name}": agg for name, agg in aggregates.items()}

    def __getitem__(self, name: str) -> Column:
        return F.col(f"_{self._sensor}_{name}")
