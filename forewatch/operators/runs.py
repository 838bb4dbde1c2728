"""Detect runs of consecutive rows with the same state: incidents and sensor faults."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from forewatch.operators.ordered import Frame, running_max
from forewatch.operators.series import Series


def find_incident_runs(series: Series) -> DataFrame:
    """Return each run of flagged rows, with its exclusive `end_pos` and gap to the previous run."""
    spec = series.spec
    is_flagged = F.col(spec.label) == 1
    pos = F.col("pos")
    annotated = series.ordered.running(
        _last_quiet=running_max(F.when(~is_flagged, pos), Frame.EARLIER),
        _previous_end=running_max(F.when(is_flagged, pos + 1), Frame.EARLIER),
    )
    # The position of the last preceding unflagged row uniquely identifies a run.
    runs = annotated.rows().filter(is_flagged).groupBy(*spec.keys, "_last_quiet")
    return runs.agg(
        F.min(pos).alias("start_pos"),
        F.max(pos + 1).alias("end_pos"),
        F.min(spec.time).alias("start_ts"),
        F.max(spec.time).alias("last_ts"),
        F.min_by(pos - F.col("_previous_end"), pos).alias("gap_rows"),
        F.max(pos + 1 == F.col("n_rows")).alias("ongoing"),
    ).drop("_last_quiet")


def find_fault_runs(series: Series, min_rows: int = 5) -> DataFrame:
    """Return each run of at least `min_rows` rows where a sensor is null or stuck at one value."""
    spec = series.spec
    pos, time = F.col("pos"), F.col(spec.time)

    def build_boundary_flags(window_spec: WindowSpec) -> dict[str, Column]:
        columns = {}
        for sensor in spec.sensors:
            equals_previous = F.lag(sensor).over(window_spec).eqNullSafe(F.col(sensor))
            equals_next = F.lead(sensor).over(window_spec).eqNullSafe(F.col(sensor))
            columns[f"_{sensor}_opens"] = (pos == 0) | ~equals_previous
            columns[f"_{sensor}_closes"] = (pos + 1 == F.col("n_rows")) | ~equals_next
        return columns

    def build_run_struct(sensor: str) -> Column:
        length = pos - F.col(f"_{sensor}_start_pos") + 1
        run = F.struct(
            F.lit(sensor).alias("sensor"),
            F.col(f"_{sensor}_start_ts").alias("start_ts"),
            time.alias("last_ts"),
            F.when(F.col(sensor).isNull(), "missing").otherwise("stuck").alias("fault"),
            length.alias("n_rows"),
            F.col(sensor).alias("stuck_value"),
        )
        return F.when(F.col(f"_{sensor}_closes") & (length >= min_rows), run)

    run_starts = {
        f"_{sensor}_start_{name}": running_max(
            F.when(F.col(f"_{sensor}_opens"), value), Frame.SO_FAR
        )
        for sensor in spec.sensors
        for name, value in (("pos", pos), ("ts", time))
    }
    rows = (
        series.ordered.with_neighbours(1, 1, build_boundary_flags)
        .stored()
        .running(**run_starts)
        .rows()
    )
    runs = rows.select(
        *spec.keys, F.inline(F.array(*map(build_run_struct, spec.sensors)))
    )
    return runs.filter(F.col("sensor").isNotNull())
