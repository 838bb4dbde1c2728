"""Cluster incidents into failure modes by the sensor trends that precede them."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from forewatch.ml.kmeans import fit_kmeans
from forewatch.ml.scaling import ImputeAndScale
from forewatch.operators.features import make_feature_function
from forewatch.operators.ordered import Frame, running_max
from forewatch.operators.series import Series
from forewatch.operators.sliding import apply_sliding_window
from forewatch.sources.scratch import materialize
from forewatch.spec import SeriesSpec


def slope_feature_names(spec: SeriesSpec) -> list[str]:
    """Return the names of the slope features that make up an incident's signature."""
    return [f"{sensor}__slope" for sensor in spec.sensors]


def lead_ups(series: Series) -> DataFrame:
    """Return the onset time and window features of each incident after an incident-free window."""
    spec, pos = series.spec, F.col("pos")
    is_incident = F.col(spec.label) == 1

    def next_onset(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "_onset": F.lead(F.when(is_incident, F.col(spec.time))).over(window_spec)
        }

    with_last_incident = series.ordered.running(
        _last_flagged=running_max(F.when(is_incident, pos), Frame.SO_FAR)
    )
    is_incident_free = pos - F.coalesce("_last_flagged", F.lit(-1)) >= spec.window
    return apply_sliding_window(
        with_last_incident.neighbourhoods(spec.window - 1, 1, next_onset),
        spec.sensors,
        spec.window,
        make_feature_function(spec.sensors),
        at=is_incident_free & F.col("_onset").isNotNull(),
        keep=[*spec.keys, F.col("_onset").alias(spec.time)],
    )


def with_failure_modes(
    onsets: DataFrame, spec: SeriesSpec, n_modes: int = 3
) -> DataFrame:
    """Add `failure_mode` and centroid `distance` to the materialized output of `lead_ups`.

    A signature is the vector of slopes, median-imputed and standardised over all onsets. Modes are
    the k-means clusters of the signatures, numbered from 1 in descending order of size.
    Identical signatures share a mode, so there may be fewer than `n_modes`.
    """
    slope_cols = slope_feature_names(spec)
    scaler = ImputeAndScale(slope_cols).fit(
        onsets.select(*slope_cols, F.lit(0).alias("label"))
    )
    signature = F.array(*(F.expr(scale.standardised_sql()) for scale in scaler.scales))
    points = materialize(
        onsets.select(F.struct("*").alias("onset"), signature.alias("point"))
    )
    id_cols = [f"onset.{name}" for name in (*spec.keys, spec.time)]
    mode = distance = F.lit(None)
    if kmeans := fit_kmeans(points, id_cols, n_modes):
        mode = kmeans.group(points.point) + 1
        distance = kmeans.distance(points.point)
    return points.select(
        "onset.*",
        mode.cast("int").alias("failure_mode"),
        distance.cast("double").alias("distance"),
    )


def mode_profiles(modes: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return each mode's `n_onsets`, mean slopes and fraction of onsets that are `warned`."""
    return modes.groupBy("failure_mode").agg(
        F.count("*").alias("n_onsets"),
        *(F.avg(name).alias(name) for name in slope_feature_names(spec)),
        F.avg(F.col("warned").cast("int")).alias("share_warned"),
    )


def daily_onsets(modes: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Count onsets per mode and `day` to show when a new mode appeared. Empty days are omitted."""
    day = F.to_date(spec.time).alias("day")
    return modes.groupBy("failure_mode", day).agg(F.count("*").alias("n_onsets"))
