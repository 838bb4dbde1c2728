"""Model features: summary statistics of each sensor over each sliding window."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from forewatch.functions.arrow import nullable
from forewatch.functions.statistics import DEFAULT_STATISTICS, Statistic
from forewatch.operators.series import Series
from forewatch.operators.sliding import (
    WindowFunction,
    double_fields,
    apply_sliding_window,
)
from forewatch.operators.windows import (
    has_history,
    has_horizon,
    horizon_label,
    labelled_windows,
    window_index,
)


def feature_names(
    sensors: Sequence[str], statistics: Mapping[str, Statistic] = DEFAULT_STATISTICS
) -> list[str]:
    """Return the feature column names, such as `sensor_a__mean`, grouped by sensor."""
    return [f"{sensor}__{name}" for sensor in sensors for name in statistics]


def make_feature_function(
    sensors: Sequence[str], statistics: Mapping[str, Statistic] = DEFAULT_STATISTICS
) -> WindowFunction:
    """Build the window function that computes the columns listed by `feature_names`."""
    functions = list(statistics.values())
    return WindowFunction(
        double_fields(feature_names(sensors, statistics)),
        lambda windows: (
            nullable(func(values)) for values in windows for func in functions
        ),
    )


def window_features(
    series: Series, statistics: Mapping[str, Statistic] = DEFAULT_STATISTICS
) -> DataFrame:
    """Build the training table: features and label for every window with a complete horizon."""
    return labelled_windows(
        series, make_feature_function(series.spec.sensors, statistics)
    )


def features_by_horizon(series: Series, horizons: Sequence[int]) -> DataFrame:
    """Return features, `n_rows` and a `label_<horizon>` per horizon (null if it is incomplete)."""
    spec = series.spec
    label_horizons = {f"label_{horizon}": horizon for horizon in horizons}
    labelled = series.ordered.neighbourhoods(
        spec.window - 1,
        max(horizons),
        lambda window_spec: {
            name: F.when(
                has_horizon(horizon), horizon_label(spec.label, horizon, window_spec)
            )
            for name, horizon in label_horizons.items()
        },
    )
    return apply_sliding_window(
        labelled,
        spec.sensors,
        spec.window,
        make_feature_function(spec.sensors),
        at=has_history(spec.window) & has_horizon(min(horizons)),
        keep=[*spec.keys, window_index(spec), "n_rows", *label_horizons],
    )


def features_with_steps_to_incident(series: Series) -> DataFrame:
    """Build the training table labelled with `steps_to_incident` (null beyond the horizon)."""
    spec = series.spec

    def steps_to_incident(window_spec: WindowSpec) -> Column:
        incident_pos = F.when(F.col(spec.label) == 1, F.col("pos"))
        return F.min(incident_pos).over(
            window_spec.rowsBetween(1, spec.horizon)
        ) - F.col("pos")

    windows = labelled_windows(
        series, make_feature_function(spec.sensors), steps_to_incident
    )
    return windows.withColumnRenamed("label", "steps_to_incident")


def scoring_features(
    series: Series, condition: Column | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute window features for scoring, whether or not the label is known yet.

    `condition` selects the rows on which windows end, and `keep` passes through their columns.
    """
    spec = series.spec
    has_full_window = has_history(spec.window)
    return apply_sliding_window(
        series.ordered.neighbourhoods(spec.window - 1, 0, lambda window_spec: {}),
        spec.sensors,
        spec.window,
        make_feature_function(spec.sensors),
        at=has_full_window if condition is None else has_full_window & condition,
        keep=[*spec.keys, window_index(spec), spec.time, *keep],
    )
