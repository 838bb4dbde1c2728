"""Labelled sliding windows.

A window is `spec.window` consecutive rows and is emitted on its last row. Its label indicates
whether any of the next `spec.horizon` rows is in an incident. Both sizes are row counts, not
durations.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from forewatch.functions.arrow import to_list_array, nullable
from forewatch.functions.numeric import flag, ratio
from forewatch.operators.ordered import Frame, running_min
from forewatch.operators.series import Series
from forewatch.operators.sliding import (
    WindowFunction,
    double_fields,
    apply_sliding_window,
)
from forewatch.spec import SeriesSpec


def has_history(window_size: int) -> Column:
    """Return whether a full window ends on this row."""
    return F.col("pos") >= window_size - 1


def has_horizon(horizon: int) -> Column:
    """Return whether a full horizon follows this row."""
    return F.col("pos") + horizon < F.col("n_rows")


def is_labelled(spec: SeriesSpec) -> Column:
    """Return whether a window with a known label ends on this row."""
    return has_history(spec.window) & has_horizon(spec.horizon)


def window_index(spec: SeriesSpec) -> Column:
    """Return `window_idx`, the zero-based index of a window within its series."""
    return (F.col("pos") - (spec.window - 1)).alias("window_idx")


def horizon_label(label: str, horizon: int, rows: WindowSpec) -> Column:
    """Return 1 if any of the next `horizon` rows is in an incident."""
    return F.max(label).over(rows.rowsBetween(1, horizon))


def _identity(spec: SeriesSpec) -> list[Column | str]:
    n_windows = (F.col("n_rows") - (spec.span - 1)).alias("n_windows")
    return [*spec.keys, window_index(spec), spec.time, n_windows]


def window_labels(series: Series) -> DataFrame:
    """Return every labelled window without sensor values; `n_windows` is the count per series."""
    spec = series.spec
    labelled = series.ordered.with_neighbours(
        0,
        spec.horizon,
        lambda rows: {
            "horizon_end": F.lead(spec.time, spec.horizon).over(rows),
            "label": horizon_label(spec.label, spec.horizon, rows),
        },
    )
    return (
        labelled.rows()
        .filter(is_labelled(spec))
        .select(*_identity(spec), "horizon_end", "label")
    )


def labelled_windows(
    series: Series,
    window_function: WindowFunction,
    label: Callable[[WindowSpec], Column] | None = None,
    every_row: bool = False,
) -> DataFrame:
    """Return keys, `window_idx`, time, `n_windows`, the function's output and `label` per window.

    `label` defaults to `horizon_label`; a custom expression must not look beyond the horizon.
    `every_row` also keeps rows that do not end a labelled window, and adds `is_window` to
    distinguish them, along with each row's own incident `flag`.
    """
    spec = series.spec
    label = label or partial(horizon_label, spec.label, spec.horizon)
    rows = series.ordered.neighbourhoods(
        spec.window - 1, spec.horizon, lambda rows: {"label": label(rows)}
    )
    passthrough_columns = [*_identity(spec), "label"]
    is_window = is_labelled(spec)
    if every_row:
        passthrough_columns += [
            is_window.alias("is_window"),
            F.col(spec.label).alias("flag"),
        ]
    windows = apply_sliding_window(
        rows,
        spec.sensors,
        spec.window,
        window_function,
        at=is_window | every_row,
        keep=passthrough_columns,
    )
    return windows.select(
        *(name for name in windows.columns if name != "label"), "label"
    )


def _flatten_row_major(windows: Sequence[np.ndarray]) -> pa.Array:
    return nullable(np.stack(windows, axis=2).ravel())


def raw_windows(series: Series) -> DataFrame:
    """Return labelled windows with `window_values`: one sensor array per row, oldest first."""
    n_sensors = len(series.spec.sensors)
    window_size = series.spec.window
    window_function = WindowFunction(
        [StructField("window_values", ArrayType(ArrayType(DoubleType())))],
        lambda windows: [
            to_list_array(
                to_list_array(_flatten_row_major(windows), n_sensors), window_size
            )
        ],
    )
    return labelled_windows(series, window_function)


def flattened_windows(series: Series) -> DataFrame:
    """Return labelled windows with `flat_values`: the `raw_windows` values in row-major order."""
    n_values = len(series.spec.sensors) * series.spec.window
    window_function = WindowFunction(
        [StructField("flat_values", ArrayType(DoubleType()))],
        lambda windows: [to_list_array(_flatten_row_major(windows), n_values)],
    )
    return labelled_windows(series, window_function)


def raw_value_names(spec: SeriesSpec) -> list[str]:
    """Return the value column names of `raw_value_columns`, in `flat_values` order."""
    return [
        f"{sensor}__row{step}" for step in range(spec.window) for sensor in spec.sensors
    ]


def raw_value_columns(series: Series) -> DataFrame:
    """Return labelled windows with one column per raw value, for use as model features."""
    window_size = series.spec.window
    window_function = WindowFunction(
        double_fields(raw_value_names(series.spec)),
        lambda windows: (
            nullable(sensor[:, step])
            for step in range(window_size)
            for sensor in windows
        ),
    )
    return labelled_windows(series, window_function)


def with_steps_to_incident(series: Series) -> Series:
    """Add the distance in rows to the next flagged row, however far; null if there is none."""
    flagged_pos = F.when(F.col(series.spec.label) == 1, F.col("pos"))
    ordered = series.ordered.running(
        _next=running_min(flagged_pos, Frame.LATER)
    ).transform(
        lambda rows: rows.withColumn("steps_to_incident", F.col("_next") - F.col("pos"))
    )
    return Series(series.spec, ordered)


def labels_by_horizon(series: Series, horizons: Sequence[int]) -> DataFrame:
    """Return one label column per horizon, plus `steps_to_incident`.

    A window is included once its shortest horizon is complete; its other labels may be null.
    """
    spec = series.spec
    steps = F.col("steps_to_incident")
    rows = with_steps_to_incident(series).rows()
    return rows.filter(has_history(spec.window) & has_horizon(min(horizons))).select(
        *spec.keys,
        window_index(spec),
        spec.time,
        *(
            F.when(has_horizon(h), flag(steps <= h)).alias(f"label_{h}")
            for h in horizons
        ),
        steps,
    )


def _with_class_shares(counts: DataFrame) -> DataFrame:
    n_windows = F.col("n_windows")
    n_positive = F.col("n_positive")
    return counts.withColumns(
        {
            "n_negative": n_windows - n_positive,
            "positive_share": ratio(n_positive, n_windows),
            "negative_share": ratio(n_windows - n_positive, n_windows),
        }
    )


def label_balance(windows: DataFrame) -> DataFrame:
    """Return a single row with the window count and each class's count and share."""
    n_positive = F.count_if(F.col("label") == 1)
    return _with_class_shares(
        windows.agg(F.count("*").alias("n_windows"), n_positive.alias("n_positive"))
    )


def label_balance_by_shape(
    series: Series, window_sizes: Sequence[int], horizons: Sequence[int]
) -> DataFrame:
    """Compute `label_balance` for every combination of window size and horizon in one pass."""
    label = series.spec.label
    labelled = series.ordered.with_neighbours(
        0,
        max(horizons),
        lambda rows: {f"_label_{h}": horizon_label(label, h, rows) for h in horizons},
    )

    def build_counts_struct(size: int, horizon: int) -> Column:
        is_complete = has_history(size) & has_horizon(horizon)
        return F.struct(
            F.lit(size).alias("window_size"),
            F.lit(horizon).alias("horizon"),
            F.count_if(is_complete & (F.col("pos") == size - 1)).alias("n_series"),
            F.count_if(is_complete).alias("n_windows"),
            F.count_if(is_complete & (F.col(f"_label_{horizon}") == 1)).alias(
                "n_positive"
            ),
        )

    counts_by_shape = F.array(
        *(
            build_counts_struct(size, horizon)
            for size in window_sizes
            for horizon in horizons
        )
    )
    return _with_class_shares(
        labelled.rows().agg(counts_by_shape.alias("shapes")).select(F.inline("shapes"))
    )
