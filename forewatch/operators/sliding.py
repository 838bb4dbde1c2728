"""Apply a NumPy function to trailing windows that end on selected rows of a series.

Spark re-aggregates a sliding frame from scratch for every row, which makes typical features
about ten times slower in SQL than on Arrow batches. Spark therefore partitions, overlaps and
sorts the rows, and only the per-window computation runs here, one batch at a time.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from forewatch.functions.arrow import to_matrix
from forewatch.operators.ordered import IS_OWN_ROW_COL

# Values per sensor to materialize as windows at a time; small enough to fit in the CPU cache.
_VALUES_PER_BATCH = 65_536
_NUMBERS_COL = "_numbers"


class WindowFunction(NamedTuple):
    """Output fields and the function that computes them from one window matrix per sensor."""

    fields: Sequence[StructField]
    compute: Callable[[Sequence[np.ndarray]], Iterable[pa.Array]]


def double_fields(names: Iterable[str]) -> list[StructField]:
    """Return a `DoubleType` field for each name."""
    return [StructField(name, DoubleType()) for name in names]


def apply_sliding_window(
    neighbourhoods: DataFrame,
    sensors: Sequence[str],
    window_size: int,
    window_function: WindowFunction,
    *,
    at: Column,
    keep: Sequence[Column | str],
) -> DataFrame:
    """Return the `keep` columns and the function's output for each row where `at` is true.

    `neighbourhoods` must come from `OrderedRows.neighbourhoods`, with at least `window_size - 1`
    preceding rows. Each window ends on the current row. Missing values and positions before the
    start of the series are NaN.
    """
    passthrough_schema = neighbourhoods.select(*keep).schema
    schema = StructType([*passthrough_schema, *window_function.fields])
    # Pack the values into one array: Spark recomputes each Arrow column's size after every row.
    pad_length = F.when(F.col(IS_OWN_ROW_COL) & at, window_size - 1 - F.col("pos"))
    rows = neighbourhoods.select(
        *keep, F.array(*sensors, pad_length).alias(_NUMBERS_COL)
    )
    passthrough_names = passthrough_schema.names
    output_names = schema.names
    compute = window_function.compute
    n_sensors = len(sensors)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for end_rows, windows in _windows(batches, n_sensors, window_size):
            with np.errstate(all="ignore"):
                columns = [
                    *end_rows.select(passthrough_names).columns,
                    *compute(windows),
                ]
            yield pa.RecordBatch.from_arrays(columns, output_names)

    return rows.mapInArrow(process_batches, schema)


def _windows(
    batches: Iterator[pa.RecordBatch], n_sensors: int, window_size: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield the selected rows with their windows, carrying history across batch boundaries."""
    offsets = np.arange(window_size)[:, None]
    windows_per_batch = max(1, _VALUES_PER_BATCH // window_size)
    history = np.full((n_sensors, window_size - 1), np.nan)
    for batch in batches:
        *batch_values, pad_lengths = to_matrix(batch[_NUMBERS_COL], n_sensors + 1).T
        values = np.hstack([history, batch_values])
        history = values[:, batch.num_rows :]
        selected_indices = np.flatnonzero(~np.isnan(pad_lengths))
        for start in range(0, len(selected_indices), windows_per_batch):
            indices = selected_indices[start : start + windows_per_batch]
            # Offsets are the slower-varying axis, so a statistic runs as a few long vector operations.
            stacked = values.take(offsets + indices, axis=1)
            if pad_lengths[indices].max() > 0:
                stacked[:, offsets < pad_lengths[indices]] = np.nan
            stacked.flags.writeable = False
            yield batch.take(indices), [sensor.T for sensor in stacked]
