"""Conversions between Arrow columns and NumPy arrays, for code that runs on executors."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 2**20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size in bytes, unless the session already sets a limit."""
    was_unset = spark.conf.get(_BATCH_BYTES_CONF, None) is None
    if was_unset:
        spark.conf.set(_BATCH_BYTES_CONF, _SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_BATCH_BYTES_CONF)


def nullable(values: np.ndarray) -> pa.Array:
    """Convert to an Arrow float64 array, replacing NaN and infinite values with null."""
    return pa.array(values, pa.float64(), mask=~np.isfinite(values))


def to_list_array(values: pa.Array, length: int) -> pa.Array:
    """Split a flat Arrow array into a list array with `length` consecutive values per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, length, dtype=np.int32), values
    )


def to_matrix(list_array: pa.ListArray, length: int) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix, replacing nulls with NaN."""
    return list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
