"""Utilities for processing Arrow batches of text in size-bounded chunks within Spark tasks."""

from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

MEGABYTE = 1 << 20
MAX_CHUNK_ROWS = (1 << 16) - 1
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 * MEGABYTE

Batches = Iterator[pa.RecordBatch]


class Tokens(NamedTuple):
    """Dictionary-encoded tokens in order: token i is `vocabulary[word[i]]`, from row `text[i]`."""

    vocabulary: pa.Array
    word: np.ndarray
    text: np.ndarray


def pieces(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most `max_bytes`. An oversized text gets its own slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    end_offsets = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        max_stop = int(
            np.searchsorted(
                end_offsets, end_offsets[start] - sizes[start] + max_bytes, "right"
            )
        )
        stop = min(max(max_stop, start + 1), start + MAX_CHUNK_ROWS)
        yield slice(start, stop)
        # Arrow's memory pool would otherwise retain the chunk's buffers for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        start = stop


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = 2 * MEGABYTE,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to chunks of a text column, treating nulls as empty."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = (
            func(texts[chunk].fill_null("")) for chunk in pieces(texts, chunk_bytes)
        )
        return pa.chunked_array(
            [r.cast(arrow_type) for r in results], arrow_type
        ).combine_chunks()

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batch, data_type)


def map_text_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a batch size limit suited to rows that contain full documents."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to `BATCH_BYTES`, unless a limit is already configured.

    Text batches reach Spark's 64 MB default, and each task holds several off-heap copies.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))


def restores_batch_size(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job that materializes its result to unset any Arrow batch limit it introduced."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        was_unset = spark.conf.get(BATCH_BYTES_CONF, None) is None
        try:
            return job(spark, *args, **kwargs)
        finally:
            if was_unset:
                spark.conf.unset(BATCH_BYTES_CONF)

    return wrapper


def split_tokens(texts: pa.Array) -> Tokens:
    """Lowercase ASCII letters and split on ASCII whitespace. Null texts yield no tokens."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    row_idx = pc.list_parent_indices(token_lists).filter(is_nonempty)
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), row_idx.to_numpy())


def to_bytes(texts: pa.Array) -> np.ndarray:
    """Convert a string or binary Arrow array to a NumPy array of Python bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def to_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, mapping null to an empty string and invalid UTF-8 to U+FFFD."""
    return [(raw or b"").decode(errors="replace") for raw in to_bytes(texts)]


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_into_lists(
    values: pa.Array, group_ids: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Collect values into one list per group. The input must be sorted by group id."""
    offsets = np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between consecutive offsets into binary blobs, which Spark transfers whole."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpacked(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a `packed` column. Nulls are treated as empty."""
    array = column.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offset_buffer, data_buffer = array.buffers()
    byte_offsets = np.frombuffer(offset_buffer, np.int64)[array.offset :][
        : len(array) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    return np.append(np.ones(min(len(values), 1), bool), values[1:] != values[:-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def index_in_run(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    index = np.arange(len(values))
    return index - np.maximum.accumulate(np.where(run_start_mask(values), index, 0))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
