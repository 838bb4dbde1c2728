"""Cache numeric columns as small dense matrices for multi-pass algorithms.

Exact quantiles and Newton's method both query the same rows repeatedly for small, mergeable
results. Each pass runs on the executors, and only the merged results are collected to the driver.
Blocks are persisted to executor disk, so memory use does not grow with the number of blocks.
"""

import math
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from copy import copy
from functools import partial
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forewatch.functions.arrow import to_matrix, small_batches
from forewatch.operators.lookups import lookup_join
from forewatch.sources.literal import create_local_df
from forewatch.sources.scratch import materialize, make_scratch_path

# Above this many partitions, results are merged on the executors before being collected.
_MAX_DIRECT_COLLECT_PARTITIONS = 16
_TASKS_PER_CORE = 3
# Buffer each part's rows up to this block size, since every block has a fixed overhead per pass.
_BLOCK_ROWS = 10_000
_ARRAY_SCHEMA = "id int, array binary"
# A serialised array is prefixed with its uncompressed length, or with 0 if it is not compressed.
_LENGTH_PREFIX_BYTES = 8
_MIN_COMPRESSION_RATIO = 4

MergeFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Selection(NamedTuple):
    """The columns and parts (row subsets) that a query reads."""

    columns: Sequence[str]
    parts: Collection[int] = (0,)


class BlockQuery(NamedTuple):
    """A function applied to the selected matrix of each block. Nulls are passed as NaN."""

    selection: Selection
    answer: Callable[[np.ndarray], np.ndarray]


class CachedBlocks:
    """Context manager that caches `columns` as blocks. `part` assigns rows to numbered subsets."""

    def __init__(
        self, rows: DataFrame, columns: Sequence[str], part: Column | None = None
    ):
        self._index = {name: i for i, name in enumerate(columns)}
        part = F.lit(0) if part is None else part.cast("int")
        values = F.array(*columns).cast("array<double>").alias("numbers")
        selected = rows.select(part.alias("part"), values).dropna(subset=["part"])
        n_tasks = _TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
        selected = selected.coalesce(max(n_tasks, _MAX_DIRECT_COLLECT_PARTITIONS))
        self._blocks = selected.mapInArrow(
            partial(_pack_blocks, width=len(columns)), _ARRAY_SCHEMA
        )

    def __enter__(self) -> Self:
        with ExitStack() as stack:
            stack.enter_context(small_batches(self._blocks.sparkSession))
            stack.callback(self._blocks.persist(StorageLevel.DISK_ONLY).unpersist)
            self._partitions = self._blocks.rdd.getNumPartitions()
            self._held = stack.pop_all()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._held.close()

    def thinned(self, fraction: float) -> Self:
        """Return a new context manager that samples each row with probability `fraction`."""

        def sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rand = np.random.default_rng(TaskContext.get().partitionId()).random
            samples = (
                (n, block[:, rand(block.shape[1]) < fraction])
                for n, block in _decode_arrays(batches)
            )
            return _encode_arrays(_coalesce_blocks(samples))

        sampled = copy(self)
        sampled._blocks = self._blocks.mapInArrow(sample_rows, _ARRAY_SCHEMA)
        if self._partitions > _MAX_DIRECT_COLLECT_PARTITIONS:
            n_tasks = max(
                math.ceil(fraction * self._partitions), _MAX_DIRECT_COLLECT_PARTITIONS
            )
            sampled._blocks = sampled._blocks.repartition(
                n_tasks, F.spark_partition_id()
            )
        return sampled

    def ask(
        self, queries: Mapping[int, BlockQuery], merge: MergeFunction
    ) -> dict[int, np.ndarray]:
        """Run all queries in one pass. Queries that select no rows are omitted from the result."""
        evaluate = self._answering(queries)

        def evaluate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _encode_arrays(_merge_by_id(evaluate(batches), merge).items())

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _encode_arrays(_merge_by_id(_decode_arrays(batches), merge).items())

        results = self._blocks.mapInArrow(evaluate_partition, _ARRAY_SCHEMA)
        if self._partitions > _MAX_DIRECT_COLLECT_PARTITIONS:
            n_tasks = math.isqrt(self._partitions)
            # Shuffle by source partition, not round-robin, so task retries are deterministic.
            keys = [F.spark_partition_id(), F.col("id")]
            for key in keys if n_tasks > _MAX_DIRECT_COLLECT_PARTITIONS else keys[:1]:
                results = results.repartition(n_tasks, key).mapInArrow(
                    merge_partition, _ARRAY_SCHEMA
                )
        return _merge_by_id(
            ((n, _deserialise_array(data)) for n, data in results.collect()), merge
        )

    def derive(
        self, queries: Mapping[int, BlockQuery], columns: Sequence[str]
    ) -> DataFrame:
        """Run the queries and return their results as rows with the query `id` and `columns`."""
        evaluate = self._answering(queries)
        names = ["id", *columns]

        def to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for query_id, values in evaluate(batches):
                yield pa.record_batch(
                    [np.full(values.shape[1], query_id, np.int32), *values], names
                )

        schema = ", ".join(["id int", *(f"{name} double" for name in columns)])
        return self._blocks.mapInArrow(to_rows, schema)

    def _answering(
        self, queries: Mapping[int, BlockQuery]
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, np.ndarray]]]:
        plan = [
            (
                query_id,
                set(selection.parts),
                [self._index[c] for c in selection.columns],
                func,
            )
            for query_id, (selection, func) in queries.items()
        ]
        return lambda batches: (
            (query_id, func(block[column_indices].T))
            for part, block in _decode_arrays(batches)
            for query_id, parts, column_indices, func in plan
            if part in parts
        )


def fit_groups(
    rows: DataFrame,
    groups: DataFrame,
    columns: Sequence[str],
    fit: Callable[[CachedBlocks, Sequence[Selection]], Iterable[Sequence[Any]]],
    result_schema: str,
    at_once: int,
) -> DataFrame:
    """Apply `fit` to the rows of each distinct key in `groups` and return one row per key.

    Results are collected per group, so groups are fitted and written out in batches of `at_once`
    to bound driver memory. `rows` is scanned only once, regardless of the number of batches.
    """
    spark, keys = rows.sparkSession, groups.columns
    schema = f"{groups.schema.toDDL()}, {result_schema}"
    output_path = make_scratch_path(spark)
    group_idx = F.row_number().over(Window.orderBy(keys)) - 1
    batch_cols = {"_lot": F.floor(group_idx / at_once), "_part": group_idx % at_once}
    groups = materialize(groups.withColumns(batch_cols))
    if not (n_batches := math.ceil(groups.count() / at_once)):
        return create_local_df(spark, [], schema)

    rows = lookup_join(rows, groups, keys).select(*columns, *batch_cols)
    if n_batches > 1:
        staging_path = make_scratch_path(spark)
        rows.write.parquet(staging_path, partitionBy="_lot")
        rows = spark.read.schema(rows.schema).parquet(staging_path)
    for batch_id in range(n_batches):
        in_batch = F.col("_lot") == batch_id
        batch_groups = groups.filter(in_batch).select("_part", *keys).collect()
        with CachedBlocks(rows.filter(in_batch), columns, F.col("_part")) as blocks:
            fitted = fit(
                blocks, [Selection(columns, group[:1]) for group in batch_groups]
            )
            result_rows = [
                (*group[1:], *values)
                for group, values in zip(batch_groups, fitted, strict=True)
            ]
        create_local_df(spark, result_rows, schema).write.parquet(
            output_path, mode="append"
        )
    return spark.read.schema(schema).parquet(output_path)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Pack rows into serialised column-major blocks, grouped by part."""

    def split_by_part() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            parts = batch["part"].to_numpy()
            matrix = to_matrix(batch["numbers"], width)
            for part in np.unique(parts):
                fragment = np.ascontiguousarray(matrix[parts == part].T)
                fragment[np.isinf(fragment)] = np.nan
                yield part, fragment

    return _encode_arrays(_coalesce_blocks(split_by_part()))


def _coalesce_blocks(
    fragments: Iterable[tuple[int, np.ndarray]],
) -> Iterator[tuple[int, np.ndarray]]:
    """Combine each part's fragments into blocks that do not depend on the input boundaries."""
    buffers: dict[int, list[np.ndarray]] = {}
    for part, fragment in fragments:
        while fragment.size:
            capacity = _BLOCK_ROWS - sum(
                array.shape[1] for array in buffers.setdefault(part, [])
            )
            buffers[part].append(fragment[:, :capacity])
            if fragment.shape[1] >= capacity:
                yield part, np.hstack(buffers.pop(part))
            fragment = fragment[:, capacity:]
    for part, remainder in buffers.items():
        yield part, np.hstack(remainder)


def _merge_by_id(
    arrays: Iterable[tuple[int, np.ndarray]], merge: MergeFunction
) -> dict[int, np.ndarray]:
    merged: dict[int, np.ndarray] = {}
    for array_id, array in arrays:
        merged[array_id] = (
            merge(merged[array_id], array) if array_id in merged else array
        )
    return merged


def _encode_arrays(
    arrays: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Serialise arrays, compressing until one falls short of the minimum compression ratio.

    Compression is worthwhile for redundant data such as overlapping raw windows.
    """
    codec, should_compress = pa.Codec("zstd", 3), True
    for array_id, array in arrays:
        sink = pa.BufferOutputStream()
        pa.ipc.write_tensor(pa.Tensor.from_numpy(array), sink)
        payload, length = sink.getvalue(), 0
        if should_compress:
            compressed = codec.compress(payload)
            if should_compress := len(compressed) * _MIN_COMPRESSION_RATIO <= len(
                payload
            ):
                payload, length = compressed, len(payload)
        data = b"".join([length.to_bytes(_LENGTH_PREFIX_BYTES), payload])
        yield pa.record_batch({"id": pa.array([array_id], pa.int32()), "array": [data]})


def _decode_arrays(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for array_id, data in zip(batch["id"], batch["array"]):
            yield array_id.as_py(), _deserialise_array(data.as_buffer())


def _deserialise_array(data: bytes | pa.Buffer) -> np.ndarray:
    length = int.from_bytes(data[:_LENGTH_PREFIX_BYTES])
    payload = data[_LENGTH_PREFIX_BYTES:]
    payload = pa.decompress(payload, length, "zstd") if length else payload
    return pa.ipc.read_tensor(pa.BufferReader(payload)).to_numpy()
