"""Base classes for streaming jobs: output directory, checkpointing and idempotent micro-batches.

Jobs that need a series' history keep the required rows in a stored table and run the batch
operators on those rows plus the new ones. Keyed state would route all of a machine's rows in each
batch through a single task; this design handles skewed keys exactly as a batch job does.
"""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forewatch.functions.clock import HOUR, MICROSECOND, from_micros, to_micros
from forewatch.sources.scratch import scratch_scope
from forewatch.sources.store import StoredTable

log = logging.getLogger(__name__)

# Applied unless set on the session: keep state off-heap in RocksDB, with changelog checkpointing.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_QUERY_START_LOCK = threading.Lock()
_BATCH_PREFIX = "batch-"


def parse_batch_id(batch_name: str) -> int:
    """Extract Spark's micro-batch ID from a batch name."""
    return int(batch_name.removeprefix(_BATCH_PREFIX))


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under `folder`.

    Every write is tagged with its micro-batch name, so replaying a batch after a restart is
    idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, StoredTable] = {}

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations. By default, return the single input unchanged."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        """Process one micro-batch and write its output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. "1 minute"), or else availableNow."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._run)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _apply_stream_defaults(self.spark):
            return writer.trigger(**trigger).start()

    def table(self, name: str, partition_by: Column | None = None) -> StoredTable:
        """Get or create one of the job's tables. The first call for a name sets its partitioning."""
        if name not in self._tables:
            self._tables[name] = StoredTable(
                self.spark, f"{self.folder}/{name}", partition_by
            )
        return self._tables[name]

    def _run(self, batch_df: DataFrame, batch_id: int) -> None:
        # Data replaced by the previous batch is retained until now for in-flight readers.
        for table in self._tables.values():
            table.prune()
        with scratch_scope(self.spark):
            self.process(batch_df, f"{_BATCH_PREFIX}{batch_id}")


class StatefulJob(StreamJob):
    """A job whose `prepare` uses Spark's state store for deduplication or aggregation."""

    def _run(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state when a batch is fully consumed. That must happen exactly once, even
        # if `process` skips an already committed batch or reads it several times.
        batch_df.persist()
        try:
            batch_df.write.format("noop").mode("append").save()
            super()._run(batch_df, batch_id)
        finally:
            batch_df.unpersist()


class BatchResult(NamedTuple):
    """A batch's results, a predicate marking the final ones, and the state rows to carry over."""

    results: DataFrame
    is_final: Column
    carry: DataFrame


class WatermarkedJob(StreamJob):
    """A job over a feed ordered by `arrival` that drops rows arriving more than `lateness` late.

    The watermark is the latest arrival time minus `lateness`; rows with an earlier event time are
    final. It is based on arrival time because a machine whose clock runs ahead would push an
    event-time watermark past rows that are on time. Provisional results are written too and are
    overwritten by the next batch, so nothing needs to be flushed when the feed ends.
    """

    arrival: str
    _OPEN = "open"

    def __init__(self, spark: SparkSession, folder: str, lateness: timedelta = HOUR):
        super().__init__(spark, folder)
        self.lateness = lateness
        self._results = self.table("results", F.col("settled_in"))

    @abstractmethod
    def pieces(self, batch_df: DataFrame) -> DataFrame:
        """Convert new rows to the schema of the state rows."""

    @abstractmethod
    def step(
        self, input_df: DataFrame, prev_watermark: Column, watermark: Column
    ) -> BatchResult:
        """Compute results from state and new rows, excluding those finalized in earlier batches."""

    def put_aside(
        self, state_df: DataFrame, watermark: Column, batch_name: str
    ) -> DataFrame:
        """Offload state the next batch does not need and return the rest. A no-op by default."""
        return state_df

    def recall(self, input_df: DataFrame, batch_name: str) -> DataFrame:
        """Add the offloaded state that is relevant to `input_df`. A no-op by default."""
        return input_df

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Filter to rows that arrived within the allowed lateness."""
        return (
            super()
            .prepare(*streams)
            .filter(F.col(self.arrival) <= F.col("ts") + self.lateness)
        )

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write the results and then the state, whose commit marks the batch as complete."""
        state_table = self.table("carry")
        if batch_name in state_table.batches():
            return
        prev_watermark_us = state_table.properties().get("settled", -(2**62))
        is_in_order = F.col("ts") >= from_micros(F.lit(prev_watermark_us))
        batch_watermark_us = (
            F.max(to_micros(F.col(self.arrival))) - self.lateness // MICROSECOND
        )
        progress_df = batch_df.agg(
            F.greatest(batch_watermark_us, F.lit(prev_watermark_us)),
            F.count_if(~is_in_order),
        )
        watermark_us, n_out_of_order = progress_df.first()
        if n_out_of_order:
            log.warning(
                "%d rows came out of order and are set aside in %s",
                n_out_of_order,
                self.folder,
            )
            self.table("out_of_order").append(batch_df.filter(~is_in_order), batch_name)

        input_df = self.pieces(batch_df.filter(is_in_order))
        input_df = self.recall(
            input_df.unionByName(state_table.read(or_like=input_df)), batch_name
        )
        prev_watermark = from_micros(F.lit(prev_watermark_us))
        watermark = from_micros(F.lit(watermark_us))
        batch_result = self.step(input_df, prev_watermark, watermark)
        result_partition = F.when(batch_result.is_final, batch_name).otherwise(
            self._OPEN
        )
        results_df = batch_result.results.withColumn("settled_in", result_partition)
        self._results.replace_partitions(results_df, [self._OPEN], batch_name)
        state_table.replace(
            self.put_aside(batch_result.carry, watermark, batch_name),
            batch_name,
            settled=watermark_us,
        )
        state_table.prune()

    def result(self) -> DataFrame:
        """Return the final results together with the current provisional ones."""
        return self._results.read().drop("settled_in")


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set any unset streaming defaults; a query copies the session config at start."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _STREAM_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STREAM_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def deduplicate_stream(
    stream_df: DataFrame, id_col: str, arrival_col: str, retention: timedelta | None
) -> DataFrame:
    """Deduplicate a stream by `id_col`.

    Without `retention`, IDs stay in state indefinitely, so duplicates are dropped however late
    they arrive. With it, state is bounded, and rows that lag the feed's latest `arrival_col` by
    more than `retention` are discarded.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_col], return_index=True)
            yield batch.take(first_indices)

    # Deduplicate map-side first: on a stream, Spark drops duplicates only after the shuffle,
    # which a large number of duplicates would skew.
    stream_df = stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
    if retention is None:
        return stream_df.dropDuplicates([id_col])
    # The initial watermark is 1970 and would drop older rows, so shift year 1 to the epoch.
    shifted_micros = to_micros(F.col(arrival_col) + (date(1970, 1, 1) - date.min))
    timestamped_df = stream_df.withColumn(
        "_arrived", F.timestamp_micros(shifted_micros)
    )
    watermarked_df = timestamped_df.withWatermark(
        "_arrived", f"{retention // MICROSECOND} microseconds"
    )
    return watermarked_df.dropDuplicatesWithinWatermark([id_col]).drop("_arrived")
