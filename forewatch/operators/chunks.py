"""Mitigate skew by splitting oversized groups into consecutive chunks of roughly equal size.

Boundaries are sampled from the data rather than taken from fixed time buckets, so bursty data is
split as evenly as a steady feed. They only affect how work is distributed, never the results.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forewatch.operators.joins import null_safe_join
from forewatch.sources.scratch import materialize

GROUP_COL = "_group"
CHUNK_COL = "_chunk"
_CUT, _CUTS, _NUMBER = "_cut", "_cuts", "_number"

# Sets the rows per chunk explicitly instead of deriving it from the input size.
CHUNK_ROWS_SETTING = "spark.forewatch.chunkRows"

# Chunk size grows to stay within this limit, which bounds the broadcast boundaries and the
# per-chunk totals.
MAX_CHUNKS = 2**20

# The split threshold is half an average shuffle partition, clamped to this range. Below the
# minimum, splitting costs more than it saves; the maximum keeps a group within a task's memory.
_MIN_SPLIT_THRESHOLD = 2**16
_MAX_SPLIT_THRESHOLD = 2**20
# Number of chunks for a group just above the threshold, or fewer if chunks have to be larger.
_CHUNKS_AT_THRESHOLD = 16
_MIN_CHUNKS_AT_THRESHOLD = 4
_SAMPLES_PER_CHUNK = 16
# Each search level compares a row against fewer than 2**_LEVEL_BITS boundaries.
_LEVEL_BITS = 7


class ChunkSizing(NamedTuple):
    """The target rows per chunk and the maximum size of an unsplit group."""

    chunk_rows: int
    whole_rows: int


class ChunkLayout(NamedTuple):
    """Describes how large groups were split into chunks.

    Rows with equal sort keys always share a chunk. `crowded` is true if such ties make a chunk
    exceed its target size.
    """

    chunk_rows: int
    partitions: int
    crowded: bool

    def gather(self, chunked: DataFrame) -> DataFrame:
        """Repartition by chunk. The explicit count stops Spark from coalescing the partitions."""
        return chunked.repartition(self.partitions, GROUP_COL, CHUNK_COL)


class GroupSplit(NamedTuple):
    """Small-group rows, and large-group rows with GROUP_COL and CHUNK_COL. Either may be None."""

    whole: DataFrame | None
    chunked: DataFrame | None = None
    layout: ChunkLayout | None = None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_chunk_sizing(spark: SparkSession, total_rows: int) -> ChunkSizing:
    """Choose sizes that keep groups from exceeding an average shuffle partition."""
    if configured_rows := spark.conf.get(CHUNK_ROWS_SETTING, None):
        split_threshold = 0
        chunk_rows = int(configured_rows)
    else:
        half_partition_rows = total_rows // (2 * get_shuffle_partitions(spark))
        split_threshold = min(
            max(half_partition_rows, _MIN_SPLIT_THRESHOLD), _MAX_SPLIT_THRESHOLD
        )
        chunk_rows = split_threshold // _CHUNKS_AT_THRESHOLD
    chunk_rows = max(chunk_rows, math.ceil(total_rows / MAX_CHUNKS))
    return ChunkSizing(
        chunk_rows, max(split_threshold, _MIN_CHUNKS_AT_THRESHOLD * chunk_rows)
    )


def split_large_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> GroupSplit:
    """Count and sample the groups in one scan, then split the large ones into chunks.

    Without keys, the size threshold is ignored and the whole table is chunked as one group.
    """
    spark = df.sparkSession
    sort_col = sort_key(order_by)
    # The row count is not known yet, so sample at the rate the smallest chunk size would need.
    max_rate = _sample_rate(compute_chunk_sizing(spark, 0))
    sampled = df.select(*keys, F.when(F.rand(0) < max_rate, sort_col).alias(_CUT))
    histogram = sampled.groupBy(*keys, _CUT).count().persist()
    try:
        counts = histogram.groupBy(*keys).agg(F.sum("count").alias("count"))
        total, largest = (
            n or 0 for n in counts.agg(F.sum("count"), F.max("count")).first()
        )
        sizing = compute_chunk_sizing(spark, total)
        if keys and largest <= sizing.whole_rows:
            return GroupSplit(df)
        sample = histogram.filter(F.col(_CUT).isNotNull())
        if keys:
            large_keys = counts.filter(F.col("count") > sizing.whole_rows).select(*keys)
            sample = null_safe_join(sample, F.broadcast(large_keys), keys, "left_semi")
        sample = sample.withColumn("count", F.explode(F.sequence(F.lit(1), "count")))
        sample = sample.sample(min(_sample_rate(sizing) / max_rate, 1.0), seed=0)
        # Materialize so that every plan branch and every retried task sees the same boundaries.
        boundaries = materialize(_select_boundaries(sample.drop("count"), keys, sizing))
    finally:
        histogram.unpersist()

    aggs = (
        F.max(_NUMBER),
        F.count("*") + F.count_if(F.col(_NUMBER) == 1),
        F.max("_repeated"),
    )
    max_boundaries, n_chunks, has_ties = boundaries.agg(*aggs).first()
    if not n_chunks:
        return GroupSplit(df)
    layout = ChunkLayout(
        sizing.chunk_rows, min(n_chunks, get_shuffle_partitions(spark)), has_ties
    )
    return GroupSplit(
        *_assign_chunks(df, boundaries, keys, sort_col, max_boundaries), layout
    )


def sort_key(order_by: Sequence[str]) -> Column:
    """Combine the `order_by` columns into a single column with the same sort order."""
    return F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)


def _sample_rate(sizing: ChunkSizing) -> float:
    return min(_SAMPLES_PER_CHUNK / sizing.chunk_rows, 1.0)


def _select_boundaries(
    sample: DataFrame, keys: Sequence[str], sizing: ChunkSizing
) -> DataFrame:
    """Return one row per boundary, numbered from 1 within its group, using a distributed sort."""
    stride = min(_SAMPLES_PER_CHUNK, sizing.chunk_rows)
    ordered = sample.repartitionByRange(*keys, _CUT).sortWithinPartitions(*keys, _CUT)
    indexed = ordered.withColumn(GROUP_COL, F.monotonically_increasing_id())
    group_window = Window.partitionBy(*keys).orderBy(GROUP_COL)
    return indexed.filter(F.col(GROUP_COL) % stride == 0).withColumns(
        {
            GROUP_COL: F.min(GROUP_COL).over(group_window),
            _NUMBER: F.row_number().over(group_window),
            "_repeated": F.lag(_CUT).over(group_window).eqNullSafe(F.col(_CUT)),
        }
    )


def _assign_chunks(
    df: DataFrame,
    boundaries: DataFrame,
    keys: Sequence[str],
    sort_col: Column,
    max_boundaries: int,
) -> tuple[DataFrame | None, DataFrame]:
    """Return the rows of unsplit groups, and the remaining rows with their chunk index.

    The chunk index is the number of boundaries at or before the row. The search is hierarchical:
    it starts with a short array of widely spaced boundaries, then refines within the matching
    range, so a row never has to carry all the boundaries of its group.
    """
    top_stride, *finer_strides = (
        1 << bits
        for bits in reversed(range(0, max_boundaries.bit_length(), _LEVEL_BITS))
    )
    rank = F.col(_NUMBER)
    sorted_boundaries = F.sort_array(F.collect_list(_CUT)).alias(_CUTS)
    top = boundaries.groupBy(*keys, GROUP_COL).agg(
        F.sort_array(F.collect_list(F.when(rank % top_stride == 0, F.col(_CUT)))).alias(
            _CUTS
        )
    )
    if keys:
        small = null_safe_join(
            df, F.broadcast(boundaries.filter(rank == 1)), keys, "left_anti"
        )
        large = null_safe_join(df, F.broadcast(top), keys)
    else:
        small = None
        large = df.withColumns({n: top.select(n).scalar() for n in top.columns})

    large = _search_boundaries(
        large.withColumns({"_place": sort_col, CHUNK_COL: F.lit(0)}), top_stride
    )
    for stride in finer_strides:
        start = rank - rank % (stride << _LEVEL_BITS)
        interior = boundaries.filter((rank % stride == 0) & (rank > start))
        ranges = interior.groupBy(GROUP_COL, start.alias(CHUNK_COL)).agg(
            sorted_boundaries
        )
        large = _search_boundaries(
            large.join(F.broadcast(ranges), [GROUP_COL, CHUNK_COL], "left"), stride
        )
    return small, large.select(*df.columns, GROUP_COL, CHUNK_COL)


def _search_boundaries(df: DataFrame, stride: int) -> DataFrame:
    """Add `stride` to CHUNK_COL per boundary at or before the row, by unrolled binary search."""
    df = df.withColumn("_passed", F.lit(0))
    for step in (1 << bit for bit in reversed(range(_LEVEL_BITS))):
        should_advance = F.get(_CUTS, F.col("_passed") + (step - 1)) <= F.col("_place")
        df = df.withColumn(
            "_passed", F.col("_passed") + F.when(should_advance, step).otherwise(0)
        )
    # Each step references the previous one twice. The explode stops the optimiser from tracing a
    # join key or pushing a filter back through the steps, which would take exponential time.
    chunk = F.explode(F.array(F.col(CHUNK_COL) + F.col("_passed") * stride))
    return df.drop(_CUTS).withColumn(CHUNK_COL, chunk).drop("_passed")
