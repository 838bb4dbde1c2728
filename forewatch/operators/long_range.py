"""Trailing means over time spans, for detecting drift that is too slow for a row-based window.

A sliding range frame has a per-row cost proportional to its size, and subtracting running totals
loses all precision after one huge value. So time is bucketed into periods one span long. A row's
span is then a prefix of its own period plus a suffix of the previous one: two running sums that
include no value from outside the span, at a cost independent of the span length.

For a series that fits in one task, both sums are computed in a streaming pass over its sorted rows.
Only longer series are exploded into their periods, so that they can be split across tasks.
"""

from collections.abc import Iterator, Mapping
from datetime import timedelta
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from forewatch.functions.arrow import to_matrix
from forewatch.functions.clock import MICROSECOND, to_micros
from forewatch.functions.numeric import flag
from forewatch.operators.ordered import OrderedRows, Frame, running_sum
from forewatch.operators.series import Series
from forewatch.operators.sliding import double_fields
from forewatch.sources.scratch import materialize
from forewatch.spec import SeriesSpec


def trailing_means(series: Series, spans: Mapping[str, timedelta]) -> DataFrame:
    """Compute `n_<span>` and `<sensor>__mean_<span>` over (t - span, t] for each row and span."""
    spec = series.spec
    span_micros = {name: span // MICROSECOND for name, span in spans.items()}
    if min(span_micros.values()) <= 0:
        raise ValueError("a span must be longer than zero")
    columns = [*spec.keys, "pos", spec.time, *spec.sensors]
    period_keys = [*spec.keys, "_length", "_period"]
    order_by = ["_phase", "_own", "pos"]

    def process_whole_series(df: DataFrame) -> DataFrame:
        ranked_df = OrderedRows(spec.keys, series.ordered.order, df).neighbourhoods(
            0, 0, lambda window: {"_rank": F.row_number().over(window)}
        )
        return _compute_streaming_means(ranked_df, spec, span_micros)

    def process_split_series(df: DataFrame) -> DataFrame:
        exploded_df = _explode_periods(
            materialize(df.select(columns)), spec, span_micros
        )
        return _aggregate_period_means(
            OrderedRows.of(exploded_df, period_keys, order_by), spec, span_micros
        )

    return series.ordered.map_parts(process_whole_series, process_split_series).rows()


def _compute_streaming_means(
    df: DataFrame, spec: SeriesSpec, span_micros: Mapping[str, int]
) -> DataFrame:
    """Compute trailing means for unsplit, sorted series, each with a 1-based `_rank` column."""
    key_cols = [*spec.keys, spec.time]
    n_sensors = len(spec.sensors)
    lengths = list(span_micros.values())
    count_fields = [StructField(f"n_{span}", LongType()) for span in span_micros]
    mean_fields = double_fields(
        f"{sensor}__mean_{span}" for sensor in spec.sensors for span in span_micros
    )
    schema = StructType([*df.select(key_cols).schema, *count_fields, *mean_fields])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_series(batches):
            times, rank = batch["_at"].to_numpy(), batch["_rank"].to_numpy()
            values = to_matrix(batch["_values"], n_sensors)
            by_span = [
                _compute_span_columns(times, rank, values, length) for length in lengths
            ]
            columns = [
                *batch.select(key_cols).columns,
                *chain(*zip(*by_span, strict=True)),
            ]
            yield pa.record_batch(columns, schema.names)

    times = to_micros(F.col(spec.time)).alias("_at")
    values = F.array(*spec.sensors).alias("_values")
    return df.select(*key_cols, "_rank", times, values).mapInArrow(
        process_batches, schema
    )


def _rebatch_by_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches that end on a series boundary."""
    buffer = []
    for batch in batches:
        starts = np.flatnonzero(batch["_rank"].to_numpy() == 1)
        if len(starts) and (buffer or starts[-1]):
            yield pa.concat_batches([*buffer, batch.slice(0, starts[-1])])
            buffer, batch = [], batch.slice(starts[-1])
        if batch.num_rows:
            buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _count_rows_in_span(times: np.ndarray, rank: np.ndarray, length: int) -> np.ndarray:
    """Count the rows of the same series in each row's span, using a vectorized binary search."""
    row_idx = np.arange(len(times))
    sizes = np.zeros(len(times), np.int64)
    for bit in reversed(range(int(rank.max()).bit_length())):
        candidate = sizes + (1 << bit)
        in_span = (candidate <= rank) & (
            times - times.take(row_idx - candidate + 1, mode="clip") < length
        )
        sizes += in_span * (1 << bit)
    return sizes


def _compute_span_columns(
    times: np.ndarray, rank: np.ndarray, values: np.ndarray, length: int
) -> list[pa.Array]:
    """Return the row count of each row's span, followed by each sensor's mean over that span."""
    sizes = _count_rows_in_span(times, rank, length)
    period = times // length
    is_valid = ~np.isnan(values)
    start_idx = np.arange(len(times)) + 1 - sizes
    addends = np.where(is_valid, values, 0.0)
    is_period_start = (rank == 1) | (period != np.roll(period, 1))
    running_counts = is_valid.cumsum(axis=0)
    counts = running_counts - (running_counts - is_valid)[start_idx]
    with np.errstate(all="ignore"):
        suffix_sums = _segmented_cumsum(
            addends[::-1], np.roll(is_period_start, -1)[::-1]
        )[::-1]
        previous_sums = np.where(
            (period[start_idx] < period)[:, None], suffix_sums[start_idx], 0.0
        )
        means = (_segmented_cumsum(addends, is_period_start) + previous_sums) / counts
    by_sensor = zip(means.T, counts.T, strict=True)
    return [
        pa.array(sizes),
        *(pa.array(mean, mask=count == 0) for mean, count in by_sensor),
    ]


def _segmented_cumsum(values: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Compute cumulative sums that reset at each start, batching segments of similar size."""
    start_idx = np.flatnonzero(is_start)
    sums = np.empty(values.shape)
    sizes = np.diff(start_idx, append=len(is_start))
    size_buckets = np.ceil(np.log2(sizes))
    for in_bucket in (size_buckets == bucket for bucket in np.unique(size_buckets)):
        offsets = np.arange(sizes[in_bucket].max())
        indices = start_idx[in_bucket, None] + offsets
        in_segment = offsets < sizes[in_bucket, None]
        sums[indices[in_segment]] = values.take(indices, axis=0, mode="clip").cumsum(
            axis=1
        )[in_segment]
    return sums


def _explode_periods(
    df: DataFrame, spec: SeriesSpec, span_micros: Mapping[str, int]
) -> DataFrame:
    """For each span, emit every row in its own period and, at the same offset, in the next one."""
    timestamp = to_micros(F.col(spec.time))
    length = F.col("_length")
    by_span = df.withColumn(
        "_length", F.explode(F.lit(sorted(set(span_micros.values()))))
    )
    duplicated_df = by_span.withColumn("_own", F.explode(F.lit([True, False])))
    period_start = timestamp - F.pmod(timestamp, length) + flag(~F.col("_own")) * length
    return duplicated_df.withColumns(
        {"_period": period_start, "_phase": F.pmod(timestamp, length)}
    )


def _aggregate_period_means(
    periods: OrderedRows, spec: SeriesSpec, span_micros: Mapping[str, int]
) -> DataFrame:
    addends = {"_rows": F.lit(1)}
    in_own_period = F.col("_own")
    for sensor in spec.sensors:
        addends[f"_count_{sensor}"] = flag(F.col(sensor).isNotNull())
        addends[f"_sum_{sensor}"] = F.col(sensor)
    prefix_sums = {
        f"{name}_new": running_sum(F.when(in_own_period, x), Frame.SO_FAR)
        for name, x in addends.items()
    }
    suffix_sums = {
        f"{name}_old": running_sum(F.when(~in_own_period, x), Frame.LATER)
        for name, x in addends.items()
    }
    summed_df = (
        periods.running(**prefix_sums, **suffix_sums).rows().filter(in_own_period)
    )
    totals_df = summed_df.withColumns(
        {n: F.col(f"{n}_new") + F.col(f"{n}_old") for n in addends}
    )

    stats = {"n": F.col("_rows")}
    stats |= {
        f"{s}__mean": F.try_divide(f"_sum_{s}", f"_count_{s}") for s in spec.sensors
    }
    pivot_aggs = (
        F.max(F.when(F.col("_length") == length, stat)).alias(f"{name}_{span}")
        for name, stat in stats.items()
        for span, length in span_micros.items()
    )
    return totals_df.groupBy(*spec.keys, "pos", spec.time).agg(*pivot_aggs).drop("pos")
