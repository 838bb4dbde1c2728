"""Compute exact operating points for many columns at once, with bounded task sizes.

Measurements rarely repeat, so grouping by value fills each task's hash table with one entry per row
and column. Instead, each column is range-partitioned into roughly equal ranges that are shuffled as
sorted arrays. The range boundaries only affect how work is distributed, never the results.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forewatch.functions.arrow import to_matrix
from forewatch.operators.chunks import get_shuffle_partitions
from forewatch.sources.scratch import materialize

_VALUES_AT_ONCE = 2**21
_VALUES_PER_RANGE = 2**18
_RANGES_PER_TASK = 16
_SAMPLES_PER_RANGE = 256
_RANGE = ["number", "range"]
_TOTALS = {"positives": "true_positives", "negatives": "false_positives"}
_TALLY = np.dtype([("score", "<f8"), ("positives", "<u4"), ("negatives", "<u4")])


def operating_points_by_column(
    rows: DataFrame, columns: Sequence[Column], label: Column
) -> DataFrame:
    """Compute `operating_points` with each column as the score, keyed by column index (`number`).

    Missing values and unlabelled rows are ignored.
    """
    score_cols = {f"_{i}": column.cast("double") for i, column in enumerate(columns)}
    aliased = (column.alias(name) for name, column in score_cols.items())
    labelled = materialize(
        rows.select(label.alias("label"), *aliased).dropna(subset=["label"])
    )
    n_rows = labelled.count()
    boundaries = _cuts(labelled.drop("label"), n_rows)
    partials = _count_values_by_range(labelled, boundaries)

    n_tasks = math.ceil(n_rows * len(columns) / (_VALUES_PER_RANGE * _RANGES_PER_TASK))
    n_tasks = max(n_tasks, min(get_shuffle_partitions(rows.sparkSession), len(columns)))
    count_fields = ", ".join(
        f"{name} long" for pair in _TOTALS.items() for name in pair
    )
    ranges = (
        partials.select(*_RANGE, "tallies")
        .repartition(n_tasks, *_RANGE)
        .groupBy(_RANGE)
    )
    points = ranges.applyInArrow(
        _rank, f"number int, range int, score double, {count_fields}"
    )
    points = points.join(
        F.broadcast(materialize(_compute_range_offsets(partials))), _RANGE
    )
    cumulative = {
        total: F.col(total) + F.col(f"_higher_{cls}") for cls, total in _TOTALS.items()
    }
    return points.withColumns(cumulative).drop(
        "range", *(f"_higher_{cls}" for cls in _TOTALS)
    )


def _cuts(values: DataFrame, n_rows: int) -> list[np.ndarray]:
    """Estimate each column's range boundaries from the quantiles of a sample."""
    n_ranges = math.ceil(n_rows / _VALUES_PER_RANGE)
    if n_ranges < 2:
        return [np.empty(0) for _ in values.columns]
    sample = values.sample(min(_SAMPLES_PER_RANGE / _VALUES_PER_RANGE, 1.0), seed=0)
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    return list(
        map(np.unique, sample.approxQuantile(values.columns, quantiles, 0.1 / n_ranges))
    )


def _count_values_by_range(
    df: DataFrame, boundaries: Sequence[np.ndarray]
) -> DataFrame:
    """Compute partial class counts per distinct value, as one row per batch, column and range."""
    schema = "number long, range long, positives long, negatives long, tallies binary"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, *columns in _coalesce_batches(batches, len(boundaries) + 1):
            for column_idx, (values, edges) in enumerate(
                zip(columns, boundaries, strict=True)
            ):
                value_counts = _tally(values, label)
                by_range = np.split(
                    value_counts, value_counts["score"].searchsorted(edges)
                )
                records = [
                    (
                        column_idx,
                        i,
                        *(int(counts[cls].sum()) for cls in _TOTALS),
                        counts.tobytes(),
                    )
                    for i, counts in enumerate(by_range)
                    if len(counts)
                ]
                if records:
                    names = [*_RANGE, *_TOTALS, "tallies"]
                    yield pa.record_batch(list(map(pa.array, zip(*records))), names)

    array_col = F.array(*df.columns).cast("array<double>").alias("numbers")
    partials = df.select(array_col).mapInArrow(count_partition, schema)
    return partials.withColumns({key: F.col(key).cast("int") for key in _RANGE})


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    buffer, n_values = [], 0
    for batch in batches:
        buffer.append(to_matrix(batch["numbers"], width).T.copy())
        n_values += buffer[-1].size
        if n_values >= _VALUES_AT_ONCE:
            yield np.hstack(buffer)
            buffer, n_values = [], 0
    if buffer:
        yield np.hstack(buffer)


def _tally(values: np.ndarray, label: np.ndarray) -> np.ndarray:
    is_valid = ~np.isnan(values)
    scores, counts = np.unique(values[is_valid], return_counts=True)

    def count_where(mask: np.ndarray) -> np.ndarray:
        indices = scores.searchsorted(np.sort(values[is_valid & mask]))
        return np.bincount(indices, minlength=len(scores))

    value_counts = np.empty(len(scores), _TALLY)
    value_counts["score"], value_counts["positives"] = scores + 0.0, count_where(
        label == 1
    )
    value_counts["negatives"] = counts - count_where(label != 0)
    return value_counts


def _rank(pieces: pa.Table) -> pa.Table:
    """Compute the operating points within one range, without offsets from higher ranges."""
    value_counts = np.frombuffer(b"".join(pieces["tallies"].to_pylist()), _TALLY)
    scores, inverse = np.unique(value_counts["score"], return_inverse=True)
    points = {key: pa.repeat(pieces[key][0], len(scores)) for key in _RANGE} | {
        "score": scores
    }
    for cls, total in _TOTALS.items():
        points[cls] = np.bincount(inverse, value_counts[cls]).astype(np.int64)
        points[total] = points[cls][::-1].cumsum()[::-1]
    return pa.table(points)


def _compute_range_offsets(pieces: DataFrame) -> DataFrame:
    """For each range, sum the class counts over all higher ranges and over the whole column."""
    by_column = Window.partitionBy("number")
    higher_ranges = by_column.orderBy(F.desc("range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = pieces.groupBy(_RANGE).agg(*(F.sum(cls).alias(cls) for cls in _TOTALS))
    return totals.select(
        *_RANGE,
        *(
            F.zeroifnull(F.sum(cls).over(higher_ranges)).alias(f"_higher_{cls}")
            for cls in _TOTALS
        ),
        *(F.sum(cls).over(by_column).alias(f"all_{cls}") for cls in _TOTALS),
    )
