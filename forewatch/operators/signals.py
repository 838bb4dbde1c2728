"""Channels derived from the recorded sensors."""

import operator
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.functions.numeric import finite_or_null, integer_divide
from forewatch.operators.chunks import CHUNK_COL, GROUP_COL, ChunkLayout
from forewatch.operators.series import Series
from forewatch.sources.scratch import materialize


class LagTerm(NamedTuple):
    """One term of a lagged sum: `weight` times the value of `column`, `lag` positions earlier."""

    column: str
    lag: int
    weight: float


def lagged_sums(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    channels: Mapping[str, Sequence[LagTerm]],
) -> DataFrame:
    """Return one column per channel with the sum of its terms. Positions must be unique per key.

    Terms that lag past position 0 count as 0. A missing row or a null or non-finite value makes
    the channel null. Rows are exploded by lag and grouped by target position, which avoids a sort
    and distributes long series across all tasks.
    """
    column_lags = sorted(
        {(term.column, term.lag) for terms in channels.values() for term in terms}
    )
    if any(lag < 0 for _, lag in column_lags):
        raise ValueError("a lag must not be negative")
    lags = sorted({0, *(lag for _, lag in column_lags)})
    pos, lag_col = F.col(position), F.col("_lag")
    exploded = rows.withColumn("_lag", F.explode(F.lit(lags)))
    lagged_values = exploded.groupBy(
        *keys, F.try_add(pos, lag_col).alias(position)
    ).agg(
        F.min(lag_col).alias("_nearest"),
        *(
            F.max(F.when(lag_col == lag, finite_or_null(F.col(column)))).alias(
                f"_{column}_{lag}"
            )
            for column, lag in column_lags
        ),
    )

    def apply_weight(term: LagTerm) -> Column:
        value = F.col(f"_{term.column}_{term.lag}")
        return term.weight * (
            F.when(pos < term.lag, 0.0).otherwise(value) if term.lag else value
        )

    sums = (
        reduce(operator.add, map(apply_weight, terms), F.lit(0.0)).alias(name)
        for name, terms in channels.items()
    )
    return lagged_values.filter(F.col("_nearest") == 0).select(*keys, position, *sums)


def decayed_sums(series: Series, sensor: str, decays: Mapping[str, float]) -> DataFrame:
    """Return one exponentially decayed running sum of `sensor` per decay factor.

    Each sum is 0 on the first row of a series, then decay * previous sum + sensor value. Nulls
    count as 0. The full history is included, even when a series spans multiple chunks.
    """
    if not all(0 <= decay <= 1 for decay in decays.values()):
        raise ValueError("a decay must lie between 0 and 1")
    spec, pos = series.spec, F.col("pos")
    increment = F.when(pos > 0, F.zeroifnull(sensor)).otherwise(0.0)
    ordered = series.ordered.transform(
        lambda rows: rows.withColumns(dict.fromkeys(decays, increment))
    )
    columns = [*spec.keys, "pos", spec.time, *decays]

    def accumulate_unchunked(rows: DataFrame) -> DataFrame:
        sorted_rows = rows.sortWithinPartitions(*spec.keys, *spec.order_by)
        return _accumulate_partitions(sorted_rows.select(columns), pos == 0, decays)

    def accumulate_chunked(rows: DataFrame) -> DataFrame:
        return _accumulate_chunks(
            materialize(rows.select(GROUP_COL, *columns)), ordered.layout, decays
        )

    return (
        ordered.map_parts(accumulate_unchunked, accumulate_chunked)
        .rows()
        .select(columns)
    )


def _accumulate_chunks(
    rows: DataFrame, layout: ChunkLayout, decays: Mapping[str, float]
) -> DataFrame:
    """Compute decayed sums per chunk, seeding each with the final sum of the previous chunk.

    The final sums follow the same recurrence, with one step per chunk and each chunk's own
    contribution as the increment.
    """
    chunk_size = layout.chunk_rows
    offset = F.col("pos") % chunk_size
    rows = rows.withColumn(CHUNK_COL, integer_divide(F.col("pos"), chunk_size))
    chunk_contributions = rows.groupBy(GROUP_COL, CHUNK_COL).agg(
        *(
            F.sum(F.col(name) * F.pow(decay, chunk_size - 1 - offset)).alias(
                f"_level_{name}"
            )
            for name, decay in decays.items()
        )
    )
    chunk_end_sums = _accumulate_partitions(
        chunk_contributions.repartition(GROUP_COL).sortWithinPartitions(
            GROUP_COL, CHUNK_COL
        ),
        F.col(CHUNK_COL) == 0,
        {f"_level_{name}": decay**chunk_size for name, decay in decays.items()},
    )
    seeds = chunk_end_sums.withColumn(CHUNK_COL, F.col(CHUNK_COL) + 1)
    seeded = layout.gather(rows).join(seeds, [GROUP_COL, CHUNK_COL], "left")
    for name, decay in decays.items():
        seed = F.when(offset == 0, decay * F.col(f"_level_{name}"))
        seeded = seeded.withColumn(name, F.col(name) + F.zeroifnull(seed)).drop(
            f"_level_{name}"
        )
    return _accumulate_partitions(
        seeded.sortWithinPartitions(GROUP_COL, CHUNK_COL, "pos"), offset == 0, decays
    )


def _accumulate_partitions(
    rows: DataFrame, reset_condition: Column, decays: Mapping[str, float]
) -> DataFrame:
    """Replace each column in `decays` with its decayed running sum over each sorted partition."""
    column_names, decays = rows.columns, dict(decays)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_sums = dict.fromkeys(decays, 0.0)
        for batch in batches:
            carry_mask = ~batch["_restarts"].to_numpy(zero_copy_only=False)
            columns = {name: batch[name] for name in column_names}
            for name, decay in decays.items():
                sums = _solve_linear_recurrence(
                    last_sums[name], decay * carry_mask, batch[name].to_numpy()
                )
                columns[name], last_sums[name] = sums[1:], sums[-1]
            yield pa.record_batch(columns)

    schema = rows.schema.toNullable()
    return rows.withColumn("_restarts", reset_condition).mapInArrow(
        process_batches, schema
    )


def _solve_linear_recurrence(
    initial: float, factors: np.ndarray, increments: np.ndarray
) -> np.ndarray:
    """Return `initial`, then factor * previous + increment for each row.

    Uses a vectorized prefix scan that doubles the stride on each pass.
    """
    factors = np.append(0.0, factors)
    sums = np.append(initial, increments)
    stride = 1
    while stride < len(sums):
        is_nonzero = factors[stride:] != 0
        sums[stride:] += factors[stride:] * np.where(is_nonzero, sums[:-stride], 0.0)
        factors[stride:] = factors[stride:] * factors[:-stride]
        stride *= 2
    return sums
