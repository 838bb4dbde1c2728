"""Resample series onto a regular time grid, so that row counts correspond to durations."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.functions.clock import MICROSECOND, floor_time, from_micros, to_micros
from forewatch.functions.numeric import sum_or_zero
from forewatch.operators.chunks import get_shuffle_partitions
from forewatch.operators.series import clean_rows
from forewatch.spec import SeriesSpec

_SLOTS_PER_CHUNK = 4_096


def resample(
    df: DataFrame, spec: SeriesSpec, step: timedelta, max_fill_slots: int
) -> DataFrame:
    """Return one row per time slot from each series' first row to its last, including empty slots.

    Each sensor takes its latest non-null value in the slot, forward-filled for up to
    `max_fill_slots` slots. The label is null in an empty slot. Values are exploded into the slots
    they may fill, which avoids a sort.
    """
    width = step // MICROSECOND
    slot = to_micros(floor_time(F.col(spec.time), step)).alias("_slot")

    def latest_non_null_by(order_col: str) -> list[Column]:
        return [
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col(order_col))).alias(
                name
            )
            for name in spec.sensors
        ]

    observed_df = (
        clean_rows(df, spec)
        .groupBy(*spec.keys, slot)
        .agg(
            F.count("*").alias("n_readings"),
            *latest_non_null_by(spec.time),
            F.max(spec.label).alias(spec.label),
        )
    )
    source_slot = F.col("_origin")
    target_slots = F.sequence(
        source_slot, source_slot + max_fill_slots * width, F.lit(width)
    )
    exploded_df = observed_df.withColumnRenamed("_slot", "_origin").withColumn(
        "_slot", F.explode(target_slots)
    )
    grid_df = _generate_slots(df.select(*spec.keys, slot), spec.keys, width)

    is_observed = source_slot == F.col("_slot")
    filled_df = (
        grid_df.unionByName(exploded_df, allowMissingColumns=True)
        .groupBy(*spec.keys, "_slot")
        .agg(
            F.max(source_slot.isNull()).alias("_on_axis"),
            sum_or_zero(F.when(is_observed, F.col("n_readings"))).alias("n_readings"),
            *latest_non_null_by("_origin"),
            F.max(F.when(is_observed, F.col(spec.label))).alias(spec.label),
        )
    )
    slot_start = from_micros(F.col("_slot")).alias("slot_start")
    return filled_df.filter("_on_axis").select(
        *spec.keys, slot_start, "n_readings", *spec.sensors, spec.label
    )


def _generate_slots(slots: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Generate every slot in each series' time range, chunked to spread long ranges across tasks."""
    num_partitions = get_shuffle_partitions(slots.sparkSession)
    bounds_df = slots.groupBy(*keys).agg(
        F.min("_slot").alias("first"), F.max("_slot").alias("last")
    )
    chunk_starts = F.sequence("first", "last", F.lit(_SLOTS_PER_CHUNK * width))
    chunks_df = bounds_df.withColumn("first", F.explode(chunk_starts))
    chunk_end = F.least(F.col("first") + (_SLOTS_PER_CHUNK - 1) * width, "last")
    return chunks_df.repartition(num_partitions, *keys, "first").select(
        *keys, F.explode(F.sequence("first", chunk_end, F.lit(width))).alias("_slot")
    )
