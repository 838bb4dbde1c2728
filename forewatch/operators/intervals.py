"""Label rows from a table of intervals.

A range join would pair every row with every interval that covers it, and intervals overlap and
stay open for days. Instead, an as-of join sorts rows and interval bounds into one sequence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.functions.clock import to_micros
from forewatch.functions.numeric import flag, ratio, sum_or_zero
from forewatch.operators.ordered import Frame, as_of_join, running_max, running_min

DEFAULT_LEAD_UP = 50

# `_OPEN_END` is the sentinel end of an open interval: in microseconds, later than any real time.
_LEVELS = 62
_OPEN_END = 2**_LEVELS


def label_samples(
    samples: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    position_col: str,
    lead_up: int = DEFAULT_LEAD_UP,
) -> DataFrame:
    """Add `incident` and `ramp` labels from intervals [`start_pos`, `end_pos`) with matching keys.

    `ramp` rises from 0 to 1 over the `lead_up` positions before an interval, faster if the
    recording has fewer preceding positions, and stays 1 inside the interval. It uses future data,
    so it can be a training target but never a feature.
    """
    if lead_up < 0:
        raise ValueError(f"lead-up must not be negative, not {lead_up}")
    position = F.col(position_col)
    interval_starts = intervals.filter(F.col("start_pos") < F.col("end_pos")).select(
        *keys, F.col("start_pos").alias(position_col), F.col("end_pos").alias("_end")
    )
    joined_df = as_of_join(
        samples,
        interval_starts.groupBy(*keys, position_col).agg(F.max("_end").alias("_end")),
        keys,
        position_col,
        _covered_until=running_max(F.col("_end"), Frame.EARLIER),
        _next_start=running_min(position, Frame.LATER),
    )
    in_interval = position < F.col("_covered_until")
    # Of all upcoming intervals, the nearest one gives the highest ramp value.
    ramp_start = F.greatest(F.col("_next_start"), F.lit(lead_up)) - lead_up
    progress = F.when(
        position >= ramp_start,
        ratio(position - ramp_start, F.col("_next_start") - ramp_start - 1),
    )
    ramp = F.when(in_interval, 1.0).otherwise(F.coalesce(progress, F.lit(0.0)))
    return joined_df.select(
        *samples.columns, ramp.alias("ramp"), flag(in_interval).alias("incident")
    )


def with_ticket_coverage(
    df: DataFrame, tickets: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add the count (`n_tickets`) and lowest ID (`first_ticket_id`) of tickets covering each row.

    A ticket covers [`started_at`, `ended_at`). An open ticket covers everything from its start.
    """
    intervals = tickets.dropna(subset=[*keys, "started_at"]).select(
        *keys,
        "ticket_id",
        to_micros(F.col("started_at")).alias("start"),
        F.coalesce(to_micros(F.col("ended_at")), F.lit(_OPEN_END)).alias("end"),
    )
    coverage_df = _coverage_at_bounds(
        intervals.filter(F.col("start") < F.col("end")), keys
    )
    joined_df = as_of_join(
        df.withColumn("_at", to_micros(F.col(time_col))),
        coverage_df,
        keys,
        "_at",
        _current=running_max(F.struct("_at", "_count", "_lowest"), Frame.EARLIER),
    )
    return joined_df.select(
        *df.columns,
        F.zeroifnull("_current._count").alias("n_tickets"),
        F.col("_current._lowest").alias("first_ticket_id"),
    )


def _coverage_at_bounds(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count and lowest ID of the covering intervals at every interval bound.

    A running minimum cannot retract a value when its interval ends. Instead, as in a segment tree,
    each interval is decomposed into aligned blocks of size 2**level, at most two per level, and
    each bound looks up the one block per level that contains it.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS))).alias("level")

    def block_index(point: Column) -> Column:
        return F.call_function("shiftright", point, F.col("level"))

    start_block = -block_index(-F.col("start"))
    end_block = block_index(F.col("end"))
    edge_blocks = F.array(
        F.when(start_block % 2 != 0, start_block),
        F.when(end_block % 2 != 0, end_block - 1),
    )
    blocks = (
        intervals.select("*", level)
        .filter(start_block < end_block)
        .select(*keys, "ticket_id", "level", F.explode(edge_blocks).alias("block"))
        .dropna(subset=["block"])
        .groupBy(*keys, "level", "block")
        .agg(F.count("*").alias("_count"), F.min("ticket_id").alias("_lowest"))
    )
    bounds = intervals.select(
        *keys, F.explode(F.array("start", "end")).alias("_at")
    ).distinct()
    return (
        bounds.select("*", level)
        .withColumn("block", block_index(F.col("_at")))
        .join(blocks, [*keys, "level", "block"], "left")
        .groupBy(*keys, "_at")
        .agg(
            sum_or_zero(F.col("_count")).alias("_count"),
            F.min("_lowest").alias("_lowest"),
        )
    )
