"""Skew-resistant window functions over ordered groups of any size.

`Window.partitionBy(key)` sends a whole group to one task, and one machine or model may account
for a third of all rows. `OrderedRows` gives the same results without that bottleneck. Small groups
use a plain window. Large groups are split into chunks, and each chunk receives the context it
needs: the other chunks' totals for a running aggregate, or overlapping rows for a bounded frame.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forewatch.functions.numeric import integer_divide
from forewatch.operators.chunks import (
    CHUNK_COL,
    GROUP_COL,
    ChunkLayout,
    sort_key,
    split_large_groups,
)
from forewatch.operators.groups import get_latest_rows
from forewatch.sources.scratch import materialize

# False on overlap rows, which are copied into a neighbouring chunk only to fill its window frames.
IS_OWN_ROW_COL = "_own"

FrameColumns = Callable[[WindowSpec], Mapping[str, Column]]


class Frame(Enum):
    """The window frame of a running aggregate, relative to the current row within its group."""

    EARLIER = auto()
    SO_FAR = auto()
    LATER = auto()
    ALL = auto()


class RunningAggregate(NamedTuple):
    """An aggregate function, its input and frame, and a function to merge partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    over: Frame


def running_sum(value: Column, frame: Frame) -> RunningAggregate:
    """Sum the non-null values in the frame; 0 if there are none."""
    return RunningAggregate(
        F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b), value, frame
    )


def running_min(value: Column, frame: Frame) -> RunningAggregate:
    """Take the minimum non-null value in the frame; null if there is none."""
    return RunningAggregate(F.min, F.least, value, frame)


def running_max(value: Column, frame: Frame) -> RunningAggregate:
    """Take the maximum non-null value in the frame; null if there is none."""
    return RunningAggregate(F.max, F.greatest, value, frame)


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by `keys` and ordered by `order`, with small and large groups kept separate."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame | None
    chunked: DataFrame | None = None
    layout: ChunkLayout | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Split the groups by size. `df` is scanned several times, so it should be materialized."""
        return cls(keys, order, *split_large_groups(df, keys, order))

    def rows(self) -> DataFrame:
        """Union the small and large groups into one DataFrame."""
        parts = (
            part.drop(GROUP_COL, CHUNK_COL)
            for part in (self.whole, self.chunked)
            if part is not None
        )
        return reduce(DataFrame.unionByName, parts)

    def map_parts(
        self,
        whole_fn: Callable[[DataFrame], DataFrame],
        chunked_fn: Callable[[DataFrame], DataFrame],
    ) -> Self:
        """Apply `whole_fn` to the small groups and `chunked_fn` to the large ones."""
        return replace(
            self,
            whole=None if self.whole is None else whole_fn(self.whole),
            chunked=None if self.chunked is None else chunked_fn(self.chunked),
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a row-wise transformation that filters rows or adds columns."""
        return self.map_parts(func, func)

    def stored(self) -> Self:
        """Materialize the large groups. Worthwhile if the result is used several times."""
        return self.map_parts(lambda df: df, materialize)

    def latest(self, version_col: str) -> Self:
        """Among rows that tie in the order, which must not be null, keep the highest version."""

        def deduplicate(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
            order_key = sort_key(self.order)
            window = Window.partitionBy(*partition_cols).orderBy(
                *self.order, version_col
            )
            is_superseded = F.lead(order_key).over(window).eqNullSafe(order_key)
            return (
                df.withColumn("_old", is_superseded).filter(~F.col("_old")).drop("_old")
            )

        def deduplicate_chunks(df: DataFrame) -> DataFrame:
            if self.layout.crowded:
                # Heavily duplicated keys need map-side aggregation, at the cost of a shuffle.
                return get_latest_rows(
                    df, [GROUP_COL, CHUNK_COL, *self.keys, *self.order], version_col
                )
            return deduplicate(self.layout.gather(df), [GROUP_COL, CHUNK_COL])

        return self.map_parts(lambda df: deduplicate(df, self.keys), deduplicate_chunks)

    def numbered(self) -> Self:
        """Add the zero-based row number within the group, `pos`, and the group size, `n_rows`."""
        one = F.lit(1)
        return self.running(
            pos=running_sum(one, Frame.EARLIER), n_rows=running_sum(one, Frame.ALL)
        )

    def running(self, **columns: RunningAggregate) -> Self:
        """Add aggregates over unbounded frames, which extend to the start or end of the group."""

        def aggregate_groups(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {
                    name: spec.combine(self._windowed(spec, self.keys), F.lit(None))
                    for name, spec in columns.items()
                }
            )

        return self.map_parts(
            aggregate_groups, lambda df: self._across_chunks(df, columns)
        )

    def with_neighbours(
        self, preceding: int, following: int, columns: FrameColumns
    ) -> Self:
        """Add window expressions bounded by `preceding` and `following` rows. Requires `pos`."""
        framed = self._framed(preceding, following, columns)
        return framed.transform(
            lambda df: df.filter(F.col(IS_OWN_ROW_COL)).drop(IS_OWN_ROW_COL)
        )

    def neighbourhoods(
        self, preceding: int, following: int, columns: FrameColumns
    ) -> DataFrame:
        """Like `with_neighbours`, but keep overlap rows and sort for per-partition iteration.

        Every row flagged by `IS_OWN_ROW_COL` comes directly after the `preceding` rows before it
        in its group.
        """
        sorted_rows = self._framed(preceding, following, columns).map_parts(
            lambda df: df.sortWithinPartitions(*self.keys, *self.order),
            lambda df: df.sortWithinPartitions(GROUP_COL, CHUNK_COL, "pos"),
        )
        return sorted_rows.rows()

    def _windowed(
        self, spec: RunningAggregate, partition_cols: Sequence[str]
    ) -> Column:
        return spec.aggregate(spec.value).over(
            _build_window_spec(partition_cols, self.order, spec.over)
        )

    def _across_chunks(
        self, df: DataFrame, columns: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        chunk_totals = []
        local_aggs = {}
        carry_aggs = {}
        combined = {}
        for name, spec in columns.items():
            local_col = f"_inside_{name}"
            carry_col = f"_outside_{name}"
            chunk_frame = Frame.EARLIER if spec.over is Frame.SO_FAR else spec.over
            chunk_totals.append(spec.aggregate(spec.value).alias(carry_col))
            carry_aggs[carry_col] = spec.aggregate(carry_col).over(
                _build_window_spec([GROUP_COL], [CHUNK_COL], chunk_frame)
            )
            local_aggs[local_col] = (
                F.lit(None)
                if spec.over is Frame.ALL
                else self._windowed(spec, [GROUP_COL, CHUNK_COL])
            )
            combined[name] = spec.combine(F.col(local_col), F.col(carry_col))
        carry_df = (
            df.groupBy(GROUP_COL, CHUNK_COL).agg(*chunk_totals).withColumns(carry_aggs)
        )
        joined_df = (
            self.layout.gather(df)
            .withColumns(local_aggs)
            .join(carry_df, [GROUP_COL, CHUNK_COL], "left")
        )
        return joined_df.withColumns(combined).drop(*local_aggs, *carry_aggs)

    def _framed(self, preceding: int, following: int, columns: FrameColumns) -> Self:
        def apply_to_groups(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns({IS_OWN_ROW_COL: F.lit(True), **columns(window)})

        def chunk_id_at(offset: int) -> Column:
            pos = F.greatest(F.col("pos") + offset, F.lit(0))
            return integer_divide(pos, self.layout.chunk_rows)

        def apply_to_chunks(df: DataFrame) -> DataFrame:
            target_chunks = F.sequence(chunk_id_at(-following), chunk_id_at(preceding))
            window = Window.partitionBy(GROUP_COL, CHUNK_COL).orderBy("pos")
            is_own_row = F.col(CHUNK_COL) == chunk_id_at(0)
            replicated_df = self.layout.gather(
                df.withColumn(CHUNK_COL, F.explode(target_chunks))
            )
            return replicated_df.withColumns(
                {IS_OWN_ROW_COL: is_own_row, **columns(window)}
            )

        return self.map_parts(apply_to_groups, apply_to_chunks)


def _build_window_spec(
    partition_cols: Sequence[str], order: Sequence[str], frame: Frame
) -> WindowSpec:
    # Spark evaluates an unbounded-following frame in quadratic time, so LATER is computed
    # as the preceding rows in descending order.
    direction = F.desc if frame is Frame.LATER else F.asc
    end = {Frame.SO_FAR: Window.currentRow, Frame.ALL: Window.unboundedFollowing}.get(
        frame, -1
    )
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, end)


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    at: str,
    **columns: RunningAggregate,
) -> DataFrame:
    """As-of join that adds to each probe row running aggregates of the facts with matching keys.

    Facts whose `at` is at most the probe's are EARLIER; the rest are LATER. The inputs are unioned
    and sorted, which avoids a pairwise join. They may share only the `keys` and `at` columns.
    """
    # Facts have a null `_turn`, so they sort first. Tied probes can go in any order, so the hash
    # acts as a salt that lets them be split across chunks.
    is_probe = F.col("_turn").isNotNull()
    union_df = probes.withColumn("_turn", F.hash(*probes.columns)).unionByName(
        facts, allowMissingColumns=True
    )
    fact_aggs = {
        name: spec._replace(value=F.when(~is_probe, spec.value))
        for name, spec in columns.items()
    }
    ordered = OrderedRows.of(materialize(union_df), keys, [at, "_turn"])
    return (
        ordered.running(**fact_aggs)
        .rows()
        .filter(is_probe)
        .select(*probes.columns, *columns)
    )
