"""Probability calibration with Platt scaling and isotonic regression.

Balanced class weights inflate the scores of a rare class. Both methods learn the correction from
rows with a `score` and a 0/1 `label`, independently for each group.
At least one grouping key is required; for a single model, use a column holding the model name.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewatch.functions.numeric import sigmoid, integer_divide
from forewatch.ml.newton import LogLoss, minimise
from forewatch.operators.blocks import CachedBlocks, Selection, fit_groups
from forewatch.operators.chunks import CHUNK_COL, GROUP_COL, split_large_groups
from forewatch.operators.joins import null_safe_join
from forewatch.operators.ordered import (
    OrderedRows,
    Frame,
    as_of_join,
    running_max,
    running_min,
)
from forewatch.operators.quantiles import ColumnSummary, summarise_columns
from forewatch.operators.ranking import count_by_score
from forewatch.operators.splits import DEFAULT_TEST_FRACTION, training_count
from forewatch.sources.scratch import materialize

_SIGMOIDS_PER_BATCH = 256
_CHUNKS_PER_MERGE = 1_024


def temporal_train_test_split(
    scored: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    test_fraction: float = DEFAULT_TEST_FRACTION,
) -> tuple[DataFrame, DataFrame]:
    """Split each group into earlier rows for training and later rows for testing."""
    is_train = F.col("pos") < training_count(F.col("n_rows"), test_fraction)
    numbered = OrderedRows.of(materialize(scored), keys, order_by).numbered().rows()
    flagged = materialize(numbered.select(*scored.columns, is_train.alias("_fits")))
    return flagged.where("_fits").drop("_fits"), flagged.where(~F.col("_fits")).drop(
        "_fits"
    )


def _filter_fittable_groups(train_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of the groups that have both classes and more than one distinct score."""
    is_fittable = (F.min("label") < F.max("label")) & (F.min("score") < F.max("score"))
    return (
        train_df.groupBy(*keys)
        .agg(is_fittable.alias("_varied"))
        .where("_varied")
        .select(*keys)
    )


def fit_platt(train_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a sigmoid per group and return its `slope` and `offset` (Platt, 1999)."""
    groups = _filter_fittable_groups(train_df, keys)
    schema = "slope double, offset double"
    return fit_groups(
        train_df, groups, ["score", "label"], _fit_sigmoids, schema, _SIGMOIDS_PER_BATCH
    )


def _fit_sigmoids(
    blocks: CachedBlocks, selections: Sequence[Selection]
) -> Iterator[tuple[float, float]]:
    objectives = list(map(_platt_objective, summarise_columns(blocks, selections)))
    optima = minimise(blocks, list(zip(selections, objectives, strict=True)))
    for objective, (weight, intercept) in zip(objectives, optima, strict=True):
        slope = weight / objective.spread[0]
        yield slope, intercept - slope * objective.centre[0]


def _platt_objective(summary: ColumnSummary) -> LogLoss:
    """Build an unweighted, unregularised log loss with smoothed targets.

    Targets just inside (0, 1) keep the coefficients finite when the scores are separable.
    """
    n_positive = round(summary.count[1] * summary.mean[1])
    n_negative = summary.count[1] - n_positive
    targets = np.array([1 / (n_negative + 2), (n_positive + 1) / (n_positive + 2)])
    centre = summary.mean[:1]
    scale = (summary.highest - summary.lowest)[:1]
    return LogLoss(centre, centre, scale, np.ones(2), targets, penalty=0.0)


def apply_platt(
    scored: DataFrame, sigmoids: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the `calibrated` column, keeping only the groups that have a fitted sigmoid."""
    calibrated = sigmoid(F.col("slope") * F.col("score") + F.col("offset")).alias(
        "calibrated"
    )
    return null_safe_join(scored, sigmoids, keys).select(*scored.columns, calibrated)


def fit_isotonic(train_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit an isotonic regression per group, as steps with a `rate` from score `low` to `high`.

    Adjacent violators can be pooled in any order, so large groups are first pooled per chunk. That
    leaves few steps, since n rows allow only about n**(2/3) distinct rates.
    """
    pools = count_by_score(train_df, keys).select(
        *keys,
        F.col("score").alias("low"),
        F.col("score").alias("high"),
        "positives",
        (F.col("positives") + F.col("negatives")).alias("n_rows"),
    )
    pools, chunked, _ = split_large_groups(materialize(pools), keys, ["low"])
    if chunked is not None:
        merged_chunk_id = integer_divide(F.col(CHUNK_COL), _CHUNKS_PER_MERGE)
        chunked = _pool_partitions(
            chunked.drop(GROUP_COL), [*keys, CHUNK_COL]
        ).withColumn(CHUNK_COL, merged_chunk_id)
        pools = pools.unionByName(
            _pool_partitions(chunked, [*keys, CHUNK_COL]).drop(CHUNK_COL)
        )
    rate = (F.col("positives") / F.col("n_rows")).alias("rate")
    steps = _pool_partitions(pools, keys).select(*keys, "low", "high", rate)
    return null_safe_join(
        steps, _filter_fittable_groups(train_df, keys), keys, "left_semi"
    )


def _pool_partitions(pools: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return pools.groupBy(*group_cols).applyInPandas(
        _pool_adjacent_violators, pools.schema
    )


def _pool_adjacent_violators(pools: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent pools until the rates strictly increase, comparing them as exact fractions."""
    pools = pools.sort_values("low")
    starts = np.arange(len(pools))
    counts = pools[["positives", "n_rows"]].to_numpy()
    # Merge whole non-increasing runs in vectorised passes while each removes over 10% of the pools.
    while (
        is_increasing := np.diff(counts[:, 0] / counts[:, 1], prepend=-1) > 0
    ).mean() < 0.9:
        starts = starts[is_increasing]
        counts = np.add.reduceat(counts, np.flatnonzero(is_increasing))
    stack: list[tuple[int, int, int]] = []
    for start, (n_positive, size) in zip(starts.tolist(), counts.tolist(), strict=True):
        while stack and stack[-1][1] * size >= n_positive * stack[-1][2]:
            start, prev_n_positive, prev_size = stack.pop()
            n_positive = n_positive + prev_n_positive
            size = size + prev_size
        stack.append((start, n_positive, size))
    starts, positives, n_rows = np.array(stack).T
    high = np.maximum.reduceat(pools.high.to_numpy(), starts)
    return pools.iloc[starts].assign(high=high, positives=positives, n_rows=n_rows)


def apply_isotonic(
    scored: DataFrame, steps: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `calibrated`: the step's rate, linearly interpolated between steps and clipped at the ends."""
    step = F.struct("low", "high", "rate")
    joined = as_of_join(
        scored,
        steps.withColumn("score", F.col("low")),
        keys,
        "score",
        _below=running_max(step, Frame.EARLIER),
        _above=running_min(step, Frame.LATER),
    )
    score = F.col("score")
    below = F.col("_below")
    above = F.col("_above")
    fraction = (score - below.high) / (above.low - below.high)
    interpolated = F.when(
        score > below.high, below.rate + fraction * (above.rate - below.rate)
    )
    calibrated = F.coalesce(interpolated, below.rate, above.rate).alias("calibrated")
    return joined.select(*scored.columns, calibrated).dropna(subset=["calibrated"])
