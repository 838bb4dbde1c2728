"""Compare logistic models that differ in their training period, sensors or window shape.

All models in an experiment are fitted in shared passes over the data and evaluated in one job.
"""

from collections.abc import Collection, Sequence
from functools import partial, reduce
from itertools import product
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.functions.numeric import flag
from forewatch.ml.linear import Term
from forewatch.ml.logistic import fit_terms
from forewatch.operators.blocks import CachedBlocks, BlockQuery, Selection
from forewatch.operators.features import (
    feature_names,
    features_by_horizon,
    window_features,
)
from forewatch.operators.ranking import operating_points, roc_auc
from forewatch.operators.series import Series
from forewatch.operators.splits import (
    DEFAULT_TEST_FRACTION,
    is_test,
    split_by_time,
    time_block,
    training_count,
)
from forewatch.sources.literal import create_local_df

# The split a window belongs to in a trial.
_ROLES = _TRAINING, _TEST, _UNLABELLED = range(3)


class Trial(NamedTuple):
    """A training selection (features, then label), the test partitions and identifying tags."""

    training: Selection
    test_parts: Collection[int]
    tags: Sequence[Any]

    @property
    def test(self) -> Selection:
        """The test selection, which has the same columns as the training selection."""
        return self.training._replace(parts=self.test_parts)


def run_trials(
    windows: DataFrame, partition_id: Column, trials: Sequence[Trial], tag_schema: str
) -> DataFrame:
    """Return each trial's tags, window counts and test ROC-AUC (null if a split lacks a class)."""
    columns = sorted({name for trial in trials for name in trial.training.columns})
    with CachedBlocks(windows, columns, partition_id) as blocks:
        counts = _count_trial_windows(blocks, trials)
        aucs = _compute_test_aucs(blocks, trials)
    rows = [(*trial.tags, *counts[i], aucs.get(i)) for i, trial in enumerate(trials)]
    schema = f"{tag_schema}, n_train bigint, n_test bigint, n_test_positive bigint, roc_auc double"
    return create_local_df(windows.sparkSession, rows, schema)


def _count_trial_windows(
    blocks: CachedBlocks, trials: Sequence[Trial]
) -> list[tuple[int, int, int]]:
    """Count the training, test and positive test windows of each trial."""
    splits = [split for trial in trials for split in (trial.training, trial.test)]
    labels = (split._replace(columns=split.columns[-1:]) for split in splits)
    results = blocks.ask(
        {i: BlockQuery(label, _count) for i, label in enumerate(labels)}, np.add
    )
    counts = [
        results[i].tolist() if i in results else [0, 0] for i in range(len(splits))
    ]
    return [
        (n_train, *test)
        for (n_train, _), test in zip(counts[::2], counts[1::2], strict=True)
    ]


def _count(labels: np.ndarray) -> np.ndarray:
    return np.array([len(labels), np.count_nonzero(labels == 1)])


def _compute_test_aucs(
    blocks: CachedBlocks, trials: Sequence[Trial]
) -> dict[int, float | None]:
    """Return the test ROC-AUC of each trial that can be fitted, keyed by trial index."""
    train_selections = list(dict.fromkeys(trial.training for trial in trials))
    fitted = dict(
        zip(train_selections, fit_terms(blocks, train_selections), strict=True)
    )
    test_queries = {
        i: BlockQuery(trial.test, partial(_label_and_score, terms))
        for i, trial in enumerate(trials)
        if (terms := fitted[trial.training])
    }
    points = operating_points(blocks.derive(test_queries, ["label", "score"]), ["id"])
    return dict(points.groupBy("id").agg(roc_auc()).collect())


def _label_and_score(terms: Sequence[Term], rows: np.ndarray) -> np.ndarray:
    *feature_terms, intercept = terms
    log_odds = intercept.weight + sum(
        term.weight
        * (np.nan_to_num(values, nan=term.fill_value) - term.centre)
        / term.spread
        for term, values in zip(feature_terms, rows.T[:-1], strict=True)
    )
    with np.errstate(over="ignore"):
        return np.array([rows[:, -1], 1 / (1 + np.exp(-log_odds))])


def walk_forward(series: Series, n_blocks: int = 5) -> DataFrame:
    """Train on an expanding window of time blocks and test on every later block."""
    columns = (*feature_names(series.spec.sensors), "label")
    trials = [
        Trial(
            Selection(columns, range(train_through + 1)),
            [test_block],
            (train_through, test_block),
        )
        for train_through in range(n_blocks)
        for test_block in range(train_through + 1, n_blocks)
    ]
    tag_schema = "train_through int, test_block int"
    return run_trials(window_features(series), time_block(n_blocks), trials, tag_schema)


def leave_one_sensor_out(
    series: Series, test_fraction: float = DEFAULT_TEST_FRACTION
) -> DataFrame:
    """Train a baseline on all sensors (tagged `none`), then leave out each sensor in turn."""
    sensors = series.spec.sensors
    subsets = {"none": sensors} | {
        left_out: [s for s in sensors if s != left_out] for left_out in sensors
    }
    trials = [
        Trial(
            Selection((*feature_names(subset), "label"), (_TRAINING,)), [_TEST], [name]
        )
        for name, subset in subsets.items()
        if subset
    ]
    windows = split_by_time(window_features(series), test_fraction)
    return run_trials(windows, flag(is_test()), trials, "left_out string")


def search_window_shapes(
    series: Series,
    sizes: Sequence[int],
    horizons: Sequence[int],
    test_fraction: float = DEFAULT_TEST_FRACTION,
) -> DataFrame:
    """Run a grid search over every combination of window size and horizon.

    Features do not depend on the horizon, so each window is stored once. Its partition id encodes
    its size and the split it belongs to under each horizon.
    """
    features = feature_names(series.spec.sensors)
    partition_keys = [list(key) for key in product(sizes, *[_ROLES] * len(horizons))]

    def assign_split(horizon: int) -> Column:
        index = F.col("window_idx")
        n_labelled = F.col("n_rows") - F.col("size") - (horizon - 1)
        is_train = index < training_count(n_labelled, test_fraction)
        return (
            F.when(is_train, _TRAINING)
            .when(index < n_labelled, _TEST)
            .otherwise(_UNLABELLED)
        )

    def find_partitions(size: int, key_index: int, split: int) -> tuple[int, ...]:
        return tuple(
            i
            for i, key in enumerate(partition_keys)
            if (key[0], key[key_index]) == (size, split)
        )

    trials = [
        Trial(
            Selection(
                (*features, f"label_{horizon}"),
                find_partitions(size, key_index, _TRAINING),
            ),
            find_partitions(size, key_index, _TEST),
            (size, horizon),
        )
        for size in sizes
        for key_index, horizon in enumerate(horizons, start=1)
    ]
    feature_dfs = (
        features_by_horizon(series.rewindowed(size), horizons).withColumn(
            "size", F.lit(size)
        )
        for size in sizes
    )
    partition_id = (
        F.array_position(
            F.lit(partition_keys), F.array("size", *map(assign_split, horizons))
        )
        - 1
    )
    return run_trials(
        reduce(DataFrame.union, feature_dfs),
        partition_id,
        trials,
        "window_size int, horizon int",
    )
