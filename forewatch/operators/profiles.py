"""Feature profiling: distributions, drift and per-feature predictive power."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.functions.numeric import flag, fast_round
from forewatch.operators.blocks import CachedBlocks, Selection
from forewatch.operators.column_ranking import operating_points_by_column
from forewatch.operators.quantiles import exact_quantiles, summarise_columns
from forewatch.operators.ranking import ks_distance, roc_auc
from forewatch.operators.splits import is_test
from forewatch.sources.literal import create_local_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Feature values that differ only by rounding error must rank as ties.
_RANKING_DECIMALS = 9


def exact_profile(windows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's count, mean, sample standard deviation, range and exact quartiles."""
    selections = [Selection(features)]
    with CachedBlocks(windows, features) as blocks:
        [summary] = summarise_columns(blocks, selections)
        [quartiles] = exact_quantiles(
            blocks, selections, [summary], list(QUARTILES.values())
        )
    stat_cols = ["mean", "std", "min", *QUARTILES, "max"]

    def get_stats(col_index: int) -> list[float | None]:
        count = int(summary.count[col_index])
        if count == 0:
            return [count] + [None] * len(stat_cols)
        std = (
            math.sqrt(summary.squared_deviations[col_index] / (count - 1))
            if count > 1
            else None
        )
        min_value = summary.lowest[col_index]
        max_value = summary.highest[col_index]
        return [
            count,
            summary.mean[col_index],
            std,
            min_value,
            *quartiles[col_index],
            max_value,
        ]

    schema = "feature string, n_values bigint, " + ", ".join(
        f"{c} double" for c in stat_cols
    )
    rows = [[name, *get_stats(col_index)] for col_index, name in enumerate(features)]
    return create_local_df(windows.sparkSession, rows, schema)


def approx_profile(
    windows: DataFrame, features: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact count and range, and quartiles within `rank_error`, in a single pass."""
    estimates = F.percentile_approx(
        "value", list(QUARTILES.values()), math.ceil(2 / rank_error)
    )
    profile_df = (
        windows.unpivot([], list(features), "feature", "value")
        .groupBy("feature")
        .agg(
            F.count("value").alias("n_values"),
            F.min("value").alias("min"),
            *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("value").alias("max"),
        )
    )
    feature_names_df = _build_feature_index(windows, features).select("feature")
    return feature_names_df.join(profile_df, "feature", "left").fillna({"n_values": 0})


def single_feature_auc(windows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the univariate ROC-AUC of each feature, using its value as the score."""
    counts = {"n_positive": F.sum("positives"), "n_negative": F.sum("negatives")}
    return _compare_classes(
        windows, features, F.col("label"), counts, {"roc_auc": roc_auc()}
    )


def distribution_shift(split_windows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's train and test means and its Kolmogorov-Smirnov distance."""
    split_counts = {"train": F.col("negatives"), "test": F.col("positives")}
    counts = {f"n_{split}": F.sum(count) for split, count in split_counts.items()}
    metrics = {
        f"{split}_mean": F.try_divide(F.sum(F.col("score") * count), F.sum(count))
        for split, count in split_counts.items()
    }
    metrics["ks"] = ks_distance()
    return _compare_classes(split_windows, features, flag(is_test()), counts, metrics)


def _compare_classes(
    windows: DataFrame,
    features: Sequence[str],
    label: Column,
    counts: dict[str, Column],
    metrics: dict[str, Column],
) -> DataFrame:
    """Aggregate each feature's operating points. Features with no values still get a row."""
    values = [fast_round(F.col(name), _RANKING_DECIMALS) for name in features]
    aggregates = (column.alias(name) for name, column in (counts | metrics).items())
    metrics_df = (
        operating_points_by_column(windows, values, label)
        .groupBy("number")
        .agg(*aggregates)
    )
    joined_df = _build_feature_index(windows, features).join(
        metrics_df, "number", "left"
    )
    return joined_df.fillna(dict.fromkeys(counts, 0)).drop("number")


def _build_feature_index(windows: DataFrame, features: Sequence[str]) -> DataFrame:
    return create_local_df(
        windows.sparkSession, enumerate(features), "number int, feature string"
    )
