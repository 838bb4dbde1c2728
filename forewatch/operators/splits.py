"""Split windows into training and test sets by time.

Adjacent windows share most of their rows, so a random split would leak training data into the
test set.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.functions.numeric import integer_divide
from forewatch.operators.ordered import OrderedRows, Frame, running_sum
from forewatch.sources.scratch import materialize

DEFAULT_TEST_FRACTION = 0.2


def validate_test_fraction(test_fraction: float) -> None:
    """Raise ValueError unless the fraction is strictly between 0 and 1."""
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"test fraction must lie strictly between 0 and 1, not {test_fraction}"
        )


def training_count(total: Column, test_fraction: float) -> Column:
    """Return how many of `total` items, oldest first, belong to the training set."""
    validate_test_fraction(test_fraction)
    return F.floor(total * (1.0 - test_fraction))


def is_training() -> Column:
    """Return whether a window is in the training split."""
    return F.col("split") == "train"


def is_test() -> Column:
    """Return whether a window is in the test split."""
    return F.col("split") == "test"


def is_tuning() -> Column:
    """Return whether a window is in the tuning split created by `with_tuning_split`."""
    return F.col("split") == "tune"


def split_by_time(
    windows: DataFrame,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    position: str = "window_idx",
) -> DataFrame:
    """Add `split` and `split_index`, the index of the first test window in the series.

    There is no gap between the splits, so the last training horizons overlap the test horizons.
    Each series is split independently, so training windows in one series can be later than test
    windows in another. `split_at_global_cutoff` avoids both kinds of leakage.
    """
    first_test_index = training_count(F.col("n_windows"), test_fraction)
    split = F.when(F.col(position) < first_test_index, "train").otherwise("test")
    return windows.withColumns({"split_index": first_test_index, "split": split})


def with_tuning_split(
    windows: DataFrame, fraction: float = DEFAULT_TEST_FRACTION
) -> DataFrame:
    """Reassign the latest `fraction` of each series' training windows to the `tune` split."""
    is_past_cutoff = F.col("window_idx") >= training_count(
        F.col("split_index"), fraction
    )
    split = F.when(is_training() & is_past_cutoff, "tune").otherwise(F.col("split"))
    return windows.withColumn("split", split)


def split_positions(windows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the index at which `split_by_time` split each series."""
    return windows.select(*keys, "n_windows", "split_index").distinct()


def split_at_global_cutoff(
    windows: DataFrame, time_col: str, test_fraction: float = DEFAULT_TEST_FRACTION
) -> DataFrame:
    """Split all series at one `cutoff` and purge earlier windows whose `horizon_end` reaches it."""
    first_test_index = training_count(F.col("total"), test_fraction)
    windows = materialize(windows)
    count = F.col("count")
    cumulative_counts = OrderedRows.of(
        materialize(windows.groupBy(time_col).count()), [], [time_col]
    ).running(
        reached=running_sum(count, Frame.SO_FAR), total=running_sum(count, Frame.ALL)
    )
    cutoff = (
        cumulative_counts.rows()
        .filter(F.col("reached") > first_test_index)
        .agg(F.min(time_col))
    )
    split = (
        F.when(F.col(time_col) >= F.col("cutoff"), "test")
        .when(F.col("horizon_end") < F.col("cutoff"), "train")
        .otherwise("purged")
    )
    return windows.withColumn("cutoff", cutoff.scalar()).withColumn("split", split)


def time_block(n_blocks: int) -> Column:
    """Return a window's block index, dividing its series into `n_blocks` equal contiguous blocks."""
    return integer_divide(F.col("window_idx") * n_blocks, F.col("n_windows")).cast(
        "int"
    )


def balanced_weight(n_rows: Column, n_positive: Column) -> Column:
    """Return the class weight that gives each class half the total; 1 if there is only one class."""
    class_count = F.when(F.col("label") == 1, n_positive).otherwise(n_rows - n_positive)
    return F.when(class_count == n_rows, 1.0).otherwise(n_rows / (2 * class_count))


def with_class_weights(training: DataFrame) -> DataFrame:
    """Add a balanced class `weight` column. Scans `training` twice."""
    counts = F.struct(F.count("*").alias("rows"), F.sum("label").alias("positive"))
    with_counts = training.withColumn("_counts", training.agg(counts).scalar())
    weight = balanced_weight(F.col("_counts.rows"), F.col("_counts.positive"))
    return with_counts.withColumn("weight", weight).drop("_counts")
