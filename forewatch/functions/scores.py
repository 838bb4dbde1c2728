"""Conversion of probability scores to alerts, predicted classes and histogram bins."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from forewatch.functions.numeric import flag

DEFAULT_THRESHOLD = 0.5
DEFAULT_THRESHOLDS = tuple(tenths / 10 for tenths in range(1, 10))
N_SCORE_BINS = 10
# Conventional population stability index (PSI) cutoff above which a distribution has drifted.
DRIFT_THRESHOLD = 0.2


def validate_thresholds(*thresholds: float) -> None:
    """Raise ValueError unless there is at least one threshold and all lie in (0, 1]."""
    if not thresholds:
        raise ValueError("give at least one threshold")
    invalid = [value for value in thresholds if not 0 < value <= 1]
    if invalid:
        raise ValueError(f"thresholds must be above 0 and at most 1, unlike {invalid}")


def is_probability(score: Column) -> Column:
    """Check that a score is valid: not NaN, null or an error code outside [0, 1]."""
    return score.between(0.0, 1.0)


def is_alert(score: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Check that a score is valid and at or above the threshold."""
    validate_thresholds(threshold)
    return score.between(float(threshold), 1.0)


def alert(score: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return `is_alert` as a 0/1 flag."""
    return flag(is_alert(score, threshold))


def predicted_class(score: Column) -> Column:
    """Return the more probable class. Unlike `alert` at 0.5, a score of exactly 0.5 yields 0."""
    return flag((score > 0.5) & (score <= 1.0))


def score_bin(score: Column) -> Column:
    """Return the index (0 to 9) of the score's equal-width bin over [0, 1]."""
    return F.least(F.floor(score * N_SCORE_BINS), F.lit(N_SCORE_BINS - 1)).cast("int")


def score_bin_counts(score: Column) -> list[Column]:
    """Return one count aggregate per score bin."""
    bin_index = score_bin(score)
    return [F.count_if(bin_index == i) for i in range(N_SCORE_BINS)]


def population_stability_index(
    counts: Sequence, baseline: Sequence, ln: Callable = F.ln
) -> Column | float:
    """Compute the PSI between two histograms, with additive smoothing of 0.5 per bin.

    The counts are columns, or plain numbers if `ln` is `math.log`.
    """
    pairs = zip(
        _smoothed_proportions(counts), _smoothed_proportions(baseline), strict=True
    )
    return reduce(
        operator.add,
        [(actual - expected) * ln(actual / expected) for actual, expected in pairs],
    )


def _smoothed_proportions(counts: Sequence[Column]) -> list[Column]:
    total = reduce(operator.add, counts) + len(counts) / 2
    return [(count + 0.5) / total for count in counts]
