"""Statistics that summarise one sensor over a window.

A statistic takes a matrix with one window per row, oldest value first, and returns one number
per window. Missing values are passed as NaN, and a NaN result becomes null. To add features, pass
an extended mapping to `window_features`: each entry produces one column per sensor.
"""

from collections.abc import Callable, Mapping
from functools import partial
from types import MappingProxyType

import numpy as np

Statistic = Callable[[np.ndarray], np.ndarray]


def _center_windows(windows: np.ndarray) -> np.ndarray:
    # Subtract the latest value first so that a constant window centers to exact zeros.
    shifted = windows - windows[:, -1:]
    shifted -= shifted.mean(axis=1, keepdims=True)
    return shifted


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _divide_or_zero(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return np.divide(dividend, divisor, out=np.zeros_like(dividend), where=divisor != 0)


def newest(windows: np.ndarray) -> np.ndarray:
    """Return the latest value in each window."""
    return windows[:, -1]


def population_std(windows: np.ndarray) -> np.ndarray:
    """Return the population standard deviation of each window."""
    deviations = _center_windows(windows)
    return np.sqrt(_rowwise_dot(deviations, deviations) / windows.shape[1])


def trend(windows: np.ndarray) -> np.ndarray:
    """Return the least-squares slope per time step; 0 for windows of size 1."""
    size = windows.shape[1]
    if size == 1:
        return np.zeros(len(windows))
    # Values equidistant from the center have opposite weights, so process them in pairs. A center
    # value pairs with itself: its weight is zero, but it still propagates NaN if it is missing.
    distances = np.arange(size - 1, -1, -2, dtype=float)
    deltas = windows[:, ::-1][:, : len(distances)] - windows[:, : len(distances)]
    return np.einsum("ij,j->i", deltas, distances / (distances @ distances))


def median(windows: np.ndarray) -> np.ndarray:
    """Return the median of each window, averaging the two middle values for even sizes."""
    sorted_windows = np.sort(np.ascontiguousarray(windows), axis=1)
    size = windows.shape[1]
    medians = sorted_windows[:, (size - 1) // 2] / 2 + sorted_windows[:, size // 2] / 2
    return np.where(np.isnan(sorted_windows[:, -1]), np.nan, medians)


def newest_zscore(windows: np.ndarray) -> np.ndarray:
    """Return the z-score of the latest value in each window; 0 for a constant window."""
    return _divide_or_zero(_center_windows(windows)[:, -1], population_std(windows))


def autocorrelation(windows: np.ndarray) -> np.ndarray:
    """Return the lag-1 autocorrelation of each window; 0 for a constant window."""
    deviations = _center_windows(windows)
    lagged_product_sum = _rowwise_dot(deviations[:, 1:], deviations[:, :-1])
    return _divide_or_zero(lagged_product_sum, _rowwise_dot(deviations, deviations))


# Default training features, in column order. They cover level, dispersion, range and trend.
DEFAULT_STATISTICS: Mapping[str, Statistic] = MappingProxyType(
    {
        "mean": partial(np.mean, axis=1),
        "std": population_std,
        "min": partial(np.min, axis=1),
        "max": partial(np.max, axis=1),
        "last": newest,
        "slope": trend,
    }
)
