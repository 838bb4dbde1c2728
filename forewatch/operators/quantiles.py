"""Moments and exact quantiles of many columns, without a global sort or shuffle.

Spark's exact `percentile` collects every distinct value of a column in one task. Here each pass
computes cumulative counts over a grid of bin edges and narrows the range containing the target
rank. This typically takes three passes, and never more than eight.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from forewatch.operators.blocks import CachedBlocks, BlockQuery, Selection

_SEARCH_BINS = 512
_SIGN_BIT = np.uint64(1 << 63)


@dataclass(frozen=True)
class ColumnSummary:
    """Per-column statistics of non-missing values. If `count` is 0, the rest are undefined."""

    count: np.ndarray
    mean: np.ndarray
    squared_deviations: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def summarise_columns(
    blocks: CachedBlocks, selections: Sequence[Selection]
) -> list[ColumnSummary]:
    """Compute summary statistics for each selection in one pass."""
    queries = {
        i: BlockQuery(selection, _compute_moments)
        for i, selection in enumerate(selections)
    }
    results = blocks.ask(queries, _merge_moments)
    return [
        ColumnSummary(
            *results.get(i, _compute_moments(np.empty((0, len(selection.columns)))))
        )
        for i, selection in enumerate(selections)
    ]


def summarise_matrix(matrix: np.ndarray) -> ColumnSummary:
    """Compute summary statistics for an in-memory matrix."""
    return ColumnSummary(*_compute_moments(matrix))


def _compute_moments(matrix: np.ndarray) -> np.ndarray:
    missing = np.isnan(matrix)
    deviations = matrix.astype(float)
    count = len(matrix) - missing.sum(axis=0)
    np.copyto(deviations, 0.0, where=missing)
    mean = deviations.sum(axis=0) / np.maximum(count, 1)
    deviations -= mean
    np.copyto(deviations, 0.0, where=missing)
    sum_squares = np.square(deviations, out=deviations).sum(axis=0)
    col_min = np.fmin.reduce(matrix, axis=0, initial=np.inf)
    col_max = np.fmax.reduce(matrix, axis=0, initial=-np.inf)
    return np.array([count, mean, sum_squares, col_min, col_max])


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    a, b = ColumnSummary(*left), ColumnSummary(*right)
    count, delta = a.count + b.count, b.mean - a.mean
    weight = b.count / np.maximum(count, 1)
    sum_squares = (
        a.squared_deviations + b.squared_deviations + delta * a.count * weight * delta
    )
    bounds = np.minimum(a.lowest, b.lowest), np.maximum(a.highest, b.highest)
    return np.array([count, a.mean + delta * weight, sum_squares, *bounds])


def exact_quantiles(
    blocks: CachedBlocks,
    selections: Sequence[Selection],
    summaries: Sequence[ColumnSummary],
    probabilities: Sequence[float],
) -> list[np.ndarray]:
    """Return a column-by-probability matrix of interpolated quantiles per selection; NaN if empty."""
    searches = [
        [
            _QuantileSearch(summary, column, q)
            for column in range(len(summary.count))
            for q in probabilities
        ]
        for summary in summaries
    ]
    while True:
        pending = {
            i: group
            for i, selection_searches in enumerate(searches)
            if (
                group := [
                    search for search in selection_searches if search.result is None
                ]
            )
        }
        if not pending:
            return [
                np.reshape([s.result for s in g], (-1, len(probabilities)))
                for g in searches
            ]
        queries = {
            i: BlockQuery(
                selections[i],
                partial(_probe_ranges, [(s.column, s.edges()) for s in group]),
            )
            for i, group in pending.items()
        }
        for i, results in blocks.ask(queries, _merge_probe_results).items():
            for search, result in zip(pending[i], results, strict=True):
                search.narrow(*result)


class _QuantileSearch:
    """Tracks the value range that contains the lower interpolation point of one quantile."""

    def __init__(self, summary: ColumnSummary, column: int, probability: float):
        self.column = column
        self.low = summary.lowest[column]
        self.high = summary.highest[column]
        self.rank, self.towards_next = divmod(
            probability * (summary.count[column] - 1), 1
        )
        self.result = None if summary.count[column] else np.nan

    def edges(self) -> np.ndarray:
        """Return bin edges spaced evenly by value (typical data) and by bit pattern (worst case)."""
        steps = np.arange(_SEARCH_BINS + 1)
        linear_edges = self.low * (1 - steps / _SEARCH_BINS) + self.high * (
            steps / _SEARCH_BINS
        )
        low_bits, high_bits = _to_ordered_bits(np.array([self.low, self.high]))
        stride = (high_bits - low_bits) // np.uint64(_SEARCH_BINS) + np.uint64(1)
        bit_edges = np.minimum(low_bits + steps.astype(np.uint64) * stride, high_bits)
        return np.unique(
            np.append(linear_edges, _from_ordered_bits(bit_edges)).clip(
                self.low, self.high
            )
        )

    def narrow(
        self,
        cumulative_counts: np.ndarray,
        max_below: np.ndarray,
        min_above: np.ndarray,
    ) -> None:
        """Narrow the range from each edge's inclusive count and its nearest value on each side."""
        edge_index = np.searchsorted(cumulative_counts, self.rank, side="right")
        self.high = max_below[edge_index]
        if edge_index > 0:
            self.low = min_above[edge_index - 1]
        is_last_in_bin = cumulative_counts[edge_index] == self.rank + 1
        if is_last_in_bin and self.towards_next:
            self.result = (
                self.high * (1 - self.towards_next)
                + min_above[edge_index] * self.towards_next
            )
        elif is_last_in_bin or self.low == self.high:
            self.result = self.high


def _probe_ranges(
    requests: Sequence[tuple[int, np.ndarray]], matrix: np.ndarray
) -> np.ndarray:
    max_edges = max(len(edges) for _, edges in requests)
    results = np.full((len(requests), 3, max_edges), np.inf)
    for result, (column, edges) in zip(results, requests):
        values = matrix[:, column]
        # Only the values between the first and last edge need to be sorted.
        is_above = values > edges[-1]
        n_below = np.count_nonzero(values < edges[0])
        in_range = np.sort(values[(values >= edges[0]) & ~is_above])
        padded = np.concatenate(
            [[-np.inf], in_range, [values.compress(is_above).min(initial=np.inf)]]
        )
        indices = np.searchsorted(padded, edges, side="right")
        result[:, : len(edges)] = (
            n_below + indices - 1,
            padded[indices - 1],
            padded[indices],
        )
    return results


def _merge_probe_results(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    merge_fns = (np.add, np.maximum, np.minimum)
    return np.stack(
        [merge(left[:, i], right[:, i]) for i, merge in enumerate(merge_fns)], axis=1
    )


def _to_ordered_bits(values: np.ndarray) -> np.ndarray:
    """Encode doubles as order-preserving unsigned integers. Adding 0.0 turns -0.0 into 0.0."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(bits & _SIGN_BIT, ~bits, bits | _SIGN_BIT)


def _from_ordered_bits(bits: np.ndarray) -> np.ndarray:
    return np.where(bits & _SIGN_BIT, bits ^ _SIGN_BIT, ~bits).view(np.float64)
