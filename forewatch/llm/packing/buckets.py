"""Compute length bucket boundaries for sequence padding."""

from collections.abc import Mapping

import numpy as np


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most `n_buckets` ascending bucket lengths that minimize total padding.

    `histogram` maps each length to its sequence count. Ties are broken in favor of lower
    boundaries. The dynamic program runs in O(n_buckets * len(histogram) ** 2) time.
    """
    lengths = np.array(sorted(histogram), int)
    if len(lengths) <= n_buckets:
        return lengths.tolist()
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])

    # min_cost[k, j]: the minimum padded token count for the j shortest lengths in k buckets.
    min_cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(int).max // 2)
    min_cost[0, 0] = 0
    backpointers = np.zeros_like(min_cost)
    for end, length in enumerate(lengths, start=1):
        costs = min_cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        min_cost[1:, end], backpointers[1:, end] = costs.min(axis=1), costs.argmin(
            axis=1
        )

    boundaries, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        boundaries.append(int(lengths[end - 1]))
        end = backpointers[bucket, end]
    return boundaries[::-1]
