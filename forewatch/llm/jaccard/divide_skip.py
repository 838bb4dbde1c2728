"""T-occurrence search over inverted lists using DivideSkip (Li, Lu and Lu, 2008)."""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# The published coefficient that balances merging short lists against probing long ones.
_PROBE_COST = 0.0085
_MAX_UNCOMPRESSED_LIST_LENGTH = 16


class InvertedIndex:
    """Maps each element to a sorted posting list of the ids of the sets that contain it.

    With many near-duplicates, almost every list would contain almost every set. Such dense lists
    are stored as their complement (the sets missing the element) to keep them short. Two sets then
    share all of these common elements except those missing from either.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self._n_sets = n_sets = len(sets)
        set_ids = np.repeat(np.arange(n_sets), [len(elements) for elements in sets])
        _, element_ids, list_lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_common = list_lengths > max(n_sets // 2, _MAX_UNCOMPRESSED_LIST_LENGTH)
        common_ids = np.flatnonzero(is_common)
        is_sparse = ~is_common[element_ids]
        is_missing = np.ones((n_sets, len(common_ids)), bool)
        is_missing[
            set_ids[~is_sparse], np.searchsorted(common_ids, element_ids[~is_sparse])
        ] = False
        missing_set_ids, missing_columns = np.nonzero(is_missing)
        self._n_common = len(common_ids)
        self._n_lacked = is_missing.sum(axis=1)

        set_ids = np.append(set_ids[is_sparse], missing_set_ids)
        element_ids = np.append(element_ids[is_sparse], common_ids[missing_columns])
        self._entries = np.sort(element_ids * n_sets + set_ids)
        self._members = memoryview(self._entries % n_sets)
        set_order = np.argsort(set_ids, kind="stable")
        offsets = np.searchsorted(set_ids[set_order], np.arange(1, n_sets))
        self._origins = np.split(element_ids[set_order] * n_sets, offsets)

    def search(
        self, query_id: int, candidates: np.ndarray, min_overlap: np.ndarray
    ) -> np.ndarray:
        """Return the `candidates` that share at least `min_overlap` elements with set `query_id`.

        `candidates` must be in ascending order.
        """
        overlap_lower_bound = (
            self._n_common - self._n_lacked[query_id] - self._n_lacked[candidates]
        )
        is_guaranteed = overlap_lower_bound >= min_overlap
        if is_guaranteed.all():
            return candidates
        min_counts = np.zeros(self._n_sets, int)
        min_counts[candidates[~is_guaranteed]] = (min_overlap - overlap_lower_bound)[
            ~is_guaranteed
        ]
        return np.append(
            candidates[is_guaranteed],
            self._divide_skip(self._origins[query_id], min_counts),
        )

    def _divide_skip(self, base_keys: np.ndarray, min_counts: np.ndarray) -> np.ndarray:
        """Return the sets in at least `min_counts` of the given lists, skipping zero minimums."""
        target_ids = np.flatnonzero(min_counts)
        threshold = int(min_counts[target_ids].min())
        starts = np.searchsorted(self._entries, base_keys + target_ids[0])
        stops = np.searchsorted(self._entries, base_keys + target_ids[-1], "right")
        lists = np.argsort(starts - stops)[: np.count_nonzero(stops - starts)]
        if len(lists) < threshold:
            return target_ids[:0]
        max_length = stops[lists[0]] - starts[lists[0]]
        n_long = min(
            int(threshold / (_PROBE_COST * math.log2(max_length) + 1)), threshold - 1
        )
        long_lists = lists[:n_long]
        short_lists = lists[n_long:]

        bounds = zip(
            starts[short_lists].tolist(), stops[short_lists].tolist(), strict=True
        )
        merged = merge_skip(self._members, list(bounds), threshold - n_long)
        candidates, occurrences = np.array(list(merged), int).reshape(-1, 2).T
        can_match = (min_counts[candidates] > 0) & (
            occurrences + n_long >= min_counts[candidates]
        )
        candidates = candidates[can_match]
        occurrences = occurrences[can_match]
        probes = base_keys[long_lists, None] + candidates
        hits = (
            self._entries.take(np.searchsorted(self._entries, probes), mode="clip")
            == probes
        )
        return candidates[occurrences + hits.sum(axis=0) >= min_counts[candidates]]


def merge_skip(
    postings: Sequence[int], list_bounds: Sequence[tuple[int, int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, count) for values in at least `threshold` of the sorted, non-empty slices."""
    heap = [(postings[start], start, stop) for start, stop in list_bounds]
    heapify(heap)
    while len(heap) >= threshold:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            # No value below the smallest head of the remaining lists can reach the threshold.
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, position, stop in popped:
            if (position := bisect_left(postings, target, position, stop)) < stop:
                heappush(heap, (postings[position], position, stop))
