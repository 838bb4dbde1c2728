"""Histogram-based Gini splitting: the per-task logic for growing part of a decision tree.

Each feature value is encoded as `2 * bin + label`, so one histogram of codes covers both classes.
During training, the root has id 1 and the children of node i have ids 2i and 2i + 1.
"""

import io
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np

NODE_DTYPE = np.dtype(
    [("id", "<i8"), ("feature", "<i4"), ("bin", "<i4"), ("draws", "<i8", 2)]
)
_TINY = np.finfo(float).tiny
_LEAF_CHECK_INTERVAL = 5
# Nodes with at least this many rows are faster to process individually than in a batch.
_SMALL_BATCH_ROWS = 1_500


class DecisionTree(NamedTuple):
    """A tree stored as per-node arrays with the root at index 0, plus impurity `gains` per feature.

    The right child is at `left + 1`. A leaf's `left` points to itself, with an infinite threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    n_rows: np.ndarray
    gains: np.ndarray

    def packed(self) -> bytes:
        """Serialise the tree to a compressed NumPy archive for storage and transfer."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def unpacked(cls, data: bytes) -> Self:
        """Deserialise a tree from the output of `packed`."""
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**arrays)

    @staticmethod
    def part(data: bytes, name: str) -> np.ndarray:
        """Load one array from a serialised tree without decompressing the others."""
        with np.load(io.BytesIO(data)) as arrays:
            return arrays[name]


class ForestScorer:
    """Scores rows with serialised trees, using one bit-packed integer per node.

    From high to low bits, it holds the left child, the complemented threshold rank and the feature.
    Adding a value's rank carries into the child bits exactly when the value exceeds the threshold.
    """

    def __init__(self, packed_trees: Sequence[bytes], width: int):
        thresholds = [
            np.unique(DecisionTree.part(packed, "threshold")) for packed in packed_trees
        ]
        self._thresholds = np.unique(np.concatenate(thresholds))
        self._feature_bits = width.bit_length()
        self._low_bits = self._feature_bits + len(self._thresholds).bit_length()
        self._trees = list(map(self._prepared, packed_trees))

    def mean(self, features: np.ndarray) -> np.ndarray:
        """Return the mean leaf value across all trees for each row of the feature matrix."""
        ranks = self._thresholds.searchsorted(features) << self._feature_bits
        ranks = ranks.astype(np.min_scalar_type(-(2**self._low_bits)))
        return sum(self._values(*tree, ranks) for tree in self._trees) / len(
            self._trees
        )

    def _prepared(self, packed: bytes) -> tuple[np.ndarray, np.ndarray]:
        load = partial(DecisionTree.part, packed)
        inverted_ranks = (
            ~self._thresholds.searchsorted(load("threshold")) << self._feature_bits
        )
        right = load("left").astype(np.int64) + 1
        return (right << self._low_bits) + inverted_ranks + load("feature"), load(
            "value"
        )

    def _values(
        self, node_table: np.ndarray, values: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        leaf_idx = np.zeros(len(ranks), np.int64)
        active = np.arange(len(ranks))
        node = np.zeros_like(leaf_idx)
        while len(active):
            row_offsets = active * ranks.shape[1]
            for _ in range(_LEAF_CHECK_INTERVAL):
                prev_node, node = node, take(node_table, node)
                flat_idx = node & (2**self._feature_bits - 1)
                flat_idx += row_offsets
                node += take(ranks, flat_idx)
                node >>= self._low_bits
            leaf_idx[active] = node
            moved = np.flatnonzero(node != prev_node)
            active = take(active, moved)
            node = take(node, moved)
        return take(values, leaf_idx)


@dataclass(frozen=True)
class SplitRule:
    """Parameters and logic for splitting nodes. `edges` holds each feature's upper bin edges."""

    edges: np.ndarray
    class_weights: tuple[float, float]
    min_leaf_rows: int
    max_depth: int
    seed: int

    @property
    def n_codes(self) -> int:
        """The number of distinct codes per feature."""
        return 2 * self.edges.shape[1]

    @property
    def code_type(self) -> np.dtype:
        """The smallest dtype that can hold every code."""
        return np.min_scalar_type(self.n_codes - 1)

    def candidates(self, tree_id: int, ids: np.ndarray) -> np.ndarray:
        """Select each node's candidate features by hashing, so all tasks pick the same ones."""
        n_features = len(self.edges)
        salts = np.random.SeedSequence([self.seed, tree_id]).generate_state(
            n_features, np.uint64
        )
        hashes = ids.astype(np.uint64)[:, None] + salts
        for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15):
            hashes = (hashes ^ hashes >> 30) * np.uint64(multiplier)
        return hashes.argsort(axis=1)[:, : math.isqrt(n_features)]

    def split(
        self, ids: np.ndarray, candidates: np.ndarray, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the best splits and return the finalised nodes and the splittable children.

        `histograms` holds bootstrap sample counts by node, candidate feature and code.
        """
        by_class = histograms.reshape(*candidates.shape, -1, 2).transpose(3, 0, 1, 2)
        left = np.cumsum(by_class, axis=3, out=np.empty(by_class.shape)).reshape(
            2, len(ids), -1
        )
        total = left[:, :, -1]
        right = total[:, :, None] - left
        impurity = self._impurity(*left) + self._impurity(*right)
        impurity[np.minimum(np.add(*left), np.add(*right)) < self.min_leaf_rows] = (
            np.inf
        )
        improved = np.flatnonzero(
            impurity.min(axis=1) < self._impurity(*total) * (1 - 1e-12)
        )
        best = impurity.argmin(axis=1)[improved]

        nodes = make_leaves(ids, total.T)
        candidate_idx, nodes["bin"][improved] = np.divmod(best, self.edges.shape[1])
        nodes["feature"][improved] = candidates[improved, candidate_idx]
        counts = np.hstack(
            [left[:, improved, best].T, right[:, improved, best].T]
        ).reshape(-1, 2)
        children = make_leaves((2 * ids[improved, None] + [0, 1]).ravel(), counts)
        splittable = (counts.min(axis=1) > 0) & (
            counts.sum(axis=1) >= 2 * self.min_leaf_rows
        )
        splittable &= children["id"] < 2**self.max_depth
        return np.concatenate([nodes, children[~splittable]]), children[splittable]

    def count(self, codes: Sequence[np.ndarray], weights: np.ndarray) -> np.ndarray:
        """Build one node's weighted histogram of codes for each candidate feature."""
        n_codes = self.n_codes
        weights = weights.astype(float)
        histograms = np.empty((len(codes), n_codes))
        # Count two candidates per pass when their joint histogram has fewer cells than the rows.
        n_paired = len(codes) // 2 * 2 if n_codes**2 < min(len(weights), 2**16) else 0
        for i in range(0, n_paired, 2):
            joint_codes = np.multiply(codes[i], n_codes, dtype=np.uint16)
            joint_codes += codes[i + 1]
            joint = np.bincount(joint_codes, weights, n_codes**2).reshape(
                n_codes, n_codes
            )
            histograms[i], histograms[i + 1] = joint.sum(axis=1), joint.sum(axis=0)
        for j in range(n_paired, len(codes)):
            histograms[j] = np.bincount(codes[j], weights, n_codes)
        return histograms

    def branches(
        self, tree_id: int, roots: dict[int, np.ndarray], data: np.ndarray
    ) -> np.ndarray:
        """Grow a subtree from each of `roots`, which maps node ids to row indices in `data`.

        `data` holds one array of codes per feature, followed by the bootstrap weights.
        """
        results, small = [], {}
        while True:
            small |= {
                node: rows
                for node, rows in roots.items()
                if len(rows) < _SMALL_BATCH_ROWS
            }
            large = {
                node: rows
                for node, rows in roots.items()
                if len(rows) >= _SMALL_BATCH_ROWS
            }
            if not large:
                return np.concatenate([*results, *self._twigs(tree_id, small, data)])
            ids = np.array(list(large))
            candidates = self.candidates(tree_id, ids)
            codes = {}
            histograms = []
            for (node, rows), features in zip(
                large.items(), candidates.tolist(), strict=True
            ):
                codes[node] = {
                    feature: take(data[feature], rows) for feature in features
                }
                histograms.append(
                    self.count(list(codes[node].values()), take(data[-1], rows))
                )
            finalised, splittable = self.split(ids, candidates, np.array(histograms))
            results.append(finalised)

            splits, roots = get_splits(finalised[: len(ids)]), {}
            for child in splittable["id"].tolist():
                feature, split_bin = splits[child // 2]
                mask = child_mask(child, codes[child // 2][feature], split_bin)
                roots[child] = take(large[child // 2], mask.nonzero()[0])

    def _twigs(
        self, tree_id: int, roots: dict[int, np.ndarray], data: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Grow the subtrees of small nodes breadth-first, processing each level as one batch."""
        if not roots:
            return
        ids, node_rows = zip(*sorted(roots.items()), strict=True)
        ids, rows = np.array(ids), np.concatenate(node_rows)
        slot = np.repeat(np.arange(len(ids)), list(map(len, node_rows)))
        weights, n_rows = take(data[-1], rows).astype(float), data.shape[1]
        while len(ids):
            candidates = self.candidates(tree_id, ids)
            base = slot * self.n_codes
            histograms = np.empty((*candidates.shape, self.n_codes))
            for i, offsets in enumerate(candidates.T * n_rows):
                flat_idx = base + take(data, take(offsets, slot) + rows)
                counts = np.bincount(flat_idx, weights, len(ids) * self.n_codes)
                histograms[:, i] = counts.reshape(len(ids), -1)
            finalised, splittable = self.split(ids, candidates, histograms)
            yield finalised

            parents = finalised[: len(ids)]
            child_ids = splittable["id"]
            next_slot = np.full((len(ids), 2), -1)
            next_slot[ids.searchsorted(child_ids // 2), child_ids % 2] = np.arange(
                len(child_ids)
            )
            goes_right = np.arange(self.n_codes) // 2 > parents["bin"][:, None]
            slot_by_code = np.where(goes_right, next_slot[:, 1:], next_slot[:, :1])
            offsets = np.maximum(parents["feature"], 0, dtype=np.intp) * n_rows
            ids, slot = child_ids, take(
                slot_by_code, base + take(data, take(offsets, slot) + rows)
            )
            active = np.flatnonzero(slot >= 0)
            if len(active) < len(slot):
                rows, weights, slot = (
                    take(values, active) for values in (rows, weights, slot)
                )

    def finished(self, nodes: np.ndarray) -> DecisionTree:
        """Build the final tree. As in MLlib, prune sibling leaves that predict the same class."""
        nodes = nodes[nodes["id"].argsort()]
        ids = nodes["id"].copy()
        is_leaf = nodes["feature"] < 0
        weights = nodes["draws"] * self.class_weights
        value = weights[:, 1] / np.maximum(weights.sum(axis=1), _TINY)
        internal = np.flatnonzero(~is_leaf)
        left = ids.searchsorted(2 * ids[internal])
        same_class = (value[left] > 0.5) == (value[left + 1] > 0.5)
        for _ in range(self.max_depth):
            is_leaf[internal] = same_class & is_leaf[left] & is_leaf[left + 1]
        keep = (ids == 1) | ~is_leaf[ids.searchsorted(ids // 2)]
        nodes = nodes[keep]
        ids = ids[keep]
        is_leaf = is_leaf[keep]
        value = value[keep]

        feature = np.where(is_leaf, 0, nodes["feature"])
        threshold = np.where(is_leaf, np.inf, self.edges[feature, nodes["bin"]])
        left = np.where(is_leaf, np.arange(len(ids)), ids.searchsorted(2 * ids)).astype(
            np.int32
        )
        impurity = self._impurity(*nodes["draws"].T)
        gain = (
            impurity[~is_leaf] - impurity[left[~is_leaf]] - impurity[left[~is_leaf] + 1]
        )
        gains = np.bincount(feature[~is_leaf], gain, len(self.edges)).astype(float)
        return DecisionTree(
            feature, threshold, left, value, nodes["draws"].sum(axis=1), gains
        )

    def _impurity(self, negative: np.ndarray, positive: np.ndarray) -> np.ndarray:
        """Return half the Gini impurity of the class counts, scaled by their total weight."""
        negative = negative * self.class_weights[0]
        positive = positive * self.class_weights[1]
        return negative * positive / (negative + positive + _TINY)


def make_leaves(ids: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Create leaf nodes with the given bootstrap sample counts per class."""
    nodes = np.zeros(len(ids), NODE_DTYPE)
    nodes["id"], nodes["feature"], nodes["draws"] = ids, -1, class_counts
    return nodes


def get_splits(nodes: np.ndarray) -> dict[int, tuple[int, int]]:
    """Map each node id to its split feature and the last bin routed to the left child."""
    return dict(
        zip(nodes["id"].tolist(), nodes[["feature", "bin"]].tolist(), strict=True)
    )


def child_mask(child_id: int, codes: np.ndarray, split_bin: int) -> np.ndarray:
    """Return a mask of the codes routed to `child_id` when its parent splits after `split_bin`."""
    return (np.greater if child_id % 2 else np.less_equal)(codes, 2 * split_bin + 1)


def take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather by flat index, skipping the bounds check for speed. Indices must be in range."""
    return values.take(indices, mode="clip")
