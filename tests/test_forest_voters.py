"""Tests that forest scoring with rank-encoded thresholds matches traversal on raw values."""

import tracemalloc

import numpy as np
import pytest

from forewatch.ml.trees import DecisionTree, ForestScorer


def random_tree(rng, n_splits, width):
    node_ids = np.arange(2 * n_splits + 1)
    is_leaf = node_ids >= n_splits
    return DecisionTree(
        np.where(is_leaf, 0, rng.integers(width, size=len(node_ids))).astype(np.int32),
        np.where(is_leaf, np.inf, rng.integers(-20, 20, len(node_ids)) / 4),
        np.where(is_leaf, node_ids, 2 * node_ids + 1).astype(np.int32),
        rng.random(len(node_ids)),
        np.ones_like(node_ids),
        np.zeros(width),
    )


def leaf_value(tree, row, node=0):
    while tree.left[node] != node:
        node = tree.left[node] + (row[tree.feature[node]] > tree.threshold[node])
    return tree.value[node]


@pytest.mark.parametrize("width", [1, 24, 32, 700])
def test_scores_match_tree_traversal_at_threshold_boundaries(width):
    rng = np.random.default_rng(width)
    trees = [random_tree(rng, n_splits, width) for n_splits in (0, 1, 31, 3_000)]
    thresholds = np.arange(-24, 24) / 4
    values = [
        *thresholds,
        *np.nextafter(thresholds, np.inf),
        *np.nextafter(thresholds, -np.inf),
        -np.inf,
        np.inf,
    ]
    rows = rng.choice(values, (400, width))

    scorer = ForestScorer([tree.packed() for tree in trees], width)
    expected = [
        sum(leaf_value(tree, row) for tree in trees) / len(trees) for row in rows
    ]
    assert scorer.mean(rows).tolist() == expected
    assert scorer.mean(rows[:0]).tolist() == []


def test_scoring_does_not_deserialise_all_trees_at_once():
    rng = np.random.default_rng(0)
    packed_trees = [random_tree(rng, 5_000, 24).packed()] * 100
    n_nodes = 100 * 10_001
    tracemalloc.start()
    try:
        ForestScorer(packed_trees, 24).mean(rng.normal(size=(100, 24)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * n_nodes
