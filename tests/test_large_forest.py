"""Tests that distributed forest training matches a recursive reference implementation."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from forewatch.ml import growing
from forewatch.ml.trees import DecisionTree, SplitRule, make_leaves
from tests.support import collect_sorted_tuples

FEATURES = ["signal", "helper", "noise", "coarse"]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(2_000, 4)), columns=FEATURES).round(
        {"coarse": 0}
    )
    risk = pdf.signal + 0.5 * pdf.helper + 0.4 * rng.normal(size=len(pdf))
    return pdf.assign(label=1 * (risk > 1.3), window_idx=pdf.index, n_windows=len(pdf))


def reference_tree(rule, tree_id, inputs, labels, node=1):
    """Build a tree recursively by exhaustive search over the candidate splits.

    Returns (n_rows, value) for a leaf, or (feature, threshold, left, right) for a split node.
    """

    def weighted_counts(labels):
        return np.bincount(labels, minlength=2) * rule.class_weights

    def impurity(labels):
        return (
            weighted_counts(labels).sum()
            - (weighted_counts(labels) ** 2).sum() / weighted_counts(labels).sum()
        )

    leaf = (len(labels), weighted_counts(labels)[1] / weighted_counts(labels).sum())
    best_split, min_impurity = None, impurity(labels)
    for feature in rule.candidates(tree_id, np.array([node]))[0]:
        for threshold in rule.edges[feature]:
            is_left = inputs[:, feature] <= threshold
            if (
                node < 2**rule.max_depth
                and min(is_left.sum(), (~is_left).sum()) >= rule.min_leaf_rows
            ):
                if (
                    split_impurity := impurity(labels[is_left])
                    + impurity(labels[~is_left])
                ) < min_impurity - 1e-9:
                    best_split = (feature, threshold, is_left)
                    min_impurity = split_impurity
    if best_split is None:
        return leaf
    feature, threshold, is_left = best_split
    left = reference_tree(rule, tree_id, inputs[is_left], labels[is_left], 2 * node)
    right = reference_tree(
        rule, tree_id, inputs[~is_left], labels[~is_left], 2 * node + 1
    )
    can_prune = len(left) == len(right) == 2 and (left[1] > 0.5) == (right[1] > 0.5)
    return leaf if can_prune else (feature, threshold, left, right)


def to_nested_tuples(tree, node=0):
    if (left := tree.left[node]) == node:
        return tree.n_rows[node], tree.value[node]
    return (
        tree.feature[node],
        tree.threshold[node],
        to_nested_tuples(tree, left),
        to_nested_tuples(tree, left + 1),
    )


@pytest.mark.parametrize(("max_bins", "max_depth"), [(16, 30), (200, 6), (16, 1)])
def test_trees_match_recursive_reference(spark, table, max_bins, max_depth):
    inputs = table[FEATURES].to_numpy()
    labels = table.label.to_numpy()
    rule = SplitRule(
        growing.compute_bin_edges(inputs, max_bins), (0.57, 3.91), 5, max_depth, seed=7
    )
    train_df = spark.createDataFrame(table).select(
        F.array(*FEATURES).alias("inputs"), "label", F.col("window_idx").alias("digest")
    )
    with patch.object(growing, "_BYTES_PER_WAVE", 15_000):
        trees = growing.grow_trees(train_df, len(table), 3, rule)

    assert len(trees) == 3
    for tree_id, tree in enumerate(map(DecisionTree.unpacked, trees)):
        bootstrap_counts = np.zeros(len(table), int)
        for block_id in range(8):
            bits = (
                np.random.PCG64([7, tree_id, block_id]).random_raw(63).view(np.uint16)
            )
            bootstrap_counts[block_id::8] = growing._DRAWS[bits[:250]]
        assert (
            bootstrap_counts.mean(),
            (bootstrap_counts == 0).mean(),
        ) == pytest.approx((1, np.exp(-1)), abs=0.07)
        bootstrap_sample = inputs.repeat(bootstrap_counts, axis=0), labels.repeat(
            bootstrap_counts
        )
        assert to_nested_tuples(tree) == reference_tree(
            rule, tree_id, *bootstrap_sample
        )


@pytest.mark.parametrize(("width", "max_bins"), [(4, 16), (9, 32), (24, 8), (4, 200)])
def test_large_and_small_subtrees_match_recursive_reference(width, max_bins):
    rng = np.random.default_rng(2)
    inputs = rng.normal(size=(6_000, width))
    labels = 1 * (inputs[:, :3].sum(axis=1) + rng.normal(size=len(inputs)) > 2)
    bootstrap_counts = rng.integers(1, 4, len(inputs))
    rule = SplitRule(
        growing.compute_bin_edges(inputs, max_bins), (0.57, 3.91), 5, 5, seed=7
    )
    codes = 2 * np.array(list(map(np.searchsorted, rule.edges, inputs.T))) + labels
    columns = np.vstack([codes, bootstrap_counts]).astype(rule.code_type)

    tree = rule.finished(rule.branches(3, {1: np.arange(len(inputs))}, columns))
    assert to_nested_tuples(tree) == reference_tree(
        rule,
        3,
        inputs.repeat(bootstrap_counts, axis=0),
        labels.repeat(bootstrap_counts),
    )


def test_small_nodes_are_batched_up_to_row_limit():
    sizes = np.array([10, 100, 60, 5, 40, 55, 30])
    nodes = make_leaves(np.arange(8, 15), np.column_stack([sizes - 1, np.ones(7)]))
    assert np.bincount(growing._assign_node_batches(nodes, 100), sizes).tolist() == [
        100,
        100,
        100,
    ]


def test_each_node_samples_four_of_24_features_uniformly():
    rule = SplitRule(np.zeros((24, 32)), (1, 1), 5, 30, seed=42)
    first, second = (
        rule.candidates(tree_id, np.arange(1, 24_001)) for tree_id in (0, 1)
    )
    assert {len(set(features)) for features in first.tolist()} == {4}
    np.testing.assert_allclose(np.bincount(first.ravel()), 4_000, rtol=0.06)
    assert (first == second).mean() < 0.05 and (first[1:] == first[:-1]).mean() < 0.05


def test_bins_have_equal_frequency_and_separate_rare_values():
    sample = np.column_stack([np.arange(100), np.arange(100) > 0, np.ones(100)])
    padding = [np.inf] * 3
    expected = [[24.5, 49.5, 74.5, np.inf], [0.5, *padding], [np.inf, *padding]]
    assert growing.compute_bin_edges(sample, 4).tolist() == expected
