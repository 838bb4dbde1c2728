"""Tests for top-k inner product search against a brute-force reference."""

import math
from unittest.mock import patch

import numpy as np
import pytest

from forewatch.llm.search import ball_tree, top_inner_products
from forewatch.sources.literal import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_tuples


def create_vectors_df(spark, rows, element_type="long"):
    return with_conflicting_columns(
        create_local_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def brute_force_top_k(queries, candidates, k):
    result = []
    for query_id in dict(queries):
        pairs = (
            (q, n, v)
            for m, q in queries
            if m == query_id
            for n, v in candidates
            if n != query_id
        )
        scores = ((sum(a * b for a, b in zip(q, v)), -n) for q, n, v in pairs)
        ranked = enumerate(sorted(scores, reverse=True)[:k], start=1)
        result += [
            (query_id, rank, -negated_id, score) for rank, (score, negated_id) in ranked
        ]
    return sorted(result)


def test_matches_brute_force_with_ties_across_shards_and_blocks(spark):
    values = np.random.default_rng(0).integers(-3, 4, (600, 4))
    values[::3] = values[0]
    rows = list(enumerate(values.tolist(), start=-100))
    rows += [(700, []), (701, [1, 1]), (702, [2**30 + 1] * 4), (703, [2**30 + 3] * 4)]
    queries = rows[::7] + rows[-4:]
    top_k_df = top_inner_products(
        create_vectors_df(spark, queries),
        create_vectors_df(spark, rows),
        5,
        tile_values=200,
        leaf_size=4,
    )
    assert collect_sorted_tuples(top_k_df) == brute_force_top_k(queries, rows, 5)


def test_rows_with_duplicate_ids_are_separate_candidates(spark):
    rows = [
        (1, [9, 0]),
        (1, [0, 9]),
        (2, [0, 5]),
        (2, [0, 5]),
        *[(3, [0, 1])] * 9,
        (0, [0, 99]),
    ]
    top_k_df = top_inner_products(
        create_vectors_df(spark, [(0, [0, 1])]), create_vectors_df(spark, rows), 5
    )
    assert collect_sorted_tuples(top_k_df) == [
        (0, 1, 1, 9),
        (0, 2, 2, 5),
        (0, 3, 2, 5),
        (0, 4, 3, 1),
        (0, 5, 3, 1),
    ]


def test_ignores_invalid_vectors(spark):
    valid_rows = [(1, [1.0, 0.5]), (2, [-1.0, 0.25]), (3, [0.0, 0.0])]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [9.0]),
    ]
    valid_rows.append(valid_rows[0])
    df = create_vectors_df(spark, [*valid_rows, *invalid_rows], "float")
    assert collect_sorted_tuples(top_inner_products(df, df, 5)) == brute_force_top_k(
        valid_rows, valid_rows, 5
    )
    assert collect_sorted_tuples(top_inner_products(df, df, 1, exclude_own_id=False))[
        0
    ] == (1, 1, 1, 1.25)


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert top_inner_products(vectors_df, empty_df, 1).count() == 0
    assert top_inner_products(empty_df, vectors_df, 1).count() == 0


def test_tree_bounds_prune_and_score_threshold_prunes_further():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(4_000, 3))
    queries = rng.normal(size=(20, 3))
    tree = ball_tree.build_tree(points, 16)
    best_scores = (queries @ points.T).max(axis=1)

    def count_scored_pairs(min_scores):
        with patch.object(
            ball_tree, "inner_products", wraps=ball_tree.inner_products
        ) as spy:
            search = ball_tree.TopKSearch(
                queries, np.zeros((2, 20), int), min_scores, 5
            )
            search.run(points, tree)
        assert search.scores[:, 0] == pytest.approx(best_scores)
        return sum(len(call.args[0]) * len(call.args[1]) for call in spy.call_args_list)

    assert (
        count_scored_pairs(best_scores - 1e-9)
        < count_scored_pairs(np.full(20, -np.inf))
        < 0.15 * 20 * 4_000
    )


@pytest.mark.parametrize("offset", [0, 2**29], ids=["within_doubles", "beyond_doubles"])
def test_integer_scores_are_exact(offset):
    points = np.random.default_rng(2).integers(-9, 10, (300, 6)) + offset
    excluded_ranges = np.array([np.arange(30), np.arange(30) + 1])
    search = ball_tree.TopKSearch(points[:30], excluded_ranges, np.full(30, -np.inf), 5)
    search.run(points, ball_tree.build_tree(points, 16))
    actual = [
        (q, r + 1, search.found[q, r], search.scores[q, r])
        for q, r in np.ndindex(30, 5)
    ]
    rows = list(enumerate(points.tolist()))
    assert actual == brute_force_top_k(rows[:30], rows, 5)
