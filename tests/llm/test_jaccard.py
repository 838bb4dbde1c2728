"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forewatch.llm.jaccard import drop_near_duplicates, jaccard_components, join
from forewatch.llm.jaccard.components import connected_components
from forewatch.llm.jaccard.divide_skip import InvertedIndex, merge_skip
from forewatch.llm.jaccard.prefixes import compute_prefixes
from forewatch.llm.jaccard.shingles import ShingleSimilarity
from forewatch.llm.jaccard.tiles import search_tiles
from forewatch.llm.support import tallies
from forewatch.sources.literal import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_docs_with_ids,
    collect_by_doc_id,
    prose,
    split_words,
)


def brute_force_jaccard(rows, width, threshold):
    """Return each row's id, shingle count, component, representative, neighbours and link count."""
    shingle_sets = []
    for words in (split_words(text) for _, text in rows):
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingle_sets.append({tuple(words[n : n + width]) for n in starts})
    adjacency = np.array(
        [
            [bool(a) and len(a & b) >= threshold * len(a | b) for b in shingle_sets]
            for a in shingle_sets
        ]
    )
    np.fill_diagonal(adjacency, True)
    reachable = np.linalg.matrix_power(adjacency, len(rows))
    ids = np.array([doc_id for doc_id, _ in rows])

    def min_id(mask):
        return min((n for n in ids[mask] if n is not None), default=None)

    is_identical = adjacency & np.array(
        [[a == b for b in shingle_sets] for a in shingle_sets]
    )
    representatives = np.array(list(map(min_id, is_identical)))
    neighbours = [
        frozenset(representatives[mask]) for mask in adjacency & ~is_identical
    ]
    group_ids = map(min_id, reachable), representatives
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            *group_ids,
            neighbours,
            adjacency.sum(axis=1) - 1,
        )
    )


@pytest.fixture(scope="module")
def rows():
    """Near-duplicate clusters, an edit chain, shared boilerplate, and boundary and edge cases."""
    rng = random.Random(0)
    texts = list(EDGE_CASE_TEXTS)

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            idx = rng.randrange(len(words))
            words[idx : idx + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1)).split()
        return words

    for length, n_copies in ((130, 70), (60, 12), (15, 6)):
        original = prose(rng, length).split()
        texts += [
            " ".join(apply_random_edits(original, rng.randint(0, 4)))
            for _ in range(n_copies)
        ]
    edit_chain = accumulate(
        range(25),
        lambda words, _: apply_random_edits(words, 1),
        initial=prose(rng, 90).split(),
    )
    texts += map(" ".join, edit_chain)
    footer = prose(rng, 30)
    texts += [f"{prose(rng, rng.randint(1, 8))} {footer}" for _ in range(20)]
    texts += [" ".join(map(str, range(length))) for length in (10, 11, 12, 14)]
    docs = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    return [*docs, docs[20], (docs[30][0], footer), (None, texts[40]), (None, "alone")]


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 12), min_size=1).map(sorted)), st.integers(1, 5))
def test_merge_skip_finds_values_meeting_count_threshold(posting_lists, threshold):
    postings = [value for values in posting_lists for value in values]
    bounds = list(pairwise(accumulate(map(len, posting_lists), initial=0)))
    expected = sorted(
        item for item in Counter(postings).items() if item[1] >= threshold
    )
    assert list(merge_skip(postings, bounds, threshold)) == expected


@pytest.mark.parametrize("n_sets", [12, 80], ids=["plain_lists", "complemented_lists"])
def test_divide_skip_finds_sets_meeting_min_overlap(n_sets):
    rng = np.random.default_rng(0)
    membership = rng.random((n_sets, 60)) < np.linspace(0.05, 1, 60)
    index = InvertedIndex(list(map(np.flatnonzero, membership)))
    overlaps = membership.astype(int) @ membership.T
    for query in range(n_sets):
        candidates = np.flatnonzero(rng.random(n_sets) < 0.7)
        min_overlap = overlaps[query, candidates] + rng.integers(-2, 3, len(candidates))
        expected = candidates[overlaps[query, candidates] >= min_overlap]
        assert sorted(index.search(query, candidates, min_overlap)) == expected.tolist()


@pytest.mark.parametrize(
    ("width", "threshold", "count_links", "chunk_documents"),
    [(3, "0.9", True, 25), (3, "0.9", False, 3), (5, "0.8", False, 400)],
)
def test_join_matches_brute_force(
    spark, rows, width, threshold, count_links, chunk_documents
):
    docs_df = create_docs_with_ids(spark, rows)
    actual = jaccard_components(
        docs_df, width, float(threshold), count_links, chunk_documents=chunk_documents
    ).collect()
    expected = brute_force_jaccard(rows, width, Fraction(threshold))
    assert Counter(row[:4] + row[5:] for row in actual) == Counter(
        row[:4] + row[5 : 5 + count_links] for row in expected
    )
    neighbours = {row[:4]: row[4] or {None} for row in expected}
    assert all(row.linked_id in neighbours[row[:4]] for row in actual)


def test_fan_out_limit_does_not_change_prefixes(spark, rows, monkeypatch):
    texts_df = documents(spark, [text for _, text in rows]).selectExpr(
        "doc_id AS key", "text"
    )
    expected = sorted(compute_prefixes(texts_df, ShingleSimilarity(3, 0.9)).collect())
    monkeypatch.setattr(tallies, "MAX_FAN_OUT", 4)
    assert (
        sorted(compute_prefixes(texts_df, ShingleSimilarity(3, 0.9)).collect())
        == expected
    )
    assert any(row.prefix for row in expected)


def test_shuffle_volume_scales_linearly_with_near_duplicates(spark, monkeypatch):
    words = prose(random.Random(3), 200).split()
    shuffle_counts = []

    def search_tiles_spy(texts_df, assignments_df, partners, *args):
        shuffle_counts[-1] += assignments_df.agg(F.sum(F.size(partners))).first()[0]
        return search_tiles(texts_df, assignments_df, partners, *args)

    def make_variant(doc_id):
        """Build a variant: even ids all match, while odd ids fall just below the threshold."""
        n_unique = 15 if doc_id % 2 else 1
        return " ".join(words[:-n_unique] + [f"{doc_id}-{n}" for n in range(n_unique)])

    monkeypatch.setattr(join, "search_tiles", search_tiles_spy)
    for n_docs in (600, 2_400):
        shuffle_counts.append(0)
        docs_df = documents(spark, map(make_variant, range(n_docs)))
        actual = collect_by_doc_id(
            jaccard_components(docs_df, 3, 0.9, chunk_documents=10)
        )
        assert [row.component_id for row in actual] == [
            n * (n % 2) for n in range(n_docs)
        ]
    assert shuffle_counts[0] <= 3 * 300 and shuffle_counts[1] < 4.2 * shuffle_counts[0]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text, other_text = (prose(random.Random(seed), 80) for seed in (1, 2))
    rows = [
        (5, text),
        (None, text),
        (3, f"{text} more"),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, ""),
    ]
    docs_df = create_docs_with_ids(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 7, 8, 9]


def test_empty_input_has_no_components(spark):
    assert jaccard_components(documents(spark, [])).count() == 0


def test_connected_components_contracts_chains_exceeding_task_edge_limit(spark):
    edges = [(n + 2, n) for n in range(120)]
    components_df = connected_components(
        create_local_df(spark, edges, "node long, other long"), task_edges=40
    )
    nodes_by_component = components_df.toPandas().groupby("component").node.agg(sorted)
    assert sorted(nodes_by_component) == [
        list(range(0, 122, 2)),
        list(range(1, 122, 2)),
    ]
