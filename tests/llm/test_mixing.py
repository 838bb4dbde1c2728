"""Tests for source mixing: token targets, min-cost flow routing and document sampling."""

import random
from collections import Counter
from itertools import product

import pytest

from forewatch.llm.mixing import cyclic_weights, mix_sources, repeat_documents
from forewatch.llm.mixing.flow import capped_targets, route_tokens
from forewatch.sources.literal import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    with_conflicting_columns,
    split_words,
)


def create_docs_with_source(spark, rows, source_type="string"):
    return with_conflicting_columns(
        create_local_df(spark, rows, f"doc_id long, text string, source {source_type}")
    )


def test_capped_targets_redistributes_all_excess():
    caps = {"a": 1_000, "b": 33, "c": 10, None: 500}
    targets = capped_targets({"a": 1, "b": 1, "c": 2}, caps, 100)
    assert targets == {"a": 57, "b": 33, "c": 10, None: 0}


@pytest.mark.parametrize("seed", range(25))
def test_routing_maximizes_flow_and_minimizes_repetition(seed):
    rng, epochs = random.Random(seed), 2
    patterns = rng.sample([("a",), ("b",), ("a", "b"), ("b", None), ("a", None)], 3)
    sizes = {pattern: rng.randint(1, 3) for pattern in patterns}
    quotas = {source: rng.randint(0, 4) for source in ("a", "b", None)}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_routing(amounts):
        used, received = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            used[pattern] += amount
            received[source] += amount
        within_capacity = received <= Counter(quotas) and all(
            used[p] <= epochs * sizes[p] for p in sizes
        )
        cost = sum(
            (token // sizes[p] + 1) ** 2 for p in sizes for token in range(used[p])
        )
        return within_capacity and min(amounts) >= 0, used.total(), -cost

    flow = route_tokens(sizes, quotas, epochs)
    best_score = max(
        map(score_routing, product(*(range(quotas[source] + 1) for _, source in arcs)))
    )
    assert (
        score_routing([flow[pattern][source] for pattern, source in arcs]) == best_score
    )


def test_source_totals_are_within_half_a_document_of_targets(spark):
    rng = random.Random(0)
    sources = ["hot"] * 400 + ["B"] * 100 + ["a"] * 10 + [None] * 90
    rows = [(n, "w " * rng.randint(1, 40), source) for n, source in enumerate(sources)]
    docs = create_docs_with_source(spark, rows)
    mix = collect_by_doc_id(mix_sources(docs, cyclic_weights(1, 2, 3)))
    targets = {row.uses[0].source: row.uses[0].target for row in mix}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in mix))
    assert (
        targets["hot"]
        == pytest.approx(3 * targets["B"])
        == pytest.approx(3 * targets[None])
    )
    for source, target in targets.items():
        source_rows = [row for row in mix if row.uses[0].source == source]
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 21
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
    assert {row.copies for row in mix if row.uses[0].source == "a"} == {3}
    assert mix == collect_by_doc_id(
        mix_sources(docs.repartition(5), cyclic_weights(1, 2, 3))
    )
    assert mix != collect_by_doc_id(mix_sources(docs, cyclic_weights(1, 2, 3), seed=1))


def test_short_documents_fill_quota_when_long_document_exceeds_it(spark):
    docs = create_docs_with_source(
        spark, [(n, "w " * (1 if n else 900), "a") for n in range(101)]
    )
    mix = mix_sources(docs, {"a": 1}, share=0.099).collect()
    assert sum(row.size * row.copies for row in mix) == 99


def test_assigns_multi_source_documents_to_minimize_repetition(spark):
    in_both = [["web", "news", "web"]] * 20 + [["news", "web"]] * 20
    memberships = [["web"]] * 50 + in_both + [["news"]] * 10
    docs = create_docs_with_source(
        spark, [(n, "a b", s) for n, s in enumerate(memberships)], "array<string>"
    )
    mix = mix_sources(docs, {"web": 3, "news": 2}).collect()
    assert {row.copies for row in mix} == {1}
    assert (
        sum(use.copies for row in mix for use in row.uses if use.source == "news") == 40
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (50, "a b", None)
    ] * 2
    docs = create_docs_with_source(spark, [*rows, (None, "c", None)])
    mix = mix_sources(docs, {None: 1}, share=2)
    sizes = [len(split_words(text)) for _, text, _ in rows] + [1]
    assert [(row.size, row.copies) for row in collect_by_doc_id(mix)] == [
        (n, 2 * (n > 0)) for n in sizes
    ]
    repeated_df = repeat_documents(docs, mix)
    assert (repeated_df.columns, repeated_df.count()) == (
        docs.columns,
        2 * sum(n > 0 for n in sizes),
    )
    assert mix_sources(create_docs_with_source(spark, []), {}).count() == 0


def test_rejects_too_many_source_combinations(spark, monkeypatch):
    monkeypatch.setattr("forewatch.llm.mixing.mixture.MAX_PATTERNS", 2)
    with pytest.raises(ValueError, match="more than 2 combinations"):
        mix_sources(
            create_docs_with_source(spark, [(1, "text", source) for source in "abc"]),
            {"a": 1},
        )
