"""Tests for text statistics against a pure-Python reference, and learned rules on held-out data."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forewatch.llm.quality import (
    DecisionList,
    fit_quality_rules,
    judge_quality,
    learn_decision_list,
)
from forewatch.llm.quality.decision_list import Condition, _find_best_split, _prune_rule
from forewatch.sources.literal import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    create_docs_with_ids,
    collect_by_doc_id,
    prose,
    split_words,
)


def reference_counts(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_counts_match_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "B\n",
        "b\t",
        "<#\r\n",
        " \n",
        "\U0001f600 ",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=n % 70)) for n in range(300)
    ]
    quality_df = judge_quality(documents(spark, texts), DecisionList(()))
    for text, row in zip(texts, collect_by_doc_id(quality_df), strict=True):
        assert reference_counts(text).items() <= row.asDict().items()
        assert row.kept != row.base_failed
    assert not re.search(
        "Python|Arrow|Exchange", quality_df._jdf.queryExecution().simpleString()
    )


def test_learns_conjunction_and_second_rule_despite_label_noise():
    rng = np.random.default_rng(0)
    features = dict(zip(["x", "y", "z", "idle"], rng.random((4, 4_000))))
    is_bad = (features["x"] > 0.6) & (features["y"] <= 0.5) | (features["z"] > 0.95)
    rules = learn_decision_list(features, is_bad ^ (rng.random(4_000) < 0.02)).rules
    learned = [
        {(name, above, round(threshold, 1)) for name, above, threshold in r.conditions}
        for r in rules
    ]
    assert learned[0] == {("x", True, 0.6), ("y", False, 0.5)}
    assert rules[1].conditions[0][:2] == ("z", True)
    assert sum(rule.n_covered for rule in rules) == pytest.approx(
        is_bad.sum(), rel=0.02
    )


def test_learned_rules_reject_held_out_low_quality_texts(spark):
    rng = random.Random(1)
    # Deliberately corrupt half the texts: all caps, or words separated by symbols.
    transforms = [str, str, str.upper, lambda text: text.replace(" ", " | ")]
    docs = documents(
        spark, [transforms[n % 4](prose(rng, rng.randint(12, 80))) for n in range(240)]
    )
    labels = [(n, int(n % 4 < 2)) for n in range(160)] + [
        (None, 0),
        (200, None),
        (0, 1),
    ]
    labels_df = create_local_df(spark, labels, "doc_id long, quality int")
    rows = collect_by_doc_id(
        judge_quality(docs, fit_quality_rules(docs, labels_df, max_labelled_rows=150))
    )
    assert [row.kept for row in rows] == [n % 4 < 2 for n in range(240)]
    assert rows[202].rejected_by == "capital_share > 0.5"


def test_handles_duplicates_nulls_and_empty_input(spark):
    empty_df = documents(spark, [])
    rules = fit_quality_rules(
        empty_df, create_local_df(spark, [], "doc_id long, quality int")
    )
    assert rules.rules == () and judge_quality(empty_df, rules).count() == 0
    quality_df = judge_quality(
        create_docs_with_ids(spark, [(1, "a b"), (1, "a b"), (None, None)]), rules
    )
    assert [(row.doc_id, row.n_words) for row in collect_by_doc_id(quality_df)] == [
        (1, 2),
        (1, 2),
        (None, 0),
    ]


LABELLED_VALUES = st.lists(
    st.tuples(st.integers(0, 6), st.booleans()), min_size=1, max_size=25
)


@settings(deadline=None)
@given(LABELLED_VALUES, st.booleans())
def test_best_split_maximizes_gain(rows, above):
    column, is_bad = map(
        np.array, zip(*[(level / 7, bad) for level, bad in rows], (0.5, True))
    )

    def compute_gain(covered):
        n_bad = is_bad[covered].sum()
        return n_bad * math.log(n_bad / covered.sum() / is_bad.mean()) if n_bad else 0

    max_gain = max(compute_gain((column > threshold) == above) for threshold in column)
    split = _find_best_split("x", above, column, is_bad)
    assert (
        compute_gain(split[1].holds({"x": column})) if split else 0
    ) == pytest.approx(max_gain)


@settings(deadline=None)
@given(LABELLED_VALUES, LABELLED_VALUES)
def test_pruning_keeps_best_rule_prefix_on_validation_rows(rows, splits):
    conditions = [Condition("x", above, level + 0.5) for level, above in splits[:4]]

    def score_prefix(length):
        covered = (
            bad
            for x, bad in rows
            if all((x > n) == above for n, above in splits[:length])
        )
        return sum(1 if bad else -1 for bad in covered) if length else 0

    column, is_bad = map(np.array, zip(*rows))
    pruned_rule = _prune_rule(conditions, {"x": column}, is_bad, np.arange(len(rows)))
    assert (
        list(pruned_rule)
        == conditions[: max(range(len(conditions) + 1), key=score_prefix)]
    )


def test_counts_multi_megabyte_text_without_truncation(spark):
    [row] = judge_quality(documents(spark, [LONG_TEXT]), DecisionList(())).collect()
    assert (row.n_words, row.n_repeat_words, row.kept) == (750_000, 750_000, False)
