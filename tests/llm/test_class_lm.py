"""Tests for the class-based language model, checked against brute-force counts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from forewatch.llm.class_lm import fit_class_model, score_texts
from forewatch.llm.class_lm.exchange import exchange_gains, log_likelihood
from forewatch.llm.class_lm.model import UNKNOWN_MASS
from forewatch.llm.support import tallies
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    create_docs_with_ids,
    collect_by_doc_id,
    split_words,
)

WORD_CLASSES = [
    ["the", "a", "one"],
    ["cat", "dog", "hen", "fox"],
    ["runs", "sits", "eats"],
]


def generate_sentences(rng, count):
    return " ".join(rng.choice(words) for _ in range(count) for words in WORD_CLASSES)


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    return (
        [generate_sentences(rng, 8) for _ in range(60)]
        + EDGE_CASE_TEXTS[:-1]
        + ["one  two"]
    )


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_class_model(
        documents(spark, training), n_classes=6, sweeps=10, ending_units=4
    )


def test_exchange_gains_match_log_likelihood_deltas():
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 9, 400)
    classes = rng.integers(0, 4, 9)
    bigrams = np.zeros((9, 9))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)

    def count_class_bigrams(assignments):
        return np.eye(4)[assignments].T @ bigrams @ np.eye(4)[assignments]

    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    one_hot = np.eye(4)[classes]
    contexts = off_diagonal @ one_hot, off_diagonal.T @ one_hot, bigrams.diagonal()
    for unit, gains in enumerate(
        exchange_gains(count_class_bigrams(classes), classes, *contexts)
    ):
        expected = [
            log_likelihood(
                count_class_bigrams(np.where(np.arange(9) == unit, c, classes))
            )
            for c in range(4)
        ]
        assert gains - gains[0] == pytest.approx(np.array(expected) - expected[0])


def test_different_parts_of_speech_get_different_classes(model):
    class_sets = [set(model.word_classes.of(pa.array(words))) for words in WORD_CLASSES]
    assert len(set.union(*class_sets)) == sum(map(len, class_sets))
    assert model.word_classes.transitions().sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize("broadcast_words", [0, 1_000], ids=["joined", "broadcast"])
def test_scores_match_brute_force_counts(spark, model, training, broadcast_words):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    texts += ["The cat runs a dog sits", "runs cat the sits dog a", "new words only"]
    actual = collect_by_doc_id(
        score_texts(documents(spark, texts), model, broadcast_words)
    )

    counts = Counter(token for text in training for token in [*split_words(text), ""])
    classes = model.word_classes
    total = counts.total() + 0.5 * (len(counts) + 1)
    assert model.n_tokens == counts.total()
    for text, row in zip(texts, actual):
        tokens = [*split_words(text), ""]
        freqs = np.array([counts[token] for token in tokens])
        class_ids = classes.of(pa.array(tokens))
        mass = np.where(freqs > 0, freqs - classes.discounts()[class_ids], UNKNOWN_MASS)
        probs = (
            classes.transitions()[np.roll(class_ids, 1), class_ids]
            * mass
            / classes.class_mass()[class_ids]
        )
        assert (row.n_tokens, row.n_known) == (len(tokens), (freqs > 0).sum())
        assert row.base_score == pytest.approx(np.log10((freqs + 0.5) / total).sum())
        assert row.score == pytest.approx(np.log10(probs).sum())
    ordered, shuffled, unknown = actual[-3:]
    assert ordered.score > ordered.base_score
    assert ordered.perplexity < 10 < min(shuffled.perplexity, unknown.perplexity)


def test_frequent_words_in_large_vocabulary_are_clustered_by_own_context(spark):
    # The subjects and objects are the rarest of over 17,000 words and all share the same suffix.
    subjects, objects = ([f"{prefix}{n}ing" for n in range(10)] for prefix in "so")
    filler = " ".join(f"w{n}" for n in range(17_000))
    phrases = [f"the {a} takes some {b} away" for a, b in zip(subjects, objects)]
    classes = fit_class_model(
        documents(spark, [filler] * 21 + phrases * 20)
    ).word_classes
    assert len(set(classes.of(pa.array(subjects + objects)))) > 1
    assert classes.n_placed == len({"", *split_words(" ".join([filler, *phrases]))})


def test_join_and_broadcast_assign_same_classes(spark, training):
    docs_df = documents(spark, training)
    join_model, broadcast_model = (
        fit_class_model(docs_df, 6, sweeps=3, ending_units=4, broadcast_words=n)
        for n in (4, 1_000)
    )
    assert sorted(join_model.counts.collect()) == sorted(
        broadcast_model.counts.collect()
    )

    tokens = [token for text in training for token in [*split_words(text), ""]]
    class_ids = join_model.word_classes.of(pa.array(tokens))
    class_bigrams = np.zeros((6, 6))
    np.add.at(class_bigrams, (np.roll(class_ids, 1), class_ids), 1)
    assert np.array_equal(join_model.word_classes.pairs, class_bigrams)


def test_fan_out_limit_does_not_change_model(spark, training, monkeypatch):
    docs_df = documents(spark, training)
    expected = fit_class_model(docs_df, 6, sweeps=1, ending_units=4)
    monkeypatch.setattr(tallies, "MAX_FAN_OUT", 3)
    actual = fit_class_model(docs_df, 6, sweeps=1, ending_units=4)
    assert np.array_equal(actual.word_classes.pairs, expected.word_classes.pairs)
    assert sorted(actual.counts.collect()) == sorted(expected.counts.collect())


def test_rows_with_null_or_duplicate_ids_are_scored_separately(spark, model):
    rows = [(1, "new one"), (1, "new one"), (1, "new"), (None, "new one")]
    actual = score_texts(create_docs_with_ids(spark, rows), model).collect()
    assert sorted((row.n_tokens, row.n_known) for row in actual) == [
        (2, 1),
        (3, 2),
        (3, 2),
        (3, 2),
    ]


def test_handles_empty_input(spark):
    model = fit_class_model(documents(spark, []), sweeps=1)
    assert score_texts(documents(spark, []), model).count() == 0
    [row] = score_texts(documents(spark, ["two words"]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert -math.inf < row.score < 0
