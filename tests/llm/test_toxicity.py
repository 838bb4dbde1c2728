"""Tests for toxicity tagging. All insults are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from forewatch.llm.toxicity import (
    ToxicityModel,
    detect_toxicity,
    fit_tagger,
    fit_toxicity,
)
from forewatch.llm.toxicity.crf import forward_backward
from forewatch.sources.literal import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_by_doc_id, prose

INSULTS = ["grobnik", "zwergle", "quagmo"]


def predict_toxicity(spark, model, texts):
    prediction = detect_toxicity("text", model).alias("found")
    return [
        row.found
        for row in collect_by_doc_id(
            documents(spark, texts).select("doc_id", prediction)
        )
    ]


def generate_comment(rng, is_toxic):
    return f"{prose(rng, 20)} {rng.choice(INSULTS) if is_toxic else 'dune'} {prose(rng, 15)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(n, int(n % 6 == 0)) for n in range(300)]
    texts = [generate_comment(rng, toxic) for _, toxic in labels]
    edge_case_labels = [
        (None, 1),
        (300, 1),
        (301, None),
        (302, -1),
        (999, 1),
        labels[0],
    ]
    labels_df = create_local_df(
        spark, labels + edge_case_labels, "doc_id long, toxic int"
    )
    return fit_toxicity(
        documents(spark, texts + EDGE_CASE_TEXTS), labels_df, max_labelled_rows=280
    )


def test_crf_marginals_match_brute_force():
    rng, coupling = np.random.default_rng(0), 1.3
    lengths = rng.integers(1, 8, 90)
    emission = rng.normal(0, 2, lengths.sum())
    starts = np.cumsum(lengths) - lengths
    marginals = forward_backward(
        emission, coupling, np.isin(np.arange(len(emission)), starts)
    )
    for text_slice in map(slice, starts, starts + lengths):
        tags = np.array(
            list(product([0, 1], repeat=text_slice.stop - text_slice.start))
        )
        pairs = tags[:, 1:] * tags[:, :-1]
        weights = np.exp(tags @ emission[text_slice] + coupling * pairs.sum(axis=1))
        assert marginals.word[text_slice] == pytest.approx(
            weights @ tags / weights.sum()
        )
        assert marginals.pair[text_slice] == pytest.approx(
            [0, *(weights @ pairs / weights.sum())]
        )


def test_classifies_held_out_documents(spark, model):
    rng = random.Random(1)
    labels = [n % 2 == 0 for n in range(60)]
    texts = [generate_comment(rng, toxic) for toxic in labels]
    results = predict_toxicity(spark, model, texts)
    assert [result.score >= 0.5 for result in results] == labels
    for text, result, toxic in zip(texts, results, labels):
        assert [text[span.start : span.end] in INSULTS for span in result.spans] == [
            True
        ] * toxic


def test_long_text_causes_no_false_positive_or_negative(spark, model):
    long_text = prose(random.Random(2), 500_000)
    clean, toxic = predict_toxicity(spark, model, [long_text, f"{long_text} GROBNIK!"])
    assert clean.score < 0.5 <= toxic.score
    assert [span.start for span in toxic.spans] == [len(long_text) + 1]


def test_learns_multi_word_insults_from_labelled_spans(spark):
    rng = random.Random(3)
    rows = [(None, None), ("ta", [None, (None, 1)])]
    for _ in range(60):
        prefix = prose(rng, 4)
        rows.append(
            (f"{prefix} mud head {prose(rng, 4)}", [(len(prefix), len(prefix) + 9)])
        )
        rows.append((f"{prefix} mud {prose(rng, 2)} head {prose(rng, 2)}", []))
    tagger = fit_tagger(
        create_local_df(
            spark, rows, "text string, spans array<struct<start:int, end:int>>"
        )
    )
    adjacent, separated = predict_toxicity(
        spark, ToxicityModel(tagger), ["ta mud head ke", "mud ta ke head"]
    )
    assert tagger.coupling > 0
    assert [span[:2] for span in adjacent.spans] == [(3, 11)] and not separated.spans


def test_edge_case_texts_are_not_toxic(spark, model):
    results = predict_toxicity(spark, model, EDGE_CASE_TEXTS)
    assert [result.score for result in results[:4]] == [0] * 4
    assert all(result.score < 0.5 and not result.spans for result in results)
    assert predict_toxicity(spark, model, []) == []


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 1)]], ids=["none", "uninformative"]
)
def test_predicts_non_toxic_without_informative_labels(spark, labels):
    model = fit_toxicity(
        documents(spark, ["ta", "?"]),
        create_local_df(spark, labels, "doc_id long, toxic int"),
    )
    assert predict_toxicity(spark, model, ["grobnik"])[0].score < 1e-5
