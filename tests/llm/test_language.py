"""Tests for language identification, using synthetic languages."""

import random
import tracemalloc
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from forewatch.llm.language import fit_languages, identify_language, spans
from forewatch.llm.language.model import MAX_LANGUAGES, LanguageModel
from forewatch.llm.language.spans import viterbi_decode
from forewatch.sources.literal import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    prose,
    with_conflicting_columns,
)

SYLLABLES = {
    "ka": "ta ke mi no su ra",
    "br": "bre ton gwen ach ou ra",
    "ru": "да не ми ро",
}


def create_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    sizes = {"ka": 30, "br": 20, "ru": 10}
    rows = [
        (prose(rng, 40, SYLLABLES[lang]), lang)
        for lang in sizes
        for _ in range(sizes[lang])
    ]
    invalid_rows = [(None, "ka"), ("123", "digits"), ("bre ton", None)]
    return fit_languages(create_labelled_df(spark, rows + rows[:2] + invalid_rows))


def predict_languages(spark, model, texts):
    prediction = identify_language("text", model).alias("found")
    return [
        row.found
        for row in collect_by_doc_id(
            documents(spark, texts).select("doc_id", prediction)
        )
    ]


@pytest.mark.parametrize("n_stretches", [1, 37])
def test_viterbi_matches_brute_force(n_stretches):
    rng, penalty = np.random.default_rng(0), 1.5
    lengths = rng.integers(1, 7, 120)
    scores = rng.integers(-3, 1, (3, lengths.sum())).astype(np.float32)
    starts = np.cumsum(lengths) - lengths
    score_chunks = np.array_split(scores, n_stretches, axis=1)
    labels = viterbi_decode(
        score_chunks, np.isin(np.arange(lengths.sum()), starts), penalty
    )
    for start, length in zip(starts, lengths):

        def score_path(path):
            switches = sum(a != b for a, b in pairwise(path))
            return scores[path, start + np.arange(length)].sum() - penalty * switches

        assert score_path(labels[start : start + length]) == max(
            map(score_path, product(range(3), repeat=length))
        )


def test_identifies_held_out_texts(spark, model):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 20
    results = predict_languages(
        spark, model, [prose(rng, 8, SYLLABLES[lang]).upper() for lang in languages]
    )
    assert model.languages == ("ka", "br", "ru")
    assert [result.lang for result in results] == languages
    assert min(result.score for result in results) > 0.99


def test_splits_mixed_text_into_spans_ignoring_single_loanword(spark, model):
    parts = {
        "ka": "take mino breton suta keke nomi tasu mike",
        "br": "gwenach " * 5 + "breton",
    }
    parts["ru"] = "да"
    text = "\U0001f600 " + ", ".join(parts.values())
    [result] = predict_languages(spark, model, [text])
    assert [(span.lang, text[span.start : span.end]) for span in result.spans] == list(
        parts.items()
    )
    assert (result.lang, result.score) == ("br", pytest.approx(41 / 77))


def test_handles_edge_case_texts(spark, model):
    *results, greek = predict_languages(spark, model, [*EDGE_CASE_TEXTS, "αβ γ"])
    for text, result in zip(EDGE_CASE_TEXTS, results):
        if any(map(str.isalpha, text or "")):
            assert result.lang in ("ka", "br") and 0 < result.score <= 1
        else:
            assert tuple(result) == ("und", 0, [])
    assert results[-1].spans[-1].end == len(EDGE_CASE_TEXTS[-1]) - 1
    assert (greek.lang, greek.score) == ("ka", pytest.approx(1 / 3))
    assert predict_languages(spark, model, []) == []


def test_results_are_independent_of_scoring_chunk_size(model, monkeypatch):
    rng = random.Random(2)
    parts = [
        prose(rng, rng.randint(1, 30), SYLLABLES[lang]) for lang in list(SYLLABLES) * 9
    ]
    texts = pa.array(
        [" ".join(rng.sample(parts, 6)) for _ in range(5)] + ["", "take" * 50]
    )
    unchunked = spans._identify_languages(model, 10.0, texts).to_pylist()
    monkeypatch.setattr(spans, "_SCORES_AT_ONCE", 3 * 7)
    monkeypatch.setattr("forewatch.llm.language.model._GRAM_SCORES_AT_ONCE", 3 * 11)
    chunked = spans._identify_languages(model, 10.0, texts).to_pylist()
    assert chunked == [
        result | {"score": pytest.approx(result["score"])} for result in unchunked
    ]


def test_memory_is_bounded_for_long_text_and_many_languages(model):
    large_model = LanguageModel(
        model.languages * 40, np.tile(model.gram_scores, 40), np.tile(model.writes, 40)
    )
    text = f"{LONG_TEXT} {'take' * 100_000}"
    tracemalloc.start()
    [result] = spans._identify_languages(
        large_model, 10.0, pa.array([text])
    ).to_pylist()
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert result["spans"][-1]["end"] == len(text)
    # The full word-by-language score matrix alone would take 360 MB.
    assert peak < 250e6


def test_rejects_too_many_languages(spark):
    rows = [("take", str(i)) for i in range(MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="more than 256 languages"):
        fit_languages(create_labelled_df(spark, rows))


def test_empty_training_set_predicts_undetermined(spark):
    assert (
        predict_languages(
            spark, fit_languages(create_labelled_df(spark, [])), ["take"]
        )[0].lang
        == "und"
    )
