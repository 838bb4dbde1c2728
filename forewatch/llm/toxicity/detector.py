"""Convert the tagger's marginals into document toxicity scores and toxic spans."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from forewatch.functions.arrow import to_matrix, to_list_array
from forewatch.llm.support.batches import (
    to_strings,
    group_into_lists,
    run_start_mask,
    to_struct_array,
    make_text_udf,
)
from forewatch.llm.support.letters import Words, segment_words
from forewatch.llm.support.seeded import sample_labelled_texts
from forewatch.llm.toxicity.crf import minimise_rprop
from forewatch.llm.toxicity.cues import mark_toxic_words
from forewatch.llm.toxicity.tagger import MAX_PASSAGES, Tagger, fit_tagger
from forewatch.sources.scratch import materialize, scratch_scope

_RESULT_TYPE = (
    "struct<score:double, spans:array<struct<start:int, end:int, probability:double>>>"
)
_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """A word tagger plus logistic regression weights that score a document from its marginals.

    The document features are an intercept, the log odds of the maximum marginal, and log1p of the
    expected number of toxic words, both in total and per hundred words. With the default weights,
    the score is the maximum marginal.
    """

    tagger: Tagger
    summary_weights: tuple[float, ...] = (0.0, 1.0, 0.0, 0.0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_labelled_rows: int = 40_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_passages: int = MAX_PASSAGES,
) -> ToxicityModel:
    """Train a toxicity model from binary document-level labels.

    At most `max_labelled_rows` labels are sampled by id hash. Word labels are derived from them,
    the tagger is trained on at most `max_passages` passages, and the document scorer is fitted to
    the document labels. Examples are deduplicated; null texts, ids and labels are ignored, as are
    other columns. If no word is associated with the toxic documents, for example because there are
    none, all texts score about 0.
    """
    sample = sample_labelled_texts(
        docs, labels, label_column, max_labelled_rows, id_column, text_column
    )
    with scratch_scope(docs.sparkSession):
        examples = materialize(sample.dropna().distinct())
        # Materialize so that labelling and passage splitting don't need two Python workers per task.
        tagger = fit_tagger(materialize(mark_toxic_words(examples)), max_passages)
        if not tagger.weights.any():
            return ToxicityModel(tagger)
        features_col = make_text_udf(
            partial(_document_feature_lists, tagger), "array<double>"
        )("text")
        table = examples.select(features_col.alias("summary"), "label").toArrow()

    n_features = len(ToxicityModel.summary_weights)
    features, targets = (
        to_matrix(table["summary"].combine_chunks(), n_features),
        table["label"].to_numpy(),
    )
    order = np.lexsort((targets, *features.T))
    features, targets = features[order], targets[order]
    weights = minimise_rprop(
        lambda w: features.T @ (_sigmoid(features @ w) - targets) + w,
        n_features,
        steps=300,
    )
    return ToxicityModel(tagger, tuple(weights.tolist()))


def detect_toxicity(
    text: Column | str, model: ToxicityModel, threshold: float = 0.5
) -> Column:
    """Return a struct column with the text's toxicity `score` in [0, 1] and its toxic `spans`.

    A span is a run of words with marginals of at least `threshold`. It covers code points
    [`start`, `end`), and its `probability` is the maximum marginal in the run. Null texts and texts
    without words score 0 and have no spans. Texts are never truncated.
    """
    return make_text_udf(partial(_detect_toxicity, model, threshold), _RESULT_TYPE)(
        text
    )


def _detect_toxicity(
    model: ToxicityModel, threshold: float, texts: pa.Array
) -> pa.Array:
    words = segment_words(to_strings(texts))
    probs = model.tagger.toxic_probabilities(words)
    score = _sigmoid(
        (_document_features(words, probs, len(texts)) * model.summary_weights).sum(
            axis=1
        )
    )
    has_words = np.bincount(words.text, minlength=len(texts)) > 0

    is_run_start = run_start_mask(words.text) | run_start_mask(probs >= threshold)
    first, last = np.flatnonzero(is_run_start), np.flatnonzero(
        np.roll(is_run_start, -1)
    )
    max_prob = np.maximum.reduceat(probs, first)
    first, last, max_prob = (
        values[max_prob >= threshold] for values in (first, last, max_prob)
    )
    spans = to_struct_array(
        start=words.start[first], end=words.end[last], probability=max_prob
    )
    return to_struct_array(
        score=np.where(has_words, score, 0.0),
        spans=group_into_lists(spans, words.text[first], len(texts)),
    )


def _document_feature_lists(tagger: Tagger, texts: pa.Array) -> pa.Array:
    words = segment_words(to_strings(texts))
    features = _document_features(words, tagger.toxic_probabilities(words), len(texts))
    return to_list_array(pa.array(features.ravel()), features.shape[1])


def _document_features(words: Words, probs: np.ndarray, n_texts: int) -> np.ndarray:
    max_prob = np.full(n_texts, _MIN_PROBABILITY)
    np.maximum.at(max_prob, words.text, np.minimum(probs, 1 - _MIN_PROBABILITY))
    expected_count = np.bincount(words.text, probs, n_texts)
    per_hundred = (
        100 * expected_count / np.maximum(np.bincount(words.text, minlength=n_texts), 1)
    )
    columns = (
        np.log(max_prob / (1 - max_prob)),
        np.log1p(expected_count),
        np.log1p(per_hundred),
    )
    return np.stack([np.ones(n_texts), *columns], axis=1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
