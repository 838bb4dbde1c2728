"""CRF word tagger: feature extraction and training on labelled spans."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewatch.llm.support.batches import (
    MEGABYTE,
    to_strings,
    map_text_batches,
    pieces,
    index_in_run,
    run_start_mask,
    splitmix64,
)
from forewatch.llm.support.letters import Words, segment_words
from forewatch.llm.support.seeded import bounded_sample, uniform_draw
from forewatch.llm.toxicity.crf import forward_backward, minimise_rprop
from forewatch.llm.toxicity.traits import (
    STEM_FEATURE,
    WHOLE_WORD_FEATURE,
    hash_word_features,
)
from forewatch.sources.scratch import materialize, scratch_scope

PASSAGE_WORDS = 12
MAX_PASSAGES = 24_000

_FEATURE_BITS = 20
_TRAINING_STEPS = 60


@dataclass(frozen=True)
class Tagger:
    """CRF parameters: hashed feature weights, emission bias and toxic-to-toxic coupling."""

    weights: np.ndarray
    bias: float
    coupling: float

    def toxic_probabilities(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability of being toxic, given its full text."""
        is_first = run_start_mask(words.text)
        emission = self.bias + _emission_scores(
            self.weights[_features(words)], words.form, is_first
        )
        return forward_backward(emission, self.coupling, is_first).word


def fit_tagger(
    labelled: DataFrame, max_passages: int = MAX_PASSAGES, ridge: float = 0.5
) -> Tagger:
    """Train a tagger on `text` and `spans` by maximising the conditional likelihood of the tags.

    A span is a struct of `start` and `end` code point offsets, and a word is toxic if it starts
    inside one. Null texts, spans and offsets are ignored. If there are no toxic words, the returned
    tagger never tags a word.

    Texts are split into passages of `PASSAGE_WORDS` words, and training uses a stratified sample of
    at most `max_passages`: one third with toxic words, one third hard negatives (clean passages
    that share a stem with a toxic word), and one third from the rest. Each passage is weighted by
    its inverse sampling probability.
    """
    labelled = labelled.select("text", "spans")
    stratum_size = max(max_passages // 3, 1)
    with scratch_scope(labelled.sparkSession):
        with_spans = labelled.filter(F.size("spans") > 0)
        toxic = _draw(
            _build_passages(with_spans, np.empty(0, np.uint64)).filter("tags > 0"),
            stratum_size,
        )
        if not toxic.num_rows:
            return Tagger(np.zeros(1 << _FEATURE_BITS, np.float32), -np.inf, 0.0)
        words, tags = _unpack_word_tags(toxic)
        stems = np.unique(
            hash_word_features(words.forms)[STEM_FEATURE, words.form[tags > 0]]
        )
        clean = _build_passages(labelled, stems).filter("tags = 0")
        strata = [
            _draw(clean.filter(F.col("alike") == has_stem), stratum_size)
            for has_stem in (True, False)
        ]
    return _fit_tagger(pa.concat_tables([toxic, *strata]), ridge)


def _fit_tagger(passages: pa.Table, ridge: float) -> Tagger:
    words, tags = _unpack_word_tags(passages)
    sample_weight = passages["weight"].to_numpy()[words.text]
    is_first = run_start_mask(words.text)
    pair_tags = tags * np.roll(tags, 1) * ~is_first
    active_features, features = np.unique(_features(words), return_inverse=True)
    n_forms = features.shape[1]

    def gradient(parameters: np.ndarray) -> np.ndarray:
        weights, (bias, coupling) = parameters[:-2], parameters[-2:]
        emission = bias + _emission_scores(weights[features], words.form, is_first)
        marginals = forward_backward(emission, coupling, is_first)
        error = sample_weight * (marginals.word - tags)
        form_grad = np.empty(features.shape)
        form_grad[:-2] = np.bincount(words.form, error, n_forms)
        form_grad[-2] = np.bincount(words.form, np.roll(error * ~is_first, -1), n_forms)
        form_grad[-1] = np.bincount(words.form, np.roll(error, 1) * ~is_first, n_forms)
        weight_grad = np.bincount(features.ravel(), form_grad.ravel()) + ridge * weights
        coupling_grad = (
            sample_weight * (marginals.pair - pair_tags)
        ).sum() + ridge * coupling
        return np.append(weight_grad, [error.sum(), coupling_grad])

    fitted = minimise_rprop(gradient, len(active_features) + 2, _TRAINING_STEPS)
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    weights[active_features] = fitted[:-2]
    return Tagger(weights, *fitted[-2:])


def _features(words: Words) -> np.ndarray:
    """Return feature indices per form: its own, then context features for the next and previous word."""
    hashes = hash_word_features(words.forms)
    context_hashes = [splitmix64(hashes[WHOLE_WORD_FEATURE] + side) for side in (1, 2)]
    return (np.vstack([hashes, *context_hashes]) >> (64 - _FEATURE_BITS)).view(np.int64)


def _emission_scores(
    weights: np.ndarray, form_ids: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Sum each word's feature weights; `weights` has the same layout as the `_features` output."""
    from_previous = np.roll(weights[-2].take(form_ids), 1) * ~is_first
    from_next = np.roll(weights[-1].take(form_ids) * ~is_first, -1)
    return (
        weights[:-2].sum(axis=0, dtype=float).take(form_ids) + from_previous + from_next
    )


def _build_passages(labelled: DataFrame, stems: np.ndarray) -> DataFrame:
    schema = "text string, tags long, alike boolean"
    return materialize(
        map_text_batches(labelled, partial(_split_into_passages, stems), schema)
    )


def _draw(passages: DataFrame, max_rows: int) -> pa.Table:
    """Sample at most `max_rows` distinct passages, weighted by inverse sampling probability."""
    distinct = materialize(passages.select("text", "tags").distinct())
    n_passages = distinct.count()
    sample = bounded_sample(
        distinct, max_rows, uniform_draw(0, "text", "tags"), n_passages
    )
    weighted = sample.withColumn("weight", F.lit(max(n_passages / max_rows, 1.0)))
    return weighted.toArrow().sort_by([("text", "ascending"), ("tags", "ascending")])


def _unpack_word_tags(passages: pa.Table) -> tuple[Words, np.ndarray]:
    words = segment_words(to_strings(passages["text"].combine_chunks()))
    return (
        words,
        passages["tags"].to_numpy()[words.text] >> index_in_run(words.text) & 1,
    )


def _split_into_passages(
    stems: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield passages with a `tags` bitmask and an `alike` flag, set if any word's stem is in `stems`."""
    for batch in batches:
        for chunk in pieces(batch["text"], 2 * MEGABYTE):
            texts = to_strings(batch["text"][chunk])
            words = segment_words(texts)
            position = index_in_run(words.text) % PASSAGE_WORDS
            first = np.flatnonzero(position == 0)
            last = np.flatnonzero(np.roll(position, -1) == 0)
            tag_bits = _span_mask(words, batch["spans"][chunk].to_pylist()) << position
            has_stem = np.isin(hash_word_features(words.forms)[STEM_FEATURE], stems)[
                words.form
            ]
            bounds = np.stack(
                [words.text[first], words.start[first], words.end[last]], axis=1
            )
            passages = [
                texts[text_id][start:end] for text_id, start, end in bounds.tolist()
            ]
            yield pa.record_batch(
                {
                    "text": pa.array(passages, pa.string()),
                    "tags": np.add.reduceat(tag_bits, first),
                    "alike": np.logical_or.reduceat(has_stem, first),
                }
            )


def _span_mask(words: Words, spans: list[list[dict] | None]) -> np.ndarray:
    """Return 1 for each word that starts inside a span of its text, and 0 otherwise."""
    word_keys = words.text << 32 | words.start
    mask = np.zeros(len(words.text), int)
    for text_id, text_spans in enumerate(spans):
        for span in filter(None, text_spans or ()):
            if None not in (bounds := (span["start"], span["end"])):
                low, high = np.searchsorted(
                    word_keys, (text_id << 32) + np.clip(bounds, 0, 1 << 31)
                )
                mask[low:high] = 1
    return mask
