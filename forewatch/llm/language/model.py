"""Language identification model based on per-language scripts and character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewatch.llm.support.batches import (
    MEGABYTE,
    to_strings,
    map_text_batches,
    pieces,
    concat_ranges,
    splitmix64,
)
from forewatch.llm.support.letters import OTHER_SCRIPT, WordForms, segment_words

# The model takes about 0.5 MB per language, regardless of corpus size.
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 17
_NULL_NGRAM = 1 << _NGRAM_HASH_BITS
_SCRIPT_FEATURE_OFFSET = _NULL_NGRAM + 1
_N_FEATURES = _SCRIPT_FEATURE_OFFSET + OTHER_SCRIPT + 1
_GRAM_SCORES_AT_ONCE = 1 << 23
# Smoothing: probability mass spread uniformly over each language's n-grams to cover unseen ones.
_UNSEEN_MASS = 0.01
# Maximum n-gram penalty, in nats, that one word (such as a proper name) can give a language.
_MAX_WORD_EVIDENCE = 6.0


@dataclass(frozen=True)
class LanguageModel:
    """Languages (most frequent first), n-gram log probabilities and a script-by-language mask."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    writes: np.ndarray

    def word_scores(self, forms: WordForms) -> np.ndarray:
        """Return log likelihoods by word form and language, relative to each form's best language.

        A language that does not use the form's script scores negative infinity. A form in a script
        that no language uses is uninformative, so all its scores are 0.
        """
        ngrams, starts = _hash_ngrams(forms)
        scores = np.zeros((len(starts), len(self.languages)), np.float32)
        chunk_size = _GRAM_SCORES_AT_ONCE // len(self.languages)
        for begin in range(0, len(ngrams[0]), chunk_size):
            end = begin + chunk_size
            position_scores = sum(
                self.gram_scores.take(buckets[begin:end], axis=0) for buckets in ngrams
            )
            form_slice = slice(
                np.searchsorted(starts, begin, "right") - 1,
                np.searchsorted(starts, end),
            )
            scores[form_slice] += np.add.reduceat(
                position_scores, np.maximum(starts[form_slice] - begin, 0), axis=0
            )
        # Each letter is covered by n-grams of every length, so rescale to avoid overcounting.
        scores /= _MAX_NGRAM_LENGTH
        is_candidate = self.writes[forms.script]
        best_scores = np.where(is_candidate, scores, -np.inf).max(axis=1, keepdims=True)
        relative_scores = np.where(
            is_candidate, np.maximum(scores - best_scores, -_MAX_WORD_EVIDENCE), -np.inf
        )
        return np.where(np.isfinite(best_scores), relative_scores, 0)


def fit_languages(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    min_script_share: float = 0.02,
) -> LanguageModel:
    """Fit a model by counting the n-grams and scripts of all labelled texts in a single pass.

    A language is a candidate for each script that covers at least `min_script_share` of its words.
    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    If no row is usable, the model has no languages. More than `MAX_LANGUAGES` distinct labels raise
    a ValueError. Texts are never truncated, and other columns are ignored regardless of name.
    """
    language = F.col(language_column).cast("string").alias("language")
    labelled = docs.select(language, F.col(text_column).alias("text")).dropna(
        subset="language"
    )
    if labelled.select("language").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{language_column} holds more than {MAX_LANGUAGES} languages")
    partial_counts = map_text_batches(
        labelled, _count_features, "language string, cell long, n long"
    )
    totals = (
        partial_counts.groupBy("language", "cell").agg(F.sum("n").alias("n")).toArrow()
    )

    encoded = totals["language"].combine_chunks().dictionary_encode()
    names = encoded.dictionary.to_pylist()
    counts = np.zeros((_N_FEATURES, len(names)))
    counts[totals["cell"].to_numpy(), encoded.indices.to_numpy()] = totals[
        "n"
    ].to_numpy()
    n_words = counts[_SCRIPT_FEATURE_OFFSET:].sum(axis=0)
    order = sorted(range(len(names)), key=lambda i: (-n_words[i], names[i]))
    ngram_counts = counts[:_NULL_NGRAM, order]
    script_counts = counts[_SCRIPT_FEATURE_OFFSET:, order]

    scores = np.zeros((_NULL_NGRAM + 1, len(names)), np.float32)
    scores[:-1] = np.log(
        (1 - _UNSEEN_MASS) * ngram_counts / ngram_counts.sum(axis=0)
        + _UNSEEN_MASS / _NULL_NGRAM
    )
    uses_script = script_counts >= np.maximum(min_script_share * n_words[order], 1)
    return LanguageModel(tuple(names[i] for i in order), scores, uses_script)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams and words per script for each language within one partition."""
    totals = defaultdict(lambda: np.zeros(_N_FEATURES))
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            counts = totals[language.as_py()]
            for text_slice in pieces(texts, 4 * MEGABYTE):
                words = segment_words(to_strings(texts[text_slice]))
                forms = words.forms
                form_counts = np.bincount(
                    words.form, minlength=len(forms.start)
                ).astype(float)
                counts[_SCRIPT_FEATURE_OFFSET:] += np.bincount(
                    forms.script, form_counts, OTHER_SCRIPT + 1
                )
                position_weights = np.repeat(form_counts, forms.length + 2)
                counts += sum(
                    np.bincount(features, position_weights, _N_FEATURES)
                    for features in _hash_ngrams(forms)[0]
                )
    for language, counts in totals.items():
        features = np.flatnonzero(counts)
        names = pa.repeat(language, len(features))
        yield pa.record_batch(
            {"language": names, "cell": features, "n": counts[features].astype(int)}
        )


def _hash_ngrams(forms: WordForms) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram hashes by length and start position, and each word form's start offset.

    A form has one position per letter, plus a boundary position on either side.
    """
    widths = forms.length + 2
    starts = np.cumsum(widths) - widths
    n_positions = int(widths.sum())
    padded = np.full(n_positions + _MAX_NGRAM_LENGTH, ord(" "), np.uint64)
    padded[concat_ranges(starts + 1, forms.length)] = forms.letters
    remaining = np.repeat(starts + widths, widths) - np.arange(n_positions)

    ngrams = []
    hashes = np.zeros(n_positions, np.uint64)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = splitmix64(hashes + padded[offset : offset + n_positions])
        ngrams.append(
            np.where(
                remaining > offset,
                (hashes >> (64 - _NGRAM_HASH_BITS)).view(np.int64),
                _NULL_NGRAM,
            )
        )
    return ngrams, starts
