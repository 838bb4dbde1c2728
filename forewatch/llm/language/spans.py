"""Label each word with a language using Viterbi decoding, and aggregate the labels into spans."""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from forewatch.llm.language.model import LanguageModel
from forewatch.llm.support.batches import (
    MEGABYTE,
    to_strings,
    group_into_lists,
    run_start_mask,
    to_struct_array,
    make_text_udf,
)
from forewatch.llm.support.letters import segment_words
from forewatch.llm.support.recurrence import scan_recurrence

UNDETERMINED = "und"

_SCORES_AT_ONCE = 1 << 21
_RESULT = "struct<lang:string, score:double, spans:array<struct<start:int, end:int, lang:string>>>"


def identify_language(
    text: Column | str, model: LanguageModel, switch_penalty: float = 10.0
) -> Column:
    """Return a struct with the text's main language `lang`, a `score` from 0 to 1, and `spans`.

    Words are labelled to maximise their total score, minus `switch_penalty` (in nats) for each
    language switch. A span is a run of words in one language, covering code points [`start`,
    `end`). Its weight is its letter count times the probability of its language given all its
    words. The main language has the highest total weight, with ties going to the one with more
    training words, and the score is that weight divided by the total letter count.

    A text that is null or has no letters is `und`, with score 0 and no spans, as is every text if
    the model has no languages. A text in a script that no language uses gets the most frequent
    language, with a score of 1 / number of languages. Texts are never truncated. Words are scored
    in chunks, so memory does not scale with text length times the number of languages.
    """
    max_batch_bytes = 8 * MEGABYTE // max(len(model.languages), 4)
    return make_text_udf(
        partial(_identify_languages, model, switch_penalty), _RESULT, max_batch_bytes
    )(text)


def viterbi_decode(
    score_chunks: Iterable[np.ndarray], first: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best label for each word, given consecutive (label, word) score matrices.

    `first` marks the first word of each text. Ties keep the current label if possible, otherwise
    the lowest label wins. Processed chunks retain only one bit per label and word for backtracking.
    """

    def forward(
        previous: np.ndarray, score: np.ndarray, restart: np.ndarray
    ) -> np.ndarray:
        path_scores = np.where(restart, 0, np.maximum(previous, -penalty)) + score
        return path_scores - path_scores.max(axis=0)

    def backward(
        next_label: np.ndarray, keeps_label: np.ndarray, best_label: np.ndarray
    ) -> np.ndarray:
        return np.where(
            np.take_along_axis(keeps_label, next_label[None], axis=0)[0],
            next_label,
            best_label,
        )

    has_next_word = ~np.roll(first, -1)
    backpointers = []
    carry = 0
    for word_slice, scores in _iter_with_slices(score_chunks):
        initial = np.zeros(len(scores), scores.dtype) + carry
        relative_scores = scan_recurrence(forward, initial, scores, first[word_slice])
        can_keep_label = (relative_scores >= -penalty) & has_next_word[word_slice]
        backpointers.append(
            (np.packbits(can_keep_label, axis=1), relative_scores.argmax(axis=0))
        )
        carry = relative_scores[:, -1]

    labels = [np.zeros(1, int)]
    for bits, best_labels in reversed(backpointers):
        can_keep_label = np.unpackbits(bits, axis=1, count=len(best_labels)).view(bool)
        labels.append(
            scan_recurrence(
                backward,
                np.array(labels[-1][-1]),
                can_keep_label[:, ::-1],
                best_labels[::-1],
            )
        )
    return np.concatenate(labels[1:])[::-1]


def _iter_with_slices(
    score_chunks: Iterable[np.ndarray],
) -> Iterator[tuple[slice, np.ndarray]]:
    stop = 0
    for scores in score_chunks:
        start, stop = stop, stop + scores.shape[1]
        yield slice(start, stop), scores


def _span_confidences(
    score_chunks: Iterable[np.ndarray], labels: np.ndarray, is_span_start: np.ndarray
) -> np.ndarray:
    """Return the posterior probability of each span's label given all its words."""
    is_span_end = np.roll(is_span_start, -1)
    confidences = []
    carry = 0
    for word_slice, scores in _iter_with_slices(score_chunks):
        span_starts = np.flatnonzero(np.append(True, is_span_start[word_slice][1:]))
        span_scores = np.add.reduceat(scores, span_starts, axis=1, dtype=float)
        span_scores[:, 0] += carry
        complete, incomplete = np.hsplit(span_scores, [is_span_end[word_slice].sum()])
        label_scores = complete[
            labels[word_slice][is_span_end[word_slice]], np.arange(complete.shape[1])
        ]
        confidences.append(np.exp(label_scores - np.logaddexp.reduce(complete, axis=0)))
        carry = incomplete.sum(axis=1)
    return np.concatenate(confidences)


def _identify_languages(
    model: LanguageModel, penalty: float, texts: pa.Array
) -> pa.Array:
    n_texts = len(texts)
    n_languages = len(model.languages)
    words = segment_words(to_strings(texts))
    if not n_languages or not len(words.form):
        return pa.array([{"lang": UNDETERMINED, "score": 0.0, "spans": []}] * n_texts)
    chunk_starts = range(0, len(words.form), max(_SCORES_AT_ONCE // n_languages, 1))

    # Only very long texts need several chunks, and those are rescored rather than kept in memory.
    @lru_cache(maxsize=1)
    def score_chunk(start: int) -> np.ndarray:
        forms, form_indices = words.forms.used_by(
            words.form[start : start + chunk_starts.step]
        )
        return np.ascontiguousarray(model.word_scores(forms).T).take(
            form_indices, axis=1
        )

    is_text_start = run_start_mask(words.text)
    labels = viterbi_decode(map(score_chunk, chunk_starts), is_text_start, penalty)
    is_span_start = is_text_start | run_start_mask(labels)
    confidences = _span_confidences(
        map(score_chunk, chunk_starts), labels, is_span_start
    )

    first_words = np.flatnonzero(is_span_start)
    last_words = np.append(first_words[1:], len(labels)) - 1
    text_indices = words.text[first_words]
    span_labels = labels[first_words]
    letter_counts = np.add.reduceat(words.end - words.start, first_words)

    language_weights = np.zeros((n_texts, n_languages))
    np.add.at(
        language_weights, (text_indices, span_labels), letter_counts * confidences
    )
    total_letters = np.bincount(text_indices, letter_counts, n_texts)
    names = pa.array([*model.languages, UNDETERMINED])
    spans = to_struct_array(
        start=words.start[first_words],
        end=words.end[last_words],
        lang=names.take(span_labels),
    )
    return to_struct_array(
        lang=names.take(
            np.where(total_letters > 0, language_weights.argmax(axis=1), n_languages)
        ),
        score=np.minimum(
            language_weights.max(axis=1) / np.maximum(total_letters, 1), 1
        ),
        spans=group_into_lists(spans, text_indices, n_texts),
    )
