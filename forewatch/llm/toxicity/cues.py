"""Weak supervision: derive word labels from document labels when no spans are annotated."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewatch.llm.support.batches import (
    MEGABYTE,
    to_strings,
    group_into_lists,
    map_text_batches,
    pieces,
    index_in_run,
    run_start_mask,
    to_struct_array,
    make_text_udf,
)
from forewatch.llm.support.letters import Words, segment_words
from forewatch.llm.toxicity.traits import hash_word_features

# Minimum log-likelihood ratio, relative to the base toxicity rate, for a candidate feature.
_MIN_STRENGTH = 6.0
_VOTES_PER_DOCUMENT = 3
# A cue is a feature hash with its low bits dropped, leaving room to pack in a text index.
_TEXT_INDEX_BITS = 16


def mark_toxic_words(examples: DataFrame) -> DataFrame:
    """Add `spans`, the words that explain each label, to a bounded sample of `text` and `label`.

    A feature is a candidate if documents containing it are toxic far more often than others. Each
    toxic document then votes for its strongest few candidates, which filters out words that merely
    co-occur with toxic ones. In toxic documents, every word with a selected feature is marked.
    """
    candidates, strengths = _find_candidate_features(examples)
    votes = make_text_udf(
        partial(_vote_for_features, candidates, strengths), "array<long>"
    )("text")
    selected = examples.filter("label").select(F.explode(votes).alias("cue")).distinct()
    cues = selected.toArrow()["cue"].to_numpy()
    spans_udf = make_text_udf(
        partial(_find_cue_spans, cues), "array<struct<start:int, end:int>>"
    )
    return examples.withColumn(
        "spans", spans_udf(F.when(F.col("label"), F.col("text")))
    )


def _find_candidate_features(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted candidate feature hashes and their log-likelihood ratios."""
    n_documents, n_toxic = examples.agg(F.count("*"), F.count_if("label")).first()
    base_rate = (n_toxic + 0.5) / (n_documents + 1)
    counts = map_text_batches(
        examples, _count_document_frequencies, "cue long, toxic long, clean long"
    )
    totals = counts.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    precision = toxic / (toxic + clean)
    clean_term = F.zeroifnull(clean * F.log((1 - precision) / (1 - base_rate)))
    strength = toxic * F.log(precision / base_rate) + clean_term
    candidates = totals.filter(
        (precision > (1 + base_rate) / 2) & (strength >= _MIN_STRENGTH)
    )
    table = (
        candidates.select("cue", strength.alias("strength")).toArrow().sort_by("cue")
    )
    return table["cue"].to_numpy(), table["strength"].to_numpy()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents containing each feature, per chunk of texts."""
    for batch in batches:
        for chunk in pieces(batch["text"], 2 * MEGABYTE):
            words = segment_words(to_strings(batch["text"][chunk]))
            text_ids, form_ids = _distinct_text_form_pairs(words)
            keys = np.sort(
                (_cue_hashes(words)[:, form_ids] << _TEXT_INDEX_BITS | text_ids).ravel()
            )
            keys = keys[run_start_mask(keys)]
            cues, text_ids = np.divmod(keys, 1 << _TEXT_INDEX_BITS)
            run_starts = np.flatnonzero(run_start_mask(cues))
            labels = batch["label"][chunk].to_numpy(zero_copy_only=False)
            n_toxic = np.add.reduceat(labels[text_ids], run_starts, dtype=int)
            n_clean = np.diff(run_starts, append=len(cues)) - n_toxic
            yield pa.record_batch(
                {"cue": cues[run_starts], "toxic": n_toxic, "clean": n_clean}
            )


def _vote_for_features(
    suspects: np.ndarray, strengths: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Return the best candidate feature of each of a text's top-scoring words.

    A word only votes if its strength is more than half the maximum in its text.
    """
    words = segment_words(to_strings(texts))
    cues = _cue_hashes(words)
    indices = np.searchsorted(suspects, cues)
    by_feature = np.where(
        np.append(suspects, -1)[indices] == cues, np.append(strengths, 0)[indices], 0
    )
    strength = by_feature.max(axis=0)
    best_cue = cues[by_feature.argmax(axis=0), np.arange(len(strength))]

    text_ids, form_ids = _distinct_text_form_pairs(words)
    order = np.lexsort((best_cue[form_ids], -strength[form_ids], text_ids))
    text_ids = text_ids[order]
    form_ids = form_ids[order]
    rank = index_in_run(text_ids)
    max_strength = strength[form_ids[np.arange(len(form_ids)) - rank]]
    is_vote = (rank < _VOTES_PER_DOCUMENT) & (strength[form_ids] > max_strength / 2)
    return group_into_lists(
        pa.array(best_cue[form_ids[is_vote]]), text_ids[is_vote], len(texts)
    )


def _find_cue_spans(cues: np.ndarray, texts: pa.Array) -> pa.Array:
    words = segment_words(to_strings(texts))
    has_cue = np.isin(_cue_hashes(words), cues).any(axis=0)[words.form]
    spans = to_struct_array(start=words.start[has_cue], end=words.end[has_cue])
    return group_into_lists(spans, words.text[has_cue], len(texts))


def _cue_hashes(words: Words) -> np.ndarray:
    return (hash_word_features(words.forms) >> (_TEXT_INDEX_BITS + 1)).view(np.int64)


def _distinct_text_form_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text id, form id) pairs as two arrays."""
    pairs = np.sort(words.text << 32 | words.form)
    return np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
