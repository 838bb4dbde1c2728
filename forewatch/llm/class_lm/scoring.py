"""Document scoring using a broadcast lookup for frequent words and a join for all others."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewatch.llm.class_lm.model import (
    MAX_BROADCAST_WORDS,
    UNKNOWN_MASS,
    ClassModel,
    look_up_words,
    get_top_words,
)
from forewatch.llm.class_lm.units import (
    BIGRAM_SCHEMA,
    bigram_fields,
    join_labels,
    tokenise_with_end_tokens,
)
from forewatch.llm.support.batches import (
    MEGABYTE,
    group_into_lists,
    to_struct_array,
    make_text_udf,
)
from forewatch.operators.lookups import salted_join
from forewatch.sources.scratch import keeps_only_result, materialize

_PARTIAL_SCORES_TYPE = (
    "struct<n_tokens:long, n_known:long, base:double, score:double, "
    f"rare:array<struct<word:string, uses:int>>, open:array<struct<{BIGRAM_SCHEMA}>>>"
)
_SUM_FIELDS = ("n_known", "base", "score")


@keeps_only_result
def score_texts(
    docs: DataFrame,
    model: ClassModel,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` of each row.

    `score` is the log10 probability of the text's words and end token, and `perplexity` is derived
    from it. `base_score` is the baseline score under a unigram model with add-0.5 smoothing.
    `n_known` counts the tokens seen in training. A null or empty text has only its end token.
    Rows are scored independently, even with null or duplicate ids. Texts are never truncated,
    other columns are ignored regardless of their names, and empty input returns no rows.

    The counts and classes of the `broadcast_words` most frequent words are broadcast and the rest
    are joined. This affects only the query plan, never the result.
    """
    word_classes = model.word_classes
    frequent = get_top_words(model.counts, broadcast_words)
    discounts = word_classes.discounts()
    joins_classes = len(frequent) < word_classes.n_placed
    with np.errstate(divide="ignore", invalid="ignore"):
        steps = np.log10(word_classes.transitions() / word_classes.class_mass())
    score_batch = partial(
        _compute_partial_scores,
        frequent,
        word_classes.endings,
        steps,
        discounts,
        joins_classes,
    )
    score_udf = make_text_udf(score_batch, _PARTIAL_SCORES_TYPE, 8 * MEGABYTE)
    partial_scores = docs.select(
        F.col(id_column).alias("id"), score_udf(text_column).alias("parts")
    )
    texts = materialize(
        partial_scores.select(
            "id", "parts.*", F.monotonically_increasing_id().alias("row")
        )
    )

    rare_words = salted_join(
        texts.select("row", F.inline("rare")), model.counts, ["word"], "left"
    )
    n = F.col("n")
    per_occurrence = (
        n.isNotNull().cast("long"),
        F.log10(F.zeroifnull(n) + 0.5),
        F.log10(F.coalesce(n - F.lit(discounts)[F.col("class")], F.lit(UNKNOWN_MASS))),
    )
    terms = (
        (F.col("uses") * term).alias(name)
        for name, term in zip(_SUM_FIELDS, per_occurrence, strict=True)
    )
    rare_terms = rare_words.select("row", *terms)
    if joins_classes:
        rare_terms = rare_terms.unionByName(
            _score_unresolved_transitions(texts, model.counts, steps),
            allowMissingColumns=True,
        )
    rare_sums = rare_terms.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _SUM_FIELDS)
    )
    n_known, base, score = (
        F.col(name) + F.zeroifnull(f"rare_{name}") for name in _SUM_FIELDS
    )

    base_total = model.n_tokens + 0.5 * (int(word_classes.n_distinct.sum()) + 1)
    return texts.join(rare_sums, "row", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        n_known.alias("n_known"),
        (base - F.col("n_tokens") * math.log10(base_total)).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _score_unresolved_transitions(
    texts: DataFrame, word_counts: DataFrame, steps: np.ndarray
) -> DataFrame:
    """Return the `row` and `score` of each class transition that the UDF left unresolved."""
    first, second = np.indices(steps.shape, np.int32).reshape(2, -1)
    transition_table = pa.table(
        {"first": first, "second": second, "score": steps.ravel()}
    )
    transition_scores = F.broadcast(
        texts.sparkSession.createDataFrame(transition_table)
    )
    bigrams = join_labels(texts.select("row", F.inline("open")), word_counts, "class")
    return bigrams.join(transition_scores, ["first", "second"]).select("row", "score")


def _compute_partial_scores(
    frequent: pa.Table,
    endings: np.ndarray,
    steps: np.ndarray,
    discounts: np.ndarray,
    joins_classes: bool,
    texts: pa.Array,
) -> pa.Array:
    """Compute partial sums per text, deferring rare words and unresolved transitions to joins."""
    vocabulary, word_ids, text_ids = tokenise_with_end_tokens(texts)
    counts, class_ids = look_up_words(vocabulary, frequent, endings)
    is_frequent = counts > 0

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.searchsorted(text_ids, np.arange(len(texts))))

    is_unresolved = ~is_frequent & joins_classes
    prev_word_ids = np.roll(word_ids, 1)
    needs_join = is_unresolved[prev_word_ids] | is_unresolved[word_ids]
    unresolved_bigrams = bigram_fields(
        vocabulary,
        class_ids,
        is_unresolved,
        prev_word_ids[needs_join],
        word_ids[needs_join],
    )
    mass = np.where(is_frequent, counts - discounts[class_ids], 1)
    token_scores = (
        np.where(needs_join, 0, steps[class_ids[prev_word_ids], class_ids[word_ids]])
        + np.log10(mass)[word_ids]
    )

    is_rare = ~is_frequent[word_ids]
    pair_keys, occurrences = np.unique(
        text_ids[is_rare] * len(vocabulary) + word_ids[is_rare], return_counts=True
    )
    rare_text_ids, rare_word_ids = np.divmod(pair_keys, len(vocabulary))
    rare_words = to_struct_array(word=vocabulary.take(rare_word_ids), uses=occurrences)
    return to_struct_array(
        n_tokens=np.bincount(text_ids),
        n_known=sum_by_text(1 - is_rare),
        base=sum_by_text(np.log10(np.where(is_frequent, counts + 0.5, 1))[word_ids]),
        score=sum_by_text(token_scores),
        rare=group_into_lists(rare_words, rare_text_ids, len(texts)),
        open=group_into_lists(
            to_struct_array(**unresolved_bigrams), text_ids[needs_join], len(texts)
        ),
    )
