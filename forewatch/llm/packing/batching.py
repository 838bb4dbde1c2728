"""Split documents into sequences and assign them to batches of uniform padded length."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.functions.numeric import integer_divide
from forewatch.llm.packing.buckets import optimal_boundaries
from forewatch.llm.packing.tokens import count_tokens, encode_tokens
from forewatch.llm.support.expressions import constant, or_empty
from forewatch.llm.support.seeded import (
    number_duplicates,
    uniform_draw,
    with_exclusive_prefix_sum,
)
from forewatch.operators.lookups import salted_join
from forewatch.sources.scratch import keeps_only_result

# Keeps the length histogram, and the dynamic program over it, small enough for the driver.
MAX_SEQUENCE_LENGTH = 1 << 15

# Up to this many copies of a text are tokenized once; the rest are salted to avoid skew.
_COPIES_PER_CHUNK = 64
_BUCKETS_TYPE = (
    "array<struct<bucket:int, padded_length:long, batch_size:long, first_batch:long>>"
)


@keeps_only_result
def pack_batches(
    docs: DataFrame,
    n_tokens: Column,
    max_length: int = 2_048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign every token of every document to a batch of at most `token_budget` padded tokens.

    A document's length is `n_tokens` plus one end-of-text token, so a zero, null or negative count
    gives a length of 1. Documents longer than `max_length` are split into multiple sequences, never
    truncated. Sequences are padded up to the nearest of `n_buckets` optimal lengths, shuffled
    within their bucket using `seed`, and batched. Only a bucket's last batch can be partial.

    Returns one row per sequence: the id, `copy`, `token_start`, `n_tokens`, `bucket`,
    `padded_length`, `batch_id` and `slot`. Indices are zero-based. Rows with the same id (including
    null) and length are numbered by `copy` and assigned independently. Empty input returns no rows.
    """
    if not 1 <= max_length <= min(token_budget, MAX_SEQUENCE_LENGTH) or n_buckets < 1:
        raise ValueError(
            f"need a bucket, and a max_length within the budget and {MAX_SEQUENCE_LENGTH}"
        )
    length = (F.greatest(n_tokens.cast("long"), F.lit(0)) + 1).alias("length")
    lengths_df = docs.select(F.col(id_column).alias("id"), length)
    sequences_df = _split_into_sequences(number_duplicates(lengths_df), max_length)

    histogram = dict(sequences_df.groupBy("n_tokens").count().collect())
    buckets = constant(_plan_buckets(histogram, n_buckets, token_budget), _BUCKETS_TYPE)
    eligible_buckets = F.filter(
        buckets, lambda bucket: bucket.padded_length >= F.col("n_tokens")
    )
    bucketed_df = sequences_df.select("*", F.inline(F.slice(eligible_buckets, 1, 1)))
    key_columns = ["id", "length", "copy", "token_start"]
    random_key = uniform_draw(seed, *key_columns)
    return with_exclusive_prefix_sum(
        bucketed_df, "bucket", key_columns, F.lit(1), random_key
    ).select(
        F.col("id").alias(id_column),
        "copy",
        "token_start",
        "n_tokens",
        "bucket",
        "padded_length",
        F.expr("first_batch + before div batch_size").alias("batch_id"),
        (F.col("before") % F.col("batch_size")).alias("slot"),
    )


def pack_texts(
    docs: DataFrame,
    vocabulary_file: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    **pack_options: int,
) -> DataFrame:
    """Run `pack_batches` with `pack_options` and add the `tokens` of each sequence.

    The result can be used directly for training. A document's last sequence ends with the
    end-of-text token, which is the only token of a null or empty text. `copy` numbers rows with the
    same id and text. Texts are shuffled once, then tokenized in full. Other columns are ignored.
    """
    text = or_empty(text_column)
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("digest"))
    texts_df = docs.select(key.alias("key"), text.alias("text"))
    assignments_df = pack_batches(
        texts_df, count_tokens("text", vocabulary_file), id_column="key", **pack_options
    )

    assignment_columns = assignments_df.columns[1:]
    chunk_id = integer_divide(F.col("copy"), _COPIES_PER_CHUNK).alias("run")
    chunks_df = assignments_df.groupBy("key", chunk_id).agg(
        F.collect_list(F.struct(assignment_columns)).alias("places")
    )
    distinct_df = texts_df.dropDuplicates(["key"])
    skewed_df = chunks_df.filter(F.col("run") > 0)
    joined_df = chunks_df.filter(F.col("run") == 0).join(distinct_df, "key")
    if not skewed_df.isEmpty():
        joined_df = joined_df.unionByName(
            salted_join(skewed_df, distinct_df.join(skewed_df, "key", "semi"), ["key"])
        )
    encoded_df = joined_df.withColumn("tokens", encode_tokens("text", vocabulary_file))
    sequences_df = encoded_df.select("key", "tokens", F.inline("places"))
    tokens = F.slice("tokens", F.col("token_start") + 1, F.col("n_tokens")).alias(
        "tokens"
    )
    return sequences_df.select(
        F.col("key.id").alias(id_column), *assignment_columns, tokens
    )


def _split_into_sequences(documents: DataFrame, max_length: int) -> DataFrame:
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(max_length))
    sequences_df = documents.withColumn("token_start", F.explode(starts))
    remaining = F.col("length") - F.col("token_start")
    return sequences_df.withColumn("n_tokens", F.least(remaining, F.lit(max_length)))


def _plan_buckets(
    histogram: dict[int, int], n_buckets: int, token_budget: int
) -> list[dict[str, int]]:
    """Return the padded length, batch size and first batch id of each bucket."""
    boundaries = optimal_boundaries(histogram, n_buckets)
    n_sequences = np.zeros(len(boundaries), int)
    np.add.at(
        n_sequences,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    buckets, first_batch = [], 0
    for bucket, padded_length in enumerate(boundaries):
        batch_size = token_budget // padded_length
        buckets.append(
            {
                "bucket": bucket,
                "padded_length": padded_length,
                "batch_size": batch_size,
                "first_batch": first_batch,
            }
        )
        first_batch += -(-int(n_sequences[bucket]) // batch_size)
    return buckets
