"""Prefix filtering: find each document's rarest shingles, which determine its candidate blocks.

Two similar sets share at least one of their rarest few shingles. Finding those requires the
document frequency of every shingle in the corpus. To keep the shuffle small, each batch of
documents sends one request per distinct shingle, in packed arrays, and receives one byte back. A
shingle that occurs in a third of all documents therefore costs one entry per batch, and each batch
sends a bounded number of messages.

Shingles are identified here by a short hash, called a token. Hash collisions only inflate
frequencies, which can add candidates but never drop one.
"""

import math
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewatch.llm.jaccard.shingles import ShingleSimilarity
from forewatch.llm.support.batches import (
    MEGABYTE,
    Batches,
    group_into_lists,
    map_text_batches,
    packed,
    pieces,
    index_in_run,
    concat_ranges,
    run_bounds,
    to_struct_array,
    unpacked,
)
from forewatch.llm.support.tallies import (
    MESSAGE,
    ShardPartitioner,
    map_with_global_sums,
)
from forewatch.operators.chunks import get_shuffle_partitions

# Bytes of text whose shingles are held by one batch or counted by one shard.
_BATCH_BYTES = _SHARD_BYTES = 4 * MEGABYTE
_FREQUENCY_BUCKETS_PER_DOUBLING = 4


def compute_prefixes(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Map each (`key`, `text`) row to `key`, `n_shingles`, `n_bytes`, `fingerprint` and `prefix`.

    Identical sets have identical fingerprints. The prefix lists the tokens of the rarest shingles,
    excluding those unique to the document. It is empty for most documents, which prunes them.
    If a `token` is the first that two sets share, only later tokens can add to their overlap, so
    each token includes `largest_partner`, the maximum size of a set it can match.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(
        math.ceil(n_bytes / _SHARD_BYTES),
        4 * get_shuffle_partitions(texts.sparkSession),
    )
    # Per-batch counts fit in 16 bits. Relay counts may overflow, but any consistent token order
    # gives correct results.
    narrow_dtypes = {"high_type": np.uint16, "count_type": np.uint16}
    shards = ShardPartitioner.at_least(
        n_shards, lambda tokens: tokens >> 16, **narrow_dtypes
    )
    key_type = texts.schema["key"].dataType.simpleString()
    document_schema = (
        f"key {key_type}, n_shingles long, n_bytes long, fingerprint string"
    )
    request_schema = (
        f"{MESSAGE}, holders binary, documents array<struct<{document_schema}>>"
    )

    def select_batch_prefixes(batch_responses: pa.Table) -> pa.Table:
        return _select_prefixes(similarity, shards, batch_responses)

    # Sort so that a retried task sees its rows in the same order and forms the same batches.
    sorted_texts = texts.sortWithinPartitions("key")
    requests = map_text_batches(
        sorted_texts,
        partial(_emit_frequency_requests, similarity, shards),
        request_schema,
    )
    response_schema = f"{request_schema}, frequencies binary"
    responses = map_with_global_sums(
        requests, shards, partial(_build_frequency_responses, shards), response_schema
    )
    prefix_schema = "prefix array<struct<token:long, largest_partner:long>>"
    return responses.groupBy("sender").applyInArrow(
        select_batch_prefixes, f"{document_schema}, {prefix_schema}"
    )


def _emit_frequency_requests(
    similarity: ShingleSimilarity, shards: ShardPartitioner, rows: Batches
) -> Batches:
    """Yield each batch's requests, plus a metadata message with its documents and postings."""
    batches = (
        input_batch[chunk]
        for input_batch in rows
        for chunk in pieces(input_batch["text"], _BATCH_BYTES)
    )
    for batch_id, batch in zip(count(TaskContext.get().partitionId() << 32), batches):
        sets = similarity.sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        documents = to_struct_array(
            key=batch["key"],
            n_shingles=sizes,
            n_bytes=pc.binary_length(batch["text"]).cast(pa.int64()),
            fingerprint=pa.array(map(xxhash.xxh3_128_hexdigest, sets), pa.string()),
        )
        doc_indices = np.repeat(np.arange(len(sets), dtype=np.uint64), sizes)
        postings = np.sort(np.concatenate(sets) >> 16 << 16 | doc_indices)
        bounds = run_bounds(postings >> 16)
        requests = shards.messages(
            batch_id, postings[bounds[:-1]] >> 16, np.diff(bounds)
        )
        metadata_message = {
            "sender": [batch_id],
            "shard": [xxhash.xxh3_64_intdigest(str(batch_id)) % shards.fan_out],
            "holders": [postings.astype(np.uint16).tobytes()],
            "documents": group_into_lists(documents, np.zeros(len(sets)), 1),
        }
        tables = map(pa.table, (requests, metadata_message))
        yield from pa.concat_tables(tables, promote_options="default").to_batches()


def _build_frequency_responses(
    shards: ShardPartitioner, questions: pa.Table, n_holders: np.ndarray
) -> pa.Table:
    """Attach log-scale document frequencies; tokens in only one document get 0 and are dropped."""
    tokens, offsets = shards.keys_of(questions)
    frequencies = (np.log2(n_holders) * _FREQUENCY_BUCKETS_PER_DOUBLING).astype(
        np.uint8
    )
    shared_indices = np.flatnonzero(frequencies)
    passthrough_columns = {
        name: questions[name]
        for name in ("sender", "shard", "counts", "holders", "documents")
    }
    key_columns = shards.key_columns(
        tokens[shared_indices], np.searchsorted(shared_indices, offsets)
    )
    return pa.table(
        passthrough_columns
        | key_columns
        | {"frequencies": packed(frequencies, offsets)}
    )


def _select_prefixes(
    similarity: ShingleSimilarity, shards: ShardPartitioner, responses: pa.Table
) -> pa.Table:
    responses = responses.sort_by("shard")
    documents = pa.Table.from_struct_array(
        responses["documents"].combine_chunks().flatten()
    )
    postings, _ = unpacked(responses["holders"], np.uint16)
    frequencies, _ = unpacked(responses["frequencies"], np.uint8)
    n_holders = shards.counts_of(responses)
    tokens = shards.keys_of(responses)[0].view(np.int64)

    starts = np.cumsum(n_holders) - n_holders
    is_shared = frequencies > 0
    n_unique = np.bincount(postings[starts[~is_shared]], minlength=len(documents))
    sizes = documents["n_shingles"].to_numpy()
    n_to_select = similarity.prefix_length(sizes) - n_unique
    doc_indices = postings[concat_ranges(starts[is_shared], n_holders[is_shared])]
    token_indices = np.repeat(np.arange(len(tokens)), n_holders[is_shared])[
        n_to_select[doc_indices] > 0
    ]
    doc_indices = doc_indices[n_to_select[doc_indices] > 0]

    order = np.lexsort(
        (tokens[token_indices], frequencies[is_shared][token_indices], doc_indices)
    )
    doc_indices = doc_indices[order]
    doc_tokens = tokens[token_indices[order]]
    in_prefix = index_in_run(doc_indices) < n_to_select[doc_indices]
    doc_indices = doc_indices[in_prefix]
    doc_tokens = doc_tokens[in_prefix]
    max_overlaps = (sizes - n_unique)[doc_indices] - index_in_run(doc_indices)
    max_partner_sizes = similarity.largest_partner(sizes[doc_indices], max_overlaps)
    prefix_entries = to_struct_array(
        token=doc_tokens, largest_partner=max_partner_sizes
    )
    return documents.append_column(
        "prefix", group_into_lists(prefix_entries, doc_indices, len(documents))
    )
