"""Convert conversations to steps through the trie, and aggregate the nodes where they end.

A node is keyed by a 128-bit hash of its turns, stored in `NODE_KEY_COLUMNS`. The key is the XOR of
one hash per (position, turn) pair, so a long conversation can be accumulated across many tasks.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.llm.support.batches import to_bytes
from forewatch.llm.support.expressions import or_empty
from forewatch.operators.chunks import CHUNK_COL, split_large_groups
from forewatch.operators.ordered import OrderedRows, Frame, RunningAggregate
from forewatch.sources.scratch import materialize

NODE_KEY_COLUMNS = ("high", "low")


def conversation_steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return the node key, the turn's `n_words` and `is_last` per `conv_id` and 0-based `depth`.

    The turn text is read once and never shuffled.
    """
    role, text = or_empty("role"), or_empty("text")
    hash_cols = (
        F.xxhash64(F.lit(key), role, text).alias(key) for key in NODE_KEY_COLUMNS
    )
    n_words = F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("n_words")
    hashed_turns = materialize(
        turns.select("conv_id", "turn", role.alias("role"), *hash_cols, n_words)
    )
    # Every conversation starts with the root: a row of nulls, which sorts before any turn.
    roots = hashed_turns.select("conv_id").union(conversations).distinct()
    with_roots = hashed_turns.unionByName(roots, allowMissingColumns=True)

    numbered = (
        OrderedRows.of(with_roots, ["conv_id"], ["turn", "role", *NODE_KEY_COLUMNS])
        .numbered()
        .stored()
    )
    prefix_hashes = {
        f"{key}_so_far": RunningAggregate(
            F.bit_xor, _null_safe_xor, F.xxhash64("pos", key), Frame.SO_FAR
        )
        for key in NODE_KEY_COLUMNS
    }
    steps = replace(numbered, order=["pos"]).running(**prefix_hashes).rows()
    return materialize(
        steps.select(
            "conv_id",
            F.col("pos").alias("depth"),
            *(
                F.col(name).alias(key)
                for name, key in zip(prefix_hashes, NODE_KEY_COLUMNS, strict=True)
            ),
            F.zeroifnull("n_words").alias("n_words"),
            (F.col("pos") + 1 == F.col("n_rows")).alias("is_last"),
        )
    )


def endings(steps: DataFrame) -> DataFrame:
    """Return `depth`, the minimum `conv_id`, `n_convs` and `ends_sha256` for each terminal node.

    If very many conversations end at one node, their ids are sorted and concatenated in chunks
    across many tasks. SHA-256 cannot be parallelised, so one task then streams through the chunks.
    """
    last_steps = steps.filter("is_last").select(*NODE_KEY_COLUMNS, "depth", "conv_id")
    unchunked, chunked, _ = split_large_groups(
        last_steps, NODE_KEY_COLUMNS, ["conv_id"]
    )
    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    conv_aggs = F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")

    parts = []
    if unchunked is not None:
        digest = F.sha2(ids, 256).alias("ends_sha256")
        parts.append(
            unchunked.groupBy(*NODE_KEY_COLUMNS, "depth").agg(*conv_aggs, digest)
        )
    if chunked is not None:
        id_chunks = chunked.groupBy(*NODE_KEY_COLUMNS, CHUNK_COL).agg(ids.alias("ids"))
        sorted_chunks = id_chunks.repartition(*NODE_KEY_COLUMNS).sortWithinPartitions(
            *NODE_KEY_COLUMNS, CHUNK_COL
        )
        digests = sorted_chunks.mapInArrow(
            _digest_runs, "high long, low long, ends_sha256 string"
        )
        parts.append(
            chunked.groupBy(*NODE_KEY_COLUMNS, "depth")
            .agg(*conv_aggs)
            .join(digests, list(NODE_KEY_COLUMNS))
        )
    return materialize(reduce(DataFrame.unionByName, parts).drop(*NODE_KEY_COLUMNS))


def _null_safe_xor(left: Column, right: Column) -> Column:
    return F.zeroifnull(left).bitwiseXOR(F.zeroifnull(right))


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashers = {}
    for batch in batches:
        node_keys = zip(
            *(batch[key].to_pylist() for key in NODE_KEY_COLUMNS), strict=True
        )
        for node_key, ids in zip(node_keys, to_bytes(batch["ids"]), strict=True):
            if node_key in hashers:
                hashers[node_key].update(b"," + ids)
            else:
                hashers[node_key] = hashlib.sha256(ids)
    for (high, low), hasher in hashers.items():
        yield pa.record_batch(
            {"high": [high], "low": [low], "ends_sha256": [hasher.hexdigest()]}
        )
