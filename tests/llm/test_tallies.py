"""Tests for packed count aggregation against a Counter, with single- and multi-level shuffles."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from forewatch.llm.support.batches import packed, splitmix64, unpacked
from forewatch.llm.support.tallies import (
    MAX_FAN_OUT,
    MESSAGE,
    ShardPartitioner,
    sum_by_key,
    map_with_global_sums,
)


def test_packed_values_round_trip_from_sliced_array():
    column = packed(np.arange(10, dtype=np.int32), np.array([0, 3, 3, 9, 10]))
    values, offsets = unpacked(
        pa.chunked_array([column[1:3], pa.nulls(1, pa.binary())]), np.int32
    )
    assert (values.tolist(), offsets.tolist()) == ([3, 4, 5, 6, 7, 8], [0, 0, 6, 6])


@pytest.mark.parametrize(
    ("n_shards", "levels"), [(1, 1), (4_096, 1), (4_097, 2), (12_000_000, 2)]
)
def test_messages_per_sender_are_bounded_by_max_fan_out(n_shards, levels):
    partitioner = ShardPartitioner.at_least(
        n_shards, lambda keys: splitmix64(keys) >> 32
    )
    keys = np.arange(100_000, dtype=np.uint64)
    assert partitioner.levels == levels and partitioner.fan_out**levels >= n_shards
    assert len(partitioner.messages(0, keys, keys)) <= MAX_FAN_OUT


@pytest.mark.parametrize("levels", [1, 3])
def test_sums_are_exact_at_shards_and_senders(spark, levels):
    partitioner = ShardPartitioner(lambda keys: keys >> 32, 3, levels)
    rng = np.random.default_rng(0)
    sender_keys = [
        np.unique(splitmix64(rng.integers(0, 99, 40, np.uint64))) for _ in range(20)
    ]
    totals = Counter(
        key for keys in sender_keys for key in keys.view(np.int64).tolist()
    )
    batches = [
        partitioner.messages(n, keys, np.full(len(keys), 2**40))
        for n, keys in enumerate(sender_keys)
    ]
    messages_df = spark.createDataFrame(pa.Table.from_batches(batches), MESSAGE)

    def to_counts_batch(_, keys, sums):
        return pa.record_batch({"key": keys.view(np.int64), "n": sums >> 40})

    def to_reply_table(received, sums):
        return pa.table(to_counts_batch(None, partitioner.keys_of(received)[0], sums))

    assert sorted(
        sum_by_key(
            messages_df, partitioner, to_counts_batch, "key long, n long"
        ).collect()
    ) == sorted(totals.items())
    replies = map_with_global_sums(
        messages_df, partitioner, to_reply_table, "key long, n long"
    ).collect()
    assert Counter(map(tuple, replies)) == {(key, n): n for key, n in totals.items()}
