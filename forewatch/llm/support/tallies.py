"""Sum counts by 64-bit key, shuffling packed arrays instead of individual rows.

Each sender pre-aggregates its counts and emits one message per shard, for at most `MAX_FAN_OUT`
shards. If more shards are needed, messages go to coarse shards first, where each relay aggregates a
bounded share and repartitions it into finer shards. The message count therefore grows linearly with
the input, and even a hot key found in a third of the corpus adds only one entry per message.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from forewatch.llm.support.batches import packed, run_bounds, run_start_mask, unpacked
from forewatch.operators.chunks import get_shuffle_partitions
from forewatch.sources.scratch import materialize

MAX_FAN_OUT = 4_096
# The high and low key halves use separate columns because the high halves repeat and compress well.
MESSAGE = "sender long, shard long, high binary, low binary, counts binary"
_ADDRESS_AND_KEYS = ["sender", "shard", "high", "low"]

KeyHasher = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ShardPartitioner:
    """Partition keys into `fan_out ** levels` equal ranges of the uniform 32-bit hash `position`.

    Messages store the high halves of keys as `high_type` and counts as `count_type`. Encoded counts
    saturate at the maximum value of that type.
    """

    position: KeyHasher
    fan_out: int
    levels: int
    high_type: type = np.uint32
    count_type: type = np.int64

    @classmethod
    def at_least(cls, count: int, position: KeyHasher, **dtypes: type) -> Self:
        """Create a partitioner with at least `count` shards and as few levels as possible."""
        levels = 1
        while MAX_FAN_OUT**levels < count:
            levels += 1
        return cls(
            position,
            min(math.ceil(count ** (1 / levels)), MAX_FAN_OUT),
            levels,
            **dtypes,
        )

    def messages(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, level: int = 1
    ) -> pa.RecordBatch:
        """Build one `MESSAGE` row per non-empty shard, in shard order."""
        shard = (self.position(keys) * self.fan_out**level >> 32).view(np.int64)
        if (shard[1:] < shard[:-1]).any():
            order = np.argsort((shard % self.fan_out).astype(np.uint16), kind="stable")
            shard = shard[order]
            keys = keys[order]
            counts = counts[order]
        offsets = run_bounds(shard)
        address = {
            "sender": np.full(len(offsets) - 1, sender),
            "shard": shard[offsets[:-1]],
        }
        payload = self.key_columns(keys, offsets) | {
            "counts": self.count_column(counts, offsets)
        }
        return pa.record_batch(address | payload)

    def key_columns(self, keys: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
        """Encode keys as the `high` and `low` columns, split into messages at `offsets`."""
        high = (keys >> 32).astype(self.high_type)
        low = keys.astype(np.uint32)
        return {"high": packed(high, offsets), "low": packed(low, offsets)}

    def keys_of(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Decode the keys and offsets written by `key_columns`."""
        high, offsets = unpacked(messages["high"], self.high_type)
        return pack_keys(high, unpacked(messages["low"], np.uint32)[0]), offsets

    def count_column(self, counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode counts as the `counts` column, split into messages at `offsets`."""
        return packed(
            counts.clip(max=np.iinfo(self.count_type).max).astype(self.count_type),
            offsets,
        )

    def counts_of(self, messages: pa.Table) -> np.ndarray:
        """Decode the counts written by `count_column`."""
        return unpacked(messages["counts"], self.count_type)[0].astype(
            np.int64, copy=False
        )


def sum_by_key(
    messages: DataFrame,
    partitioner: ShardPartitioner,
    finalize: Callable[[int, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Sum counts by key and apply `finalize` to each shard's id, sorted distinct keys and sums."""
    for level in range(1, partitioner.levels):
        messages = _relay_messages(messages, partitioner, level)

    def reduce_shard(received: pa.Table) -> pa.Table:
        return pa.table(
            finalize(
                received["shard"][0].as_py(), *_sum_messages(received, partitioner)
            )
        )

    return _repartition_and_group(messages, "shard").applyInArrow(reduce_shard, schema)


def map_with_global_sums(
    messages: DataFrame,
    partitioner: ShardPartitioner,
    map_fn: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    level: int = 1,
) -> DataFrame:
    """Apply `map_fn` to groups of complete messages and the global sum of each of their keys."""
    if level == partitioner.levels:
        return _repartition_and_group(messages, "shard").applyInArrow(
            lambda received: map_fn(
                received, _global_sum_per_entry(received, partitioner)
            ),
            schema,
        )

    def build_responses(received: pa.Table, sums: np.ndarray) -> pa.Table:
        counts = partitioner.count_column(sums, partitioner.keys_of(received)[1])
        return received.select(_ADDRESS_AND_KEYS).append_column("counts", counts)

    def apply_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
        keys, sums = _sum_messages(responses, partitioner)
        return map_fn(
            received, sums[np.searchsorted(keys, partitioner.keys_of(received)[0])]
        )

    materialized = materialize(messages)
    relayed = _relay_messages(materialized, partitioner, level)
    responses_df = map_with_global_sums(
        relayed, partitioner, build_responses, MESSAGE, level + 1
    )
    by_relay = _group_by_relay(materialized, partitioner, level).cogroup(
        _repartition_and_group(responses_df, "sender")
    )
    return by_relay.applyInArrow(apply_responses, schema)


def pack_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack pairs of non-negative 32-bit integers into 64-bit keys."""
    return high.astype(np.uint64) << 32 | low.astype(np.uint64)


def unpack_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split keys built by `pack_keys` into their high and low halves."""
    return (keys >> 32).view(np.int64), (keys & 0xFFFFFFFF).view(np.int64)


def _repartition_and_group(messages: DataFrame, by: str) -> GroupedData:
    # Unpacked entries far exceed their shuffle size, so use a fixed, high partition count.
    return messages.repartition(
        2 * get_shuffle_partitions(messages.sparkSession), by
    ).groupBy(by)


def _group_by_relay(
    messages: DataFrame, partitioner: ShardPartitioner, level: int
) -> GroupedData:
    """Group messages by relay, salting each coarse shard into one relay per final shard in it."""
    n_relays = partitioner.fan_out ** (partitioner.levels - level)
    relay = F.col("shard") * n_relays + F.pmod(F.xxhash64("sender"), F.lit(n_relays))
    return _repartition_and_group(messages.withColumn("relay", relay), "relay")


def _relay_messages(
    messages: DataFrame, partitioner: ShardPartitioner, level: int
) -> DataFrame:
    def combine_and_forward(received: pa.Table) -> pa.Table:
        relay = received["relay"][0].as_py()
        return pa.table(
            partitioner.messages(
                relay, *_sum_messages(received, partitioner), level + 1
            )
        )

    projected = messages.select(*_ADDRESS_AND_KEYS, "counts")
    return _group_by_relay(projected, partitioner, level).applyInArrow(
        combine_and_forward, MESSAGE
    )


def _sort_entries(
    messages: pa.Table, partitioner: ShardPartitioner
) -> tuple[np.ndarray, ...]:
    keys = partitioner.keys_of(messages)[0]
    counts = partitioner.counts_of(messages)
    order = np.argsort(keys)
    return order, keys[order], counts[order]


def _sum_messages(
    messages: pa.Table, partitioner: ShardPartitioner
) -> tuple[np.ndarray, np.ndarray]:
    _, keys, counts = _sort_entries(messages, partitioner)
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts], np.add.reduceat(counts, run_starts)


def _global_sum_per_entry(
    messages: pa.Table, partitioner: ShardPartitioner
) -> np.ndarray:
    order, keys, counts = _sort_entries(messages, partitioner)
    bounds = run_bounds(keys)
    sums = np.empty_like(counts)
    sums[order] = np.repeat(np.add.reduceat(counts, bounds[:-1]), np.diff(bounds))
    return sums
