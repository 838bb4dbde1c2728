"""Aggregation of corpus bigrams into materialized adjacency lists, one row per unit.

Bigrams are packed and shuffled once, partitioned by a hash of both units so that frequent words do
not cause skew. Only the distinct bigrams are then shuffled to the lists of their two units.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewatch.llm.class_lm.units import (
    BIGRAM_SCHEMA,
    Units,
    bigram_fields,
    join_labels,
    tokenise_batches,
)
from forewatch.llm.support.batches import (
    Batches,
    map_text_batches,
    packed,
    run_start_mask,
    splitmix64,
    to_struct_array,
)
from forewatch.llm.support.tallies import (
    MESSAGE,
    ShardPartitioner,
    sum_by_key,
    unpack_keys,
    pack_keys,
)
from forewatch.operators.chunks import get_shuffle_partitions
from forewatch.sources.scratch import materialize

SIDES = ("following", "preceding")

_ADJACENCY_SCHEMA = "unit int, " + ", ".join(
    f"{side} struct<slots:binary, counts:binary>" for side in SIDES
)
# Limits on the bigrams a task buffers for map-side aggregation, and on the bigrams per shard.
_MAX_BUFFERED_BIGRAMS = 1 << 22
_BIGRAMS_PER_SHARD = 1 << 19


class NeighbourContexts(NamedTuple):
    """The neighbours of all units for a given class assignment.

    `slots` is the lookup array that tasks use to resolve classes: it has one slot per class, one
    for self-loops, and one per broadcast unit. `lists` holds each `unit`'s `own` slot and, for each
    side, the packed `slots` and `counts` of its broadcast neighbours plus the `joined` neighbours'
    counts aggregated by class. This bounds list size regardless of vocabulary size.
    """

    lists: DataFrame
    slots: np.ndarray


@dataclass(frozen=True)
class Neighbours:
    """Adjacency lists of broadcast neighbours (`known`) and rows for any others (`joined`)."""

    units: Units
    n_classes: int
    known: DataFrame
    joined: DataFrame | None

    def under(self, classes: DataFrame) -> NeighbourContexts:
        """Build the neighbour contexts for the given `unit` to `class` assignment."""
        unit = F.col("unit")
        broadcast_classes = (
            classes.filter(~self.units.is_joined(unit)).toArrow().sort_by("unit")
        )
        slots = np.append(np.arange(self.n_classes + 1), broadcast_classes["class"])
        slots = slots.astype(np.min_scalar_type(self.n_classes))
        if self.joined is None:
            return NeighbourContexts(
                self.known.withColumn("own", unit + self.n_classes + 1), slots
            )

        labelled = self.joined.join(
            classes.select(unit.alias("other"), "class"), "other"
        )
        class_counts = labelled.groupBy("unit", "side", "class").agg(
            F.sum("n").alias("n")
        )
        entry_by_side = {
            side: F.when(F.col("side") == side, F.struct("class", "n"))
            for side in SIDES
        }
        joined_lists = class_counts.groupBy("unit").agg(
            *(
                F.collect_list(entry).alias(f"more_{side}")
                for side, entry in entry_by_side.items()
            )
        )
        unit_slots = classes.select("unit", F.col("class").alias("own"))
        lists = self.known.join(unit_slots, "unit").join(joined_lists, "unit", "left")
        for side in SIDES:
            lists = lists.withColumn(
                side, F.col(side).withField("joined", F.col(f"more_{side}"))
            )
        return NeighbourContexts(
            materialize(lists.select("unit", "own", *SIDES)), slots
        )


def count_neighbours(
    texts: DataFrame, units: Units, word_units: DataFrame, n_tokens: int, n_classes: int
) -> Neighbours:
    """Count all bigrams in `texts`, which has `n_tokens` tokens. `word_units` maps `word` to `unit`."""
    spark = texts.sparkSession
    n_shards = max(
        math.ceil(n_tokens / _BIGRAMS_PER_SHARD), 2 * get_shuffle_partitions(spark)
    )
    bigram_shards = ShardPartitioner.at_least(n_shards, _hash_bigram_keys)
    unit_shards = ShardPartitioner.at_least(n_shards, _hash_unit_keys)

    # Add a zero-count self-loop so that every unit gets a row, even with no broadcast neighbours.
    unit = F.col("id").cast("int")
    rows = (
        spark.range(len(units))
        .select(unit, unit, F.lit(0))
        .toDF("first", "second", "n")
    )
    joined = None
    if units.n_joined:
        unresolved = materialize(
            map_text_batches(
                texts,
                partial(_count_unresolved_bigrams, units),
                f"{BIGRAM_SCHEMA}, n long",
            )
        )
        resolved = join_labels(unresolved, word_units, "unit").groupBy(
            "first", "second"
        )
        joined_counts = materialize(resolved.agg(F.sum("n").alias("n")))
        rows = rows.union(joined_counts)
        joined = _count_unresolved_neighbours(joined_counts, units)

    text_messages = map_text_batches(
        texts, partial(_count_resolved_bigrams, units, bigram_shards), MESSAGE
    )
    bigrams = text_messages.union(
        rows.mapInArrow(partial(_rows_to_messages, bigram_shards), MESSAGE)
    )
    edges = sum_by_key(
        bigrams,
        bigram_shards,
        partial(_emit_to_both_units, units, n_classes, unit_shards),
        MESSAGE,
    )
    return Neighbours(
        units,
        n_classes,
        materialize(
            sum_by_key(edges, unit_shards, _build_adjacency_lists, _ADJACENCY_SCHEMA)
        ),
        joined,
    )


def _hash_bigram_keys(keys: np.ndarray) -> np.ndarray:
    return splitmix64(keys) >> 32


def _hash_unit_keys(keys: np.ndarray) -> np.ndarray:
    """Apply Fibonacci hashing to the unit id, to spread the most frequent units across shards."""
    return (keys >> 33) * np.uint64(0x9E3779B9) & 0xFFFFFFFF


def _count_resolved_bigrams(
    units: Units, shards: ShardPartitioner, batches: Batches
) -> Batches:
    """Yield shuffle messages with the counts of bigrams whose units resolve without a join."""
    sender = TaskContext.get().partitionId()
    buffer = []

    def flush() -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
        buffer.clear()
        return shards.messages(sender, keys, counts)

    for tokens in tokenise_batches(batches):
        unit, is_unresolved = (
            by_word[tokens.word] for by_word in units.of(tokens.vocabulary)
        )
        buffer.append(
            pack_keys(np.roll(unit, 1), unit)[
                ~(is_unresolved | np.roll(is_unresolved, 1))
            ]
        )
        if sum(map(len, buffer)) >= _MAX_BUFFERED_BIGRAMS:
            yield flush()
    if buffer:
        yield flush()


def _count_unresolved_bigrams(units: Units, batches: Batches) -> Batches:
    """Yield the bigrams that need a join, as `BIGRAM_SCHEMA` rows with a count `n`."""
    for tokens in tokenise_batches(batches):
        unit, is_unresolved = units.of(tokens.vocabulary)
        first = np.roll(tokens.word, 1)
        second = tokens.word
        keys = pack_keys(first, second)[is_unresolved[first] | is_unresolved[second]]
        keys, counts = np.unique(keys, return_counts=True)
        fields = bigram_fields(
            tokens.vocabulary, unit, is_unresolved, *unpack_keys(keys)
        )
        yield pa.record_batch(fields | {"n": counts})


def _rows_to_messages(shards: ShardPartitioner, batches: Batches) -> Batches:
    for batch in batches:
        first, second, counts = (column.to_numpy() for column in batch.columns)
        yield shards.messages(
            TaskContext.get().partitionId(), pack_keys(first, second), counts
        )


def _count_unresolved_neighbours(bigrams: DataFrame, units: Units) -> DataFrame:
    """Return the count `n` per `unit`, `side` and non-broadcast neighbour `other`."""
    following, preceding = map(F.lit, SIDES)
    both_directions = F.stack(
        F.lit(2), "first", "second", following, "second", "first", preceding
    )
    edges = bigrams.select(both_directions.alias("unit", "other", "side"), "n")
    return edges.filter(
        units.is_joined(F.col("other")) & (F.col("other") != F.col("unit"))
    )


def _emit_to_both_units(
    units: Units,
    n_classes: int,
    shards: ShardPartitioner,
    sender: int,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Emit each bigram for both of its units, keyed by unit, side and the neighbour's slot."""
    first, second = unpack_keys(keys)
    unit_side = np.append(2 * first, 2 * second + 1)
    neighbour = np.append(second, first)
    is_self_loop = np.tile(first == second, 2)
    slot = (
        n_classes
        + 1
        + np.where(neighbour < units.n_words, neighbour, neighbour - units.n_joined)
    )
    has_slot = is_self_loop | ~units.is_joined(neighbour)
    edge_keys = pack_keys(unit_side, np.where(is_self_loop, n_classes, slot))
    return shards.messages(sender, edge_keys[has_slot], np.tile(counts, 2)[has_slot])


def _build_adjacency_lists(
    _shard: int, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    unit_side, slot = unpack_keys(keys)
    unit = unit_side >> 1
    columns = {"unit": unit[run_start_mask(unit)].astype(np.int32)}
    for side_bit, side in enumerate(SIDES):
        indices = np.flatnonzero(unit_side & 1 == side_bit)
        offsets = np.append(
            np.searchsorted(unit[indices], columns["unit"]), len(indices)
        )
        slots = packed(slot[indices].astype(np.int32), offsets)
        columns[side] = to_struct_array(
            slots=slots, counts=packed(counts[indices], offsets)
        )
    return pa.record_batch(columns)
