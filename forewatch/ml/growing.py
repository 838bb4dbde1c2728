"""Distributed training of many deep trees on large datasets (based on PLANET; Panda et al., 2009).

Large nodes are split level by level, using histograms that Spark aggregates over blocks of rows.
The rows of each smaller node are then shuffled to a single task, which grows its entire subtree.
A task therefore holds one block or one bounded batch of subtrees, and small nodes need no extra
pass over the table.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewatch.concurrency import run_concurrently
from forewatch.functions.arrow import to_matrix
from forewatch.ml.trees import (
    NODE_DTYPE,
    SplitRule,
    child_mask,
    make_leaves,
    get_splits,
    take,
)
from forewatch.operators.chunks import get_shuffle_partitions
from forewatch.sources.scratch import materialize

TREE_SCHEMA = "tree long, packed binary"
_ROWS_PER_BLOCK = 42_000
_FEWEST_BLOCKS = 8
_DRAWS_PER_BRANCH = 200_000
_FEWEST_BRANCHES = 4
_BYTES_PER_TASK = 16 * 2**20
# Assembling a tree takes less time than launching a task.
_TREES_PER_TASK = 6
# Tree batches run concurrently, so one keeps the cores busy while another's next job is planned.
_GROVES = 2
# Each tree shuffles its own rows, so trees are processed in waves to limit executor disk usage.
_BYTES_PER_WAVE = 800 * 2**20
# Lookup table from 16 random bits to a row's bootstrap count (Poisson with mean 1).
_DRAWS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
_FIRST_DRAWN = int(_DRAWS.searchsorted(1))


class _PartialTree(NamedTuple):
    """A tree's upper levels: `settled` nodes, `large` nodes to split next, `small` subtree roots."""

    settled: np.ndarray
    large: np.ndarray
    small: np.ndarray


def compute_bin_edges(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Return each column's upper edges for roughly equal-frequency bins, midway between values."""
    edges = np.full((sample.shape[1], max_bins), np.inf)
    for column_edges, column in zip(edges, sample.T, strict=True):
        values, counts = np.unique(column, return_counts=True)
        cuts = np.arange(len(values) - 1)
        if len(values) > max_bins:
            cdf = counts.cumsum()[:-1] / len(column)
            nearest = np.interp(np.arange(1, max_bins) / max_bins, cdf, cuts).round()
            cuts = np.unique(nearest).astype(int)
        column_edges[: len(cuts)] = values[cuts] / 2 + values[cuts + 1] / 2
    return edges


def to_dense_matrix(feature_lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert feature arrays to the rows of a matrix. Raises ValueError if a value is missing."""
    matrix = to_matrix(feature_lists, width)
    if np.isnan(matrix).any():
        raise ValueError("a forest's features must not be missing")
    return matrix


def collect_trees(trees_df: DataFrame) -> list[bytes]:
    """Collect the serialised trees from a `TREE_SCHEMA` DataFrame, ordered by tree id."""
    return [bytes(packed) for _, packed in sorted(trees_df.collect())]


def grow_trees(
    train_df: DataFrame, n_rows: int, n_trees: int, rule: SplitRule
) -> list[bytes]:
    """Train and serialise bootstrapped trees from rows with `inputs`, `label` and a row `digest`."""
    blocks = materialize(_build_binned_blocks(train_df, n_rows, rule))
    most_draws = min(_DRAWS_PER_BRANCH, n_rows // _FEWEST_BRANCHES)
    tree_batches = np.array_split(np.arange(n_trees), min(_GROVES, n_trees))
    jobs = [
        partial(_grow_tree_batch, blocks, batch.tolist(), most_draws, rule)
        for batch in tree_batches
    ]
    return [
        tree
        for batch in run_concurrently(train_df.sparkSession, jobs)
        for tree in batch
    ]


def _grow_tree_batch(
    blocks: DataFrame, numbers: list[int], most_draws: int, rule: SplitRule
) -> list[bytes]:
    """Train and serialise the trees whose consecutive ids are given in `numbers`."""
    root = make_leaves(np.array([1]), np.zeros(2))
    partial_trees = dict.fromkeys(numbers, _PartialTree(root[:0], root, root[:0]))
    while any(len(tree.large) for tree in partial_trees.values()):
        for tree_id, *node_buffers in _split_large_nodes(
            blocks, partial_trees, rule
        ).collect():
            settled, splittable = (
                np.frombuffer(buffer, NODE_DTYPE) for buffer in node_buffers
            )
            is_large = splittable["draws"].sum(axis=1) > most_draws
            partial_trees[tree_id] = _PartialTree(
                np.concatenate([partial_trees[tree_id].settled, settled]),
                splittable[is_large],
                np.concatenate([partial_trees[tree_id].small, splittable[~is_large]]),
            )

    n_waves = math.ceil(
        _GROVES
        * _estimate_subtree_bytes(partial_trees.values(), rule)
        / _BYTES_PER_WAVE
    )
    trees = []
    for wave in np.array_split(numbers, min(n_waves, len(numbers)) or 1):
        wave_trees = {tree_id: partial_trees[tree_id] for tree_id in wave.tolist()}
        trees_df = _assemble_trees(blocks, wave_trees, most_draws, rule)
        trees += collect_trees(trees_df)
        trees_df.rdd.cleanShuffleDependencies(blocking=True)
    return trees


def _build_binned_blocks(
    train_df: DataFrame, n_rows: int, rule: SplitRule
) -> DataFrame:
    """Return one row per `block`, with its bin and label `codes` in feature-major order."""

    def encode_block(rows: pa.Table) -> pa.Table:
        # Bootstrap sampling depends on row order, so a retried task must see the same order.
        rows = rows.sort_by("digest")
        inputs = to_dense_matrix(rows["inputs"].combine_chunks(), len(rule.edges))
        bins = np.array(list(map(np.searchsorted, rule.edges, inputs.T)))
        codes = (2 * bins + rows["label"].to_numpy()).astype(rule.code_type)
        return pa.table({"block": rows["block"][:1], "codes": [codes.tobytes()]})

    n_blocks = max(math.ceil(n_rows / _ROWS_PER_BLOCK), _FEWEST_BLOCKS)
    bucketed = train_df.withColumn(
        "block", F.pmod("digest", F.lit(n_blocks)).cast("int")
    )
    by_block = bucketed.repartitionById(n_blocks, "block").groupBy("block")
    return by_block.applyInArrow(encode_block, "block int, codes binary")


def _split_large_nodes(
    blocks: DataFrame, partial_trees: dict[int, _PartialTree], rule: SplitRule
) -> DataFrame:
    """Split one level of large nodes and return both outputs of `SplitRule.split` per `tree`."""
    active_trees = {
        tree_id: tree for tree_id, tree in partial_trees.items() if len(tree.large)
    }
    candidates = {
        tree_id: rule.candidates(tree_id, tree.large["id"])
        for tree_id, tree in active_trees.items()
    }

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {
            tree_id: np.zeros((*features.shape, rule.n_codes))
            for tree_id, features in candidates.items()
        }
        for block_id, codes in _unpack_blocks(batches, rule):
            for tree_id, tree in active_trees.items():
                samples = _iter_bootstrap_rows(
                    codes, tree.settled, tree.large, [rule.seed, tree_id, block_id]
                )
                for histogram, features, (rows, weights) in zip(
                    counts[tree_id], candidates[tree_id], samples
                ):
                    histogram += rule.count(
                        [take(codes[feature], rows) for feature in features], weights
                    )
        packed = [histogram.tobytes() for histogram in counts.values()]
        yield pa.record_batch({"tree": list(counts), "counts": packed})

    def find_best_splits(parts: pa.Table) -> pa.Table:
        tree_id = parts["tree"][0].as_py()
        counts = (
            _concat_buffers(parts["counts"], float).reshape(len(parts), -1).sum(axis=0)
        )
        settled, splittable = rule.split(
            active_trees[tree_id].large["id"], candidates[tree_id], counts
        )
        return pa.table(
            {
                "tree": [tree_id],
                "settled": [settled.tobytes()],
                "divisible": [splittable.tobytes()],
            }
        )

    by_tree = blocks.mapInArrow(build_histograms, "tree long, counts binary").groupBy(
        "tree"
    )
    return by_tree.applyInArrow(
        find_best_splits, "tree long, settled binary, divisible binary"
    )


def _assemble_trees(
    blocks: DataFrame,
    partial_trees: dict[int, _PartialTree],
    most_draws: int,
    rule: SplitRule,
) -> DataFrame:
    """Grow each partial tree's subtrees and combine them with it into one `TREE_SCHEMA` row."""

    def assemble_tree(subtrees: pa.Table) -> pa.Table:
        tree_id = subtrees["tree"][0].as_py()
        nodes = np.concatenate(
            [
                partial_trees[tree_id].settled,
                _concat_buffers(subtrees["nodes"], NODE_DTYPE),
            ]
        )
        return pa.table({"tree": [tree_id], "packed": [rule.finished(nodes).packed()]})

    spark = blocks.sparkSession
    # Add an empty row per tree, so that trees with no subtrees left to grow still form a group.
    placeholders = spark.range(
        min(partial_trees), max(partial_trees) + 1, numPartitions=1
    ).select("id", F.lit(b""))
    parts = _grow_subtrees(blocks, partial_trees, most_draws, rule).union(placeholders)
    by_tree = parts.repartition(
        math.ceil(len(partial_trees) / _TREES_PER_TASK), "tree"
    ).groupBy("tree")
    return by_tree.applyInArrow(assemble_tree, TREE_SCHEMA)


def _grow_subtrees(
    blocks: DataFrame,
    partial_trees: dict[int, _PartialTree],
    most_draws: int,
    rule: SplitRule,
) -> DataFrame:
    """Grow the subtrees rooted at the small nodes, returning `tree` and `nodes` per node batch."""
    width = len(rule.edges) + 1
    batch_ids = {
        tree_id: _assign_node_batches(tree.small, most_draws)
        for tree_id, tree in partial_trees.items()
    }

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, codes in _unpack_blocks(batches, rule):
            row_major = np.zeros((codes.shape[1], width), codes.dtype)
            row_major[:, :-1] = codes.T
            for tree_id, (settled, _, small) in partial_trees.items():
                if len(small):
                    rows, weights = zip(
                        *_iter_bootstrap_rows(
                            codes, settled, small, [rule.seed, tree_id, block_id]
                        )
                    )
                    sampled = row_major.take(np.concatenate(rows), axis=0, mode="clip")
                    sampled[:, -1] = np.concatenate(weights)
                    columns = {
                        "tree": np.full(len(small), tree_id),
                        "bundle": batch_ids[tree_id],
                        "top": small["id"].copy(),
                        "rows": _to_binary_array(sampled, list(map(len, rows))),
                    }
                    yield pa.record_batch(columns)

    def grow_node_batch(parts: pa.Table) -> pa.Table:
        tree_id = parts["tree"][0].as_py()
        root_ids = parts["top"].to_numpy()
        order = root_ids.argsort()
        buffers = [part.as_buffer() for part in parts["rows"]]
        chunks = [np.frombuffer(buffers[i], rule.code_type) for i in order]
        offsets = np.cumsum([0, *map(len, chunks)]) // width
        columns = np.empty((width, offsets[-1]), rule.code_type)
        np.concatenate(
            [chunk.reshape(-1, width).T for chunk in chunks], axis=1, out=columns
        )
        root_ids, first_indices = np.unique(root_ids[order], return_index=True)
        row_indices = np.split(np.arange(offsets[-1]), offsets[first_indices[1:]])
        nodes = rule.branches(
            tree_id, dict(zip(root_ids.tolist(), row_indices, strict=True)), columns
        )
        return pa.table({"tree": [tree_id], "nodes": [nodes.tobytes()]})

    n_tasks = math.ceil(
        _estimate_subtree_bytes(partial_trees.values(), rule) / _BYTES_PER_TASK
    )
    n_tasks = max(n_tasks, get_shuffle_partitions(blocks.sparkSession))
    routed = blocks.mapInArrow(
        route_rows, "tree long, bundle long, top long, rows binary"
    )
    by_node_batch = routed.repartition(n_tasks, "tree", "bundle").groupBy(
        "tree", "bundle"
    )
    return by_node_batch.applyInArrow(grow_node_batch, "tree long, nodes binary")


def _assign_node_batches(nodes: np.ndarray, most_draws: int) -> np.ndarray:
    """Assign each node a batch id by first-fit decreasing bin packing, with capacity `most_draws`."""
    draws = nodes["draws"].sum(axis=1)
    batch_ids = np.zeros(len(nodes), np.int64)
    loads = []
    for node in np.argsort(-draws):
        with_capacity = (
            i for i, load in enumerate(loads) if load + draws[node] <= most_draws
        )
        batch_ids[node] = next(with_capacity, len(loads))
        if batch_ids[node] == len(loads):
            loads.append(0)
        loads[batch_ids[node]] += draws[node]
    return batch_ids


def _estimate_subtree_bytes(
    partial_trees: Iterable[_PartialTree], rule: SplitRule
) -> float:
    """Estimate the size in bytes of the rows needed to grow the remaining subtrees."""
    n_rows = sum(tree.small["draws"].sum() for tree in partial_trees) * np.mean(
        _DRAWS > 0
    )
    return n_rows * (len(rule.edges) + 1) * rule.code_type.itemsize


def _iter_bootstrap_rows(
    codes: np.ndarray,
    settled: np.ndarray,
    target_nodes: np.ndarray,
    seed: Sequence[int],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and bootstrap counts of the block's sampled rows in each target node."""
    n_rows = codes.shape[1]
    random_bits = (
        np.random.PCG64(seed).random_raw(n_rows // 4 + 1).view(np.uint16)[:n_rows]
    )
    splits = get_splits(settled)
    row_masks = {1: random_bits >= _FIRST_DRAWN}
    for target in target_nodes["id"].tolist():
        for node in (target >> shift for shift in reversed(range(target.bit_length()))):
            if node not in row_masks:
                feature, last_bin = splits[node // 2]
                row_masks[node] = row_masks[node // 2] & child_mask(
                    node, codes[feature], last_bin
                )
        rows = row_masks.pop(target).nonzero()[0]
        yield rows, take(_DRAWS, take(random_bits, rows))


def _to_binary_array(rows: np.ndarray, lengths: Sequence[int]) -> pa.Array:
    """Build a zero-copy binary array whose i-th value holds the next `lengths[i]` rows."""
    offsets = np.cumsum([0, *lengths]) * rows.shape[1] * rows.itemsize
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(rows.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], rule: SplitRule
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for block_id, packed in zip(
            batch["block"].to_pylist(), batch["codes"], strict=True
        ):
            codes = np.frombuffer(packed.as_buffer(), rule.code_type)
            yield block_id, codes.reshape(len(rule.edges), -1)


def _concat_buffers(parts: pa.ChunkedArray, kind: np.dtype | type) -> np.ndarray:
    return np.frombuffer(b"".join(part.as_buffer() for part in parts), kind)
