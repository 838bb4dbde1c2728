"""Bottom-up trie aggregation: starting at the deepest level, drop the last turn and regroup.

An entry holds a `path` of nodes and the partial stats (`tallies`) at some depths along it. Spark
sorts the entries by path, which makes every subtree contiguous. A batch therefore contains all
entries for its nodes, except for the nodes on its first and last paths. These two boundary paths
are carried over (`survives`) with the stats rolled up into them, and are aggregated again together
with the adjacent entries.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forewatch.llm.support.batches import (
    Batches,
    group_into_lists,
    run_start_mask,
    to_struct_array,
)
from forewatch.operators.chunks import get_shuffle_partitions
from forewatch.sources.scratch import materialize


class _NodeStats(NamedTuple):
    """Named rows of a stats matrix, which has one column per stats record.

    `step` indexes the flattened steps of all paths. `ending` indexes the digests, or is -1 if the
    record has no digest.
    """

    step: np.ndarray
    ending: np.ndarray
    depth: np.ndarray
    conv_id: np.ndarray
    n_convs: np.ndarray
    n_children: np.ndarray
    n_leaves: np.ndarray
    saved_tokens: np.ndarray


STATS_COLUMNS = (*_NodeStats._fields[2:], "ends_sha256")
_MERGE_UFUNCS = (
    np.minimum,
    np.maximum,
    np.minimum,
    np.minimum,
    np.add,
    np.add,
    np.add,
    np.add,
)
_STEP_TYPE = pa.struct(dict.fromkeys(("high", "low", "n_words"), pa.int64()))
_STATS_TYPE = pa.struct(
    dict.fromkeys(STATS_COLUMNS, pa.int64()) | {"ends_sha256": pa.string()}
)
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.list_(_STEP_TYPE),
        "tallies": pa.list_(_STATS_TYPE),
        "survives": pa.bool_(),
    }
)


def aggregate_subtrees(entries: DataFrame, stem: int) -> DataFrame:
    """Return `node`, `parent` and `STATS_COLUMNS` for every node on paths starting at depth `stem`.

    Rows at that depth are partial aggregates, so a node may have several. Each task aggregates its
    own partition, then a single task aggregates the two boundary paths of every partition.
    """
    sort_keys = F.col("path")[0].high, F.col("path")[1].high, F.col("path")
    partitioned = entries.repartitionByRange(
        get_shuffle_partitions(entries.sparkSession), *sort_keys
    )

    def run_pass(df: DataFrame, is_everything: bool) -> DataFrame:
        aggregate = partial(_aggregate_partition, stem, is_everything)
        schema = from_arrow_schema(_ENTRY_SCHEMA)
        return materialize(
            df.sortWithinPartitions(*sort_keys).mapInArrow(aggregate, schema)
        )

    first_pass = run_pass(partitioned, is_everything=False)
    final_pass = run_pass(
        first_pass.where("survives").repartition(1), is_everything=True
    )
    parent, node = (F.col("path")[i].dropFields("n_words") for i in range(2))
    finalised = first_pass.where(~F.col("survives")).union(final_pass)
    return finalised.select(
        node.alias("node"), parent.alias("parent"), F.inline("tallies")
    )


def _aggregate_partition(stem: int, is_everything: bool, batches: Batches) -> Batches:
    carryover = None
    for batch in batches:
        entries = batch.select(["path", "tallies"])
        if carryover is not None:
            entries = pa.concat_batches([carryover.cast(entries.schema), entries])
        finalised, carryover = _aggregate_batch(
            entries, stem, sorted({0, len(entries) - 1})
        )
        yield _marked(finalised, survives=False)
    if carryover is not None and is_everything:
        yield _marked(_aggregate_batch(carryover, stem, [])[0], survives=False)
    elif carryover is not None:
        yield _marked(carryover, survives=True)


def _marked(entries: pa.RecordBatch, survives: bool) -> pa.RecordBatch:
    return entries.append_column("survives", pa.repeat(survives, len(entries))).cast(
        _ENTRY_SCHEMA
    )


def _aggregate_batch(
    entries: pa.RecordBatch, stem: int, boundary_indices: list[int]
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the finalised nodes, each with a (parent, node) path, and the boundary entries."""
    paths = entries["path"]
    steps = entries["path"].flatten()
    high, low, n_words = (field.to_numpy() for field in steps.flatten())
    lengths = paths.value_lengths().to_numpy()
    path_offsets = np.cumsum(lengths) - lengths
    input_stats, digests = _stats_to_matrix(entries["tallies"], path_offsets - stem)
    level_offsets = np.searchsorted(
        _NodeStats(*input_stats).depth - stem, np.arange(lengths.max() + 1)
    )

    rolled_up = input_stats[:, :0]
    final_parts = []
    carry_parts = [input_stats[:, :0]]
    for level in reversed(range(lengths.max())):
        level_stats = input_stats[:, level_offsets[level] : level_offsets[level + 1]]
        nodes = _merge_node_stats(np.hstack([rolled_up, level_stats]), high, low)
        if level:
            for boundary_step in (
                path_offsets[i] + level for i in boundary_indices if level < lengths[i]
            ):
                step = _NodeStats(*nodes).step
                on_path = (high[step] == high[boundary_step]) & (
                    low[step] == low[boundary_step]
                )
                step[on_path] = boundary_step
                carry_parts.append(nodes[:, on_path])
                nodes = nodes[:, ~on_path]
            nodes, rolled_up = _finalise_nodes(_NodeStats(*nodes), n_words)
        final_parts.append(nodes)

    final_stats = _NodeStats(*np.hstack(final_parts))
    carry_stats = _NodeStats(*_sort_by_step(np.hstack(carry_parts)))
    edge_steps = np.column_stack(
        [final_stats.step - (final_stats.depth > stem), final_stats.step]
    ).ravel()
    node_indices = np.arange(len(final_stats.step))
    edges = group_into_lists(
        steps.take(edge_steps), node_indices.repeat(2), len(node_indices)
    )
    path_indices = (
        np.searchsorted(path_offsets[boundary_indices], carry_stats.step, "right") - 1
    )
    return (
        _matrix_to_entries(edges, final_stats, digests, node_indices),
        _matrix_to_entries(
            paths.take(np.array(boundary_indices, int)),
            carry_stats,
            digests,
            path_indices,
        ),
    )


def _merge_node_stats(
    stats: np.ndarray, high: np.ndarray, low: np.ndarray
) -> np.ndarray:
    """Merge the partial stats of each node, which are adjacent when sorted in path order."""
    stats = _sort_by_step(stats)
    step = _NodeStats(*stats).step
    run_starts = np.flatnonzero(run_start_mask(high[step]) | run_start_mask(low[step]))
    ufunc_rows = zip(_MERGE_UFUNCS, stats, strict=True)
    return np.array([ufunc.reduceat(row, run_starts) for ufunc, row in ufunc_rows])


def _finalise_nodes(
    nodes: _NodeStats, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's stats including its own contribution, and the roll-up for its parent."""
    totals = nodes._replace(
        n_leaves=np.maximum(nodes.n_leaves, 1),
        saved_tokens=nodes.saved_tokens + (nodes.n_convs - 1) * n_words[nodes.step],
    )
    ones = np.ones_like(nodes.step)
    parent_stats = totals._replace(
        step=totals.step - 1, depth=totals.depth - 1, n_children=ones, ending=-ones
    )
    return np.array(totals), np.array(parent_stats)


def _sort_by_step(stats: np.ndarray) -> np.ndarray:
    return stats[:, np.argsort(_NodeStats(*stats).step, kind="stable")]


def _stats_to_matrix(
    stats_lists: pa.ListArray, root_steps: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the stats of all entries as a matrix sorted by depth, along with their digests.

    `root_steps` gives the step index that corresponds to depth 0 of each path.
    """
    *fields, digests = stats_lists.flatten().flatten()
    depth, *counts = (field.to_numpy() for field in fields)
    step = root_steps[pc.list_parent_indices(stats_lists).to_numpy()] + depth
    digest_indices = np.where(digests.is_valid(), np.arange(len(digests)), -1)
    return (
        np.array([step, digest_indices, depth, *counts])[
            :, np.argsort(depth, kind="stable")
        ],
        digests,
    )


def _matrix_to_entries(
    paths: pa.Array, stats: _NodeStats, digests: pa.Array, path_indices: np.ndarray
) -> pa.RecordBatch:
    counts = {name: getattr(stats, name) for name in STATS_COLUMNS[:-1]}
    node_digests = digests.take(pa.array(stats.ending, mask=stats.ending < 0))
    stats_lists = group_into_lists(
        to_struct_array(**counts, ends_sha256=node_digests), path_indices, len(paths)
    )
    return pa.record_batch({"path": paths, "tallies": stats_lists})
