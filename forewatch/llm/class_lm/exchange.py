"""Exchange clustering (Kneser and Ney, 1993), distributed following Uszkoreit and Brants (2008)."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewatch.llm.class_lm.neighbours import SIDES, Neighbours, NeighbourContexts
from forewatch.llm.class_lm.units import END_UNIT
from forewatch.llm.support.batches import Batches, unpacked
from forewatch.llm.support.seeded import uniform_draw
from forewatch.operators.lookups import broadcast_if_small
from forewatch.sources.scratch import materialize

END_CLASS = 0


def cluster_units(neighbours: Neighbours, sweeps: int) -> tuple[DataFrame, np.ndarray]:
    """Cluster the units and return each `unit`'s `class` and the class bigram count matrix.

    Each sweep samples a fraction of the units and moves each to the class that maximizes the corpus
    likelihood with all other units held fixed; ties go to the lowest class. Simultaneous moves can
    overshoot, in which case the sweep is rejected and the fraction is halved, so the likelihood
    never decreases. The end token has a reserved class, and unseen units keep their initial class.
    """
    unit = F.col("unit")
    n_classes = neighbours.n_classes
    initial_class = F.when(unit == END_UNIT, END_CLASS).otherwise(
        unit % (n_classes - 1) + 1
    )
    classes = neighbours.known.select("unit", initial_class.alias("class"))
    current = neighbours.under(classes)
    # Compute the initial counts by moving every unit from a sentinel class to its initial class.
    initial_moves = current.lists.withColumns(
        {"class": initial_class, "previous": F.lit(n_classes)}
    )
    pairs = _cells_to_matrix(
        _aggregate_cell_deltas(initial_moves, current.slots, "following", n_classes),
        n_classes,
    )

    sample_fraction = 0.5
    for sweep in range(sweeps):
        is_sampled = (unit != END_UNIT) & (
            uniform_draw(sweep, "unit") < sample_fraction
        )
        candidates = current.lists.withColumns(
            {side: F.when(is_sampled, F.col(side)) for side in SIDES}
        )
        propose = partial(_propose_moves, current.slots, pairs)
        proposed = materialize(
            candidates.mapInArrow(propose, "unit int, previous int, class int")
        )
        updated = neighbours.under(proposed)
        delta = _compute_bigram_delta(current, updated, proposed, n_classes)
        if log_likelihood(pairs + delta) > log_likelihood(pairs):
            classes = proposed.drop("previous")
            pairs = pairs + delta
            current = updated
        elif delta.any():
            sample_fraction /= 2
    return classes, pairs


def log_likelihood(pairs: np.ndarray) -> float:
    """Return the class-dependent terms of the corpus log likelihood."""
    return _x_log_x(pairs).sum() - 2 * _x_log_x(pairs.sum(axis=1)).sum()


def exchange_gains(
    pairs: np.ndarray,
    current_class: np.ndarray,
    following: np.ndarray,
    preceding: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the `log_likelihood` gain of adding each unit to each class.

    Gains are measured after removing the unit from `current_class`. `following` and `preceding`
    hold each unit's neighbour counts by class, excluding `self_loops`, the number of times the unit
    follows itself.
    """
    is_current = current_class[:, None] == np.arange(len(pairs))
    unit_counts = (following.sum(axis=1) + self_loops)[:, None]
    diagonal_counts = following + preceding + self_loops[:, None]
    gains = _x_log_x_delta(
        pairs.diagonal() - is_current * diagonal_counts, diagonal_counts
    )
    gains -= 2 * _x_log_x_delta(
        pairs.sum(axis=1) - is_current * unit_counts, unit_counts
    )
    for matrix, context, opposite_context in (
        (pairs.T, following, preceding),
        (pairs, preceding, following),
    ):
        cross_class = np.where(is_current, 0, context)
        move_gains = _x_log_x_delta(
            matrix[current_class] - opposite_context, context[is_current][:, None]
        )
        for other_class, counts in enumerate(cross_class.T):
            # Most units share a few small counts, so compute the logarithms once per distinct count.
            unique_counts, inverse = np.unique(counts, return_inverse=True)
            gains_by_count = _x_log_x_delta(matrix[other_class], unique_counts[:, None])
            gains_by_count[:, other_class] = 0
            move_gains += gains_by_count.take(inverse, axis=0)
        stay_gains = _x_log_x_delta(
            matrix.T[current_class] - cross_class, cross_class
        ).sum(axis=1, keepdims=True)
        gains += np.where(is_current, stay_gains, move_gains)
    return gains


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def _entries(adjacency: pa.StructArray, slots: np.ndarray) -> tuple[np.ndarray, ...]:
    """Flatten one side's adjacency lists into arrays of row index, class and count."""
    packed_slots, packed_counts, *joined = adjacency.flatten()
    (slot, offsets), (count, _) = unpacked(packed_slots, np.int32), unpacked(
        packed_counts, np.int64
    )
    entries = (
        np.repeat(np.arange(len(adjacency)), np.diff(offsets)),
        slots.take(slot),
        count,
    )
    for lists in joined:
        joined_entries = pc.list_parent_indices(lists), *lists.flatten().flatten()
        entries = tuple(map(np.append, entries, joined_entries))
    return entries


def _context_counts(
    adjacency: pa.StructArray, slots: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return neighbour counts by unit and class, with an extra last column for self-loops."""
    (row, class_id, count), width = _entries(adjacency, slots), n_classes + 1
    return np.bincount(row * width + class_id, count, len(adjacency) * width).reshape(
        -1, width
    )


def _propose_moves(slots: np.ndarray, pairs: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        current_class = slots[batch["own"].to_numpy()].astype(np.int32)
        following, preceding = (
            _context_counts(batch[side], slots, len(pairs)) for side in SIDES
        )
        candidates = np.flatnonzero(following.any(axis=1))
        best_class = current_class.copy()
        contexts = (
            following[candidates, :-1],
            preceding[candidates, :-1],
            following[candidates, -1],
        )
        best_class[candidates] = exchange_gains(
            pairs, current_class[candidates], *contexts
        ).argmax(axis=1)
        yield pa.record_batch(
            {"unit": batch["unit"], "previous": current_class, "class": best_class}
        )


def _compute_bigram_delta(
    before: NeighbourContexts,
    after: NeighbourContexts,
    proposed: DataFrame,
    n_classes: int,
) -> np.ndarray:
    """Compute the change in class bigram counts, using only the moved units' adjacency lists.

    The update has two steps: reassign the first unit of each bigram with the second held fixed,
    then reassign the second unit with the first already in its new class.
    """
    moves = broadcast_if_small(proposed.filter(F.col("class") != F.col("previous")))
    outgoing_deltas, incoming_deltas = (
        _aggregate_cell_deltas(lists.join(moves, "unit"), slots, side, n_classes)
        for (lists, slots), side in zip((before, after), SIDES, strict=True)
    )
    return _cells_to_matrix(outgoing_deltas.union(incoming_deltas), n_classes)


def _aggregate_cell_deltas(
    moves: DataFrame, slots: np.ndarray, side: str, n_classes: int
) -> DataFrame:
    """Return partial deltas `n` per `cell` for moving one side's counts from `previous` to `class`."""

    def aggregate_partition(batches: Batches) -> Batches:
        deltas = np.zeros((n_classes + 1) * n_classes)
        for batch in batches:
            row, class_id, counts = _entries(batch[side], slots)
            class_id = np.where(
                class_id == n_classes, slots[batch["own"].to_numpy()][row], class_id
            )
            for name, sign in (("class", 1), ("previous", -1)):
                cells = (batch[name].to_numpy() * n_classes)[row] + class_id
                deltas += sign * np.bincount(cells, counts, len(deltas))
        delta_matrix = deltas[:-n_classes].reshape(n_classes, n_classes)
        flat = (delta_matrix if side == "following" else delta_matrix.T).ravel()
        yield pa.record_batch({"cell": np.flatnonzero(flat), "n": flat[flat != 0]})

    return moves.select("own", "class", "previous", side).mapInArrow(
        aggregate_partition, "cell long, n double"
    )


def _cells_to_matrix(cells: DataFrame, n_classes: int) -> np.ndarray:
    totals = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    flat = np.zeros(n_classes * n_classes)
    flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return flat.reshape(n_classes, n_classes)
