"""Vectorized evaluation of sequential recurrences such as the Viterbi recursion."""

from collections.abc import Callable

import numpy as np

_STEPS_PER_LANE = 128


def scan_recurrence(
    step: Callable[..., np.ndarray], initial: np.ndarray, *inputs: np.ndarray
) -> np.ndarray:
    """Compute all states of `state[t] = step(state[t - 1], *inputs[t])`, with time as the last axis.

    The time axis is split into lanes that run in parallel, each from a speculative start state. A
    lane is recomputed whenever its start state differs from the previous lane's final state, so the
    result is exact. Chain models converge within a few steps regardless of the start state, which
    keeps recomputation short (Maleki et al., 2014). `step` must treat the last axis of its
    arguments as independent lanes.
    """
    length = inputs[0].shape[-1]
    n_lanes = length // _STEPS_PER_LANE + 1
    lane_inputs = [_reshape_to_lanes(values, n_lanes) for values in inputs]
    start_states = np.repeat(initial[..., None], n_lanes, axis=-1)
    states = np.empty((_STEPS_PER_LANE, *start_states.shape), initial.dtype)

    active_lanes = slice(None)
    for iteration in range(n_lanes):
        state = start_states[..., active_lanes]
        for t, stored in enumerate(states):
            state = step(
                state, *(values[t][..., active_lanes] for values in lane_inputs)
            )
            if iteration and np.array_equal(state, stored[..., active_lanes]):
                break
            stored[..., active_lanes] = state
        mismatch = start_states[..., 1:] != states[-1, ..., :-1]
        active_lanes = np.flatnonzero(mismatch.any(axis=tuple(range(initial.ndim)))) + 1
        if not len(active_lanes):
            break
        start_states[..., 1:] = states[-1, ..., :-1]
    return np.moveaxis(states, 0, -1).reshape(*initial.shape, -1)[..., :length]


def _reshape_to_lanes(values: np.ndarray, n_lanes: int) -> np.ndarray:
    """Zero-pad the time axis and reshape from (..., time) to (step, ..., lane)."""
    padded = np.zeros((*values.shape[:-1], n_lanes * _STEPS_PER_LANE), values.dtype)
    padded[..., : values.shape[-1]] = values
    by_lane = padded.reshape(*values.shape[:-1], n_lanes, _STEPS_PER_LANE)
    return np.ascontiguousarray(np.moveaxis(by_lane, -1, 0))
