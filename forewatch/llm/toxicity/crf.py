"""A linear-chain conditional random field (CRF) with two tags, clean and toxic.

The score of a tag sequence is the sum of each toxic word's `emission`, plus `coupling` for each
pair of adjacent toxic words. With two tags, any other transition weight only shifts the emissions.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from forewatch.llm.support.recurrence import scan_recurrence

_MAX_EMISSION = 30.0


class Marginals(NamedTuple):
    """Probability that each word is toxic (`word`) and that it and its predecessor are (`pair`)."""

    word: np.ndarray
    pair: np.ndarray


def forward_backward(
    emission: np.ndarray, coupling: float, is_first: np.ndarray
) -> Marginals:
    """Compute marginals over concatenated texts; `is_first` marks the first word of each text."""
    odds = np.exp(np.clip(emission, -_MAX_EMISSION, _MAX_EMISSION))
    prev_gain = np.where(is_first, 0.0, np.expm1(coupling))
    next_gain = np.roll(prev_gain, -1)

    def step(
        neighbour_prob: np.ndarray, word_odds: np.ndarray, gain: np.ndarray
    ) -> np.ndarray:
        return _odds_to_probability(word_odds * (1 + neighbour_prob * gain))

    forward = scan_recurrence(step, np.zeros(()), odds, prev_gain)
    backward = scan_recurrence(step, np.zeros(()), odds[::-1], next_gain[::-1])[::-1]
    prev_forward = np.roll(forward, 1)
    next_backward = np.roll(backward, -1)
    joint = np.where(is_first, 0.0, prev_forward * backward)
    return Marginals(
        word=_odds_to_probability(
            odds * (1 + prev_forward * prev_gain) * (1 + next_backward * next_gain)
        ),
        pair=joint * (1 + prev_gain) / (1 + joint * prev_gain),
    )


def minimise_rprop(
    gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int
) -> np.ndarray:
    """Minimise an objective with Rprop, starting from zero and adapting a step size per weight."""
    weights = np.zeros(size)
    prev_sign = np.zeros(size)
    step_size = np.full(size, 0.1)
    for _ in range(steps):
        sign = np.sign(gradient(weights))
        agreement = sign * prev_sign
        step_size = np.minimum(
            step_size * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
        )
        prev_sign = np.where(agreement < 0, 0, sign)
        weights -= prev_sign * step_size
    return weights


def _odds_to_probability(odds: np.ndarray) -> np.ndarray:
    return odds / (1 + odds)
