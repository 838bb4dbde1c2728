"""Minimise log loss with Newton's method, sharing passes over the data across many models.

MLlib fits one model at a time and needs about a hundred passes on these strongly correlated
features. With few features the Hessian is cheap to aggregate, and about ten passes converge.
Most of those passes only approach the optimum, so large fits warm-start on a sample of the rows.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from forewatch.operators.blocks import CachedBlocks, BlockQuery, Selection

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1_000
# Stop once a step's predicted improvement is below this fraction of the loss. That step is still
# applied, and squares the remaining error (quadratic convergence).
_TOLERANCE = 1e-9
_WARM_START_TOLERANCE = 1e-3
_WARM_START_ITERATIONS = 15
# Small enough to stay in the CPU cache.
_VALUES_PER_BATCH = 65_536


@dataclass(frozen=True)
class LogLoss:
    """Summed weighted log loss plus an L2 term of `penalty` times half the squared weights.

    Each row holds the raw features followed by a 0/1 label, which indexes `class_weights` and
    `targets`. A coefficient vector holds the weights of the standardised features followed by the
    intercept, which is not penalised.
    """

    fill: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    class_weights: np.ndarray
    targets: np.ndarray
    penalty: float

    def sums(self, coefs: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the unpenalised loss, gradient and Hessian over `rows` as one flat vector."""
        batch_size = max(_VALUES_PER_BATCH // rows.shape[1], rows.shape[1])
        return sum(
            self._sums(coefs, rows[i : i + batch_size])
            for i in range(0, len(rows), batch_size)
        )

    def _sums(self, coefs: np.ndarray, rows: np.ndarray) -> np.ndarray:
        label = rows[:, -1].astype(int)
        design = np.empty(rows.shape, order="F")
        features = np.subtract(rows[:, :-1], self.centre, out=design[:, :-1])
        np.copyto(features, self.fill - self.centre, where=np.isnan(features))
        features /= self.spread
        design[:, -1] = 1
        weight = self.class_weights[label]
        target = self.targets[label]

        log_odds = design @ coefs
        softplus = np.logaddexp(0, log_odds)
        probability = np.exp(log_odds - softplus)
        loss = weight @ (softplus - target * log_odds)
        gradient = (weight * (probability - target)) @ design
        design *= np.sqrt(weight * probability * np.exp(-softplus))[:, None]
        return np.concatenate([[loss], gradient, (design.T @ design).ravel()])


class _NewtonState:
    """Solver state for one objective. Backtracks by halving any step that increases the loss."""

    def __init__(
        self,
        objective: LogLoss,
        start: np.ndarray | None = None,
        tolerance: float = _TOLERANCE,
    ):
        self._ridge = np.append(np.full(len(objective.centre), objective.penalty), 0.0)
        self.point = self._best_point = (
            np.zeros_like(self._ridge) if start is None else start
        )
        self._tolerance = tolerance
        self._best_loss = np.inf
        self._iterations = 0
        self.finished = False

    def advance(self, sums: np.ndarray) -> None:
        """Run one iteration, given `LogLoss.sums` over all rows at the current point."""
        n_coefs = len(self.point)
        loss = sums[0] + self._ridge @ self.point**2 / 2
        if not np.isfinite(loss):
            raise ValueError("the features are too large to be standardised")
        if loss > self._best_loss:
            self.point = (self.point + self._best_point) / 2
        else:
            gradient = sums[1 : n_coefs + 1] + self._ridge * self.point
            hessian = sums[n_coefs + 1 :].reshape(n_coefs, n_coefs) + np.diag(
                self._ridge
            )
            step = np.linalg.solve(hessian, gradient)
            self._best_loss, self._best_point = loss, self.point
            self.point = self.point - step
            self.finished = gradient @ step <= self._tolerance * loss
        self._iterations += 1
        if self._iterations == MAX_ITERATIONS and not self.finished:
            log.warning(
                "a logistic fit has not converged in %d iterations", MAX_ITERATIONS
            )
            self.point, self.finished = self._best_point, True


def minimise(
    blocks: CachedBlocks,
    problems: Sequence[tuple[Selection, LogLoss]],
    warm_start_fraction: float | None = None,
) -> list[np.ndarray]:
    """Return the coefficients that minimise each objective over all rows of its selection.

    If `warm_start_fraction` is set, the solver starts from the optimum on that fraction of the
    rows. The objectives are convex, so this saves passes and converges to the same solution.
    """
    warm_starts = (
        _compute_warm_starts(blocks, problems, warm_start_fraction)
        if warm_start_fraction
        else {}
    )
    states = [
        _NewtonState(objective, warm_starts.get(i))
        for i, (_, objective) in enumerate(problems)
    ]
    _run_newton_iterations(blocks, problems, states, MAX_ITERATIONS)
    return [state.point for state in states]


def _compute_warm_starts(
    blocks: CachedBlocks, problems: Sequence[tuple[Selection, LogLoss]], fraction: float
) -> dict[int, np.ndarray]:
    """Return initial coefficients for each problem that converges quickly on a sample of rows."""
    scaled = [
        (selection, replace(loss, penalty=loss.penalty * fraction))
        for selection, loss in problems
    ]
    states = [
        _NewtonState(objective, tolerance=_WARM_START_TOLERANCE)
        for _, objective in scaled
    ]
    with blocks.thinned(fraction) as sampled_blocks:
        _run_newton_iterations(sampled_blocks, scaled, states, _WARM_START_ITERATIONS)
    return {i: state.point for i, state in enumerate(states) if state.finished}


def _run_newton_iterations(
    blocks: CachedBlocks,
    problems: Sequence[tuple[Selection, LogLoss]],
    states: Sequence[_NewtonState],
    max_iter: int,
) -> None:
    for _ in range(max_iter):
        queries = {
            i: BlockQuery(selection, partial(objective.sums, states[i].point))
            for i, (selection, objective) in enumerate(problems)
            if not states[i].finished
        }
        if not queries:
            return
        for i, sums in blocks.ask(queries, np.add).items():
            states[i].advance(sums)


def minimise_in_memory(objective: LogLoss, rows: np.ndarray) -> np.ndarray:
    """Minimise the objective over an in-memory matrix within a single task."""
    state = _NewtonState(objective)
    while not state.finished:
        state.advance(objective.sums(state.point, rows))
    return state.point
