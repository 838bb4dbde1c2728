"""Learn rejection rules by sequential covering with reduced-error pruning (Cohen, 1995)."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# One of these folds is held out to prune each rule.
_PRUNING_FOLDS = 3
# Good rows within this many standard deviations of a threshold reduce the gain of its split.
_SAFETY_MARGIN = 0.25


class Condition(NamedTuple):
    """A threshold predicate: `statistic > threshold` if `above`, else `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def holds(
        self, features: Mapping[str, np.ndarray] | Mapping[str, Column]
    ) -> np.ndarray | Column:
        """Evaluate the predicate on NumPy arrays, or build it as a Spark expression on columns."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


class Rule(NamedTuple):
    """Rejects rows that meet all conditions. `n_covered` and `precision` are training metrics."""

    conditions: tuple[Condition, ...]
    n_covered: int
    precision: float

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. Rows that match no rule are kept."""

    rules: tuple[Rule, ...]

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _matches_all(rule.conditions, features), str(rule)
            )
        return case_expr


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    is_bad: np.ndarray,
    min_covered: int = 2,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules that match the bad rows by sequential covering.

    Each rule is grown by information gain on two thirds of the uncovered rows and pruned on the
    held-out third. The best rule across the three folds is kept. Learning stops when no candidate
    covers at least `min_covered` bad rows with at least `min_precision`.

    Splits never separate equal values. Ties prefer the lower threshold, the earlier feature, the
    shorter rule and the earlier fold. The list is empty if there are no bad rows.
    """
    rules, remaining = [], np.arange(len(is_bad))
    while is_bad[remaining].any():
        by_label = remaining[np.argsort(is_bad[remaining], kind="stable")]
        fold = np.arange(len(by_label)) % _PRUNING_FOLDS
        candidates = []
        for holdout_fold in range(_PRUNING_FOLDS):
            unpruned = _grow_rule(features, is_bad, by_label[fold != holdout_fold])
            if conditions := _prune_rule(
                unpruned, features, is_bad, by_label[fold == holdout_fold]
            ):
                covered_labels = is_bad[
                    _filter_covered_rows(conditions, features, remaining)
                ]
                if (
                    covered_labels.sum() >= min_covered
                    and covered_labels.mean() >= min_precision
                ):
                    candidates.append(
                        Rule(
                            conditions,
                            len(covered_labels),
                            float(covered_labels.mean()),
                        )
                    )
        if not candidates:
            break
        rules.append(
            max(candidates, key=lambda rule: rule.n_covered * (2 * rule.precision - 1))
        )
        remaining = np.setdiff1d(
            remaining, _filter_covered_rows(rules[-1].conditions, features, remaining)
        )
    return DecisionList(tuple(rules))


def _matches_all(
    conditions: Sequence[Condition], features: Mapping
) -> np.ndarray | Column:
    return reduce(
        operator.and_, (condition.holds(features) for condition in conditions)
    )


def _filter_covered_rows(
    conditions: Sequence[Condition], features: Mapping, rows: np.ndarray
) -> np.ndarray:
    return rows[_matches_all(conditions, features)[rows]]


def _grow_rule(
    features: Mapping[str, np.ndarray], is_bad: np.ndarray, rows: np.ndarray
) -> list[Condition]:
    conditions = []
    while 0 < is_bad[rows].sum() < len(rows):
        splits = (
            _find_best_split(name, above, column[rows], is_bad[rows])
            for name, column in features.items()
            for above in (True, False)
        )
        _, condition = max(
            filter(None, splits), key=operator.itemgetter(0), default=(0, None)
        )
        if condition is None:
            break
        conditions.append(condition)
        rows = _filter_covered_rows([condition], features, rows)
    return conditions


def _find_best_split(
    feature_name: str, above: bool, column: np.ndarray, is_bad: np.ndarray
) -> tuple[float, Condition] | None:
    """Find the split with the highest FOIL gain.

    Returns its gain adjusted for the safety margin and its condition, or None if no split has a
    positive gain.
    """
    unique_values, value_ids = np.unique(column, return_inverse=True)
    n_rows, n_bad = (
        np.cumsum(np.bincount(value_ids, weights))[:-1] for weights in (None, is_bad)
    )
    if above:
        n_rows = len(column) - n_rows
        n_bad = is_bad.sum() - n_bad
    gains = n_bad * np.log(np.maximum(n_bad, 1) / n_rows / is_bad.mean())
    if gains.max(initial=0) <= 0:
        return None
    best = gains.argmax()
    threshold = _round_between(*unique_values[best : best + 2].tolist())
    signed_distance = column - threshold if above else threshold - column
    n_margin_violations = np.count_nonzero(
        ~is_bad & (signed_distance > -_SAFETY_MARGIN * column.std())
    )
    precision = n_bad[best] / (n_bad[best] + n_margin_violations)
    return n_bad[best] * np.log(precision / is_bad.mean()), Condition(
        feature_name, above, threshold
    )


def _round_between(low: float, high: float) -> float:
    """Return a value near the midpoint with few significant digits, to keep rules readable."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next((n for n in rounded if abs(n - midpoint) < tolerance and n < high), low)


def _prune_rule(
    conditions: list[Condition], features: Mapping, is_bad: np.ndarray, rows: np.ndarray
) -> tuple[Condition, ...]:
    """Return the shortest prefix with the best holdout score; empty if no score is positive."""
    scores = [0]
    for condition in conditions:
        rows = _filter_covered_rows([condition], features, rows)
        scores.append(2 * is_bad[rows].sum() - len(rows))
    return tuple(conditions[: np.argmax(scores)])
