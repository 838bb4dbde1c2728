"""Class-balanced, L2-penalised logistic regression on imputed and standardised features."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from forewatch.ml.linear import INTERCEPT, LinearModel, Term
from forewatch.ml.newton import LogLoss, minimise, minimise_in_memory
from forewatch.ml.scaling import FeatureScale, compute_scales
from forewatch.operators.blocks import CachedBlocks, Selection
from forewatch.operators.quantiles import (
    ColumnSummary,
    exact_quantiles,
    summarise_columns,
    summarise_matrix,
)

PENALTY = 1.0
# Below this many values, a full pass costs little more than the task launch overhead.
_LARGE_FIT_VALUES = 2**26
# Minority-class rows needed per coefficient for a warm start.
_START_ROWS_PER_WEIGHT = 20


def fit_terms(
    blocks: CachedBlocks, selections: Sequence[Selection], balanced: bool = True
) -> list[list[Term] | None]:
    """Fit one model per selection, sharing passes over the blocks.

    A selection's columns are the features followed by the label. Each model has its own imputation
    and scaling, and its last term is the intercept. The result is None for a selection that does
    not contain both classes. If `balanced` is False, every row has weight 1.
    """
    summaries = summarise_columns(blocks, selections)
    medians = exact_quantiles(blocks, selections, summaries, [0.5])
    scales = {
        i: compute_scales(selections[i].columns[:-1], summary, medians[i])
        for i, summary in enumerate(summaries)
        if _has_both_classes(summary)
    }
    problems = [
        (selections[i], _build_objective(scales[i], summaries[i], balanced))
        for i in scales
    ]
    sample_fraction = _warm_start_fraction([summaries[i] for i in scales])
    optima = dict(zip(scales, minimise(blocks, problems, sample_fraction), strict=True))
    return [
        _build_terms(scales[i], optima[i]) if i in optima else None
        for i in range(len(selections))
    ]


def fit_model(rows: DataFrame, features: Sequence[str]) -> LinearModel | None:
    """Fit a single model on all rows, or return None if either class is missing."""
    columns = [*features, "label"]
    with CachedBlocks(rows, columns) as blocks:
        [terms] = fit_terms(blocks, [Selection(columns)])
    return None if terms is None else LinearModel(terms)


def fit_terms_in_memory(features: Sequence[str], rows: np.ndarray) -> list[Term] | None:
    """Fit one model inside a task, on a matrix of the features followed by the label."""
    summary = summarise_matrix(rows)
    if not _has_both_classes(summary):
        return None
    medians = np.nanmedian(np.where(summary.count > 0, rows, 0.0), axis=0)
    scales = compute_scales(features, summary, medians)
    return _build_terms(
        scales, minimise_in_memory(_build_objective(scales, summary), rows)
    )


def _has_both_classes(summary: ColumnSummary) -> bool:
    return summary.lowest[-1] < summary.highest[-1]


def _warm_start_fraction(summaries: Sequence[ColumnSummary]) -> float | None:
    """Return the sampling fraction for a warm start, or None if it would not save work."""
    if sum(summary.count.sum() for summary in summaries) < _LARGE_FIT_VALUES:
        return None
    min_fraction = max(
        _START_ROWS_PER_WEIGHT
        * len(s.count)
        / (s.count[-1] * min(s.mean[-1], 1 - s.mean[-1]))
        for s in summaries
    )
    return max(float(min_fraction), 1 / 16) if min_fraction <= 1 / 4 else None


def _build_objective(
    scales: Sequence[FeatureScale], summary: ColumnSummary, balanced: bool = True
) -> LogLoss:
    fill_values, means, stds = np.array([scale[1:] for scale in scales]).T
    positive_rate = summary.mean[-1]
    class_weights = (
        0.5 / np.array([1 - positive_rate, positive_rate]) if balanced else np.ones(2)
    )
    return LogLoss(
        fill_values, means, stds, class_weights, np.array([0.0, 1.0]), PENALTY
    )


def _build_terms(
    scales: Sequence[FeatureScale], coefficients: np.ndarray
) -> list[Term]:
    with_intercept = [*scales, FeatureScale(INTERCEPT, 0.0, 0.0, 1.0)]
    return [
        Term(*scale, float(coefficients[i])) for i, scale in enumerate(with_intercept)
    ]


class BalancedLogisticRegression(Estimator):
    """Logistic regression pipeline stage with built-in imputation and scaling."""

    def __init__(self, features: Sequence[str]):
        super().__init__()
        self.features = list(features)

    def _fit(self, dataset: DataFrame) -> LinearModel:
        model = fit_model(dataset, self.features)
        if model is None:
            raise ValueError("training needs windows of both classes")
        return model
