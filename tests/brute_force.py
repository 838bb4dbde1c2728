"""Brute-force reference implementations of the library's distributed computations."""

import numpy as np
import pandas as pd

from forewatch.plans.common_sql import SERIES, windows_cte
from tests.compare import run_sql


def build_window_table(
    data_dir: str, size: int = 30, horizon: int = 10
) -> pd.DataFrame:
    """Compute all labelled windows, with their features and split, in SQL."""
    query = f"WITH {SERIES}, {windows_cte(size=size, horizon=horizon)} SELECT * FROM windows"
    windows_pdf = run_sql(query, data_dir).to_pandas()
    return windows_pdf.sort_values(["asset_id", "window_idx"], ignore_index=True)


def roc_auc(labels, scores) -> float | None:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(margins).mean() + 1) / 2 if margins.size else None


def sigmoid(log_odds):
    """Apply the logistic function."""
    return (1 + np.tanh(log_odds / 2)) / 2


def minimise_log_loss(features, targets, sample_weights, penalty) -> np.ndarray:
    """Return the coefficients followed by the intercept, fitted with damped Newton steps."""
    design = np.column_stack([features, np.ones(len(targets))])
    ridge = np.diag([penalty] * (design.shape[1] - 1) + [0])
    coef = np.zeros(design.shape[1])
    for _ in range(80):
        p = sigmoid(design @ coef)
        gradient = design.T @ (sample_weights * (p - targets)) + ridge @ coef
        coef -= (
            np.linalg.solve(
                (design.T * sample_weights * p * (1 - p)) @ design + ridge, gradient
            )
            / 2
        )
    return coef


def fit_logistic_terms(train: pd.DataFrame, features) -> pd.DataFrame:
    """Return each feature's fill value, mean, scale and coefficient, with the intercept last."""
    medians = (
        train[list(features)]
        .dropna(axis=1, how="all")
        .median()
        .reindex(features, fill_value=0)
    )
    imputed = train[list(features)].fillna(medians)
    mean, std = imputed.mean(), imputed.std(ddof=0)
    std = std.where(std > 1e-12, 1)
    labels = train.label.to_numpy()
    sample_weights = len(labels) / (2 * np.bincount(labels)[labels])
    terms = pd.DataFrame({"fill_value": medians, "centre": mean, "spread": std})
    terms.loc["intercept"] = 0, 0, 1
    return terms.assign(
        weight=minimise_log_loss((imputed - mean) / std, labels, sample_weights, 1)
    )


def predict_logistic_scores(
    train: pd.DataFrame, test: pd.DataFrame, features
) -> np.ndarray:
    """Fit a logistic regression on `train` and return its predicted probabilities for `test`."""
    terms = fit_logistic_terms(train, features)
    values = test[list(features)].assign(intercept=1).fillna(terms.fill_value)
    return sigmoid(((values - terms.centre) / terms.spread) @ terms.weight).to_numpy()


def fit_isotonic(scores, labels) -> tuple[np.ndarray, list[float]]:
    """Return the distinct scores and their isotonic fit, computed with the max-min formula."""
    by_score = pd.Series(labels).groupby(np.asarray(scores)).agg(["sum", "count"])
    cum_sum, cum_count = (np.append(0, by_score[name].cumsum()) for name in by_score)

    def compute_fitted_value(idx: int) -> float:
        starts = np.arange(idx + 1)[:, None]
        ends = np.arange(idx + 1, len(cum_sum))
        return (
            ((cum_sum[ends] - cum_sum[starts]) / (cum_count[ends] - cum_count[starts]))
            .min(axis=1)
            .max()
        )

    return by_score.index.to_numpy(), [
        compute_fitted_value(idx) for idx in range(len(by_score))
    ]
