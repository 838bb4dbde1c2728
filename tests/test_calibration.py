"""Tests for Platt and isotonic calibration against reference implementations."""

import numpy as np
import pytest

from forewatch.plans import scoring
from forewatch.plans.common_sql import SCORED
from tests.brute_force import fit_isotonic, minimise_log_loss, sigmoid
from tests.compare import run_sql
from tests.support import override_chunk_size


@pytest.fixture(scope="module")
def splits(awkward_tables):
    query = f"WITH {SCORED} SELECT * FROM scored ORDER BY ts, score_id"
    by_model = run_sql(query, awkward_tables).to_pandas().groupby("model_name")
    model_splits = [
        (rows[: 4 * len(rows) // 5], rows[4 * len(rows) // 5 :]) for _, rows in by_model
    ]
    return [
        (train, test)
        for train, test in model_splits
        if train.label.nunique() > 1 < train.score.nunique()
    ]


def calibrated(result_df):
    return dict(result_df.select("score_id", "calibrated").collect())


def test_platt_calibration_matches_reference(spark, awkward_tables, splits):
    expected = {}
    for train, test in splits:
        n_negative, n_positive = np.bincount(train.label)
        targets = np.where(
            train.label, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        mean, std = train.score.mean(), train.score.std()
        slope, intercept = minimise_log_loss((train.score - mean) / std, targets, 1, 0)
        expected |= zip(
            test.score_id, sigmoid(slope * (test.score - mean) / std + intercept)
        )
    actual = calibrated(scoring.platt_calibration(spark, awkward_tables))
    assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("chunk_rows", [None, 8], ids=["whole", "chunked"])
def test_isotonic_calibration_matches_reference(
    spark, awkward_tables, splits, chunk_rows
):
    expected = {}
    for train, test in splits:
        scores, fitted_values = fit_isotonic(train.score, train.label)
        expected |= zip(test.score_id, np.interp(test.score, scores, fitted_values))
    with override_chunk_size(spark, chunk_rows):
        actual = calibrated(scoring.isotonic_calibration(spark, awkward_tables))
    assert actual == pytest.approx(expected, abs=1e-9)
