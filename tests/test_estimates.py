"""Tests that approximate and randomised jobs stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from forewatch.plans import features, monitoring, signals
from forewatch.plans.common import FEATURES
from forewatch.plans.common_sql import SERIES, VALID_SCORES
from forewatch.sources.tables import SENSORS
from tests.brute_force import roc_auc, build_window_table
from tests.compare import run_sql


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def group_by_period(tables, condition="true"):
    scores = run_sql(
        f"WITH {VALID_SCORES} SELECT * FROM valid WHERE {condition}", tables
    )
    scores = scores.to_pandas()
    daily_and_overall = pd.concat(
        scores.assign(period=period) for period in (scores.ts.dt.strftime("%F"), "all")
    )
    return dict(list(daily_and_overall.groupby(["model_name", "period"])))


def assert_rank_within_error(values, estimate, quantile, relative_error):
    assert (values < estimate - 1e-12).sum() <= (quantile + relative_error) * len(
        values
    ) + 1
    assert (values <= estimate + 1e-12).sum() >= (quantile - relative_error) * len(
        values
    ) - 1


def test_feature_quartiles_are_within_rank_error(spark, tables):
    train = build_window_table(tables).query("split == 'train'")
    profile = features.feature_profile_approx(spark, tables).collect()
    assert sorted(row.feature for row in profile) == sorted(FEATURES)
    for row in profile:
        values = train[row.feature].dropna()
        expected_stats = pytest.approx((len(values), values.min(), values.max()))
        assert (row.n_values, row.min, row.max) == expected_stats
        for quantile in (0.25, 0.5, 0.75):
            assert_rank_within_error(
                values, row[f"p{quantile * 100:.0f}"], quantile, 0.001
            )


def test_score_quantiles_are_within_rank_error(spark, tables):
    periods = group_by_period(tables)
    result = monitoring.score_quantiles_approx(spark, tables).collect()
    assert sorted(row[:2] for row in result) == sorted(periods)
    for row in result:
        group = periods[row[:2]]
        n_alerting_assets = group[group.score >= 0.5].asset_id.nunique()
        assert row.n_scores == len(group)
        assert row.n_alerting_assets == pytest.approx(n_alerting_assets, rel=0.05)
        for quantile in (0.5, 0.9, 0.99):
            assert_rank_within_error(
                group.score, row[f"p{quantile * 100:.0f}"], quantile, 0.002
            )


def test_approx_roc_auc_is_accurate_even_when_scores_fall_in_one_bin(spark, tables):
    periods = group_by_period(tables, "true_label IN (0, 1)")
    result = monitoring.roc_auc_approx(spark, tables).collect()
    assert sorted(row[:2] for row in result) == sorted(periods)
    for row in result:
        labels = periods[row[:2]].true_label
        scores = periods[row[:2]].score
        assert (row.n_positive, row.n_negative) == (labels.sum(), (1 - labels).sum())
        exact_auc = roc_auc(labels, scores)
        assert row.roc_auc == (
            None if exact_auc is None else pytest.approx(exact_auc, abs=0.002)
        )


def test_isolation_forest_detects_outliers(spark, tables):
    series = run_sql(f"WITH {SERIES} SELECT * FROM series", tables).to_pandas().dropna()
    result = signals.isolation_forest_prefilter(spark, tables).toPandas()
    joined = series.merge(result, how="outer", validate="1:1")
    assert len(joined) == len(series) == len(result)
    assert joined.anomaly_score.between(0, 1, inclusive="right").all()

    ranked = joined.sort_values(
        ["anomaly_score", "reading_id"], ascending=[False, True]
    )
    np.testing.assert_array_equal(
        ranked.flagged, np.arange(len(joined)) < math.ceil(len(joined) / 100)
    )
    values = joined[list(SENSORS)]
    is_outlier = ((values - values.mean()).abs() > 6 * values.std(ddof=0)).any(axis=1)
    assert roc_auc(is_outlier, joined.anomaly_score) >= 0.85
