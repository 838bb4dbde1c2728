"""Tests for batch computation of cumulative risk from per-step hazards."""

import numpy as np

from forewatch.ml.hazard import HazardModel
from forewatch.ml.linear import INTERCEPT, Term
from forewatch.sources.literal import create_local_df
from tests.brute_force import sigmoid
from tests.support import column


def test_cumulative_risk_is_computed_without_interpreted_lambdas(spark, capsys):
    df = create_local_df(spark, enumerate([3.0, None, np.nan]), "n int, x double")
    df = df.join(spark.range(3).toDF("n"), "n")
    terms = [Term("x", 5.0, 1.0, 2.0, 0.5), Term(INTERCEPT, 0.0, 0.0, 1.0, -1.0)]
    forecast_df = HazardModel([terms, 0.0, 0.5]).transform(df)

    first_hazard = sigmoid(np.array([-0.5, 0, 0]))
    np.testing.assert_allclose(
        column(forecast_df, "risk", "n"),
        np.c_[first_hazard, first_hazard, (1 + first_hazard) / 2],
    )
    assert column(HazardModel([0.0, 1.0]).transform(df), "expected_steps", "n") == [
        2,
        2,
        2,
    ]
    forecast_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
