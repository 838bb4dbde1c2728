"""Tests that optimisations for large and wide logistic fits still reach the exact optimum."""

from unittest.mock import patch

import numpy as np
import pandas as pd

from forewatch import TrainingSet
from forewatch.ml import logistic
from forewatch.operators.blocks import CachedBlocks, Selection
from tests.brute_force import fit_logistic_terms


def test_warm_start_reaches_same_optimum_in_fewer_full_passes(spark):
    rng = np.random.default_rng(0)
    features = ["x", "y"]
    pdf = pd.DataFrame(rng.normal(size=(40_000, 2)), columns=features)
    pdf["label"] = 1 * (pdf.x + 0.3 * rng.normal(size=len(pdf)) > 1.5)
    pdf.loc[::50, "y"] = np.nan

    def fit_and_count_passes(blocks):
        with patch.object(
            CachedBlocks, "ask", autospec=True, side_effect=CachedBlocks.ask
        ) as ask_spy:
            [terms] = logistic.fit_terms(blocks, [Selection(list(pdf))])
        return [term[1:] for term in terms], sum(
            c.args[0] is blocks for c in ask_spy.call_args_list
        )

    with CachedBlocks(spark.createDataFrame(pdf), list(pdf)) as blocks:
        _, cold_start_passes = fit_and_count_passes(blocks)
        with patch.object(logistic, "_LARGE_FIT_VALUES", 1):
            terms, warm_start_passes = fit_and_count_passes(blocks)
    np.testing.assert_allclose(terms, fit_logistic_terms(pdf, features), atol=1e-7)
    assert warm_start_passes <= cold_start_passes - 3


def test_windows_can_be_split_without_materialising(spark):
    windows = spark.range(10).selectExpr(
        "id AS window_idx", "10L AS n_windows", "id AS x"
    )
    dataset = TrainingSet.of(windows, ["x"], [], store=False)
    assert (
        dataset.train.count(),
        dataset.test.count(),
        dataset.windows.inputFiles(),
    ) == (8, 2, [])
