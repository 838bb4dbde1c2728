"""Test window statistics and column quantiles against reference implementations."""

import statistics as textbook

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forewatch.functions import statistics
from forewatch.operators.blocks import CachedBlocks, Selection
from forewatch.operators.quantiles import exact_quantiles, summarise_columns

VALUES = st.integers(-(10**7), 10**7).map(lambda n: n / 10**4)


def apply_statistic(statistic, values):
    return statistic(np.array([values], dtype=float))[0]


@given(st.lists(VALUES, min_size=2, max_size=40))
def test_statistics_match_standard_library(values):
    slope = textbook.linear_regression(range(len(values)), values).slope
    assert apply_statistic(statistics.trend, values) == pytest.approx(slope, abs=1e-9)
    assert apply_statistic(statistics.population_std, values) == pytest.approx(
        textbook.pstdev(values), abs=1e-9
    )
    assert apply_statistic(statistics.median, values) == pytest.approx(
        textbook.median(values), abs=1e-9
    )


@given(VALUES, st.integers(1, 60))
def test_constant_window_returns_exact_zeros(value, size):
    for name in ("trend", "population_std", "newest_zscore", "autocorrelation"):
        assert apply_statistic(getattr(statistics, name), [value] * size) == 0


@given(st.lists(VALUES, min_size=2, max_size=9), st.integers(min_value=0))
def test_nan_at_any_position_propagates(values, nan_index):
    values[nan_index % len(values)] = np.nan
    for name in (
        "trend",
        "population_std",
        "median",
        "newest_zscore",
        "autocorrelation",
    ):
        assert np.isnan(apply_statistic(getattr(statistics, name), values))


@pytest.mark.parametrize("partitions", [2, 20], ids=["direct", "merged_by_executors"])
def test_quantiles_are_exact_on_edge_case_distributions(spark, partitions):
    rng, size = np.random.default_rng(0), 6_000
    pdf = pd.DataFrame(
        {
            "normal": rng.normal(size=size),
            "ties": rng.integers(-2, 3, size) * 1.0,
            "constant": np.full(size, 0.1),
            "zeros": rng.choice([0.0, -0.0], size),
            "neighbours": 1 + rng.integers(0, 5, size) * np.finfo(float).eps,
            "all_magnitudes": rng.choice([-1, 1], size)
            * 10 ** rng.uniform(-300, 150, size),
            "sparse": np.where(np.arange(size) < 4, rng.normal(size=size), np.nan),
            "absent": np.full(size, np.nan),
        }
    )
    columns = list(pdf)
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    pdf["part"] = np.arange(size) % 3
    selections = [
        Selection(columns, [0]),
        Selection(columns, [1, 2]),
        Selection(columns, [7]),
    ]
    df = spark.createDataFrame(pdf).repartition(partitions)
    with CachedBlocks(df, columns, F.col("part")) as blocks:
        summaries = summarise_columns(blocks, selections)
        quantiles = exact_quantiles(blocks, selections, summaries, probabilities)

    for selection, summary, actual in zip(selections, summaries, quantiles):
        expected = pdf[pdf.part.isin(selection.parts)][columns]
        np.testing.assert_allclose(
            actual, expected.quantile(probabilities).T, rtol=1e-11
        )
        np.testing.assert_array_equal(summary.count, expected.count())
        np.testing.assert_allclose(summary.mean, expected.mean().fillna(0), rtol=1e-9)
