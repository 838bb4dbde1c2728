"""Test interval labels, derived channels and trailing means."""

import math
import random
from datetime import datetime, timedelta
from itertools import product

import pytest

from forewatch import SeriesSpec, intake
from forewatch.operators.intervals import label_samples
from forewatch.operators.long_range import trailing_means
from forewatch.operators.signals import LagTerm, decayed_sums, lagged_sums
from forewatch.sources.literal import create_local_df
from tests.support import collect_sorted_tuples

START = datetime(2024, 3, 10, 1, 55)


def create_series(spark, values):
    rows = [
        (1, START + timedelta(minutes=n), value, 0) for n, value in enumerate(values)
    ]
    df = create_local_df(
        spark, rows, "key int, ts timestamp_ntz, x double, incident int"
    )
    return intake(df, SeriesSpec(sensors=["x"], keys=["key"]))


@pytest.mark.parametrize(
    ("intervals", "flags", "thirds"),
    [
        ([(2, 4), (9, 11)], "001100000110", "033300123330"),
        ([(4, 5), (6, 7)], "00001010", "01233330"),
        ([(1, 2)], "010", "030"),
    ],
    ids=["compressed_and_full", "overlapping", "one_row"],
)
def test_label_samples_computes_ramp_and_interval_flags(
    spark, intervals, flags, thirds
):
    intervals_df = create_local_df(spark, intervals, "start_pos long, end_pos long")
    labelled_df = label_samples(
        spark.range(len(flags)), intervals_df, [], "id", lead_up=4
    )
    assert collect_sorted_tuples(labelled_df) == [
        (n, int(thirds[n]) / 3, int(flags[n])) for n in range(len(flags))
    ]


def test_lag_is_zero_before_series_start_and_null_at_gaps(spark):
    df = create_local_df(
        spark, [(n, n + 1) for n in (0, 1, 3, 4, 5)], "pos long, x double"
    )
    channels = {
        "late": [LagTerm("x", 3, 0.5)],
        "rise": [LagTerm("x", 0, 1), LagTerm("x", 1, -1)],
    }
    assert collect_sorted_tuples(lagged_sums(df, [], "pos", channels)) == [
        (0, 0, 1),
        (1, 0, 1),
        (3, 0.5, None),
        (4, 1, 1),
        (5, None, 1),
    ]


def test_decayed_sums_ignore_first_value_and_decay_over_nulls(spark, any_chunking):
    series = create_series(spark, [9, 1, None, 2, 0])
    sums_pdf = decayed_sums(
        series, "x", {"some": 0.7, "none": 0.0, "all": 1.0}
    ).toPandas()
    sums_pdf = sums_pdf.sort_values("pos")
    assert sums_pdf["some"].tolist() == pytest.approx([0, 1, 0.7, 2.49, 1.743])
    assert sums_pdf["none"].tolist() == [0, 1, 0, 2, 0]
    assert sums_pdf["all"].tolist() == [0, 1, 1, 3, 3]


def test_trailing_means_depend_only_on_values_in_their_window(spark, any_chunking):
    rng = random.Random(0)
    magnitudes = [None, 1e-7, 0.1, 41, 68.1234, 99_999, 1e18, 3.4e38]
    input_series = [
        [(1_800 * n, value) for n, value in enumerate([41, 3.4e38, 99_999])],
        [(40 * n, value) for n, value in enumerate([41, 3.4e38, 99_999, *[41] * 9])],
        *(
            [(20 * n, rng.choice(magnitudes)) for n in rng.sample(range(150), 60)]
            for _ in range(8)
        ),
    ]
    start = datetime(1969, 12, 31)
    rows = [
        (k, start + timedelta(minutes=offset), x, 0)
        for k, samples in enumerate(input_series)
        for offset, x in samples
    ]
    df = create_local_df(
        spark, rows, "key int, ts timestamp_ntz, x double, incident int"
    )
    spans = {"1h": timedelta(hours=1), "24h": timedelta(hours=24)}
    actual = trailing_means(
        intake(df, SeriesSpec(sensors=["x"], keys=["key"])), spans
    ).collect()

    assert len(actual) == len(rows)
    for row, (name, span) in product(actual, spans.items()):
        window_values = [
            x
            for key, ts, x, _ in rows
            if key == row.key and row.ts - span < ts <= row.ts
        ]
        values = [x for x in window_values if x is not None]
        expected_mean = (
            pytest.approx(math.fsum(values) / len(values), 1e-13, 0) if values else None
        )
        assert (row[f"n_{name}"], row[f"x__mean_{name}"]) == (
            len(window_values),
            expected_mean,
        )


def test_trailing_means_of_unchunked_series_use_no_explode_and_one_sort(spark, capsys):
    # Use enough rows for series to cross Arrow batch boundaries.
    df = spark.range(36_000).selectExpr(
        "id % 3 AS key",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + id div 3 * INTERVAL 1 SECOND AS ts",
        "double(id div 3) AS x",
        "0 AS incident",
    )
    series = intake(df, SeriesSpec(sensors=["x"], keys=["key"]))
    means_df = trailing_means(series, {"1h": timedelta(hours=1)})
    means_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Generate"), plan.count("Sort [")) == (0, 1)

    actual = means_df.toPandas()
    elapsed_seconds = (actual.ts - datetime(2024, 1, 1)).dt.total_seconds()
    assert (
        len(actual) == 36_000
        and (actual.n_1h == (elapsed_seconds + 1).clip(upper=3_600)).all()
    )
    assert (actual.x__mean_1h == elapsed_seconds - (actual.n_1h - 1) / 2).all()
