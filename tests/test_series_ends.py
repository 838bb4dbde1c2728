"""Test that the latest window of a series is selected without numbering the preceding rows."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.ml import PipelineModel

from forewatch import RiskModel, SeriesSpec
from forewatch.operators import series
from forewatch.operators.features import scoring_features
from forewatch.operators.ordered import OrderedRows
from forewatch.operators.series import intake, latest_window_rows

SPEC = SeriesSpec(sensors=["level"], keys=["unit"], version="revision", window=5)


@pytest.fixture(scope="module")
def readings(spark):
    """Return long, short and null-key series with duplicates, corrections and missing values."""
    return (
        spark.range(600, numPartitions=4)
        .selectExpr(
            "CASE WHEN id < 3 THEN 7 WHEN id < 40 THEN NULL ELSE 1 END AS unit",
            "IF(id % 17 = 9, NULL, id div 3) AS ts",
            "IF(id % 3 = 0, NULL, id) AS revision",
            "IF(id = 38, double('nan'), sin(id)) AS level",
            "int(id % 50 = 0) AS incident",
            "explode(sequence(0, id % 2)) AS copy",
        )
        .drop("copy")
    )


def listed(df):
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))


@pytest.mark.parametrize("most_top_rows", [1_000, 4])
@pytest.mark.parametrize(
    "spec",
    [
        SPEC,
        replace(SPEC, keys=[]),
        replace(SPEC, order_by=["ts", "revision"], version=None),
    ],
    ids=["keyed", "keyless", "unversioned"],
)
def test_latest_window_rows_match_last_rows_of_intake(readings, spec, most_top_rows):
    df = readings.filter("unit = 1") if not spec.keys else readings
    expected_df = intake(df, spec).rows().filter("n_rows - pos <= 5")
    with patch.object(series, "MOST_TOP_ROWS", most_top_rows):
        assert listed(latest_window_rows(df, spec).rows()) == listed(expected_df)


def test_newest_windows_does_not_chunk_full_series(readings):
    all_windows_df = scoring_features(intake(readings, SPEC), keep=["n_rows"])
    expected = listed(all_windows_df.filter("window_idx + 5 = n_rows"))
    with patch.object(OrderedRows, "of", side_effect=AssertionError):
        actual = listed(RiskModel(PipelineModel([]), SPEC).newest_windows(readings))
    assert actual == expected and len(actual) == 2
