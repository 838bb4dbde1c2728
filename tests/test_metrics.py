"""Test alert metrics on small datasets with hand-computed expected values."""

import math

import pytest
from pyspark.sql import functions as F

from forewatch import alert_breakdown, operating_points, threshold_table
from forewatch.functions.numeric import rounded_ratio
from forewatch.functions.scores import alert, predicted_class
from forewatch.operators.metrics import (
    holdout_metrics,
    per_class_metrics,
    threshold_sweep,
)
from forewatch.operators.policies import quality_by_policy
from forewatch.operators.ranking import to_operating_points
from forewatch.sources.literal import create_local_df
from tests.support import collect_sorted_tuples

NEGATIVES = [(0, score) for score in (0.1, 0.2, 0.3, 0.5)]
POSITIVES = [(1, score) for score in (0.3, 0.5, 0.8, 0.9)]


def scored(spark, rows=(*NEGATIVES, *POSITIVES)):
    return create_local_df(spark, rows, "label int, score double")


def test_threshold_table_is_ascending_and_keeps_duplicates(spark, any_chunking):
    metrics_df = threshold_table(
        operating_points(scored(spark)), thresholds=[1, 0.5, 0.9, 0.3, 0.5]
    )
    assert [
        tuple(row) for row in metrics_df.drop("n_windows", "n_positive").collect()
    ] == [
        (0.3, 6, 4, 2, 0, 2, 0.6667, 1, 0.8, 0.75, 0, 0.875),
        (0.5, 4, 3, 1, 1, 3, 0.75, 0.75, 0.75, 0.5, 0.25, 0.875),
        (0.5, 4, 3, 1, 1, 3, 0.75, 0.75, 0.75, 0.5, 0.25, 0.875),
        (0.9, 1, 1, 0, 3, 4, 1, 0.25, 0.4, 0.125, 0.75, 0.875),
        (1.0, 0, 0, 0, 4, 4, 0, 0, 0, 0, 1, 0.875),
    ]


@pytest.mark.parametrize("rows", [NEGATIVES, []], ids=["one_class", "empty"])
def test_rates_are_zero_and_roc_auc_is_null_without_positives(spark, rows):
    [row] = threshold_table(
        operating_points(scored(spark, rows)), thresholds=[0.5]
    ).collect()
    assert (row.n_windows, row.recall, row.miss_rate, row.roc_auc) == (
        len(rows),
        0,
        0,
        None,
    )


def test_threshold_sweep_matches_threshold_table_with_ties_and_invalid_scores(
    spark, any_chunking
):
    points_df = operating_points(
        scored(spark, [*NEGATIVES, *POSITIVES, (1, 99.0), (0, -1.0)])
    )
    thresholds = [0.05, 0.3, 0.4, 0.5, 0.5, 0.9, 1.0]
    thresholds_df = create_local_df(
        spark, [(threshold,) for threshold in thresholds], "threshold double"
    )
    expected_df = threshold_table(points_df, [], thresholds)
    assert collect_sorted_tuples(
        threshold_sweep(points_df, [], thresholds_df)
    ) == collect_sorted_tuples(expected_df)


def test_thousands_of_policies_are_each_evaluated_at_their_own_threshold(spark):
    rows_by_model = {"both": NEGATIVES + POSITIVES, None: NEGATIVES}
    rows = [
        (model, *row)
        for model, model_rows in rows_by_model.items()
        for row in model_rows
    ]
    score_log_df = create_local_df(spark, rows, "model string, label int, score double")
    policy_id = F.col("id").alias("policy_id")
    policies_df = spark.range(2_002).select(
        policy_id, (F.col("id") / 2_000).alias("threshold")
    )
    results = quality_by_policy(
        operating_points(score_log_df, ["model"]), ["model"], policies_df
    ).collect()
    assert len(results) == 4_000
    assert {
        (row.model, row.policy_id): (row.n_alerts, row.roc_auc) for row in results
    } == {
        (model, n): (
            sum(score >= n / 2_000 for _, score in model_rows),
            0.875 if model else None,
        )
        for model, model_rows in rows_by_model.items()
        for n in range(1, 2_001)
    }


def test_classification_metrics_treat_score_of_one_half_as_negative(spark):
    summary = holdout_metrics(operating_points(scored(spark))).first()
    assert tuple(summary) == pytest.approx((0.875, 1, 1 / 2, 2 / 3, 4))
    report = {
        name: values for name, *values in per_class_metrics(scored(spark)).collect()
    }
    assert report == {
        "0": pytest.approx([2 / 3, 1, 4 / 5, 4]),
        "1": pytest.approx([1, 1 / 2, 2 / 3, 4]),
        "accuracy": [None, None, 3 / 4, 8],
        "macro avg": pytest.approx([5 / 6, 3 / 4, 11 / 15, 8]),
        "weighted avg": pytest.approx([5 / 6, 3 / 4, 11 / 15, 8]),
    }


def test_invalid_scores_do_not_trigger_alerts(spark):
    df = scored(spark, [(1, score) for score in (0.5, None, math.nan, 99.0)])
    flags_df = df.select(alert(df.score), predicted_class(df.score))
    assert collect_sorted_tuples(flags_df) == [(0, 0)] * 3 + [(1, 0)]
    assert collect_sorted_tuples(alert_breakdown(df)) == [(1, 0, 3, 0, 0.25, 0.75)]


@pytest.mark.parametrize("thresholds", [[0], [0.5, 1.01], [math.nan], []])
def test_thresholds_outside_the_unit_interval_are_rejected(spark, thresholds):
    with pytest.raises(ValueError, match="threshold"):
        threshold_table(scored(spark), thresholds=thresholds)


def test_rounded_ratio_rounds_half_up_exactly(spark):
    cases = {
        (1, 32): 0.0313,
        (1, 160): 0.0063,
        (0, 0): 0,
        (10**17 - 1, 32 * 10**17): 0.0312,
    }
    rounded_df = spark.range(1).select(
        *(rounded_ratio(F.lit(a), F.lit(b)) for a, b in cases)
    )
    assert list(rounded_df.first()) == list(cases.values())


def test_roc_auc_pair_counts_do_not_overflow_with_trillions_of_rows(spark):
    trillion = 10**12
    counts = [("m", 0.2, trillion, 3 * trillion), ("m", 0.7, 3 * trillion, trillion)]
    counts_df = create_local_df(
        spark, counts, "model string, score double, positives long, negatives long"
    )
    [row] = threshold_table(
        to_operating_points(counts_df, ["model"]), ["model"], [0.5]
    ).collect()
    assert (row.roc_auc, row.precision) == (0.75, 0.75)
