"""Test jobs on small tables against hand-computed expected values."""

import math
from datetime import date, datetime, timedelta

import pytest

from forewatch.plans import (
    evaluation,
    features,
    monitoring,
    scoring,
    series,
    signals,
    windows,
)
from forewatch.plans.common import FEATURES, JobOutput
from tests.support import collect_sorted_tuples, write_table


def at(minute):
    return datetime(2024, 3, 1) + timedelta(minutes=minute)


def readings(sensor_a, sensor_b=None, flagged=(), minutes=None, asset=1):
    """Build one asset's readings, one per minute by default. Sensors c and d hold the row index."""
    minutes, sensor_b = minutes or range(len(sensor_a)), sensor_b or range(
        len(sensor_a)
    )
    return [
        (
            1_000 * asset + n,
            asset,
            at(minute),
            sensor_a[n],
            sensor_b[n],
            n,
            n,
            int(n in flagged),
            at(minute),
        )
        for n, minute in enumerate(minutes)
    ]


def scores(*entries):
    """Build score log rows from (model, asset, minute, score, label) tuples."""
    return [
        (n, model, asset, at(minute), score, label, at(minute))
        for n, (model, asset, minute, score, label) in enumerate(entries)
    ]


RANKED_SCORES = scores(
    *(("m", 1, 0, *pair) for pair in [(0.9, 1), (0.8, 0), (0.6, 1), (0.4, 0), (0.2, 1)])
)
POLICIES = [
    (1, "careful", 0.6, 0.5, 1, 3),
    (2, "eager", 0.1, 1.0, 5, 1),
    (3, "typo", 60, 90, -1, 1),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *args, **tables):
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        return collect_sorted_tuples(job(spark, str(tmp_path), *args))

    return run_job


@pytest.fixture
def output(spark, tmp_path):
    return JobOutput(spark, str(tmp_path / "out"))


def report(output, name):
    return output.table(f"reports/{name}").read().collect()


def test_resample_forward_fills_up_to_three_empty_slots(run):
    rows = readings([1, 2, None, 4], flagged=[1], minutes=[1, 3, 4, 25])
    actual = [
        (row[1], row[2], row[3], row[-1])
        for row in run(series.regular_grid_resample, readings=rows)
    ]
    forward_filled = [(at(minute), 0, 2, None) for minute in (5, 10, 15)]
    assert actual == [
        (at(0), 3, 2, 1),
        *forward_filled,
        (at(20), 0, None, None),
        (at(25), 1, 4, 0),
    ]


def test_ticket_intervals_include_start_and_exclude_end(run):
    intervals = {7: (at(1), at(3)), 5: (at(2), None), 1: (at(3), at(0))}
    tickets = [
        (ticket_id, 1, *interval, None, None)
        for ticket_id, interval in intervals.items()
    ]
    rows = readings([0] * 4, flagged=[0])
    actual = run(series.ticket_interval_labels, readings=rows, incident_tickets=tickets)
    assert [row[2:] for row in actual] == [
        (0, 0, None, 1),
        (1, 1, 7, 0),
        (1, 2, 5, 0),
        (1, 1, 5, 0),
    ]


def test_incident_episodes_and_gaps(run):
    assert run(
        series.incident_episodes, readings=readings([0] * 7, flagged=[0, 1, 5, 6])
    ) == [
        (1, 0, 2, at(0), at(1), None, False),
        (1, 5, 7, at(5), at(6), 3, True),
    ]


def test_sensor_fault_requires_five_consecutive_rows(run):
    values = [7] * 5 + [None, math.nan, math.inf, None, None, None] + [8] * 4
    assert run(signals.sensor_fault_runs, readings=readings(values)) == [
        (1, "sensor_a", at(0), at(4), "stuck", 5, 7),
        (1, "sensor_a", at(5), at(10), "missing", 6, None),
    ]


def test_outlier_detection_requires_twenty_preceding_values(run):
    rows = readings([9, 11] * 10 + [15]) + readings([9, 11] * 9 + [10, 99], asset=2)
    [outlier] = run(signals.zscore_prefilter, readings=rows)
    assert outlier[:3] == (1, at(20), "sensor_a") and outlier[3:] == pytest.approx(
        (15, 10, 1, 5)
    )


def test_pre_incident_profile_counts_shared_rows_for_each_onset(run):
    actual = run(
        signals.pre_incident_profile, readings=readings([1, 2, 4, 8], flagged=[1, 3])
    )
    assert [row[1:] for row in actual[:4]] == [
        (0, 2, 5, 3),
        (1, 2, 2.5, 1.5),
        (2, 1, 2, 0),
        (3, 1, 1, 0),
    ]


def test_lagged_sensor_is_perfectly_correlated_at_its_lag(run):
    leading_values = [n * n % 7 for n in range(32)]
    rows = readings(
        [0, 0, *(-3 * value for value in leading_values[:-2])], leading_values
    )
    actual = [
        row[2:]
        for row in run(signals.sensor_lag_correlation, readings=rows)
        if row[1] == "sensor_a"
    ]
    assert [row[:2] for row in actual] == [(0, 32), (1, 31), (2, 30)]
    assert actual[2][2] == pytest.approx(-1)


def test_purges_windows_whose_horizon_reaches_cutoff(run):
    actual = run(windows.purged_clock_split, readings=readings([0] * 59))
    assert [row[-1] for row in actual] == ["train"] * 6 + ["purged"] * 10 + ["test"] * 4
    assert actual[0][:6] == (1, 0, at(29), at(39), 0, at(45))


def test_feature_drift_between_train_and_test_windows(run):
    rows = readings([0] * 29 + [1, 2, 3, 4, 5, 6, 7, 8, 6, 9] + [0] * 10)
    drift_by_feature = {
        row[0]: row[1:] for row in run(features.feature_drift, readings=rows)
    }
    assert drift_by_feature["sensor_a__last"] == (8, 2, 4.5, 7.5, 0.625)
    assert drift_by_feature["sensor_b__slope"] == (8, 2, 1, 1, 0)


def test_selects_minimum_cost_threshold(run):
    actual = run(
        evaluation.threshold_by_cost, score_log=RANKED_SCORES, alert_policies=POLICIES
    )
    assert actual == [("m", 1, 0.9, 2, 0, 2), ("m", 2, 0.2, 0, 2, 2)]


def test_selects_highest_threshold_meeting_target_recall(run):
    actual = run(
        evaluation.threshold_for_recall,
        score_log=RANKED_SCORES,
        alert_policies=POLICIES,
    )
    assert actual == [("m", 1, 0.6, 3, 2 / 3, 2 / 3), ("m", 2, 0.2, 5, 1, 0.6)]


def test_lead_time_uses_first_alert_in_preceding_hour(run):
    score_log = scores(
        *(
            ("m", 1, minute, s, None)
            for minute, s in {39: 0.9, 40: 0.5, 100: 0.9, 150: 0.1}.items()
        )
    )
    tickets = [
        (n, 1, at(minute), None, None, None) for n, minute in enumerate([100, 200, 300])
    ]
    assert run(
        monitoring.incident_lead_time, score_log=score_log, incident_tickets=tickets
    ) == [
        (0, "m", 1, 1, 1, "warned", 3_600),
        (1, "m", 1, 1, 0, "missed", None),
        (2, "m", 1, 0, 0, "unscored", None),
    ]


def test_ranks_assets_by_false_alert_bursts_then_row_count(run):
    # "F" is a false positive, "T" a true positive and "." a window with no alert.
    patterns = {1: "F.FT", 2: "FF.", 3: "F.F", 4: "T"}
    outcomes = {"F": (0.9, 0), "T": (0.9, 1), ".": (0.1, 0)}
    score_log = scores(
        *(
            ("m", asset, n, *outcomes[code])
            for asset, pattern in patterns.items()
            for n, code in enumerate(pattern)
        )
    )
    actual = run(monitoring.noisiest_assets, score_log=score_log)
    assert actual == [("m", 1, 3, 2, 2, 2), ("m", 2, 2, 1, 1, 2), ("m", 3, 1, 2, 1, 1)]


def test_model_disagreement_uses_latest_scores_on_shared_windows(run):
    model_a_entries = [
        ("a", 1, 0, 0.0, 1),
        ("a", 1, 0, 1.0, 1),
        ("a", 1, 1, 0.75, 0),
        ("a", 1, 2, 1.0, 1),
    ]
    score_log = scores(*model_a_entries, ("b", 1, 0, 0.5, 1), ("b", 1, 1, 0.0, 0))
    assert run(monitoring.model_disagreement, score_log=score_log) == [
        ("a", "b", 2, 1, 1, 0, 0, 1, 0.625)
    ]


def test_daily_score_drift_uses_first_seven_days_as_baseline(run):
    score_log = scores(
        *[("m", 1, 0, 0.0, None)] * 5, *[("m", 1, 7 * 1_440, 1.0, None)] * 5
    )
    assert run(monitoring.score_drift_daily, score_log=score_log) == [
        ("m", date(2024, 3, 1), 5, 0, 0, False),
        ("m", date(2024, 3, 8), 5, 1, pytest.approx(math.log(11)), True),
    ]


def test_evaluation_reports_threshold_and_invalid_rows(run, output):
    invalid_rows = [
        (8, "m", 1, at(0), 99.0, 1, at(0)),
        (9, "m", 1, at(0), 0.5, None, at(0)),
    ]
    assert (
        len(
            run(
                evaluation.evaluation_report,
                output.folder,
                score_log=RANKED_SCORES + invalid_rows,
            )
        )
        == 9
    )
    [quality] = report(output, "quality")
    assert quality[1:] == (
        0.5,
        5,
        3,
        3,
        2,
        1,
        1,
        1,
        0.6667,
        0.6667,
        0.6667,
        0.6,
        0.3333,
        0.5,
    )
    assert report(output, "unusable_rows") == [("m", 7, 2, 1, 1)]


def test_threshold_sweep_reports_invalid_policies(run, output):
    tables = {"score_log": RANKED_SCORES, "alert_policies": POLICIES}
    assert run(evaluation.policy_threshold_sweep, output.folder, **tables) == [
        ("m", 1, 0.6, 0.6667, 0.6667, 0.6667, 0.5, 3, 3),
        ("m", 2, 0.1, 0.6, 1, 0.75, 0.5, 5, 3),
    ]
    assert report(output, "unusable_policies") == POLICIES[2:]


def test_feature_jobs_report_short_series_and_rounded_profile(run, output):
    rows = readings([0] * 29 + [0, 0, 1] + [0] * 10) + readings([0] * 39, asset=2)
    assert len(run(features.feature_table_build, output.folder, readings=rows)) == 3
    assert report(output, "short_series") == [(2, 39)]
    run(features.feature_profile, output.folder)
    assert report(output, "feature_table") == [(3, 24, list(FEATURES))]
    assert ("sensor_a__last", 3, 0.333, 0.577, 0, 0, 0, 0.5, 1) in report(
        output, "profile"
    )


def test_recall_by_rows_until_incident(run):
    terms = [("intercept", 0, 0, 1, 0), ("sensor_a__last", 0, 0, 1, math.log(3))]
    rows = readings([0] * 29 + [-1, 1, 0], flagged=[31])
    rows += readings([0] * 29 + [-1, 0], flagged=[30], asset=2)
    actual = run(scoring.recall_by_lead, readings=rows, model_terms=terms)
    assert actual == [
        (1, 2, 1, 0.5, pytest.approx(0.5)),
        (2, 1, 0, 0, pytest.approx(0.25)),
    ]
