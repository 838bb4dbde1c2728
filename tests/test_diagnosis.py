"""Tests for level shifts, failure mode clustering, alert reconciliation and jackknife intervals."""

from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest

from forewatch import SeriesSpec, intake
from forewatch.ml.failure_modes import slope_feature_names
from forewatch.ml.kmeans import fit_kmeans
from forewatch.operators.jackknife import jackknife_intervals
from forewatch.operators.offsets import detect_level_shifts, remove_shifts
from forewatch.plans import scoring, signals
from forewatch.plans.common import JobOutput
from forewatch.plans.common_sql import (
    CONTRIBUTIONS,
    expand_template,
    series_cte,
    windows_cte,
)
from forewatch.sources.literal import create_local_df
from forewatch.sources.tables import READINGS
from tests.compare import assert_same_rows, run_sql
from tests.support import (
    override_chunk_size,
    column,
    collect_sorted_tuples,
    write_table,
)

START = datetime(2024, 3, 1)
MINUTE = timedelta(minutes=1)

ONSETS_SQL = f"""
WITH {series_cte("drifting_readings")}, {windows_cte()}, {CONTRIBUTIONS},
onsets AS (
    SELECT asset_id, ts, pos - 30 AS window_idx FROM series QUALIFY incident = 1
       AND sum(incident) OVER (PARTITION BY asset_id ORDER BY ts ROWS 30 PRECEDING) = 1)
SELECT asset_id, onsets.ts, {expand_template("$__slope")}, score >= 0.5 AS warned
FROM onsets JOIN all_windows USING (asset_id, window_idx)
     JOIN model_scores USING (asset_id, window_idx)"""


def test_level_shift_ties_resolve_to_earliest_change_point_in_unkeyed_series(spark):
    bump = [0.1] * 40 + [0.7] * 40 + [0.1] * 40
    step = [1e9] * 29 + [1e9 + 3] * 91
    df = create_local_df(
        spark,
        zip(range(120), bump, step, [0] * 120),
        "n int, bump double, step double, bad int",
    )
    spec = SeriesSpec(["bump", "step"], label="bad", order_by=["n"])
    shifts = detect_level_shifts(intake(df, spec))
    assert collect_sorted_tuples(shifts) == [
        ("bump", 40, pytest.approx(0.3)),
        ("step", 30, pytest.approx(2.9)),
    ]
    corrected_df = remove_shifts(df, spec, shifts)
    assert column(corrected_df, "bump", by="n") == pytest.approx(
        np.repeat([0.1, 0.4, -0.2], 40)
    )


def find_grouping(spark, points):
    df = create_local_df(spark, enumerate(points), "id int, point array<double>")
    return fit_kmeans(df, ["id"], 3)


def inertia(points, labels):
    return sum(
        len(cluster) * cluster.var(axis=0).sum()
        for cluster in (points[labels == n] for n in {*labels})
    )


@pytest.mark.parametrize("seed", range(2))
def test_kmeans_finds_minimum_inertia(spark, seed):
    points = np.random.default_rng(seed).standard_t(2 + 9 * seed, (9, 4))
    min_inertia = min(
        inertia(points, np.array([0, *labels]))
        for labels in product(range(3), repeat=8)
    )
    assert find_grouping(spark, points.tolist()).inertia == pytest.approx(min_inertia)


def test_cluster_count_does_not_exceed_distinct_points(spark):
    assert find_grouping(spark, [[1.0, 2.0]] + [[0.1, 0.0]] * 3).sizes.tolist() == [
        3,
        1,
    ]
    assert find_grouping(spark, [[5.0]] * 2).sizes.tolist() == [2]


def test_failure_modes_minimise_inertia_of_pre_onset_windows(
    spark, small_tables, tmp_path
):
    with override_chunk_size(spark, 100):
        actual = signals.failure_mode_discovery(spark, small_tables, str(tmp_path))
    assert_same_rows(
        actual.drop("failure_mode", "distance"), run_sql(ONSETS_SQL, small_tables)
    )

    modes = actual.toPandas()
    slopes = modes[slope_feature_names(READINGS)]
    imputed = slopes.fillna(slopes.median())
    scaled = (imputed - imputed.mean()) / imputed.std(ddof=0)
    residuals = scaled - scaled.groupby(modes.failure_mode).transform("mean")
    np.testing.assert_allclose(
        modes.distance, np.linalg.norm(residuals, axis=1), atol=1e-9
    )

    points = scaled.to_numpy()
    rng = np.random.default_rng(0)
    min_inertia = np.inf
    for _ in range(300):
        centroids = rng.choice(points, 3, replace=False)
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array([points[labels == n].mean(axis=0) for n in {*labels}])
        min_inertia = min(min_inertia, inertia(points, labels))
    assert (modes.distance**2).sum() <= 1.01 * min_inertia

    output = JobOutput(spark, str(tmp_path))
    by_mode = modes.groupby("failure_mode")
    profiles = output.table("reports/mode_profiles").read()
    assert column(profiles, "n_onsets", "failure_mode") == sorted(
        by_mode.size(), reverse=True
    )
    assert column(profiles, "share_warned", "failure_mode") == list(
        by_mode.warned.mean()
    )
    daily_counts = modes.groupby(["failure_mode", modes.ts.dt.date]).size().items()
    assert collect_sorted_tuples(output.table("reports/daily_onsets").read()) == [
        (*key, n) for key, n in daily_counts
    ]


def test_empty_input_has_no_failure_modes(spark, tmp_path):
    for name in ("drifting_readings", "model_terms"):
        write_table(tmp_path, name, [])
    assert signals.failure_mode_discovery(spark, str(tmp_path)).count() == 0


def test_corrections_withdraw_alerts_and_late_readings_reveal_missed_alerts(
    spark, tmp_path
):
    arrivals = [
        (minute, 9.0 * (minute in (30, 31))) for minute in range(100) if minute != 65
    ]
    arrivals += [(31, 0.0), (65, 9.0)]
    rows = [
        (reading_id, 1, START + minute * MINUTE, value, 0.0, 0.0, 0.0, 0, START)
        for reading_id, (minute, value) in enumerate(arrivals)
    ]
    write_table(tmp_path, "readings", rows + rows[:3])
    terms = [("intercept", 0, 0, 1, -4), ("sensor_a__last", 0, 0, 1, 1)]
    write_table(tmp_path, "model_terms", terms)
    audit_df = scoring.live_alert_reconciliation(
        spark, str(tmp_path), str(tmp_path / "out")
    )

    cause_runs = [
        ("same", 2),
        ("corrected", 30),
        ("same", 4),
        ("unscored", 1),
        ("late", 29),
    ]
    expected_causes = [
        cause for cause, length in [*cause_runs, ("same", 5)] for _ in range(length)
    ]
    assert column(audit_df, "cause", by="ts") == expected_causes
    output = JobOutput(spark, str(tmp_path / "out"))
    changed_df = output.table("changed_alerts").read().select("ts", "verdict")
    assert collect_sorted_tuples(changed_df) == [
        (START + 31 * MINUTE, "withdrawn"),
        (START + 65 * MINUTE, "missed"),
    ]
    assert ("same", "confirmed", 1) in collect_sorted_tuples(
        output.table("reports/causes_and_verdicts").read()
    )


def test_jackknife_requires_two_units_and_both_classes_in_each_replicate(spark):
    rows = [
        ("one", 1, 0.9, 1),
        ("one", 1, 0.9, 0),
        ("two", 1, 0.5, 1),
        ("two", 2, 0.7, 0),
    ]
    scored_df = create_local_df(
        spark, rows, "model string, unit int, score double, label int"
    )
    actual = {
        row[:2]: row[2:]
        for row in jackknife_intervals(scored_df, ["model"], "unit").collect()
    }
    assert actual["one", "roc_auc"] == (1, 0.5, None, None, None)
    assert actual["two", "roc_auc"] == (2, 0.0, None, None, None)
    assert actual["two", "precision"] == (2, 0.5, 0.5, 0.0, 1.0)
