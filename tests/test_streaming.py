"""Test that streaming results are independent of micro-batch boundaries and mid-batch crashes."""

from datetime import datetime, timedelta
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from forewatch import LinearModel
from forewatch.functions.scores import DRIFT_THRESHOLD
from forewatch.ml.linear import Term
from forewatch.plans import streams, streams_sql
from forewatch.plans.common import FEATURES, JobOutput, load_stored_model
from forewatch.sources.buckets import NUM_BUCKETS_CONF, BucketedParquet, key_bucket
from forewatch.sources.literal import create_local_df
from forewatch.sources.replay import replay
from forewatch.sources.tables import read_table_stream
from forewatch.streaming.alerts import AlertEpisodes, AlertTicketMatch
from forewatch.streaming.daily_review import DailyReview
from forewatch.streaming.features import FeatureStore, LiveFeatures, LongRangeStats
from forewatch.streaming.ingest import SeriesIngest
from forewatch.streaming.monitoring import ScoreMonitor, ThresholdMetrics
from forewatch.streaming.retraining import AdaptiveScoring, RetrainingPolicy
from forewatch.streaming.scoring import LiveLabels, LiveScoring
from tests.brute_force import predict_logistic_scores, roc_auc, build_window_table
from tests.compare import assert_same_rows, run_sql
from tests.support import (
    setting,
    started_together,
    crash_before_checkpoint,
    crash_before_commit,
    collect_sorted_tuples,
    write_table,
)

# The edge-case tables are stored shuffled, so file order yields out-of-order rows and duplicates.
FILE_ORDER = "_metadata.row_index"

# Each case: (job class, replay order per input table, table whose write triggers the crash).
CRASH_CASES = {
    "series_ingest": (SeriesIngest, {"readings": FILE_ORDER}, "quarantine"),
    "feature_store": (FeatureStore, {"readings": FILE_ORDER}, "features"),
    "window_features": (LiveFeatures, {"readings": "reading_id"}, "carry"),
    "long_range_stats": (LongRangeStats, {"readings": "reading_id"}, "carry"),
    "scoring_alerts": (LiveScoring, {"readings": "reading_id"}, "carry"),
    "horizon_labels": (LiveLabels, {"readings": "reading_id"}, "labels"),
    "score_monitor": (ScoreMonitor, {"score_log": FILE_ORDER}, "totals"),
    "threshold_metrics": (ThresholdMetrics, {"score_log": FILE_ORDER}, "totals"),
    "alert_episodes": (AlertEpisodes, {"score_log": "score_id"}, "carry"),
    "alert_ticket_match": (
        AlertTicketMatch,
        {"score_log": FILE_ORDER, "incident_tickets": FILE_ORDER},
        "matches",
    ),
}

START = datetime(2024, 3, 1)
MINUTE = timedelta(minutes=1)


@pytest.fixture(scope="module")
def resumed(request, spark, awkward_tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_job(name):
        job_class, feeds, _ = CRASH_CASES[name]
        model_args = (
            [load_stored_model(spark, awkward_tables)]
            if job_class is LiveScoring
            else []
        )
        job = job_class(spark, f"{root}/{name}", *model_args)
        order = {table: F.col(column) for table, column in feeds.items()}
        replay(
            spark, awkward_tables, order, f"{job.folder}/feeds", job.start, deliveries=4
        )
        return job.result()

    def crash_and_resume(name):
        with pytest.raises(StreamingQueryException, match="stopped at batch-1"):
            run_job(name)
        return run_job(name)

    crash_paths = [f"{name}/{table}" for name, (_, _, table) in CRASH_CASES.items()]
    with (
        crash_before_commit("batch-1", *crash_paths),
        crash_before_checkpoint(1, *crash_paths),
        started_together(request, crash_and_resume) as futures,
    ):
        yield futures


@pytest.mark.parametrize("name", CRASH_CASES)
def test_job_resumes_after_crash(name, awkward_tables, resumed):
    reference_sql = getattr(streams_sql, f"STREAM_{name.upper()}")
    assert_same_rows(resumed[name].result(), run_sql(reference_sql, awkward_tables))


def run_job_on_inbox(job, inbox, table, rows):
    batch_dir = inbox / str(len(list(inbox.glob("*"))))
    batch_dir.mkdir(parents=True)
    write_table(batch_dir, table, rows)
    job.start(read_table_stream(job.spark, str(inbox), table)).awaitTermination()


def test_late_alert_merges_two_open_episodes(spark, tmp_path):
    def make_alert(score_id, event_minute, log_minute):
        return (
            score_id,
            "m",
            1,
            START + event_minute * MINUTE,
            0.9,
            None,
            START + log_minute * MINUTE,
        )

    job = AlertEpisodes(spark, str(tmp_path / "job"))
    run_job_on_inbox(
        job,
        tmp_path / "inbox",
        "score_log",
        [make_alert(1, 0, 0), make_alert(2, 30, 30)],
    )
    assert job.result().count() == 2
    run_job_on_inbox(
        job,
        tmp_path / "inbox",
        "score_log",
        [make_alert(2, 30, 30), make_alert(3, 15, 75)],
    )
    assert collect_sorted_tuples(job.result()) == [
        ("m", 1, START, START + 30 * MINUTE, 3, 0.9)
    ]


def make_reading(reading_id, minute):
    return (
        reading_id,
        1,
        START + minute * MINUTE,
        1.0,
        1.0,
        1.0,
        1.0,
        0,
        START + minute * MINUTE,
    )


def test_running_job_ingests_new_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = SeriesIngest(spark, str(tmp_path / "job"), remember=10 * MINUTE)
    query = job.start(
        read_table_stream(spark, str(inbox), "readings", 10**6), every="1 second"
    )
    try:
        for i, rows in enumerate(
            [[make_reading(1, 0)] * 2, [make_reading(1, 0), make_reading(2, 5)]]
        ):
            write_table(tmp_path, "readings", rows)
            (tmp_path / "readings.parquet").rename(inbox / f"{i}.parquet")
            query.processAllAvailable()
            assert job.result().count() == i + 1
    finally:
        query.stop()


def test_out_of_order_rows_are_quarantined(spark, tmp_path):
    job = LiveFeatures(spark, str(tmp_path / "job"))
    run_job_on_inbox(job, tmp_path / "inbox", "readings", [make_reading(2, 200)])
    run_job_on_inbox(job, tmp_path / "inbox", "readings", [make_reading(1, 0)])
    assert collect_sorted_tuples(job.table("out_of_order").read()) == [
        make_reading(1, 0)
    ]


PRETRAINED_TERMS = [Term("intercept", 0, 0, 1, -8), Term("sensor_a__last", 0, 0, 1, 2)]


def generate_readings(first_id, num_rows, predictive_sensor, cycle=100):
    """Generate one reading per minute, with one sensor spiking ten rows before each incident."""
    rng, rows = np.random.default_rng(first_id), []
    for n in range(first_id, first_id + num_rows):
        values = rng.normal(size=4)
        phase = n % cycle - cycle // 2
        timestamp = START + n * MINUTE
        values[predictive_sensor] += 8 * (-10 <= phase < 4)
        rows.append((n, 1, timestamp, *values, int(0 <= phase < 5), timestamp))
    return rows


def test_new_failure_mode_triggers_retraining(spark, tmp_path):
    for batch_id, predictive_sensor in enumerate([0, 0, 2, 2]):
        policy = RetrainingPolicy(training_batches=1)
        job = AdaptiveScoring(
            spark, str(tmp_path / "job"), LinearModel(PRETRAINED_TERMS), policy
        )
        run_job_on_inbox(
            job,
            tmp_path / "inbox",
            "readings",
            generate_readings(1_500 * batch_id, 1_500, predictive_sensor),
        )

    decisions = sorted(job.decisions().collect())
    assert [row.trigger for row in decisions] == [
        "no_record",
        None,
        "score_drift",
        None,
    ]
    assert [row.model_version for row in decisions] == [0, 0, 0, 1]
    assert decisions[2].roc_auc < 0.7 and decisions[3].roc_auc > 0.98
    assert job.result().count() == 6_000 - 29
    assert max(job.current_model().terms, key=lambda t: t.weight).feature.startswith(
        "sensor_c"
    )


def test_small_batches_accumulate_across_restarts_to_trigger_retraining(
    spark, tmp_path
):
    batches = [
        generate_readings(0, 400, 0, cycle=25),
        *(generate_readings(400 + 50 * n, 50, 2, 25) for n in range(4)),
    ]
    for rows in batches:
        job = AdaptiveScoring(
            spark, str(tmp_path / "job"), LinearModel(PRETRAINED_TERMS)
        )
        run_job_on_inbox(job, tmp_path / "inbox", "readings", rows)
    decisions = [
        (row.n_scores, row.trigger, row.next_version)
        for row in sorted(job.decisions().collect())
    ]
    assert decisions[1:] == [
        (50, None, 0),
        (100, None, 0),
        (150, None, 0),
        (200, "score_drift", 1),
    ]


def test_daily_decisions_match_reference_fits_when_batches_split_days(spark, tmp_path):
    rows = [
        row
        for day, sensor in enumerate([0, 2, 2, 2])
        for row in generate_readings(1_440 * day, 400, sensor)
    ]
    for batch in (rows[:20], rows[20:900], rows[900:]):
        job = DailyReview(spark, str(tmp_path / "job"), LinearModel(PRETRAINED_TERMS))
        run_job_on_inbox(job, tmp_path / "inbox", "readings", batch)
    decisions = sorted(job.result().collect())

    write_table(tmp_path, "readings", rows)
    windows = build_window_table(tmp_path)
    days = [windows[(windows.window_idx + 39) // 400 == day] for day in range(4)]
    assert [row[1:3] for row in decisions] == [
        (len(day), day.label.sum()) for day in days
    ]
    assert (
        decisions[0].psi,
        decisions[0].reason,
        decisions[0].n_train,
        decisions[0].next_model,
    ) == (0, "none", None, 0)
    assert (decisions[1].reason, decisions[1].n_train) == ("quality", len(days[0]))
    assert decisions[1].roc_auc == pytest.approx(
        roc_auc(days[1].label, days[1].sensor_a__last)
    )
    for i, row in enumerate(decisions):
        assert row.serving_model == (decisions[i - 1].next_model if i else 0)
        if row.reason != "none":
            scores = predict_logistic_scores(windows[: row.n_train], days[i], FEATURES)
            assert row.challenger_auc == pytest.approx(
                roc_auc(days[i].label, scores), abs=1e-4
            )
            assert row.next_model == row.serving_model + (
                row.challenger_auc > row.roc_auc
            )
    assert decisions[-1].roc_auc > 0.98
    assert job.models().count() == 25 * decisions[-1].next_model


@pytest.mark.parametrize(
    ("kind", "state"),
    [(LiveLabels, "carry"), (FeatureStore, "features"), (LiveFeatures, "history")],
)
def test_batch_does_not_read_or_write_idle_buckets(spark, tmp_path, kind, state):
    idle_rows = [(asset, asset, *make_reading(0, 0)[2:]) for asset in range(2, 200)]
    job = kind(spark, str(tmp_path / "job"))
    run_job_on_inbox(
        job, tmp_path / "inbox", "readings", [*idle_rows, make_reading(300, 120)]
    )
    [active_bucket] = spark.range(1, 2).select(key_bucket(["id"], 8)).first()
    table_dir = tmp_path / "job" / state / "buckets=8"
    assert len(list(table_dir.glob("bucket=*/batch=0"))) == 8
    for file in set(table_dir.glob("*/batch=0/*.parquet")) - set(
        table_dir.glob(f"bucket={active_bucket}/*/*")
    ):
        # Corrupt the file so that any attempt to read it fails.
        file.write_text("not Parquet")

    run_job_on_inbox(job, tmp_path / "inbox", "readings", [make_reading(301, 240)])
    assert list(table_dir.glob("*/batch=1")) == [
        table_dir / f"bucket={active_bucket}/batch=1"
    ]
    before, after = (
        set(
            collect_sorted_tuples(
                spark.read.parquet(
                    f"{table_dir}/bucket={active_bucket}/batch={n}"
                ).select("asset_id")
            )
        )
        for n in range(2)
    )
    assert after == before | {(1,)} and len(after) > 10


def test_buckets_keep_latest_rows_per_key_across_retries_and_restarts(spark, tmp_path):
    def upsert(table, batch_id, rows):
        rows = create_local_df(spark, rows, "key int, x int")
        touched = table.touched_by(rows, batch_id)
        previous_values = {row.x for row in table.rows_of(touched, rows).collect()}
        table.replace(touched, rows)
        return previous_values

    with setting(spark, NUM_BUCKETS_CONF, 1):
        initial = BucketedParquet(spark, str(tmp_path), ["key"])
    assert upsert(initial, 0, [(1, 0), (1, 1), (2, 2), (None, 3)]) == set()
    restarted = BucketedParquet(spark, str(tmp_path), ["key"])
    assert upsert(restarted, 1, [(1, 4)]) == {0, 1}
    assert upsert(restarted, 2, [(None, 5)]) == upsert(restarted, 2, [(None, 5)]) == {3}
    assert upsert(restarted, 10, [(1, 6)]) == {4}
    assert sorted(restarted.read().collect(), key=lambda row: row.x) == [
        (2, 2),
        (None, 5),
        (1, 6),
    ]
    remaining_batches = {
        folder.name for folder in tmp_path.glob("buckets=1/bucket=0/*")
    }
    assert remaining_batches == {"batch=0", "batch=2", "batch=10"}


def test_late_ticket_rewrites_only_affected_matches_bucket(spark, tmp_path):
    def run_batch(batch_id, alerts, tickets):
        feeds = {"score_log": alerts, "incident_tickets": tickets}
        for table, rows in feeds.items():
            (tmp_path / table / str(batch_id)).mkdir(parents=True)
            write_table(tmp_path / table / str(batch_id), table, rows)
        job = AlertTicketMatch(spark, str(tmp_path / "job"))
        job.start(
            *(read_table_stream(spark, str(tmp_path / t), t) for t in feeds)
        ).awaitTermination()
        return job, set(job.table("matches").folders())

    _, before = run_batch(
        0, [(n, "m", n, START, 0.9, None, START) for n in range(100)], []
    )
    with setting(spark, NUM_BUCKETS_CONF, 3):
        job, after = run_batch(1, [], [(5, 7, START + MINUTE, None, None, None)])
    assert (len(before), len(after), len(before & after)) == (8, 8, 7)
    assert collect_sorted_tuples(
        job.result().select("asset_id", "ticket_id").dropna()
    ) == [(7, 5)]


def test_score_shift_with_high_auc_is_reported_as_drift(spark, tmp_path):
    recalibrated = [
        (*row[:3], row[3] + 3, *row[4:]) for row in generate_readings(1_440, 400, 0)
    ]
    rows = generate_readings(0, 400, 0) + recalibrated
    job = DailyReview(spark, str(tmp_path / "job"), LinearModel(PRETRAINED_TERMS))
    run_job_on_inbox(job, tmp_path / "inbox", "readings", rows)
    baseline, drifted = sorted(job.result().collect())

    scores = 1 / (1 + np.exp(8 - 2 * np.array([row[3] for row in rows])))
    histograms = [
        np.histogram(day, 10, (0, 1))[0] for day in (scores[29:390], scores[390:790])
    ]
    assert (baseline.reason, drifted.reason, drifted.n_train) == ("none", "drift", 361)
    assert drifted.roc_auc > 0.85
    baseline_dist, drifted_dist = (
        (counts + 0.5) / (counts.sum() + 5) for counts in histograms
    )
    assert drifted.psi == pytest.approx(
        ((drifted_dist - baseline_dist) * np.log(drifted_dist / baseline_dist)).sum()
    )


def test_day_without_new_windows_is_not_reevaluated(spark, tmp_path):
    for day in range(2):
        job = DailyReview(spark, str(tmp_path / "job"), LinearModel(PRETRAINED_TERMS))
        with patch.object(job, "_decide", wraps=job._decide) as decide_spy:
            run_job_on_inbox(
                job,
                tmp_path / "inbox",
                "readings",
                generate_readings(1_440 * day, 400, 0),
            )
        assert decide_spy.call_count == 1
    assert [row.n_windows for row in sorted(job.result().collect())] == [361, 400]


def test_retraining_decisions_follow_policy_on_drifting_feed(spark, small_tables):
    decisions = sorted(streams.retraining_decisions(spark, small_tables).collect())
    for i, row in enumerate(decisions):
        low_auc = row.roc_auc is not None and row.roc_auc < 0.85
        assert row.reason == (
            "quality" if low_auc else "drift" if row.psi > DRIFT_THRESHOLD else "none"
        )
        assert row.n_train in (
            None,
            sum(earlier.n_windows for earlier in decisions[:i]),
        )
        assert row.serving_model == (decisions[i - 1].next_model if i else 0)
        promoted = row.challenger_auc is not None and row.challenger_auc > row.roc_auc
        assert row.next_model == row.serving_model + promoted
    assert {"drift", "quality"} <= {row.reason for row in decisions} and decisions[
        -1
    ].next_model > 0


def test_superseded_results_are_deleted_one_batch_later(spark, tmp_path):
    job = ScoreMonitor(spark, str(tmp_path / "job"))
    for score_id in range(3):
        run_job_on_inbox(
            job,
            tmp_path / "inbox",
            "score_log",
            [(score_id, "m", 1, START, 0.9, None, START)],
        )
    assert len(list(tmp_path.glob("job/totals/data/*"))) == 2
    assert job.result().first().n_valid == 3


def test_adaptive_scoring_starts_from_stored_model(spark, awkward_tables, tmp_path):
    scores = streams.drift_triggered_retraining(
        spark, awkward_tables, str(tmp_path)
    ).toPandas()
    static_scores = run_sql(
        streams_sql.STREAM_SCORING_ALERTS, awkward_tables
    ).to_pandas()
    assert sorted(scores.reading_id) == sorted(static_scores.reading_id)
    initial_scores = scores[scores.model_version == 0].merge(
        static_scores, on="reading_id"
    )
    assert len(initial_scores) > 0
    np.testing.assert_allclose(
        initial_scores.score_x, initial_scores.score_y, atol=1e-9
    )
    assert (
        JobOutput(spark, str(tmp_path)).table("reports/decisions").read().count() == 3
    )
