"""Test stored tables, job idempotency and crash recovery."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from forewatch import SeriesSpec, WindowDataset, intake, window_features
from forewatch.operators import score_log
from forewatch.operators.incremental import FeatureTable
from forewatch.plans import (
    evaluation,
    features,
    features_sql,
    monitoring,
    monitoring_sql,
    recordings,
    scoring,
    series,
    series_sql,
    windows,
)
from forewatch.plans.common import JobOutput, load_asset_series
from forewatch.sources.csv_series import export_series
from forewatch.sources.literal import create_local_df
from forewatch.sources.scratch import materialize, scratch_scope, shared_folder
from forewatch.sources.store import StoredTable
from forewatch.sources.tables import SENSORS, read_table
from tests.compare import assert_same_rows, run_sql
from tests.support import (
    SimulatedCrash,
    crash_before_commit,
    collect_sorted_tuples,
    strip_digests,
    write_table,
)


def pairs(spark, **values):
    return create_local_df(spark, values.items(), "key string, value int")


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(pairs(spark, a=1))
    snapshot_df = table.read()
    old_folders = table.folders()
    table.replace(pairs(spark, b=2))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([("a", 1)], [("b", 2)])
    assert table.superseded() == [
        f"{tmp_path}/manifests/000000000001.json",
        *old_folders,
    ]


def test_prune_keeps_files_written_by_another_run(spark, tmp_path):
    other_run_table = StoredTable(spark, str(tmp_path))
    table = StoredTable(spark, str(tmp_path))
    other_run_table.replace(pairs(spark, a=1))
    other_run_folders = other_run_table.folders()
    for value in (2, 3):
        table.replace(pairs(spark, a=value))
    table.prune()
    assert set(map(str, tmp_path.glob("data/*"))) == {
        *other_run_folders,
        *table.folders(),
    }
    assert collect_sorted_tuples(other_run_table.read()) == [("a", 3)]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in ("first", "second", "first"):
        table.append(pairs(spark, a=1), batch_id)
    assert (table.batches(), table.read().count()) == (["first", "second"], 2)


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by=F.left("key", F.lit(1)))
    table.upsert(pairs(spark, a1=1, a2=1, b1=1), ["key"])
    old_folders = set(table.folders())
    table.upsert(pairs(spark, a2=2, c1=2), ["key"])
    assert collect_sorted_tuples(table.read()) == [
        ("a1", 1),
        ("a2", 2),
        ("b1", 1),
        ("c1", 2),
    ]
    assert [folder[-1] for folder in old_folders & set(table.folders())] == ["b"]


@pytest.mark.parametrize("partition", [None, "", "06:30 a/b 5%"])
def test_upsert_preserves_rows_with_special_partition_values(
    spark, tmp_path, partition
):
    table = StoredTable(spark, str(tmp_path), partition_by=F.lit(partition))
    table.upsert(pairs(spark, a=1), ["key"])
    table.upsert(pairs(spark, b=2), ["key"])
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = [
            Path(name.removeprefix("file:"))
            for name in materialize(unscoped_df).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (datetime(1, 1, 1), 5e-324),
        (datetime(2024, 3, 10, 2, 30), 0.1 + 0.2),
        (datetime(9999, 12, 31, 0, 0, 0, 1), None),
    ]
    df = create_local_df(spark, rows, "ts timestamp_ntz, x double")
    export_series(df.limit(1), str(tmp_path))
    assert collect_sorted_tuples(export_series(df, str(tmp_path))) == rows
    headers = {file.read_text().splitlines()[0] for file in tmp_path.rglob("*.csv")}
    assert headers == {"timestamp,x"}


def test_daily_upserts_resume_at_first_uncommitted_day(spark, awkward_tables, tmp_path):
    table = JobOutput(spark, str(tmp_path)).table("series")
    with crash_before_commit("2024-03-04", "series"), pytest.raises(SimulatedCrash):
        series.series_upsert(spark, awkward_tables, str(tmp_path))
    committed_batches = table.batches()
    assert strip_digests(committed_batches)[-1] == "2024-03-03"
    merged_df = series.series_upsert(spark, awkward_tables, str(tmp_path))
    assert table.batches()[: len(committed_batches)] == committed_batches
    assert strip_digests(table.batches())[len(committed_batches)] == "2024-03-04"
    assert_same_rows(merged_df, run_sql(series_sql.SERIES_UPSERT, awkward_tables))


def test_refresh_is_idempotent_after_crash(spark, awkward_tables, tmp_path):
    with crash_before_commit("2024-03-04", "windows"), pytest.raises(SimulatedCrash):
        features.feature_table_refresh(spark, awkward_tables, str(tmp_path))
    for _ in range(2):
        refreshed_df = features.feature_table_refresh(
            spark, awkward_tables, str(tmp_path)
        )
        assert_same_rows(
            refreshed_df, run_sql(features_sql.FEATURE_TABLE_REFRESH, awkward_tables)
        )


def test_refresh_updates_only_affected_windows_across_sparse_days(spark, tmp_path):
    spec = SeriesSpec(
        sensors=["x"], keys=["key"], version="version", window=3, horizon=2
    )

    def create_readings(days, version):
        rows = [
            (1, datetime(2024, 1, day), version, day * version, day % 7 // 6)
            for day in days
        ]
        schema = "key int, ts timestamp_ntz, version int, x double, incident int"
        return create_local_df(spark, rows, schema)

    initial_df = create_readings(range(1, 29), 2)
    corrections_df = create_readings([6, 21], 3)
    stale_df = create_readings([13], 1)
    table = FeatureTable(spark, str(tmp_path), spec)
    table.build(initial_df)
    table.refresh(corrections_df.union(stale_df), "later")

    refreshed_df = table.read("later")
    rebuilt_df = window_features(intake(initial_df.union(corrections_df), spec))
    assert_same_rows(
        refreshed_df.drop("change"), rebuilt_df.drop("window_idx", "n_windows")
    )
    updated_days = [
        row.ts.day for row in refreshed_df.filter("change != 'unchanged'").collect()
    ]
    assert sorted(updated_days) == [*range(4, 9), *range(19, 24)]


def test_new_features_for_few_days_are_written_without_shuffle(spark, tmp_path, capsys):
    spec = SeriesSpec(
        sensors=["x"], keys=["key"], version="version", window=3, horizon=2
    )
    rows = [(None, datetime(2024, 1, 1, hour), 1, hour, 0) for hour in range(12)]
    schema = "key int, ts timestamp_ntz, version int, x double, incident int"
    readings_df = create_local_df(spark, rows, schema)
    table = FeatureTable(spark, str(tmp_path), spec)
    with patch.object(
        table._windows, "_write", wraps=table._windows._write
    ) as write_spy:
        table.build(readings_df.filter("x < 8"))
        table.refresh(
            readings_df.filter("x >= 7").withColumn("version", F.lit(2)), "later"
        )

    changes = [
        change
        for _, change in collect_sorted_tuples(
            table.read("later").select("ts", "change")
        )
    ]
    assert changes == ["unchanged"] * 3 + ["updated"] + ["inserted"] * 4
    assert write_spy.call_count == 2
    for call in write_spy.call_args_list:
        call.args[0].explain()
        downstream_plan, arrow_node, _ = capsys.readouterr().out.partition("MapInArrow")
        assert arrow_node and "Exchange" not in downstream_plan


def test_labels_are_backfilled_as_readings_arrive(spark, awkward_tables, tmp_path):
    initial_dir = str(tmp_path / "early")
    out_dir = str(tmp_path / "out")
    for name, predicate in {
        "readings": "reading_id < 200",
        "score_log": "score_id < 500",
    }.items():
        read_table(spark, awkward_tables, name).filter(predicate).write.parquet(
            f"{initial_dir}/{name}.parquet"
        )
    monitoring.score_label_backfill(spark, initial_dir, out_dir)
    backfilled_df = monitoring.score_label_backfill(spark, awkward_tables, out_dir)
    assert_same_rows(
        backfilled_df, run_sql(monitoring_sql.SCORE_LABEL_BACKFILL, awkward_tables)
    )
    rerun_df = monitoring.score_label_backfill(spark, awkward_tables, out_dir)
    assert set(rerun_df.inputFiles()) == set(backfilled_df.inputFiles())


def test_rejected_input_is_quarantined(spark, awkward_tables, tmp_path):
    def run_and_read_report(job, name):
        job(spark, awkward_tables, str(tmp_path))
        return JobOutput(spark, str(tmp_path)).table(f"reports/{name}").read()

    null_ts_df = read_table(spark, awkward_tables, "readings").filter("ts IS NULL")
    assert_same_rows(
        run_and_read_report(series.series_intake, "quarantine"), null_ts_df
    )
    rejected_lines_df = run_and_read_report(
        series.csv_series_ingest, "quarantine"
    ).drop("line_id")
    assert ("upload.csv", 22, "# a comment", "bad_fields") in collect_sorted_tuples(
        rejected_lines_df
    )
    rejected_runs_df = run_and_read_report(
        recordings.labelled_series_export, "untimed_runs"
    ).drop("n_samples")
    assert collect_sorted_tuples(rejected_runs_df) == [
        (3, "unreadable_freq"),
        (4, "unreadable_freq"),
        (6, "unknown_run"),
    ]


def test_window_dataset_persists_its_spec(spark, awkward_tables, tmp_path):
    windows.window_dataset_build(
        spark, awkward_tables, str(tmp_path), window=4, horizon=2
    )
    spec = JobOutput(spark, str(tmp_path)).table("windows").properties()["spec"]
    assert (spec["sensors"], spec["window"], spec["horizon"]) == (list(SENSORS), 4, 2)
    actual_df = (
        WindowDataset.load(spark, f"{tmp_path}/windows").with_features().model_input()
    )
    expected_df = window_features(
        load_asset_series(spark, awkward_tables, window=4, horizon=2)
    )
    assert_same_rows(actual_df, expected_df.drop("n_windows"))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (series.series_upsert, series_sql.SERIES_UPSERT),
        (features.feature_table_refresh, features_sql.FEATURE_TABLE_REFRESH),
    ],
    ids=["series", "features"],
)
def test_rerun_ingests_late_arriving_rows_from_same_day(
    spark, awkward_tables, tmp_path, job, statement
):
    readings_df = read_table(spark, awkward_tables, "readings").filter("asset_id = 1")
    for hour in ("00", "23"):
        received_df = readings_df.filter(f"received_at < '2024-03-04 {hour}:30:00'")
        received_df.write.parquet(f"{tmp_path}/{hour}/readings.parquet")
        result_df = job(spark, f"{tmp_path}/{hour}", f"{tmp_path}/out")
    write_table(tmp_path, "readings", received_df.collect())
    assert_same_rows(result_df, run_sql(statement, tmp_path))


def test_backfill_reprocesses_only_series_with_new_readings(spark, tmp_path):
    def minute_ts(n):
        return datetime(2024, 3, 1, 0, n)

    def create_readings(asset_id, first_id, minutes):
        return [
            (first_id + n, asset_id, minute_ts(n), *[0.0] * 4, n % 2, minute_ts(n))
            for n in minutes
        ]

    write_table(
        tmp_path,
        "score_log",
        [(n, "m", n, minute_ts(0), 0.5, None, minute_ts(0)) for n in (1, 2)],
    )
    initial_readings = create_readings(1, 0, range(1, 10)) + create_readings(
        2, 100, range(1, 10)
    )
    write_table(tmp_path, "readings", initial_readings)
    monitoring.score_label_backfill(spark, str(tmp_path), f"{tmp_path}/out")

    def with_outcomes_spy(predictions, series, original=score_log.with_outcomes):
        processed_asset_ids.update(
            row.asset_id for df in (predictions, series.rows()) for row in df.collect()
        )
        return original(predictions, series)

    processed_asset_ids = set()
    write_table(tmp_path, "readings", initial_readings + create_readings(2, 100, [10]))
    with patch.object(score_log, "with_outcomes", with_outcomes_spy):
        backfilled_df = monitoring.score_label_backfill(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert processed_asset_ids == {2}
    assert [row[-2:] for row in collect_sorted_tuples(backfilled_df)] == [
        (None, "pending"),
        (1, "derived"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        evaluation.holdout_summary,
        series.ticket_flag_agreement,
        scoring.platt_calibration,
    ],
)
def test_job_keeps_result_and_cleans_up_scratch_files(
    spark, awkward_tables, tmp_path, job
):
    with patch("forewatch.sources.scratch.shared_folder", return_value=str(tmp_path)):
        assert job(spark, awkward_tables).count() > 0
    folder_prefixes = [
        folder.name.partition("-")[0] for folder in tmp_path.glob("forewatch/*")
    ]
    assert folder_prefixes.count("result") == 1 and "scratch" not in folder_prefixes
