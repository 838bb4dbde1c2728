"""Test the physical plan properties that determine performance at scale."""

import inspect
import re
import time

from forewatch import window_features
from forewatch.operators.chunks import CHUNK_COL
from forewatch.operators.ordered import OrderedRows
from forewatch.operators.series import short_series
from forewatch.plans import evaluation, recordings, series, windows
from forewatch.plans.common import load_asset_series
from tests.support import override_chunk_size, setting


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_features_of_unchunked_series_use_one_shuffle_and_one_sort(
    spark, small_tables, capsys
):
    plan = get_query_plan(
        window_features(load_asset_series(spark, small_tables)), capsys
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_windows_and_reports_reuse_cached_scan_and_shuffle(spark, small_tables, capsys):
    with load_asset_series(spark, small_tables).cached() as cached_series:
        for df in (window_features(cached_series), short_series(cached_series)):
            df.collect()
            downstream_plan, cache_scan, _ = get_query_plan(df, capsys).partition(
                "InMemoryTableScan"
            )
            assert cache_scan and "Exchange" not in downstream_plan


def test_chunking_scans_input_once_and_row_numbering_at_most_three_times(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(9_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    with override_chunk_size(spark, 100):
        ordered = OrderedRows.of(df.mapInArrow(count_rows, df.schema), ["key"], ["id"])
    assert rows_read.value == 9_000
    ordered.numbered().rows().collect()
    assert rows_read.value <= 4 * 9_000


def test_chunk_lookup_is_fast_without_whole_stage_codegen(spark):
    df = spark.range(200_000).selectExpr("id % 2 AS key", "id")
    with override_chunk_size(spark, 2), setting(
        spark, "spark.sql.codegen.wholeStage", False
    ):
        chunked_df = OrderedRows.of(df, ["key"], ["id"]).chunked
        start = time.perf_counter()
        [max_chunk_size] = (
            chunked_df.groupBy("key", CHUNK_COL).count().agg({"count": "max"}).first()
        )
    assert max_chunk_size <= 2 and time.perf_counter() - start < 15


def test_label_plan_prunes_sensor_columns_and_has_no_python_udfs(
    spark, small_tables, capsys
):
    plan = get_query_plan(windows.chronological_split(spark, small_tables), capsys)
    assert not re.search("sensor_|Python|Arrow", plan)


def test_preview_applies_limit_before_shuffle(spark, small_tables, capsys):
    plan = get_query_plan(series.series_preview(spark, small_tables), capsys)
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_planning_is_fast_with_hundreds_of_thousands_of_chunks(spark, capsys):
    with override_chunk_size(spark, 1):
        df = OrderedRows.of(spark.range(600_000), [], ["id"]).numbered().rows()
    start = time.perf_counter()
    get_query_plan(df, capsys)
    assert time.perf_counter() - start < 20


def test_chunked_plans_avoid_single_partition_and_nested_loop_joins(
    spark, small_tables, capsys
):
    with override_chunk_size(spark, 16):
        for job in (
            windows.flat_windows,
            evaluation.threshold_by_cost,
            recordings.leadup_ramp,
        ):
            plan = get_query_plan(inspect.unwrap(job)(spark, small_tables), capsys)
            assert "_chunk" in plan
            assert not re.search("SinglePartition|NestedLoop|Cartesian", plan)
