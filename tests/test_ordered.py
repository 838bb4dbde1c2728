"""Test that running aggregates, window frames and as-of joins are independent of chunking."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from forewatch.operators.blocks import fit_groups
from forewatch.operators.chunks import (
    CHUNK_COL,
    MAX_CHUNKS,
    compute_chunk_sizing,
    split_large_groups,
)
from forewatch.operators.groups import cross_join_options
from forewatch.operators.lookups import lookup_join
from forewatch.operators.ordered import (
    OrderedRows,
    Frame,
    as_of_join,
    running_max,
    running_min,
    running_sum,
)
from forewatch.operators.quantiles import summarise_columns
from forewatch.sources.literal import create_local_df
from tests.support import override_chunk_size, setting, collect_sorted_tuples


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    sizes = {"large": 60, None: 25, "small": 3, "single": 1}
    sort_keys = iter(rng.sample(range(-500, 500), sum(sizes.values())))
    values = [None, *range(-9, 10)]
    return [
        (key, next(sort_keys), rng.choice(values))
        for key, n in sizes.items()
        for _ in range(n)
    ]


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "keyless"])
def test_window_aggregates_match_python_reference(spark, any_chunking, groups, keys):
    value_col = F.col("value")
    result_df = (
        OrderedRows.of(
            create_local_df(spark, groups, "key string, at int, value int"),
            keys,
            ["at"],
        )
        .numbered()
        .with_neighbours(
            3,
            2,
            lambda window: {"near": F.count(value_col).over(window.rowsBetween(-3, 2))},
        )
        .running(
            before=running_sum(value_col, Frame.EARLIER),
            peak=running_max(value_col, Frame.SO_FAR),
            ahead=running_min(value_col, Frame.LATER),
            total=running_sum(value_col, Frame.ALL),
        )
        .rows()
        .select("at", "pos", "n_rows", "near", "before", "peak", "ahead", "total")
    )

    rows_by_key = defaultdict(list)
    for key, at, value in sorted(groups, key=lambda row: row[1]):
        rows_by_key[key if keys else None].append((at, value))

    def non_null_values(rows):
        return [value for _, value in rows if value is not None]

    assert collect_sorted_tuples(result_df) == sorted(
        (
            *(at, pos, len(rows)),
            len(non_null_values(rows[max(pos - 3, 0) : pos + 3])),
            sum(non_null_values(rows[:pos])),
            max(non_null_values(rows[: pos + 1]), default=None),
            min(non_null_values(rows[pos + 1 :]), default=None),
            sum(non_null_values(rows)),
        )
        for rows in rows_by_key.values()
        for pos, (at, _) in enumerate(rows)
    )


def test_as_of_join_treats_equal_timestamps_as_earlier(spark, any_chunking):
    probes_df = create_local_df(
        spark, [(1, at) for at in range(5)] + [(2, 9)], "key int, at int"
    )
    facts_df = create_local_df(
        spark, [(1, 1), (1, 3), (1, 3), (3, 0)], "key int, at int"
    )
    joined_df = as_of_join(
        probes_df,
        facts_df,
        ["key"],
        "at",
        seen=running_sum(F.lit(1), Frame.EARLIER),
        coming=running_min(F.col("at"), Frame.LATER),
    )
    assert [row[2:] for row in collect_sorted_tuples(joined_df)] == [
        *[(0, 1), (1, 3), (1, 3), (3, None), (3, None)],
        (0, None),
    ]


def test_chunks_are_balanced_with_skewed_sort_keys(spark):
    id_col = F.col("id")
    df = spark.range(30_000).select(
        F.when(id_col % 3 == 0, -1).otherwise(id_col % 500).alias("key"),
        F.when(id_col < 300, id_col * 10**12).otherwise(id_col).alias("at"),
    )
    with override_chunk_size(spark, 500):
        unchunked_df, chunked_df, _ = split_large_groups(df, ["key"], ["at"])
    chunk_sizes = [
        row["count"] for row in chunked_df.groupBy(CHUNK_COL).count().collect()
    ]
    assert (unchunked_df.count(), sum(chunk_sizes)) == (20_000, 10_000)
    assert max(chunk_sizes) < 1_200


@pytest.mark.parametrize("copies", [1, 5_000], ids=["few_ties", "flood"])
def test_heavily_duplicated_sort_keys_are_detected_and_deduplicated(spark, copies):
    df = spark.range(10_000).select(
        F.lit(1).alias("key"), F.greatest("id", F.lit(copies)).alias("at"), "id"
    )
    with override_chunk_size(spark, 500):
        ordered = OrderedRows.of(df, ["key"], ["at"])
    assert ordered.layout.crowded == (copies > 1)
    assert collect_sorted_tuples(ordered.latest("id").rows()) == [
        (1, n, n) for n in range(copies, 10_000)
    ]


def test_as_of_join_spreads_probes_with_equal_timestamps_across_partitions(spark):
    probes_df = spark.range(8_000).withColumn("at", F.lit(5))
    facts_df = create_local_df(spark, [(5,), (6,)], "at int")
    with override_chunk_size(spark, 100):
        joined_df = as_of_join(
            probes_df, facts_df, [], "at", seen=running_sum(F.lit(1), Frame.EARLIER)
        )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id(), "seen").count().collect()
    )
    assert {row.seen for row in partition_counts} == {1}
    assert max(row["count"] for row in partition_counts) < 3_000


@pytest.mark.parametrize("total", [10**5, 10**9, 10**13])
def test_chunk_count_is_bounded(spark, total):
    assert total / compute_chunk_sizing(spark, total).chunk_rows <= MAX_CHUNKS


@pytest.mark.parametrize("inline_limit", [1, 10])
def test_cross_join_options_result_is_independent_of_inline_limit(spark, inline_limit):
    options = [("a", 0.1), ("b", 1 / 3), ('"', None)]
    joined_df = cross_join_options(
        spark.range(3),
        create_local_df(spark, options, "name string, share double"),
        inline_limit,
    )
    assert collect_sorted_tuples(joined_df) == sorted(
        (n, *option) for n in range(3) for option in options
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(6_000).selectExpr("id", "if(id % 3 = 0, NULL, id % 500) AS key")
    values_by_key = {None: -1} | {key: key for key in range(400)}
    lookup_df = create_local_df(spark, values_by_key.items(), "key long, value long")
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.enabled", False),
    ):
        joined_df = lookup_join(df, lookup_df, ["key"], "left", max_broadcast_rows=100)
        actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(actual) == 6_000
    assert all(row.value == values_by_key.get(row.key) for row in actual)
    assert len({row.task for row in actual if row.key is None}) > 3


def test_fit_groups_scans_input_once_across_multiple_batches(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def compute_means(blocks, selections):
        return (
            [float(summary.mean[0])]
            for summary in summarise_columns(blocks, selections)
        )

    df = spark.range(50).selectExpr("id % 5 AS key", "id AS x")
    groups_df = df.select("key").distinct()
    instrumented_df = df.mapInArrow(count_rows, df.schema)
    fitted_df = fit_groups(
        instrumented_df, groups_df, ["x"], compute_means, "mean double", at_once=2
    )
    assert (collect_sorted_tuples(fitted_df), rows_read.value) == (
        [(key, 22.5 + key) for key in range(5)],
        50,
    )
