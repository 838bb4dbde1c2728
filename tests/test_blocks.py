"""Tests that an experiment's memory use and writes do not grow with the number of windows."""

from unittest.mock import patch

import numpy as np
from pyspark.sql import functions as F

from forewatch.ml.experiments import Trial, run_trials
from forewatch.operators.blocks import CachedBlocks, BlockQuery, Selection
from forewatch.sources import scratch
from tests.support import setting, collect_sorted_tuples


def cached(spark):
    return {
        info.id(): info for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
    }


def test_blocks_are_cached_on_disk_and_not_fragmented_by_interleaved_parts(spark):
    cached_before = cached(spark)
    df = spark.range(0, 100_000, 1, 1)
    query = BlockQuery(
        Selection(["id"], range(10)), lambda block: np.array([1, block.sum()])
    )
    with CachedBlocks(df, ["id"], F.col("id") % 10) as blocks:
        n_blocks, total = blocks.ask({0: query}, np.add)[0]
        [rdd_info] = (
            info
            for rdd_id, info in cached(spark).items()
            if rdd_id not in cached_before
        )
        assert rdd_info.memSize() == 0 and rdd_info.diskSize() > 0
    assert total == sum(range(100_000)) and n_blocks <= 20


def test_trials_do_not_write_features_to_scratch_storage(spark):
    windows = spark.range(100).selectExpr(
        "id", "double(id % 4) AS x", "int(id % 4 = 3) AS label"
    )
    trials = [Trial(Selection(("x", "label"), (0,)), [part], [part]) for part in (1, 2)]
    with patch.object(scratch, "_stored", wraps=scratch._stored) as store_spy:
        actual = collect_sorted_tuples(
            run_trials(windows, F.expr("int(id >= 80)"), trials, "part int")
        )
    assert actual == [(1, 80, 20, 5, 1.0), (2, 80, 0, 0, None)]
    assert not any("x" in call.args[0].columns for call in store_spy.call_args_list)


def test_block_size_is_independent_of_arrow_batch_size(spark):
    query = BlockQuery(Selection(["id"]), lambda block: np.array([len(block)]))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 3_000):
        with CachedBlocks(spark.range(0, 25_000, 1, 1), ["id"]) as blocks:
            assert blocks.ask({0: query}, np.append)[0].tolist() == [
                10_000,
                10_000,
                5_000,
            ]
