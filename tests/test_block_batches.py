"""Tests that a task reads blocks in bounded batches, regardless of partition size."""

import numpy as np

from forewatch.operators.blocks import CachedBlocks, BlockQuery, Selection


def test_block_scan_limits_arrow_batch_size(spark):
    def make_batch_size_mapper(queries):
        return lambda batches: ((0, np.array([batch.nbytes])) for batch in batches)

    columns = [f"x{n}" for n in range(10)]
    df = spark.range(0, 1_000_000, 1, 1).selectExpr(
        *(f"rand({n}) AS x{n}" for n in range(10))
    )
    with CachedBlocks(df, columns) as blocks:
        blocks._answering = make_batch_size_mapper
        [max_batch_bytes] = blocks.ask(
            {0: BlockQuery(Selection(columns), len)}, np.maximum
        )[0]
    assert max_batch_bytes < 4_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
