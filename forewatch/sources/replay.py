"""Replay stored tables into a streaming job as ordered batches of files, for backfills."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forewatch.functions.numeric import flag
from forewatch.sources.files import FileSystem
from forewatch.sources.tables import read_table_stream, read_table

DEFAULT_DELIVERIES = 3


def replay(
    spark: SparkSession,
    data_dir: str,
    arrival_order: Mapping[str, Column],
    replay_dir: str,
    start_query: Callable[..., StreamingQuery],
    deliveries: int = DEFAULT_DELIVERIES,
) -> None:
    """Deliver all rows of the named tables, unchanged, to input directories under `replay_dir`.

    After each delivery, `start_query` is called with one stream per table and must return a query
    that terminates once it has caught up. Call this function again to resume an interrupted replay.
    """
    fs = FileSystem(spark, replay_dir)
    for name, order_col in arrival_order.items():
        df = read_table(spark, data_dir, name)
        staging_dir = f"{replay_dir}/{name}/waiting"
        if not fs.exists(f"{staging_dir}/_SUCCESS"):
            _assign_deliveries(df, order_col, deliveries).write.parquet(
                staging_dir, "append", "delivery"
            )
            if not fs.names(staging_dir):
                # Deliver an empty table as an empty file so the job still creates its tables.
                df.write.parquet(f"{staging_dir}/delivery=0")
        fs.make_folder(f"{replay_dir}/{name}/inbox")
    streams = [
        read_table_stream(spark, f"{replay_dir}/{name}/inbox", name)
        for name in arrival_order
    ]

    for delivery_id in range(deliveries):
        for name in arrival_order:
            staging_dir = f"{replay_dir}/{name}/waiting/delivery={delivery_id}"
            if fs.exists(staging_dir):
                fs.move(staging_dir, f"{replay_dir}/{name}/inbox/{delivery_id}")
        start_query(*streams).awaitTermination()


def _assign_deliveries(df: DataFrame, order_col: Column, deliveries: int) -> DataFrame:
    """Add a `delivery` ID by splitting numeric `order_col` into ranges of similar row count."""
    probabilities = [i / deliveries for i in range(1, deliveries)]
    bounds = df.select(order_col.alias("order")).approxQuantile(
        "order", probabilities, 0.01
    )
    return df.withColumn(
        "delivery", sum((flag(order_col > bound) for bound in bounds), F.lit(0))
    )
