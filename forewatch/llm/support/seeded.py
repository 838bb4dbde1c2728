"""Seeded sampling and ordering based only on row content, so retries and reruns are reproducible."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forewatch.operators.chunks import get_shuffle_partitions
from forewatch.sources.scratch import materialize

_BUCKETS_PER_PARTITION = 4
_RUN_LENGTH = 10_000


def uniform_draw(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a deterministic uniform value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, max_rows: int, draw: Column, n_rows: int | None = None
) -> DataFrame:
    """Uniformly sample at most `max_rows` rows by keeping the smallest `draw` values."""
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows <= max_rows:
        return df
    return (
        df.filter(draw < (1.1 * max_rows + 100) / n_rows).orderBy(draw).limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample at most `max_rows` labels and return each document's `text` and boolean `label`.

    Null ids and labels other than 0 and 1 are ignored. Rows are deduplicated by id, keeping the
    maximum text and label. The sample is broadcast, so unsampled documents are never shuffled.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter(
        F.col("id").isNotNull() & F.col("label").isin(0, 1)
    )
    sampled_labels = bounded_sample(
        valid_labels, max_rows, uniform_draw(0, "id", "label")
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    by_id = texts.join(F.broadcast(sampled_labels), "id").groupBy("id")
    return by_id.agg(
        F.max("text").alias("text"), (F.max("label") == 1).alias("label")
    ).drop("id")


def number_duplicates(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame with a zero-based `copy` index that distinguishes duplicates.

    To avoid skew, duplicates are counted before the shuffle and large groups are expanded again
    across many tasks.
    """
    first, last = F.col("_first"), F.col("_last")
    counts = df.groupBy(df.columns).agg((F.count("*") - 1).alias("_last"))
    runs = counts.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last, F.lit(_RUN_LENGTH)))
    )
    copy_index = F.explode(
        F.sequence(first, F.least(first + (_RUN_LENGTH - 1), last))
    ).alias("copy")
    return materialize(
        runs.repartition(*df.columns, first).select(*df.columns, copy_index)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_column: str,
    tiebreakers: list[str],
    amount: Column,
    draw: Column,
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `amount` per group, ordered by `draw`, `tiebreakers`.

    `draw` is uniform over [0, 1), so equal-width buckets split any group evenly. Each bucket
    computes a local prefix sum, offset by the total of the preceding buckets. `df` is read twice,
    and `group_column` must not contain nulls.
    """
    n_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    with_draw = df.withColumns({"_draw": draw, "_amount": amount})
    bucketed = with_draw.withColumn("_slice", F.floor(F.col("_draw") * n_buckets))

    def sum_preceding(partition_by: list[str], order_by: list[str]) -> Column:
        window = Window.partitionBy(partition_by).orderBy(order_by)
        return F.zeroifnull(
            F.sum("_amount").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    totals = bucketed.groupBy(group_column, "_slice").agg(
        F.sum("_amount").alias("_amount")
    )
    offsets = totals.select(
        group_column,
        "_slice",
        sum_preceding([group_column], ["_slice"]).alias("_offset"),
    )
    prefix_sum = F.col("_offset") + sum_preceding(
        [group_column, "_slice"], ["_draw", *tiebreakers]
    )
    return bucketed.join(offsets, [group_column, "_slice"]).select(
        *df.columns, prefix_sum.alias("before")
    )
