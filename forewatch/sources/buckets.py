"""Parquet storage for a few rows per key, partitioned by key bucket and batch ID.

A batch reads the latest earlier partition of each affected bucket and rewrites those buckets under
its own ID. Other buckets are neither read nor written. Retries are idempotent: a rerun batch starts
from the same rows and overwrites only its own partitions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.operators.chunks import get_shuffle_partitions
from forewatch.operators.joins import null_safe_join
from forewatch.sources.files import FileSystem

# Bucket count for new tables. Defaults to the number of shuffle partitions.
NUM_BUCKETS_CONF = "spark.forewatch.keyBuckets"


def get_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for a new table. It is fixed once the table is created."""
    return int(spark.conf.get(NUM_BUCKETS_CONF, None) or get_shuffle_partitions(spark))


def key_bucket(keys: Sequence[str], n_buckets: int) -> Column:
    """Hash the key columns to a bucket ID. With no keys, all rows map to the same bucket."""
    return F.pmod(F.xxhash64(F.lit(0), *keys), F.lit(n_buckets))


class AffectedBuckets(NamedTuple):
    """A batch ID, the batch's distinct keys, and the latest earlier partitions of their buckets."""

    batch: int
    keys: DataFrame
    folders: list[str]


class BucketedParquet:
    """A bucketed table at `path`. Only each bucket's two latest partitions must be retained."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self._keys = list(keys)
        self._files = FileSystem(spark, path)
        [layout_dir] = self._files.names(path) or [f"buckets={get_bucket_count(spark)}"]
        self._root = f"{path}/{layout_dir}"
        self._n_buckets = _value(layout_dir)
        # A schema-only partition that keeps the table readable even when it is empty.
        self._header = f"{self._root}/bucket=-1/batch=-1"
        self._batches_written: set[int] = set()
        self._replaced: set[str] = set()

    def read(self) -> DataFrame:
        """Return the current rows for all keys."""
        return self.spark.read.parquet(
            self._header, *self._newest(range(self._n_buckets))
        )

    def touched_by(self, rows: DataFrame, batch_id: int) -> AffectedBuckets:
        """Return the keys and partitions that a batch of `rows` must read and rewrite."""
        buckets = (
            rows.select(key_bucket(self._keys, self._n_buckets)).distinct().collect()
        )
        folders = self._newest([bucket for (bucket,) in buckets], before=batch_id)
        return AffectedBuckets(batch_id, rows.select(self._keys).distinct(), folders)

    def rows_of(
        self, affected: AffectedBuckets, template_df: DataFrame, how: str = "semi"
    ) -> DataFrame:
        """Return the affected keys' stored rows, or with `anti` the other rows in their buckets."""
        if not affected.folders:
            return template_df.limit(0)
        existing_df = self.spark.read.schema(template_df.schema).parquet(
            *affected.folders
        )
        if not self._keys:
            return existing_df if how == "semi" else existing_df.limit(0)
        return null_safe_join(existing_df, affected.keys, self._keys, how)

    def replace(self, affected: AffectedBuckets, rows: DataFrame) -> None:
        """Replace the affected keys' rows with `rows`. Existing keys must keep at least one row."""
        if not self._files.exists(f"{self._header}/_SUCCESS"):
            rows.limit(0).write.parquet(self._header, "append")
        partition_cols = {
            "bucket": key_bucket(self._keys, self._n_buckets),
            "batch": F.lit(affected.batch),
        }
        merged_df = rows.union(self.rows_of(affected, rows, "anti")).withColumns(
            partition_cols
        )
        writer = merged_df.hint("rebalance", "bucket").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._root, "overwrite", list(partition_cols))

        # Delete partitions superseded by the previous batch, but only those this instance wrote.
        for folder in self._replaced - set(affected.folders):
            self._files.remove(folder)
        self._replaced = {
            f for f in affected.folders if _value(f) in self._batches_written
        }
        self._batches_written.add(affected.batch)

    def _newest(
        self, buckets: Sequence[int], before: float = float("inf")
    ) -> list[str]:
        folders = []
        for bucket_dir in (f"{self._root}/bucket={bucket_id}" for bucket_id in buckets):
            if earlier_batches := [
                n for n in map(_value, self._files.names(bucket_dir)) if n < before
            ]:
                folders.append(f"{bucket_dir}/batch={max(earlier_batches)}")
        return folders


def _value(partition: str) -> int:
    return int(partition.rpartition("=")[2])
