"""Manifest-based tables with atomic overwrite, append and merge.

Each write goes to a new directory and is committed by a small versioned manifest that lists the
table's directories and batches. A failed job therefore leaves the previous version intact, and a
retried batch is detected and skipped. Each table supports only one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forewatch.sources.files import FileSystem

_PARTITION_COLUMN = "partition"


@dataclass
class _Manifest:
    version: int = 0
    schema: dict[str, Any] | None = None
    folders: dict[str, str] = field(default_factory=dict)
    batches: list[str] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)

    def in_use(self) -> set[str]:
        """Return the data directories that still contain at least one referenced partition."""
        return {
            rel_path.partition(f"/{_PARTITION_COLUMN}=")[0]
            for rel_path in self.folders.values()
        }


class StoredTable:
    """A manifest-based table at `path`.

    `partition_by` is a low-cardinality expression, such as a date; a merge reads and rewrites only
    the affected partitions. Every write accepts a batch name for idempotency and is a no-op if
    that batch is already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._partition = (
            None if partition_by is None else _partition_name(partition_by)
        )
        self._format = {"format": file_format, **(options or {})}
        self._files = FileSystem(spark, path)
        self._last_seen = _Manifest()
        self._written: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._manifest().version > 0

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return list(self._manifest().batches)

    def properties(self) -> dict[str, Any]:
        """Return the table properties stored in the manifest."""
        return dict(self._manifest().properties)

    def folders(self) -> list[str]:
        """Return the data directories of the current version, for external readers."""
        return [
            f"{self.path}/{rel_path}" for rel_path in self._manifest().folders.values()
        ]

    def superseded(self) -> list[str]:
        """Return old manifests and unreferenced directories, safe to delete between writes."""
        manifests = [
            f"manifests/{name}" for name in self._files.names(f"{self.path}/manifests")
        ]
        data_dirs = {f"data/{name}" for name in self._files.names(f"{self.path}/data")}
        unreferenced_dirs = sorted(data_dirs - self._manifest().in_use())
        return [
            f"{self.path}/{rel_path}" for rel_path in manifests[:-1] + unreferenced_dirs
        ]

    def prune(self) -> None:
        """Delete unreferenced directories this instance wrote. Unsafe if there are other readers."""
        for rel_path in self._written - self._manifest().in_use():
            self._files.remove(f"{self.path}/{rel_path}")
            self._written.remove(rel_path)

    def read(
        self,
        partitions: Collection[str] | None = None,
        *,
        or_like: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows, or no rows with the `or_like` schema if the table is missing."""
        manifest = self._manifest()
        if manifest.schema is None:
            if or_like is None:
                raise FileNotFoundError(f"nothing has been stored at {self.path}")
            return or_like.limit(0)
        schema = StructType.fromJson(manifest.schema)
        folders = [
            f"{self.path}/{rel_path}"
            for partition, rel_path in manifest.folders.items()
            if partitions is None or partition in partitions
        ]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.load(folders, schema=schema, **self._format)

    def replace(
        self, rows: DataFrame, batch: str | None = None, **properties: Any
    ) -> None:
        """Overwrite the entire table with `rows`."""
        self.replace_partitions(rows, self._manifest().folders, batch, **properties)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        batch: str | None = None,
        **properties: Any,
    ) -> None:
        """Write `rows`, replacing both the given partitions and those present in `rows`."""
        manifest = self._manifest()
        if batch in manifest.batches:
            return
        retained_folders = {
            key: rel_path
            for key, rel_path in manifest.folders.items()
            if key not in partitions
        }
        new_manifest = _Manifest(
            version=manifest.version + 1,
            schema=rows.schema.jsonValue(),
            folders=retained_folders | self._write(rows, batch),
            batches=manifest.batches + ([] if batch is None else [batch]),
            properties=manifest.properties | properties,
        )
        manifest_json = json.dumps(asdict(new_manifest))
        self._files.create_text(
            f"{self.path}/manifests",
            _manifest_file_name(new_manifest.version),
            manifest_json,
        )
        self._last_seen = _Manifest(**json.loads(manifest_json))

    def append(self, rows: DataFrame, batch: str, **properties: Any) -> None:
        """Append a batch as its own partition. Only supported for tables without `partition_by`."""
        if self._partition is not None:
            raise ValueError(
                "a partitioned table takes new rows through merge or upsert"
            )
        self.replace_partitions(rows, (), batch, **properties)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in `rows`."""
        return {value for (value,) in rows.select(self._partition).distinct().collect()}

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: str | None = None,
        **properties: Any,
    ) -> None:
        """Rewrite the partitions present in `rows` with `merge_fn(existing_df, rows)`."""
        if batch in self.batches():
            return
        rows.persist()
        try:
            affected_partitions = self.partitions_of(rows)
            if (
                affected_partitions
                or properties
                or batch is not None
                or not self.exists()
            ):
                merged_df = merge_fn(self.read(affected_partitions, or_like=rows), rows)
                self.replace_partitions(
                    self.clustered(merged_df), affected_partitions, batch, **properties
                )
        finally:
            rows.unpersist()

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        batch: str | None = None,
        **properties: Any,
    ) -> None:
        """Upsert `rows` by key. Keys must be non-null and must determine the partition."""

        def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return updates_df.unionByName(
                existing_df.join(updates_df, list(keys), "left_anti")
            )

        self.merge(rows, apply_updates, batch, **properties)

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files and split large partitions across tasks."""
        with_partition_df = rows.withColumn(_PARTITION_COLUMN, self._partition)
        return with_partition_df.hint("rebalance", _PARTITION_COLUMN).drop(
            _PARTITION_COLUMN
        )

    def _write(self, rows: DataFrame, batch: str | None) -> dict[str, str]:
        rel_path = f"data/{uuid4().hex}"
        output_dir = f"{self.path}/{rel_path}"
        self._written.add(rel_path)
        # Disable dictionary encoding for measurements: they rarely repeat and it doubles write time.
        encoding_options = {
            f"parquet.enable.dictionary#{c}": "false"
            for c, t in rows.dtypes
            if t == "double"
        }
        if self._partition is None:
            rows.write.save(output_dir, **encoding_options, **self._format)
            return {batch or "all": rel_path}
        with_partition_df = rows.withColumn(_PARTITION_COLUMN, self._partition)
        with_partition_df.write.save(
            output_dir,
            partitionBy=_PARTITION_COLUMN,
            **encoding_options,
            **self._format,
        )
        partition_dirs = self._files.names(output_dir)
        return {
            unquote(name.partition("=")[2]): f"{rel_path}/{name}"
            for name in partition_dirs
        }

    def _manifest(self) -> _Manifest:
        """Return the latest manifest, listing the directory only if the cached one is stale."""
        manifest_dir = f"{self.path}/manifests"
        cached_version = self._last_seen.version
        version_exists = (
            self._files.exists(f"{manifest_dir}/{_manifest_file_name(n)}")
            for n in (cached_version, cached_version + 1)
        )
        if list(version_exists) != [True, False] and (
            names := self._files.names(manifest_dir)
        ):
            manifest_json = self._files.read_text(f"{manifest_dir}/{names[-1]}")
            self._last_seen = _Manifest(**json.loads(manifest_json))
        return self._last_seen


def _partition_name(value: Column) -> Column:
    value_str = value.cast("string")
    return F.when(value_str != "", value_str).otherwise("none")


def _manifest_file_name(version: int) -> str:
    return f"{version:012d}.json"
