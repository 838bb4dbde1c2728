"""Test helpers for building inputs, injecting failures and collecting results."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forewatch.operators.chunks import CHUNK_ROWS_SETTING
from forewatch.sources.buckets import BucketedParquet, AffectedBuckets
from forewatch.sources.files import FileSystem
from forewatch.sources.tables import SCHEMAS


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Set a Spark session config and unset it on exit. Do nothing if `value` is None."""
    if value is not None:
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if value is not None:
            spark.conf.unset(name)


def override_chunk_size(spark: SparkSession, chunk_rows: int | None):
    """Override the chunk size so that small groups exercise the code path for large groups."""
    return setting(spark, CHUNK_ROWS_SETTING, chunk_rows)


class SimulatedCrash(Exception):
    """Raised by the fault injection helpers to simulate a job crash."""


def strip_digests(batch_names: Iterable[str]) -> list[str]:
    """Return the batch names without their optional `@<row digest>` suffix."""
    return [name.partition("@")[0] for name in batch_names]


def crash_before_commit(batch_name: str, *tables: str):
    """Crash once per table, after the batch's files are written but before they are committed."""
    original_create_text = FileSystem.create_text
    pending_tables = set(tables)

    def create_or_crash(fs: FileSystem, folder: str, name: str, text: str) -> None:
        manifest_batches = strip_digests(json.loads(text).get("batches", ()))
        for table in list(pending_tables):
            if (
                folder.endswith(f"/{table}/manifests")
                and batch_name in manifest_batches
            ):
                pending_tables.remove(table)
                raise SimulatedCrash(f"stopped at {batch_name}")
        original_create_text(fs, folder, name, text)

    return patch.object(FileSystem, "create_text", create_or_crash)


def crash_before_checkpoint(batch_id: int, *tables: str):
    """Crash once per bucketed table, after the batch is written but before it is checkpointed."""
    original_replace = BucketedParquet.replace
    pending_tables = set(tables)

    def replace_and_crash(
        table: BucketedParquet, affected: AffectedBuckets, df: DataFrame
    ) -> None:
        original_replace(table, affected, df)
        for name in list(pending_tables):
            if table.path.endswith(f"/{name}") and affected.batch == batch_id:
                pending_tables.remove(name)
                raise SimulatedCrash(f"stopped at batch-{batch_id}")

    return patch.object(BucketedParquet, "replace", replace_and_crash)


@contextmanager
def started_together(
    request: pytest.FixtureRequest, work: Callable[[str], Any]
) -> Iterator[dict[str, Future]]:
    """Run `work` concurrently for the `name` parameter of each selected test in the module.

    Yields the futures keyed by name. Running the calls one at a time would leave cores idle.
    """
    cases = (item for item in request.session.items if item.module is request.module)
    names = dict.fromkeys(
        c.callspec.params["name"] for c in cases if "name" in c.fixturenames
    )
    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(work, name) for name in names}
        pool.shutdown(cancel_futures=True)


def write_table(directory: Path, name: str, rows: Iterable[Sequence[Any]]) -> None:
    """Write rows to Parquet using the schema of the named input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), directory / f"{name}.parquet")


def column(df: DataFrame, name: str, by: str) -> list[Any]:
    """Collect the values of column `name`, sorted by column `by`."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[by])]


def collect_sorted_tuples(df: DataFrame) -> list[tuple[Any, ...]]:
    """Collect all rows as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()))
