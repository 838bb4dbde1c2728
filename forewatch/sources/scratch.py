"""Materialize intermediate results to shared storage so they survive executor loss."""

import atexit
import inspect
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forewatch.sources.files import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_scratch_dir()


@cache
def _get_local_scratch_dir() -> str:
    """Return the fallback temporary directory for local mode, deleted at process exit."""
    temp_dir = tempfile.mkdtemp(prefix="forewatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/forewatch/{purpose}-{uuid4().hex}"


def make_scratch_path(spark: SparkSession, purpose: str = "scratch") -> str:
    """Return a unique path, registered for cleanup with the enclosing `scratch_scope`, if any."""
    path = make_unique_path(spark, purpose)
    if (cleanup_paths := _scoped_paths.get()) is not None:
        cleanup_paths.append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch Parquet and read them back, so they are computed only once.

    Unlike a cache, the copy survives executor loss, uses no memory and supports column pruning.
    """
    return _stored(rows, make_scratch_path(rows.sparkSession))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits.

    DataFrames built inside the block must be written or collected before it exits.
    """
    cleanup_paths: list[str] = []
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in cleanup_paths:
            FileSystem(spark, path).remove(path)


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate `job` to materialize its result and delete its intermediate scratch tables.

    The job's first argument must be a SparkSession or a DataFrame.
    """

    @wraps(job)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        first_arg, *_ = inspect.signature(job).bind(*args, **kwargs).args
        spark = (
            first_arg.sparkSession if isinstance(first_arg, DataFrame) else first_arg
        )
        path = make_scratch_path(spark, "result")
        with scratch_scope(spark):
            return _stored(job(*args, **kwargs), path)

    return wrapper


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
