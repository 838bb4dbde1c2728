"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.support import override_chunk_size

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    # This time zone has a DST gap on 2024-03-10, which must not affect wall-clock timestamps.
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )


def standard_tables_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 to sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_tables():
    return standard_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return standard_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return standard_tables_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=[None, 1], ids=["whole", "chunked"])
def any_chunking(request, spark):
    """Run a test twice: without chunking, and with groups of over four rows split into chunks."""
    with override_chunk_size(spark, request.param):
        yield
