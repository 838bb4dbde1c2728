"""Test that every job with a reference SQL query returns exactly the same rows as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from forewatch.cli import discover_jobs
from forewatch.sources.tables import SCHEMAS
from tests.compare import assert_same_rows, run_sql
from tests.support import override_chunk_size, started_together, write_table

JOBS = discover_jobs()
STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


@pytest.fixture(scope="module", params=["typical", "awkward", "empty"])
def tables(request, spark, small_tables, awkward_tables, tmp_path_factory):
    if request.param == "typical":
        yield small_tables
    elif request.param == "awkward":
        # Use chunks shorter than a window, but large enough that small series stay unchunked.
        with override_chunk_size(spark, 20):
            yield awkward_tables
    else:
        data_dir = tmp_path_factory.mktemp("empty")
        for name in SCHEMAS:
            write_table(data_dir, name, [])
        yield str(data_dir)


@pytest.fixture(scope="module")
def results(request, spark, tables):
    with started_together(
        request, lambda name: JOBS[name](spark, tables).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(name, tables, results):
    assert_same_rows(results[name].result(), run_sql(STATEMENTS[name], tables))
