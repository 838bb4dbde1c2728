"""Helpers for comparing a job's output with its reference SQL query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from forewatch.sources.tables import SCHEMAS


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [_normalise_type(t) for t in actual.schema.types] == [
        _normalise_type(t) for t in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        for row_idx, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _is_close(*pair), (name, pair, actual.slice(row_idx, 1).to_pylist())


def _normalise_type(data_type: pa.DataType) -> str:
    return (
        f"[{_normalise_type(data_type.value_type)}]"
        if pa.types.is_nested(data_type)
        else str(data_type)
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected
