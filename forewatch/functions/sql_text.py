"""Spark SQL string builders, for wide expressions where one Column call per feature is too slow."""

from collections.abc import Sequence


def sql_name(column: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    return f"double('{float(value)!r}')"


def sql_sum(terms: Sequence[str]) -> str:
    """Build a sum as a balanced tree; chaining hundreds of terms would overflow Spark's stack."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    mid = len(terms) // 2
    return f"({sql_sum(terms[:mid])} + {sql_sum(terms[mid:])})"
