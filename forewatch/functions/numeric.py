"""Arithmetic helpers that handle missing values, zero denominators and very large counts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for the product of two row counts, which can overflow a long.
BIG_COUNT_TYPE = "decimal(38,0)"


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = value.cast("double")
    return F.when(F.abs(value) < math.inf, value)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division; dividing doubles loses precision above 2**53."""
    return F.call_function("div", dividend, F.lit(divisor))


def ratio(part: Column, total: Column) -> Column:
    """Return `part / total`, or 0 if the total is 0."""
    return F.coalesce(F.try_divide(part, total), F.lit(0.0))


def rounded_ratio(part: Column, total: Column, if_empty: float | None = 0.0) -> Column:
    """Return the ratio of two counts, rounded half up to four decimals.

    Rounding uses integer arithmetic because a double cannot represent ties such as 1/160 exactly.
    """
    part = part.cast(BIG_COUNT_TYPE)
    total = total.cast(BIG_COUNT_TYPE)
    ten_thousandths = integer_divide(part * 20_000 + total, total * 2)
    return F.when(total > 0, ten_thousandths / 1e4).otherwise(if_empty)


def fast_round(value: Column, digits: int) -> Column:
    """Round half away from zero in double arithmetic, many times faster than `F.round`."""
    scale = 10.0**digits
    scaled = F.abs(value) * scale
    rounded = F.signum(value) * F.floor(scaled + 0.5) / scale
    return F.when(scaled < 2.0**52, rounded).otherwise(value)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def sum_or_zero(value: Column) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))
