"""Column expressions over texts and arrays, made of built-in functions only."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"\x20\x09-\x0D"

_PREFIX_SUM_BLOCK_SIZE = 256


def or_empty(text: Column | str) -> Column:
    """The text, or the empty string in place of null."""
    return F.coalesce(text, F.lit(""))


def matches(text: Column, pattern: str) -> Column:
    """All matches of a regular expression, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def share(part: Column, whole: Column) -> Column:
    """`part / whole`, and 0 of nothing."""
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once even if `use` mentions it inside a lambda."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def constant(value: object, data_type: str) -> Column:
    """Nested lists and dicts as one literal, however many elements they have."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def array_sum(numbers: Column, data_type: str = "long") -> Column:
    """The sum of an array."""
    return F.aggregate(
        numbers, F.lit(0).cast(data_type), lambda total, number: total + number
    )


def index_range(count: Column) -> Column:
    """The integers from 0 to `count - 1`; none if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def exclusive_prefix_sums(numbers: Column) -> Column:
    """For each element the sum of those before it, taken in blocks to keep long arrays cheap."""
    size = _PREFIX_SUM_BLOCK_SIZE

    def from_blocks(values: Column) -> Column:
        blocks = index_range(F.ceil(F.size(values) / size).cast("int"))
        subtotals = F.transform(
            blocks, lambda n: array_sum(F.slice(values, n * size + 1, size))
        )

        def before(sums: Column, index: Column) -> Column:
            in_block = F.slice(values, index - index % size + 1, index % size)
            return array_sum(F.slice(sums, 1, (index / size).cast("int"))) + array_sum(
                in_block
            )

        return bind(
            subtotals, lambda sums: F.transform(values, lambda _, i: before(sums, i))
        )

    return bind(numbers, from_blocks)
