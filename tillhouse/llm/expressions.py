"""Column expression helpers for text and token arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    sequence,
    transform,
    when,
)


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Expressions inside a lambda are otherwise rerun per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(start: Column | int, stop: Column) -> Column:
    """Return an array of the integers in [start, stop). Unlike `sequence`, it never produces a descending range."""
    return when(stop > start, sequence(lit(start), stop - 1)).otherwise(
        array().cast("array<int>")
    )


def array_slice(values: Column, start: Column, stop: Column) -> Column:
    """Return elements [start, stop), null-padded past the end. Inside a lambda, `slice` would copy the whole array."""
    return transform(index_range(start, stop), lambda i: get(values, i))
