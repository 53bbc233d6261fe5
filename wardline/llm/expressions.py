"""Helpers for composing complex expressions from Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    sort_array,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it at every reference, and for every element inside a lambda.
    """
    return transform(array(value), lambda x: body(x))[0]


def sorted_set(values: Column) -> Column:
    """Return an array's distinct non-null elements in ascending order."""
    return sort_array(array_distinct(array_compact(values)))
