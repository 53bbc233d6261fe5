"""Column expression helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    regexp_replace,
    substring,
    to_date,
    translate,
    trim,
    trunc,
    when,
)

VALUE_TYPE = "decimal(18,5)"


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def month_of(date_col: Column | str) -> Column:
    """Truncate a date or local timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return substring(to_date(date_col).cast("string"), 1, 7)


def decimal_mean(total: Column, count: Column) -> Column:
    """Divide a decimal total by a count, rounding once, half up, to five decimal places.

    Spark's `avg` and `/` round the quotient before any cast does, and double rounding can change
    the last digit. Integer division in half units of the fifth decimal place avoids this. It is
    slow, so it is skipped in the common case of a single value.
    """
    half_units = call_function("div", total * 200_000, count)
    mean = half_units * lit("0.000005").cast("decimal(6,6)")
    return when(count == 1, total.cast(VALUE_TYPE)).otherwise(mean.cast(VALUE_TYPE))


def format_compact_number(value: Column) -> Column:
    """Format a decimal with a nonzero scale as its shortest string: -999, 12.5, .5, 0."""
    trimmed = regexp_replace(value.cast("string"), r"\.?0+$", "")
    return regexp_replace(trimmed, r"^(-?)0\.", "$1.")


def normalize_code(code: Column) -> Column:
    """Trim spaces and lowercase ASCII letters, to help detect mistyped codes."""
    return translate(
        trim(code), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
