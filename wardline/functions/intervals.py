"""Merge overlapping or nearby intervals (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardline.functions.columns import flag


def number_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column | int,
    output_col: str,
) -> DataFrame:
    """Group each key's intervals into runs, numbered from 1 in `output_col`.

    An interval continues a run if it starts at most `max_gap` after the latest preceding end. A
    key's intervals are sorted in a single task, so callers should pre-aggregate to one per day.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_breaks", flag(col(start_col) > prev_max_end + max_gap))
        .withColumn(output_col, (F.sum("_breaks").over(window) + 1).cast("int"))
        .drop("_breaks")
    )
