"""Sort and number the rows of the result tables for manual review."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardline.functions.frames import run_concurrently
from wardline.functions.numbering import number_rows
from wardline.schemas import RESULT_TABLES


def sort_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Sort each result table by its standard sort keys, keeping all columns."""
    return {name: df.orderBy(*RESULT_TABLES[name].order) for name, df in tables.items()}


def add_row_numbers(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add a `row_no` column to each result table, following its standard sort order."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        lambda name: number_rows(tables[name], RESULT_TABLES[name].order, "row_no"),
        tables,
    )
