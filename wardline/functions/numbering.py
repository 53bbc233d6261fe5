"""Consecutive row numbers for tables that are too large for one task.

Rows are numbered within ordered blocks, then offset by the row count of all preceding blocks.
Only the block sizes are collected to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from wardline.functions.frames import local_frame
from wardline.functions.joins import lookup_join
from wardline.storage.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add row numbers 1..N in the given order.

    Materializing the sorted rows pins the sampled range boundaries. Each file is one block.
    """
    return number_stored_rows(materialize(df.orderBy(*order_by)), output_col)


def number_stored_rows(df: DataFrame, output_col: str) -> DataFrame:
    """Add row numbers 1..N to a Parquet scan, ordered by file path and then row index."""
    indexed_df = df.withColumns(
        {
            "_block": col("_metadata.file_path"),
            "_position": col("_metadata.row_index") + 1,
        }
    )
    return _add_block_offsets(indexed_df, output_col)


def number_in_blocks(
    df: DataFrame, block: Column, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add row numbers 1..N, ordered by the string column `block` and then `order_by`.

    The caller must choose blocks that are few enough to collect and small enough for one task.
    Block names use natural sort order, so 'part-100000' follows 'part-99999'.
    """
    position = row_number().over(Window.partitionBy("_block").orderBy(*order_by))
    return _add_block_offsets(
        df.withColumn("_block", block).withColumn("_position", position), output_col
    )


def _add_block_offsets(df: DataFrame, output_col: str) -> DataFrame:
    block_sizes = dict(df.groupBy("_block").count().collect())
    offsets, total = [], 0
    for block in sorted(block_sizes, key=natural_order):
        offsets.append((block, total))
        total += block_sizes[block]
    offsets_df = local_frame(df.sparkSession, offsets, "_block string, _offset bigint")
    return (
        lookup_join(df, offsets_df, "_block")
        .withColumn(output_col, col("_offset") + col("_position"))
        .drop("_block", "_position", "_offset")
    )


def natural_order(block: str) -> list[str | int]:
    """Return a natural sort key, which compares digit sequences numerically."""
    return [int(part) if part.isdigit() else part for part in re.split(r"(\d+)", block)]
