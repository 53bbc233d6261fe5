"""Broadcast and partition sizing based on file statistics, without triggering a Spark job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

BROADCAST_LIMIT_SETTING = "spark.wardline.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024**2
PARTITION_BYTES = 32 * 1024**2
PARTITION_ROWS = 500_000
# Approximate ratio of in-memory size to on-disk size.
PARQUET_COMPRESSION = 10

# Spark's default size estimate for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which errs high when uncertain (e.g. after a join)."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def stored_bytes(table: DataFrame) -> int | None:
    """Return the total size of the table's sources, or None if any source lacks statistics."""
    sources = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    total = sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    return total if total < _UNKNOWN_BYTES else None


def broadcast_limit(spark: SparkSession) -> int:
    """Return the library's broadcast join threshold in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast limit."""
    return estimated_bytes(table) <= broadcast_limit(table.sparkSession)


def partitions_for_growth(table: DataFrame, growth: int) -> int:
    """Return a partition count for data that is about to expand by a factor of `growth`.

    By default, Spark coalesces shuffle partitions based on their current size, which would leave
    too few tasks to process the expanded data.
    """
    spark = table.sparkSession
    source_bytes = stored_bytes(table)
    if source_bytes is None:
        return shuffle_partitions(spark)
    n_partitions = min(source_bytes, estimated_bytes(table)) * growth // PARTITION_BYTES
    return max(n_partitions, _min_partitions(spark))


def partitions_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that lets each task group or sort its rows in memory."""
    return max(math.ceil(n_rows / PARTITION_ROWS), _min_partitions(spark))


def _min_partitions(spark: SparkSession) -> int:
    return min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
