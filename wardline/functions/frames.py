"""Helpers for creating and combining DataFrames and running actions on them."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, from_json, isnull, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with size statistics and no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def nested_literal(value: object, schema: str) -> Column:
    """Build one literal from nested lists and dicts, at the cost of one JVM call for any size."""
    return from_json(lit(json.dumps(value)), schema)


def checksum(tables: Mapping[str, DataFrame]) -> str:
    """Hash the tables' schemas and rows in one pass without a shuffle, ignoring row order."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(19,0)")
        table_schema = lit(f"{name} {df.dtypes}").alias("layout")
        return df.select(
            table_schema, count("*").alias("n_rows"), F.sum(row_hash).alias("total")
        )

    summaries = union_all(summarize_table(*table) for table in tables.items()).collect()
    return hashlib.sha256(repr(sorted(map(tuple, summaries))).encode()).hexdigest()[:32]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run a Spark action for each item concurrently, so small jobs do not leave executors idle."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
