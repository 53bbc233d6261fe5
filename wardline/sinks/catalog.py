"""Save results as tables in the Spark session catalog."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wardline.errors import InputError
from wardline.functions.frames import run_concurrently
from wardline.schemas import RESULT_TABLES
from wardline.storage import files

_TABLE_NAME_PATTERN = re.compile(r"([A-Za-z_]\w*\.)*[A-Za-z_]\w*", re.ASCII)


def table_name(name: str) -> str:
    """Return the standard output name for a result table, or `name` for any other table."""
    return RESULT_TABLES[name].saved_name if name in RESULT_TABLES else name


def _build_table_name(prefix: str, name: str) -> str:
    full_name = prefix + table_name(name)
    if not prefix or not _TABLE_NAME_PATTERN.fullmatch(full_name):
        raise InputError(f"{full_name!r} is not a plain table name with a prefix")
    return full_name


def get_table_dir(
    spark: SparkSession, name: str, prefix: str, base_dir: str | None = None
) -> str:
    """Return the table's root directory, under which each write gets a unique path."""
    base_dir = (
        base_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/wardline-tables"
    )
    return files.qualified(spark, f"{base_dir}/{_build_table_name(prefix, name)}")


def save_tables(
    tables: Mapping[str, DataFrame],
    prefix: str,
    base_dir: str | None = None,
    existing_paths: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Create or replace tables under a name prefix and return their catalog names.

    The prefix may include a database, as in 'study.site_'. Each write goes to a new path under
    `base_dir` (by default inside Spark's warehouse directory), so stale rows are never read.
    Tables in `existing_paths` already have Parquet files at those paths and are only registered.
    """
    spark = next(iter(tables.values())).sparkSession
    catalog_names = {name: _build_table_name(prefix, name) for name in tables}

    def save_table(name: str) -> None:
        if existing_paths and name in existing_paths:
            spark.sql(f"DROP TABLE IF EXISTS {catalog_names[name]}")
            spark.catalog.createTable(
                catalog_names[name],
                existing_paths[name],
                "parquet",
                tables[name].schema,
            )
            return
        path = files.generate_unique_path(get_table_dir(spark, name, prefix, base_dir))
        tables[name].write.saveAsTable(
            catalog_names[name], format="parquet", mode="overwrite", path=path
        )

    run_concurrently(spark, save_table, tables)
    return catalog_names
