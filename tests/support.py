"""Helpers shared by the tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tests.warehouses import Rows, arrow_table
from wardline.definitions import expand
from wardline.functions.sizing import BROADCAST_LIMIT_SETTING
from wardline.schemas import INPUT_TABLES, to_ddl
from wardline.session import build_session


def start_session(warehouse_dir: Path) -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.warehouse.dir": str(warehouse_dir),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
            ),
            # Enlarge the codegen cache because the tests rerun the same small plans many times.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            # Use a time zone with daylight saving time to expose shifts in local timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def without_broadcasts(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable broadcast joins to simulate a warehouse whose cohort is too large to broadcast."""
    return session_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )


def make_input_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    """Create a DataFrame for the named input table from literal rows."""
    table = arrow_table(table_name, rows)
    columns = {
        name: INPUT_TABLES[table_name].columns[name] for name in table.column_names
    }
    return spark.createDataFrame(table, to_ddl(columns))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over a warehouse, expanding each `$name` to the library's definition."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(expand(statement)).to_arrow_table()


def tuples(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples. The sort ignores floats so rounding cannot affect order."""
    rows = zip(*(column.to_pylist() for column in _as_arrow(df).columns), strict=True)
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _as_arrow(df: DataFrame | pa.Table) -> pa.Table:
    return df if isinstance(df, pa.Table) else df.toArrow()


def _sort_key(value: object) -> tuple:
    return (0,) if value is None or isinstance(value, float) else (1, value)


def rows_as_strings(df: DataFrame) -> list[str]:
    """Return sorted rows as comma-separated strings for compact assertions."""
    return [
        ",".join("" if value is None else str(value) for value in row)
        for row in tuples(df)
    ]


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    left = _as_arrow(actual)
    right = _as_arrow(expected)
    assert left.column_names == right.column_names
    assert [_item_type(dtype) for dtype in left.schema.types] == [
        _item_type(dtype) for dtype in right.schema.types
    ]
    assert tuples(left) == [tuple(map(_approx_if_float, row)) for row in tuples(right)]


def _item_type(dtype: pa.DataType) -> pa.DataType:
    return dtype.value_type if pa.types.is_list(dtype) else dtype


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def read_export_files(export_dir: Path) -> list[str]:
    """Return the exact text of each exported CSV part file, ordered by file name."""
    return [
        path.read_bytes().decode() for path in sorted(export_dir.glob("part-*.csv"))
    ]


def read_export_records(export_dir: Path) -> list[str]:
    """Return the lines of all exported CSV part files in order, excluding headers."""
    return [
        line for text in read_export_files(export_dir) for line in text.splitlines()[1:]
    ]


def physical_plan(df: DataFrame) -> str:
    spark = df.sparkSession
    return spark._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        n_written = metric.get().value() if metric.isDefined() else 0
        return n_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    executed_df = df.select("*")
    executed_df.collect()
    return sum_shuffle_records(
        executed_df._jdf.queryExecution().executedPlan().executedPlan()
    )


def with_string_ids(df: DataFrame, id_column: str = "patient_num") -> DataFrame:
    return df.withColumn(id_column, concat(lit("MRN-"), id_column))
