"""Readers that enforce the declared schema of each input table."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, raise_error

from wardline.errors import InputError
from wardline.schemas import InputTable, to_ddl

FILE_FORMATS = ("parquet", "orc", "csv")


def require_columns(df: DataFrame, table_name: str, columns: Iterable[str]) -> None:
    """Raise on missing columns, which a file reader would otherwise silently fill with nulls."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name not in present]
    if missing:
        raise InputError(
            f"{table_name} lacks the required column(s) {', '.join(missing)}"
        )


def require_non_null(df: DataFrame, table: InputTable) -> DataFrame:
    """Fail the job on nulls in non-nullable columns, so later joins do not silently drop rows."""

    def raise_if_null(name: str) -> Column:
        return coalesce(name, raise_error(f"{table.name} has a record without {name}"))

    return df.withColumns({name: raise_if_null(name) for name in table.filled})


def conform_to_schema(df: DataFrame, table: InputTable) -> DataFrame:
    """Select the declared columns and cast them to their types, preserving string patient IDs."""
    require_columns(df, table.name, table.required)
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    schema = {
        name: dtype for name, dtype in table.columns.items() if name in source_types
    }
    if "patient_num" in schema and source_types["patient_num"] == "string":
        schema["patient_num"] = "string"
    return df.selectExpr(
        [f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items()]
    )


def read_table(
    spark: SparkSession, path: str, table: InputTable, file_format: str = "parquet"
) -> DataFrame:
    """Read an input table from a file or directory."""
    if file_format not in FILE_FORMATS:
        raise InputError(
            f"the file format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    if file_format == "csv":
        return conform_to_schema(_read_csv(spark, path, table), table)
    return conform_to_schema(spark.read.load(path, file_format), table)


def csv_read_options() -> dict[str, str | bool]:
    """Return options that read RFC 4180 files losslessly and fail on the first malformed record.

    An empty field is null and `""` is an empty string. Spark reads both as null by default, so
    `nullValue` is set to a random sentinel that will not occur in the data.
    """
    return {
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "escape": '"',
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
    }


def _read_csv(spark: SparkSession, path: str, table: InputTable) -> DataFrame:
    """Read CSV using the header's column order and the declared types, without schema inference."""
    options = csv_read_options()
    # Set CRLF explicitly: Spark's auto-detection would also convert it to LF inside quoted fields.
    if any(
        line.endswith("\r") for (line,) in spark.read.text(path, lineSep="\n").take(1)
    ):
        options["lineSep"] = "\r\n"
    header = spark.read.options(**options).csv(path).columns
    columns = {name: table.columns.get(name.lower(), "string") for name in header}
    if not columns:
        raise InputError(f"{table.name} has no header in {path}")
    return spark.read.options(**options).schema(to_ddl(columns)).csv(path)
