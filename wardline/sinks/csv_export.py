"""Write and read sorted CSV exports of the result tables.

An export is a directory of UTF-8 part files, each with a header. Reading them in filename order
yields the table's standard sort order. Only fields with a comma, quote or line break are quoted.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    struct,
)

from wardline.errors import StorageError
from wardline.functions.columns import format_compact_number, flag
from wardline.functions.frames import local_frame, run_concurrently, union_all
from wardline.functions.joins import lookup_join
from wardline.functions.numbering import natural_order
from wardline.schemas import RESULT_TABLES, ResultTable, to_ddl
from wardline.sources.readers import csv_read_options
from wardline.storage import files
from wardline.storage.scratch import materialize

# Multiline CSV is not splittable, so one task reads a whole file. This caps that task's input.
RECORDS_PER_FILE = 5_000_000

_WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # By default a first field that starts with '#' would be quoted.
    "comment": "\n",
}
_EXPORT_FILE_PATTERN = re.compile(r"part-\d+-.*\.csv|[_.].*")


@dataclass(frozen=True)
class CsvLayout:
    """CSV format options: a leading `siteid` column, IDs sorted as strings and unpadded numbers.

    `standard_names` selects the export names that recipients expect, e.g. LocalPatientSummary.csv.
    """

    with_site: bool = False
    ids_as_text: bool = False
    compact_numbers: bool = False
    standard_names: bool = False

    def export_name(self, name: str) -> str:
        """Return the directory name for a table's export."""
        return f"{RESULT_TABLES[name].saved_name}.csv" if self.standard_names else name

    def columns(self, table: ResultTable) -> dict[str, str]:
        """Return the exported column names and their types."""
        return {
            name: (
                "string"
                if self.ids_as_text and name in ("patient_num", "study_num")
                else dtype
            )
            for name, dtype in table.columns.items()
            if self.with_site or name != "siteid"
        }


PLAIN_LAYOUT = CsvLayout()
SITE_FIRST_LAYOUT = CsvLayout(with_site=True, ids_as_text=True, compact_numbers=True)


def export_csv(
    tables: Mapping[str, DataFrame],
    folder: str,
    layout: CsvLayout = PLAIN_LAYOUT,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Export result tables, keyed by name, to `folder`, replacing their previous exports.

    All tables are written to a sibling staging directory before any is moved into place, so a
    failed write leaves the previous exports intact and no partial output in `folder`.
    """
    spark = next(iter(tables.values())).sparkSession
    _list_previous_exports(spark, folder, tables)

    def write_table(name: str, path: str) -> None:
        records = _sort_and_format_records(tables[name], RESULT_TABLES[name], layout)
        records.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=records_per_file).csv(
            path
        )

    parent_dir, _, prefix = get_sibling_path(spark, folder, "staging-").rpartition("/")
    with files.working_folder(spark, parent_dir, prefix) as staging_dir:
        run_concurrently(
            spark, lambda name: write_table(name, f"{staging_dir}/{name}"), tables
        )
        archive_previous_exports(spark, folder, tables)
        for name in tables:
            files.move(
                spark, f"{staging_dir}/{name}", f"{folder}/{layout.export_name(name)}"
            )


def archive_previous_exports(
    spark: SparkSession, folder: str, table_names: Iterable[str]
) -> None:
    """Move the given tables' previous exports, in any layout, to `<folder>.superseded`.

    They may contain real patient IDs, so they must be excluded from the delivery. They are kept
    because an old mapping is the only way to link previously released data back to patients.
    """
    now = datetime.now(timezone.utc)
    archive_dir = files.generate_unique_path(
        get_sibling_path(spark, folder, "superseded"), f"{now:%Y%m%dT%H%M%S}-"
    )
    for export in _list_previous_exports(spark, folder, table_names):
        files.move(spark, f"{folder}/{export}", f"{archive_dir}/{export}")


def get_sibling_path(spark: SparkSession, folder: str, suffix: str) -> str:
    """Return `<folder>.<suffix>`, a path for export-related files that must not leave the site."""
    path = files.qualified(spark, folder)
    if not urlsplit(path).path:
        raise StorageError(
            f"{folder} is the root of a store; deliver to a folder within it"
        )
    return f"{path}.{suffix}"


def _list_previous_exports(
    spark: SparkSession, folder: str, table_names: Iterable[str]
) -> list[str]:
    layouts = (PLAIN_LAYOUT, CsvLayout(standard_names=True))
    export_names = {
        layout.export_name(name) for name in table_names for layout in layouts
    }
    previous_exports = [
        export for export in files.list_names(spark, folder) if export in export_names
    ]
    for export in previous_exports:
        if not all(
            map(
                _EXPORT_FILE_PATTERN.fullmatch,
                files.list_names(spark, f"{folder}/{export}"),
            )
        ):
            raise StorageError(
                f"{folder}/{export} holds something other than an earlier export"
            )
    return previous_exports


def _sort_and_format_records(
    df: DataFrame, table: ResultTable, layout: CsvLayout
) -> DataFrame:
    columns = layout.columns(table)
    typed_cols = [
        col(n).cast(dtype) if dtype == "string" else col(n)
        for n, dtype in columns.items()
    ]
    records = df.select(typed_cols).orderBy(*table.order)
    formatted_cols = {
        name: col(name).cast("string")
        for name, dtype in columns.items()
        if dtype == "date"
    }
    if layout.compact_numbers and "value" in columns:
        formatted_cols["value"] = format_compact_number(col("value"))
    return records.withColumns(formatted_cols)


def read_export(
    spark: SparkSession,
    folders: str | Sequence[str],
    name: str,
    layout: CsvLayout = PLAIN_LAYOUT,
    **types: str,
) -> DataFrame:
    """Read a table with its declared schema from one or more sites' export directories.

    `types` overrides the layout's column types, e.g. for a site whose real IDs are strings.
    """
    schema = to_ddl(layout.columns(RESULT_TABLES[name]) | types)
    folders = [folders] if isinstance(folders, str) else folders
    paths = [f"{folder}/{layout.export_name(name)}" for folder in folders]
    return spark.read.options(**csv_read_options()).schema(schema).csv(paths).fillna("")


def read_lines(
    spark: SparkSession, folder: str, name: str, layout: CsvLayout = PLAIN_LAYOUT
) -> DataFrame:
    """Read an export as raw text, one `line` per record, with the first header at `line_no` 0.

    The first scan counts lines per file split. The second numbers them using per-split offsets.
    """
    lines = spark.read.text(
        f"{folder}/{layout.export_name(name)}", lineSep="\n"
    ).select(
        col("_metadata.file_name").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    splits = _count_by_split(lines)
    if any(split.has_broken_records for split in splits):
        lines = materialize(_merge_multiline_records(lines))
        splits = _count_by_split(lines)

    offsets, n_records = [], 0
    for split in splits:
        n_headers = int(split["split"] == 0)
        header_row_id = split.first if n_headers else None
        offset = n_records + 1 - n_headers - split.first
        offsets.append(
            (split.file, split["split"], offset, header_row_id if offsets else None)
        )
        n_records += split.n_lines - n_headers
    offsets_df = local_frame(
        spark, offsets, "file string, split bigint, shift bigint, skipped bigint"
    )
    return (
        lookup_join(lines, offsets_df, ["file", "split"])
        .where(~col("place").eqNullSafe(col("skipped")))
        .select((col("place") + col("shift")).alias("line_no"), "line")
    )


def read_all_lines(
    spark: SparkSession, folder: str, layout: CsvLayout = PLAIN_LAYOUT
) -> DataFrame:
    """Read the lines of all four exports, with each export's name in `file_name`."""
    read_table_lines = partial(read_lines, spark, folder, layout=layout)
    return union_all(
        lines.select(lit(layout.export_name(name)).alias("file_name"), "*")
        for name, lines in run_concurrently(
            spark, read_table_lines, RESULT_TABLES
        ).items()
    )


def _count_by_split(lines: DataFrame) -> list[Row]:
    has_unbalanced_quotes = col("line").contains('"') & (_count_quotes() % 2 == 1)
    splits = lines.groupBy("file", "split").agg(
        count("*").alias("n_lines"),
        F.min("place").alias("first"),
        bool_or(has_unbalanced_quotes).alias("has_broken_records"),
    )
    return sorted(
        splits.collect(), key=lambda split: (natural_order(split.file), split["split"])
    )


def _count_quotes() -> Column:
    line = col("line")
    return octet_length(line) - octet_length(replace(line, lit('"')))


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each multiline record into one row. A record ends once its quotes are balanced."""
    file_window = Window.partitionBy("file").orderBy("split", "place")
    sorted_lines = sort_array(collect_list(struct("split", "place", "line")))
    return (
        lines.withColumn(
            "ends", flag(F.sum(_count_quotes()).over(file_window) % 2 == 0)
        )
        .withColumn("record", F.sum("ends").over(file_window) - col("ends"))
        .groupBy("file", "record")
        .agg(array_join(sorted_lines["line"], "\n").alias("line"))
        .selectExpr("file", "0L AS split", "record AS place", "line")
    )
