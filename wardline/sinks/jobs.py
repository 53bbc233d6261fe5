"""CSV export jobs. Each writes to `output_dir` or a scratch directory and returns the output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv

from wardline.operators.drafts import (
    build_partitioned_course,
    build_identified_tables,
    build_observations,
    get_summary_patients,
    summary_of,
)
from wardline.operators.study_ids import random_study_ids
from wardline.schemas import MAPPING, to_ddl
from wardline.settings import DEFAULT_AS_OF
from wardline.sinks.csv_export import (
    PLAIN_LAYOUT,
    SITE_FIRST_LAYOUT,
    export_csv,
    read_all_lines,
    read_lines,
)
from wardline.sources.readers import csv_read_options
from wardline.sources.warehouse import Warehouse
from wardline.storage.scratch import create_scratch_dir


def summary_csv(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the patient summary, with real IDs, as CSV sorted by admission date and patient."""
    export_dir = output_dir or create_scratch_dir(spark)
    export_csv(
        {"summary": summary_of(Warehouse.from_folder(spark, data_dir), as_of)},
        export_dir,
    )
    return read_lines(spark, export_dir, "summary")


def course_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the dense daily clinical course, with real IDs, as CSV sorted by patient and day."""
    export_dir = output_dir or create_scratch_dir(spark)
    export_csv(
        {"course": build_partitioned_course(Warehouse.from_folder(spark, data_dir))},
        export_dir,
    )
    return read_lines(spark, export_dir, "course")


def observations_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the observations, with real IDs, as CSV sorted by patient, concept and day."""
    export_dir = output_dir or create_scratch_dir(spark)
    export_csv(
        {"observations": build_observations(Warehouse.from_folder(spark, data_dir))},
        export_dir,
    )
    return read_lines(spark, export_dir, "observations")


def mapping_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Assign random study numbers and export the mapping, sorted by real ID, for the site to keep."""
    export_dir = output_dir or create_scratch_dir(spark)
    warehouse = Warehouse.from_folder(spark, data_dir)
    export_csv(
        {"mapping": random_study_ids(get_summary_patients(warehouse), secret)},
        export_dir,
    )
    records = read_lines(spark, export_dir, "mapping").where(col("line_no") > 0)
    columns = PLAIN_LAYOUT.columns(MAPPING) | {"patient_num": warehouse.id_type}
    options = {
        name: csv_read_options()[name] for name in ("escape", "nullValue", "mode")
    }
    fields = from_csv("line", to_ddl(columns), options)
    return records.select("line_no", fields.alias("fields")).select(
        "line_no", "fields.*"
    )


def csv_with_site(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Export all four tables with `siteid` first, IDs sorted as strings and unpadded numbers."""
    export_dir = output_dir or create_scratch_dir(spark)
    tables = build_identified_tables(
        Warehouse.from_folder(spark, data_dir), as_of, text_ids=True
    )
    export_csv(tables, export_dir, SITE_FIRST_LAYOUT)
    return read_all_lines(spark, export_dir, SITE_FIRST_LAYOUT)
