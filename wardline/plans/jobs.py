"""End-to-end extract jobs. Each writes its tables and reads them back to compute control totals.

If `output_dir` is not set, CSV files are written to a scratch directory that lasts for the lifetime
of the Spark application, and catalog table files are written to Spark's warehouse directory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wardline.functions.frames import union_all
from wardline.operators.concepts import MED_CLASS
from wardline.operators.study_ids import add_site_id
from wardline.plans.control_totals import (
    compute_patient_totals,
    compute_section_totals,
    compute_table_totals,
    reidentify_totals,
)
from wardline.plans.extract import (
    CROSSWALK_VARIANT,
    DEFAULT_PREFIX,
    ExtractOptions,
    IdSource,
    run_extract,
)
from wardline.plans.registry import prepare_registry
from wardline.plans.resumable import ResumableExtract
from wardline.reports.counts import build_aggregate_tables
from wardline.schemas import SUMMARY
from wardline.settings import DEFAULT_AS_OF, DEFAULT_AS_OF_TIME
from wardline.sinks.catalog import table_name
from wardline.sinks.csv_export import get_sibling_path, read_export
from wardline.sources.warehouse import Warehouse
from wardline.storage.scratch import create_scratch_dir


def full_extract(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Export all four tables as CSV with random study IDs and return per-patient totals."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return _export(warehouse, as_of, output_dir, ExtractOptions(secret=secret)).select(
        "siteid",
        "patient_num",
        "study_num",
        "admission_date",
        "course_rows",
        "hospital_days",
        "observation_rows",
        "lab_total",
    )


def full_extract_crosswalk(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the crosswalk variant of all four tables as CSV and return per-patient totals."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return _export(warehouse, as_of, output_dir, CROSSWALK_VARIANT).select(
        "siteid",
        "patient_num",
        "study_num",
        "days_since_admission",
        "still_in_hospital",
        "course_rows",
        "observation_rows",
        "procedure_rows",
        "lab_total",
    )


def save_extract_tables(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    table_prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Save all four tables to the catalog with real patient IDs and return per-table totals."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return compute_table_totals(
        _save(warehouse, as_of, output_dir, table_prefix), warehouse.site.siteid
    )


def save_study_tables(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    table_prefix: str = "site_",
) -> DataFrame:
    """Save the four patient-level tables and six aggregate tables, and return their row counts."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    tables = _save(
        warehouse,
        as_of,
        output_dir,
        table_prefix,
        build_aggregate_tables(warehouse, as_of),
    )
    return union_all(
        df.select(lit(table_name(name)).alias("table_name"), count("*").alias("n_rows"))
        for name, df in tables.items()
    )


def registry_extract(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    table_prefix: str = "registry_",
) -> DataFrame:
    """Select the cohort from the raw registry, save its result tables, and return its summary."""
    warehouse = prepare_registry(Warehouse.from_folder(spark, data_dir), as_of)
    totals_df = compute_patient_totals(
        _save(warehouse, as_of, output_dir, table_prefix)
    )
    return totals_df.select(*SUMMARY.columns, "course_rows", "observation_rows")


def resume_extract(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    table_prefix: str = "staged_",
    pauses: Sequence[str] = (MED_CLASS, "numbered-summary"),
) -> DataFrame:
    """Save all four tables with study IDs across multiple runs and return per-section totals.

    The extract stops after each stage in `pauses`, and a new run resumes from the persisted state.
    """
    state_dir = (
        get_sibling_path(spark, output_dir, "stages")
        if output_dir
        else create_scratch_dir(spark)
    )
    options = _build_save_options("random", output_dir, table_prefix)
    for stop_after in (*pauses, None):
        warehouse = Warehouse.from_folder(spark, data_dir)
        extract = ResumableExtract(warehouse, as_of, state_dir, options=options)
        extract.run(stop_after)
    tables = _read_saved_tables(spark, extract.saved_tables())
    return reidentify_totals(compute_section_totals(tables), tables["mapping"]).select(
        "patient_num", "study_num", "section", "n_rows", "first_day", "last_day"
    )


def _export(
    warehouse: Warehouse,
    as_of: date | datetime,
    output_dir: str | None,
    options: ExtractOptions,
) -> DataFrame:
    spark = warehouse.spark
    export_dir = output_dir or create_scratch_dir(spark)
    run_extract(warehouse, as_of, export_dir, options)
    read = partial(read_export, spark, export_dir, layout=options.csv_layout)
    tables = {name: read(name) for name in ("summary", "course", "observations")}
    id_type = "string" if options.csv_layout.ids_as_text else warehouse.id_type
    totals_df = reidentify_totals(
        compute_patient_totals(tables), read("mapping", patient_num=id_type)
    )
    return add_site_id(totals_df, warehouse.site.siteid)


def _save(
    warehouse: Warehouse,
    as_of: date,
    output_dir: str | None,
    table_prefix: str,
    aggregates: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    options = _build_save_options("keep", output_dir, table_prefix)
    result = run_extract(warehouse, as_of, None, options, aggregates)
    return _read_saved_tables(warehouse.spark, result.saved)


def _build_save_options(
    study_ids: IdSource, tables_dir: str | None, table_prefix: str
) -> ExtractOptions:
    return ExtractOptions(
        study_ids,
        write_csv=False,
        save_tables=True,
        table_prefix=table_prefix,
        tables_dir=tables_dir,
    )


def _read_saved_tables(
    spark: SparkSession, saved_tables: Mapping[str, str]
) -> dict[str, DataFrame]:
    return {
        name: spark.table(catalog_table) for name, catalog_table in saved_tables.items()
    }
