"""Extraction pipeline: build tables, replace patient ids, add the site id, validate and deliver."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardline.errors import InputError
from wardline.functions.calendar import Calendar
from wardline.functions.frames import cached
from wardline.functions.sizing import PARQUET_COMPRESSION, partitions_for_growth
from wardline.operators import study_ids
from wardline.operators.course import (
    build_daily_course,
    follow_up_spans,
    hospital_spans,
    range_partition_by_patient,
)
from wardline.operators.drafts import (
    EXTRACT_INPUTS,
    build_observations,
    get_summary_patients,
    summary_of,
)
from wardline.operators.ordering import sort_tables
from wardline.operators.study_ids import OnUnmapped, get_accepted_mapping, add_site_id
from wardline.operators.validation import Violation, validate_tables
from wardline.schemas import OBSERVATIONS, RESULT_TABLES
from wardline.sinks.catalog import save_tables, get_table_dir
from wardline.sinks.csv_export import (
    PLAIN_LAYOUT,
    SITE_FIRST_LAYOUT,
    CsvLayout,
    export_csv,
)
from wardline.sources.warehouse import Warehouse
from wardline.storage.files import attempt_folder
from wardline.storage.scratch import materialize, materialize_all

IdSource = Literal["random", "crosswalk", "keep"]
DEFAULT_PREFIX = "study_"


@dataclass(frozen=True)
class ExtractOptions:
    """Extraction options. By default, ids become random study numbers and only CSV is written.

    Attributes:
        study_ids: Generate random study numbers, look them up in the crosswalk, or keep real ids.
        secret: Makes random study numbers reproducible. If unset, each run generates new ones.
        on_unmapped: Withhold patients who have no study number, or raise an error.
        nearest_day: Round follow-up time instead of counting calendar days.
        inpatient_days_only: Build the sparse course instead of the dense one.
        loose_procedures: Also accept concatenated and mistyped procedure codes.
        write_csv: Export the four tables using `csv_layout`.
        save_tables: Save the tables to the catalog with `table_prefix`. Data files are written
            under `tables_dir`, which defaults to Spark's warehouse directory.
        show_tables: Also return the sorted tables for inspection.
    """

    study_ids: IdSource = "random"
    secret: str | None = field(default=None, repr=False)
    on_unmapped: OnUnmapped = "withhold"
    nearest_day: bool = False
    inpatient_days_only: bool = False
    loose_procedures: bool = False
    write_csv: bool = True
    csv_layout: CsvLayout = PLAIN_LAYOUT
    save_tables: bool = False
    table_prefix: str = DEFAULT_PREFIX
    tables_dir: str | None = None
    show_tables: bool = False

    def __post_init__(self) -> None:
        for name, choices in (("study_ids", IdSource), ("on_unmapped", OnUnmapped)):
            if getattr(self, name) not in get_args(choices):
                raise InputError(f"{name} must be one of {get_args(choices)}")

    def require_folder(self, output_dir: str | None) -> None:
        """Raise `InputError` if CSV export is enabled without an output directory."""
        if self.write_csv and not output_dir:
            raise InputError("writing CSV needs an output folder")


# Alternative conventions used by sites that issue their own study numbers.
CROSSWALK_VARIANT = ExtractOptions(
    study_ids="crosswalk",
    nearest_day=True,
    inpatient_days_only=True,
    loose_procedures=True,
    csv_layout=SITE_FIRST_LAYOUT,
)


@dataclass(frozen=True)
class ExtractResult:
    """The outputs of an extraction run.

    Attributes:
        tables: The final summary, course, observations and mapping.
        withheld: Excluded patients, by real id, with reasons and row counts; None if ids were kept.
        long_texts: Columns with strings over the format's length limit. Values are not truncated.
        saved: The catalog name of each saved table.
        shown: The sorted tables, if `show_tables` was set.
    """

    tables: dict[str, DataFrame]
    withheld: DataFrame | None
    long_texts: list[Violation]
    saved: dict[str, str]
    shown: dict[str, DataFrame]


def run_extract(
    warehouse: Warehouse,
    as_of: date | datetime,
    output_dir: str | None,
    options: ExtractOptions | None = None,
    aggregates: Mapping[str, DataFrame] | None = None,
) -> ExtractResult:
    """Run the extraction end to end. Nothing is delivered unless validation passes.

    Only CSV exports are written to `output_dir`. `aggregates` are saved unchanged alongside the
    results. The facts are scanned once and get their study numbers from the cohort join.
    """
    options = options or ExtractOptions()
    options.require_folder(output_dir)
    warehouse.require(*EXTRACT_INPUTS)
    with ExitStack() as stack:
        with _reserve_table_paths(warehouse.spark, options) as table_paths:
            tables, withheld = _final_tables(warehouse, as_of, options, table_paths)
            output_tables = (
                stack.enter_context(_materialize_sorted_observations(tables))
                if options.write_csv
                else tables
            )
            length_violations = validate_delivery(
                output_tables, ["observations"] if options.write_csv else []
            )
        catalog_names = {}
        if options.save_tables:
            tables_to_save = {**(aggregates or {}), **output_tables}
            catalog_names = save_tables(
                tables_to_save, options.table_prefix, options.tables_dir, table_paths
            )
        if options.write_csv:
            export_csv(output_tables, output_dir, options.csv_layout)
    sorted_tables = sort_tables(tables) if options.show_tables else {}
    return ExtractResult(
        tables, withheld, length_violations, catalog_names, sorted_tables
    )


def course_spans(warehouse: Warehouse, options: ExtractOptions) -> DataFrame:
    """Build the course as spans, which are exploded to daily rows only once the ids are final."""
    build_spans = hospital_spans if options.inpatient_days_only else follow_up_spans
    return build_spans(warehouse.cohort, warehouse.stays)


def assign_study_numbers(
    patients: DataFrame, warehouse: Warehouse, options: ExtractOptions
) -> DataFrame:
    """Return each patient's `study_num` and `status`: 'ok', or why no number was assigned."""
    if options.study_ids == "crosswalk":
        return study_ids.crosswalk_study_ids(patients, warehouse.crosswalk)
    if options.study_ids == "keep":
        return study_ids.build_identity_mapping(patients).withColumn(
            "status", lit("ok")
        )
    return study_ids.random_study_ids(patients, options.secret).withColumn(
        "status", lit("ok")
    )


def prepare_delivery_tables(
    tables: Mapping[str, DataFrame], calendar: Calendar, layout: CsvLayout
) -> dict[str, DataFrame]:
    """Cast ids to the type the layout sorts by, and explode course spans into daily rows.

    Tables must have `siteid`. Daily rows are recomputed on read, which is faster than storing them.
    """
    if layout.ids_as_text:
        tables = {name: study_ids.cast_ids_to_string(df) for name, df in tables.items()}
    daily_course = build_daily_course(
        range_partition_by_patient(tables["course"], calendar),
        calendar,
        carry=["siteid"],
    )
    return {**tables, "course": daily_course}


def validate_delivery(
    tables: Mapping[str, DataFrame], prepartitioned: Collection[str] = ()
) -> list[Violation]:
    """Run `validate_tables` on the output of `prepare_delivery_tables`, with bounded task sizes.

    The duplicate key check holds all of a task's keys in memory, so each table is repartitioned by
    key according to its size. The course and the tables in `prepartitioned` need no repartitioning.
    """

    def repartition_by_key(name: str, df: DataFrame) -> DataFrame:
        if name == "course" or name in prepartitioned:
            return df
        n_partitions = partitions_for_growth(df, PARQUET_COMPRESSION)
        return df.repartition(n_partitions, *RESULT_TABLES[name].key)

    return validate_tables(
        {name: repartition_by_key(name, df) for name, df in tables.items()}
    )


@contextmanager
def _reserve_table_paths(
    spark: SparkSession, options: ExtractOptions
) -> Iterator[dict[str, str]]:
    """Yield a direct write path in the table directory if observations are saved unmodified.

    The files are validated in place before catalog registration, and deleted if the block raises.
    """
    if (
        not options.save_tables
        or options.study_ids != "keep"
        or options.csv_layout.ids_as_text
    ):
        yield {}
        return
    table_dir = get_table_dir(
        spark, "observations", options.table_prefix, options.tables_dir
    )
    with attempt_folder(spark, table_dir) as path:
        yield {"observations": path}


@contextmanager
def _materialize_sorted_observations(
    tables: Mapping[str, DataFrame],
) -> Iterator[dict[str, DataFrame]]:
    """Cache the sorted observations so that key validation and export share a single shuffle."""
    observations = tables["observations"]
    sort_cols = OBSERVATIONS.order
    partitioned = observations.repartitionByRange(
        partitions_for_growth(observations, PARQUET_COMPRESSION), *sort_cols
    )
    with cached(partitioned.sortWithinPartitions(*sort_cols)) as sorted_observations:
        yield {**tables, "observations": sorted_observations}


def _final_tables(
    warehouse: Warehouse,
    as_of: date | datetime,
    options: ExtractOptions,
    paths: Mapping[str, str],
) -> tuple[dict[str, DataFrame], DataFrame | None]:
    """Return the four tables, materialized at `paths` or in scratch, and the withheld patients."""

    def add_site_ids(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return {
            name: add_site_id(df, warehouse.site.siteid) for name, df in tables.items()
        }

    def build_draft_tables(mapping: DataFrame | None = None) -> dict[str, DataFrame]:
        return {
            "summary": summary_of(warehouse, as_of, options.nearest_day),
            "course": course_spans(warehouse, options),
            "observations": build_observations(
                warehouse, options.loose_procedures, mapping
            ),
        }

    lookups = assign_study_numbers(get_summary_patients(warehouse), warehouse, options)
    if options.study_ids == "keep":
        tables = materialize_all(
            add_site_ids(
                {**build_draft_tables(), "mapping": get_accepted_mapping(lookups)}
            ),
            paths,
        )
        withheld = None
    else:
        lookups = materialize(lookups)
        mapping = get_accepted_mapping(lookups)
        tables, unmapped_tables = study_ids.split_by_mapping(
            build_draft_tables(mapping), mapping
        )
        tables["mapping"] = mapping
        unmapped_tables["course"] = build_daily_course(
            unmapped_tables["course"], warehouse.calendar
        )
        withheld = study_ids.report_withheld(
            unmapped_tables, options.on_unmapped, lookups
        )
    return (
        prepare_delivery_tables(
            add_site_ids(tables), warehouse.calendar, options.csv_layout
        ),
        withheld,
    )
