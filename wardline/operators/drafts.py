"""Build draft result tables from a warehouse. Drafts have real patient IDs and no site column."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from wardline.operators import course
from wardline.operators.alignment import get_index_dates
from wardline.operators.concepts import Rule, build_study_rules
from wardline.operators.observations import observations
from wardline.operators.study_ids import (
    build_identity_mapping,
    cast_ids_to_string,
    add_cohort_study_numbers,
    add_site_id,
)
from wardline.operators.summary import filter_hospitalised, patient_summary
from wardline.sources.warehouse import Warehouse
from wardline.storage.scratch import materialize

SUMMARY_INPUTS = ("cohort", "stays", "demographics", "site")
COURSE_INPUTS = ("cohort", "stays", "calendar")
RULE_INPUTS = ("site", "med_map", "lab_map")
OBSERVATION_INPUTS = ("facts", "cohort", *RULE_INPUTS)
EXTRACT_INPUTS = (*SUMMARY_INPUTS, *COURSE_INPUTS, *OBSERVATION_INPUTS)


def build_concept_rules(
    warehouse: Warehouse, loose_procedures: bool = False
) -> list[Rule]:
    """Build the rules for all six concept types from the site's prefixes and mapping tables."""
    warehouse.require(*RULE_INPUTS)
    return build_study_rules(
        warehouse.site, warehouse.med_map, warehouse.lab_map, loose_procedures
    )


def get_summary_patients(warehouse: Warehouse) -> DataFrame:
    """Return the cohort rows of patients eligible for a summary row and a study number."""
    warehouse.require("cohort", "stays")
    return filter_hospitalised(warehouse.cohort, warehouse.stays)


def summary_of(
    warehouse: Warehouse, as_of: date | datetime, nearest_day: bool = False
) -> DataFrame:
    """Build the patient summary, including race only if the site settings allow it."""
    warehouse.require(*SUMMARY_INPUTS)
    return patient_summary(
        warehouse.cohort,
        warehouse.stays,
        warehouse.demographics,
        as_of,
        warehouse.site.include_race,
        nearest_day,
    )


def build_course(warehouse: Warehouse, inpatient_days_only: bool = False) -> DataFrame:
    """Build the dense clinical course, or the sparse one if `inpatient_days_only` is set."""
    warehouse.require(*COURSE_INPUTS)
    build_fn = (
        course.inpatient_course if inpatient_days_only else course.clinical_course
    )
    return build_fn(warehouse.cohort, warehouse.stays, warehouse.calendar)


def build_partitioned_course(warehouse: Warehouse, text_ids: bool = False) -> DataFrame:
    """Build the dense course, range-partitioned so sorting by patient and day needs no shuffle."""
    warehouse.require(*COURSE_INPUTS)
    spans = materialize(course.follow_up_spans(warehouse.cohort, warehouse.stays))
    partitioned = course.range_partition_by_patient(
        cast_ids_to_string(spans) if text_ids else spans, warehouse.calendar
    )
    return course.build_daily_course(partitioned, warehouse.calendar)


def build_observations(
    warehouse: Warehouse,
    loose_procedures: bool = False,
    mapping: DataFrame | None = None,
) -> DataFrame:
    """Build observations for all six concept types, adding `study_num` if `mapping` is given."""
    warehouse.require(*OBSERVATION_INPUTS)
    rules = build_concept_rules(warehouse, loose_procedures)
    if mapping is None:
        return observations(warehouse.facts, warehouse.cohort, rules)
    cohort = add_cohort_study_numbers(get_index_dates(warehouse.cohort), mapping)
    return observations(warehouse.facts, cohort, rules, carry=["study_num"])


def build_patient_tables(
    warehouse: Warehouse, as_of: date | datetime
) -> dict[str, DataFrame]:
    """Build the summary, dense course and observations tables."""
    warehouse.require(*EXTRACT_INPUTS)
    return {
        "summary": summary_of(warehouse, as_of),
        "course": build_course(warehouse),
        "observations": build_observations(warehouse),
    }


def build_identified_tables(
    warehouse: Warehouse, as_of: date | datetime, text_ids: bool = False
) -> dict[str, DataFrame]:
    """Build all four result tables with the site ID and real patient IDs, ready for sorting."""
    warehouse.require(*EXTRACT_INPUTS)
    drafts = {
        "summary": summary_of(warehouse, as_of),
        "course": build_partitioned_course(warehouse, text_ids),
        "observations": build_observations(warehouse),
        "mapping": build_identity_mapping(get_summary_patients(warehouse)),
    }
    return {
        name: add_site_id(
            cast_ids_to_string(df) if text_ids else df, warehouse.site.siteid
        )
        for name, df in drafts.items()
    }
