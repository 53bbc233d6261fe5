"""Jobs that expose intermediate steps of the summary and course tables for tracing data lineage."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import course, summary
from wardline.settings import DEFAULT_AS_OF, DEFAULT_AS_OF_TIME
from wardline.sources.warehouse import Warehouse

_PATIENT_DAY_COLUMNS = ("patient_num", "days_since_admission", "calendar_date")


def last_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest discharge date per patient, including patients outside the cohort."""
    return summary.last_discharge(Warehouse.from_folder(spark, data_dir).stays)


def hospital_status(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the `still_in_hospital` flag and last discharge date for each patient with a stay."""
    return summary.hospital_status(last_discharge(spark, data_dir), as_of)


def collapse_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate demographics to one row per patient, leaving missing attributes null."""
    return summary.deduplicate_demographics(
        Warehouse.from_folder(spark, data_dir).demographics
    )


def default_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort demographics with defaults filled in and the site's race setting applied."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    patients = warehouse.cohort.select("patient_num")
    return summary.with_demographics(
        patients, warehouse.demographics, warehouse.site.include_race
    )


def follow_up_days(
    spark: SparkSession, data_dir: str, as_of: date | datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return each cohort patient's follow-up time in calendar days and rounded elapsed days."""
    return Warehouse.from_folder(spark, data_dir).cohort.select(
        "patient_num",
        summary.compute_follow_up_days(as_of).alias("calendar_days"),
        summary.compute_follow_up_days(as_of, nearest_day=True).alias("elapsed_days"),
    )


def outcome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort patient's outcome flags, with placeholders for missing dates."""
    return summary.outcome_flags(Warehouse.from_folder(spark, data_dir).cohort)


def patient_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per follow-up day for each hospitalised cohort patient."""
    return _build_follow_up_days(spark, data_dir).select(*_PATIENT_DAY_COLUMNS)


def flag_in_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each follow-up day falls within a stay since the index date."""
    return course.flag_in_hospital(_build_follow_up_days(spark, data_dir)).select(
        *_PATIENT_DAY_COLUMNS, "in_hospital"
    )


def flag_outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the patient had become severely ill or died as of each follow-up day."""
    daily_outcomes = course.flag_outcomes_by_day(_build_follow_up_days(spark, data_dir))
    return daily_outcomes.select(*_PATIENT_DAY_COLUMNS, "severe", "deceased")


def _build_follow_up_days(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.from_folder(spark, data_dir)
    spans = course.follow_up_spans(warehouse.cohort, warehouse.stays)
    return course.explode_patient_days(spans, warehouse.calendar)
