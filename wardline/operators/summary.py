"""Build the patient summary: one row of dates, outcomes and demographics per hospitalised patient.

Stays and demographics are aggregated to one row per patient before any join, so patients with
many rows do not cause join skew.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from wardline.functions.columns import flag
from wardline.schemas import SUMMARY
from wardline.settings import MISSING_DATE, MISSING_LABEL

DEMOGRAPHIC_COLUMNS = ("sex", "age_group", "race")


def to_calendar_date(as_of: date | datetime) -> date:
    """Return the date part of an as-of date or datetime."""
    return as_of.date() if isinstance(as_of, datetime) else as_of


def filter_hospitalised(cohort: DataFrame, stays: DataFrame) -> DataFrame:
    """Filter the cohort to the summary population: patients with at least one stay."""
    return cohort.join(
        stays.select("patient_num").distinct(), "patient_num", "left_semi"
    )


def last_discharge(stays: DataFrame) -> DataFrame:
    """Return each patient's latest discharge date, including stays before the index date."""
    return stays.groupBy("patient_num").agg(
        F.max("discharge_date").alias("last_discharge_date")
    )


def deduplicate_demographics(demographics: DataFrame) -> DataFrame:
    """Return one row per patient, taking the lexicographic max of each attribute independently."""
    return demographics.groupBy("patient_num").agg(
        *(F.max(name).alias(name) for name in DEMOGRAPHIC_COLUMNS)
    )


def fill_demographic_defaults(patients: DataFrame, include_race: int = 1) -> DataFrame:
    """Fill null attributes with 'other', and mask race as 'other' if the site cannot release it."""
    fill_exprs = {
        name: coalesce(name, lit(MISSING_LABEL)) for name in DEMOGRAPHIC_COLUMNS
    }
    if not include_race:
        fill_exprs["race"] = lit(MISSING_LABEL)
    return patients.withColumns(
        {**fill_exprs, "race_collected": lit(int(include_race))}
    )


def with_demographics(
    patients: DataFrame, demographics: DataFrame, include_race: int = 1
) -> DataFrame:
    """Add each patient's sex, age group and race, deduplicated and with defaults applied."""
    joined = patients.join(
        deduplicate_demographics(demographics), "patient_num", "left"
    )
    return fill_demographic_defaults(joined, include_race)


def compute_follow_up_days(as_of: date | datetime, nearest_day: bool = False) -> Column:
    """Return the number of days from `admission_date` to the as-of date, regardless of discharge.

    Counts calendar days by default. With `nearest_day`, rounds the time elapsed since the start
    of the admission day, which adds one day when the as-of time is noon or later.
    """
    days = datediff(lit(to_calendar_date(as_of)), "admission_date")
    if not (nearest_day and isinstance(as_of, datetime)):
        return days
    since_midnight = as_of - datetime.combine(as_of.date(), time.min, as_of.tzinfo)
    return F.round(days + since_midnight / timedelta(days=1)).cast("int")


def hospital_status(patients: DataFrame, as_of: date | datetime) -> DataFrame:
    """Flag patients still in hospital. A discharge on the as-of date denotes an open stay."""
    is_open = col("last_discharge_date") == lit(to_calendar_date(as_of))
    return patients.withColumns(
        {
            "still_in_hospital": flag(is_open),
            "last_discharge_date": when(is_open, MISSING_DATE).otherwise(
                col("last_discharge_date")
            ),
        }
    )


def outcome_flags(cohort: DataFrame) -> DataFrame:
    """Flag patients with a death date as `deceased`, and fill null outcome dates."""
    return cohort.withColumns(
        {
            "deceased": flag(col("death_date").isNotNull()),
            "severe_date": coalesce("severe_date", lit(MISSING_DATE)),
            "death_date": coalesce("death_date", lit(MISSING_DATE)),
        }
    )


def patient_summary(
    cohort: DataFrame,
    stays: DataFrame,
    demographics: DataFrame,
    as_of: date | datetime,
    include_race: int = 1,
    nearest_day: bool = False,
) -> DataFrame:
    """Build the summary table without `siteid`, excluding cohort patients who have no stays."""
    return (
        cohort.join(last_discharge(stays), "patient_num")
        .withColumn("days_since_admission", compute_follow_up_days(as_of, nearest_day))
        .transform(hospital_status, as_of)
        .transform(outcome_flags)
        .transform(with_demographics, demographics, include_race)
        .select(*(name for name in SUMMARY.columns if name != "siteid"))
    )
