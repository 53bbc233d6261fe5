"""Build the clinical course: each patient's daily status since admission.

The output has about 100 times as many rows as its inputs. All joins and sorts therefore run on
date spans, which are exploded into daily rows last so that those rows are never shuffled.

A span is a cohort row with six extra date columns. It runs from `span_start` through `span_end`.
Within it, the patient is in hospital from `stay_start` through `stay_end`, and `severe_from` and
`deceased_from` are the outcome onset dates. A null `span_end` means the span is open-ended; any
other null date means the event never occurs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    greatest,
    isnotnull,
    lead,
    least,
    row_number,
    when,
)

from wardline.functions.calendar import Calendar
from wardline.functions.columns import flag
from wardline.functions.sizing import partitions_for_growth, partitions_for_rows
from wardline.schemas import COURSE

DAYS_PER_SPAN = 100


def severe_from() -> Column:
    """Return the first follow-up date on which a patient is severe, or day 0 if it is unknown."""
    return when(col("severe") == 1, greatest("severe_date", "admission_date"))


def deceased_from() -> Column:
    """Return the first follow-up date on which a patient is deceased."""
    return when(isnotnull("death_date"), greatest("death_date", "admission_date"))


def follow_up_spans(cohort: DataFrame, stays: DataFrame) -> DataFrame:
    """Split each patient's follow-up period into spans, one per distinct stay start date.

    Only stays that start on or after the index date count as time in hospital. Stays with the
    same start date are merged, so there is at most one row per patient and date.
    """
    merged_stays = (
        stays.groupBy("patient_num", col("admission_date").alias("stay_start"))
        .agg(F.max("discharge_date").alias("discharge_date"))
        .repartition(partitions_for_growth(stays, DAYS_PER_SPAN), "patient_num")
    )
    patient_window = Window.partitionBy("patient_num").orderBy("stay_start")
    eligible_end = when(
        col("stay_start") >= col("admission_date"), col("discharge_date")
    )
    subsequent_start = when(row_number().over(patient_window) > 1, col("stay_start"))
    return (
        merged_stays.join(cohort, "patient_num")
        .withColumns(
            {
                "span_start": greatest(subsequent_start, "admission_date"),
                "span_end": date_sub(lead("stay_start").over(patient_window), 1),
                "stay_end": F.max(eligible_end).over(patient_window),
                "severe_from": severe_from(),
                "deceased_from": deceased_from(),
            }
        )
        .drop("discharge_date")
    )


def hospital_spans(cohort: DataFrame, stays: DataFrame) -> DataFrame:
    """Return non-overlapping spans of inpatient days, with outcomes backdated to day 0."""
    return (
        follow_up_spans(cohort, stays)
        .where(col("stay_end") >= col("stay_start"))
        .withColumns(
            {
                "span_start": col("stay_start"),
                "span_end": least("stay_end", "span_end"),
                "severe_from": col("admission_date"),
                "deceased_from": when(isnotnull("death_date"), col("admission_date")),
            }
        )
    )


def range_partition_by_patient(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Range-partition materialized spans by patient so their daily rows sort without a shuffle.

    A task that sorts or validates daily rows holds its entire partition. Partitions are sized by
    day count, because the spans' file size is a poor estimate of the exploded row count.
    """
    n_days = calendar.most_days(spans, "span_start", "span_end")
    return spans.repartitionByRange(
        partitions_for_rows(spans.sparkSession, n_days), "patient_num"
    )


def explode_patient_days(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode each span into one row per `calendar_date` and add `days_since_admission`."""
    return calendar.expand(spans, "span_start", "span_end").withColumn(
        "days_since_admission", datediff("calendar_date", "admission_date")
    )


def flag_in_hospital(days: DataFrame) -> DataFrame:
    """Set `in_hospital` for days from `stay_start` to `stay_end`, inclusive."""
    is_in_stay = col("calendar_date").between(col("stay_start"), col("stay_end"))
    return days.withColumn("in_hospital", flag(is_in_stay))


def flag_outcomes_by_day(days: DataFrame) -> DataFrame:
    """Set the `severe` and `deceased` flags on every day from their onset dates onward."""
    calendar_date = col("calendar_date")
    return days.withColumns(
        {
            "severe": when(
                calendar_date >= col("severe_from"), col("severe")
            ).otherwise(0),
            "deceased": flag(calendar_date >= col("deceased_from")),
        }
    )


def build_daily_course(
    spans: DataFrame, calendar: Calendar, carry: Sequence[str] = ()
) -> DataFrame:
    """Build a course row for each calendar day in `spans`, with the `carry` columns first."""
    return (
        explode_patient_days(spans, calendar)
        .transform(flag_in_hospital)
        .transform(flag_outcomes_by_day)
        .select(*carry, *(name for name in COURSE.columns if name != "siteid"))
    )


def clinical_course(
    cohort: DataFrame, stays: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build the dense course: every calendar day from admission, even after discharge or death."""
    return build_daily_course(follow_up_spans(cohort, stays), calendar)


def inpatient_course(
    cohort: DataFrame, stays: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build the sparse course: inpatient days only, flagging whether each outcome ever occurred."""
    return build_daily_course(hospital_spans(cohort, stays), calendar)
