"""The six aggregate tables that accompany a site's patient-level extract."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    grouping,
    inline,
    isnotnull,
    lit,
    stddev_samp,
    struct,
    when,
)

from wardline.functions.calendar import running_totals
from wardline.functions.columns import flag
from wardline.operators.concepts import (
    DIAG_ICD9,
    DIAG_ICD10,
    LAB_LOINC,
    MED_CLASS,
    Rule,
)
from wardline.operators.course import deceased_from, hospital_spans, severe_from
from wardline.operators.drafts import build_course, build_concept_rules, summary_of
from wardline.operators.observations import CONCEPT_KEY, observations
from wardline.operators.summary import DEMOGRAPHIC_COLUMNS, filter_hospitalised
from wardline.sources.warehouse import Warehouse
from wardline.storage.scratch import materialize

DAILY_MEASURES = (
    "cumulative_patients",
    "cumulative_severe",
    "cumulative_dead",
    "in_hospital",
    "in_hospital_severe",
)


def daily_counts(
    cohort: DataFrame, stays: DataFrame, date_list: DataFrame
) -> DataFrame:
    """Count admitted, severe, deceased and hospitalised patients for each calendar day.

    Uses running totals of +1/-1 status change events. This gives the same counts as aggregating
    the dense clinical course, without generating a row per patient per day.
    """

    def explode_events(
        df: DataFrame, *event_specs: tuple[str, Column, int]
    ) -> DataFrame:
        structs = [
            struct(
                lit(measure).alias("measure"), day.alias("d"), lit(delta).alias("step")
            )
            for measure, day, delta in event_specs
        ]
        return df.select(inline(array(*structs))).where(isnotnull("d"))

    start = col("span_start")
    end_exclusive = date_add("span_end", 1)
    severe_in_span = severe_from() < end_exclusive
    events = explode_events(
        filter_hospitalised(cohort, stays),
        ("cumulative_patients", col("admission_date"), 1),
        ("cumulative_severe", severe_from(), 1),
        ("cumulative_dead", deceased_from(), 1),
    ).union(
        explode_events(
            hospital_spans(cohort, stays),
            ("in_hospital", start, 1),
            ("in_hospital", end_exclusive, -1),
            (
                "in_hospital_severe",
                when(severe_in_span, greatest(start, severe_from())),
                1,
            ),
            ("in_hospital_severe", when(severe_in_span, end_exclusive), -1),
        )
    )
    deltas = [
        (flag(col("measure") == m) * col("step")).alias(m) for m in DAILY_MEASURES
    ]
    totals = running_totals(events.select("d", *deltas), date_list)
    return totals.withColumnRenamed("d", "calendar_date")


def course_counts(inpatient_course: DataFrame) -> DataFrame:
    """Count inpatients by day since admission, including how many were ever severe or died."""
    return inpatient_course.groupBy("days_since_admission").agg(
        count("*").alias("n_in_hospital"),
        count_if(col("severe") == 1).alias("n_ever_severe"),
        count_if(col("deceased") == 1).alias("n_ever_deceased"),
    )


def demographic_counts(summary: DataFrame) -> DataFrame:
    """Count patients, severe cases and deaths over a cube of sex, age group and race.

    `breakdown` has a 1 for each dimension the row is grouped by. The others are set to 'all'.
    """
    # Pre-aggregate so that the cube's 8x row expansion applies to groups rather than patients.
    base_counts = summary.groupBy(*DEMOGRAPHIC_COLUMNS).agg(
        count("*").alias("n_patients"),
        count_if(col("severe") == 1).alias("n_severe"),
        count_if(col("deceased") == 1).alias("n_deceased"),
    )
    measures = base_counts.columns[len(DEMOGRAPHIC_COLUMNS) :]
    breakdown = concat(
        *((1 - grouping(name)).cast("string") for name in DEMOGRAPHIC_COLUMNS)
    )
    return (
        base_counts.cube(*DEMOGRAPHIC_COLUMNS)
        .agg(
            breakdown.alias("breakdown"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .fillna("all", DEMOGRAPHIC_COLUMNS)
        .select("breakdown", *DEMOGRAPHIC_COLUMNS, *measures)
    )


def build_observations_with_severity(
    warehouse: Warehouse, rules: Sequence[Rule]
) -> DataFrame:
    """Build observations with the `severe` flag for the lab, diagnosis and medication reports."""
    return observations(warehouse.facts, warehouse.cohort, rules, carry=["severe"])


def lab_statistics(observations_df: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of daily lab values by test, day and patient group."""
    groups = when(col("severe") == 1, lit(["all", "ever_severe"])).otherwise(
        lit(["all"])
    )
    value = col("value").cast("double")
    # Floating-point error from merging partial aggregates can give equal values a nonzero stddev.
    has_variance = flag(F.min(value) < F.max(value))
    return (
        observations_df.where(col("concept_type") == LAB_LOINC)
        .withColumn("patient_group", explode(groups))
        .groupBy(
            col("concept_code").alias("loinc"), "days_since_admission", "patient_group"
        )
        .agg(
            count("*").alias("n_patients"),
            (F.sum("value").cast("double") / count("*")).alias("mean_value"),
            (stddev_samp(value) * has_variance).alias("stdev_value"),
        )
    )


def diagnosis_counts(observations_df: DataFrame) -> DataFrame:
    """Count total and severe patients per diagnosis category, before and since admission."""
    return _count_before_and_since_admission(
        observations_df.where(col("concept_type").isin(DIAG_ICD9, DIAG_ICD10))
    )


def medication_counts(observations_df: DataFrame, med_map: DataFrame) -> DataFrame:
    """Count total and severe patients per drug class, before and since admission.

    Classes in `med_map` with no observations are included with zero counts.
    """
    counts = _count_before_and_since_admission(
        observations_df.where(col("concept_type") == MED_CLASS)
    )
    class_counts = counts.drop("concept_type").withColumnRenamed(
        "concept_code", "med_class"
    )
    return (
        med_map.select("med_class")
        .distinct()
        .join(class_counts, "med_class", "left")
        .fillna(0)
    )


def _count_before_and_since_admission(observations_df: DataFrame) -> DataFrame:
    day = col("days_since_admission")
    seen_before = col("before")
    seen_since = col("since")
    is_severe = col("severe") == 1
    return (
        observations_df.groupBy("patient_num", "severe", *CONCEPT_KEY)
        .agg(F.max(day < 0).alias("before"), F.max(day >= 0).alias("since"))
        .groupBy(*CONCEPT_KEY)
        .agg(
            count_if(seen_before).alias("n_before"),
            count_if(seen_since).alias("n_since"),
            count_if(seen_before & is_severe).alias("n_severe_before"),
            count_if(seen_since & is_severe).alias("n_severe_since"),
        )
    )


def build_aggregate_tables(warehouse: Warehouse, as_of: date) -> dict[str, DataFrame]:
    """Build all six tables from one fact table scan, keyed by output name. Counts are exact."""
    observations_df = materialize(
        build_observations_with_severity(warehouse, build_concept_rules(warehouse))
    )
    return {
        "DailyCounts": daily_counts(
            warehouse.cohort, warehouse.stays, warehouse.date_list
        ),
        "ClinicalCourse": course_counts(
            build_course(warehouse, inpatient_days_only=True)
        ),
        "Demographics": demographic_counts(summary_of(warehouse, as_of)),
        "Labs": lab_statistics(observations_df),
        "Diagnoses": diagnosis_counts(observations_df),
        "Medications": medication_counts(observations_df, warehouse.med_map),
    }
