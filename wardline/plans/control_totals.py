"""Control totals computed from the delivered tables to verify that a delivery is complete."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from wardline.functions.frames import union_all
from wardline.operators.concepts import LAB_LOINC, PROC_ICD9, PROC_ICD10
from wardline.schemas import RESULT_TABLES


def compute_patient_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join per-patient course and observation row counts and lab totals onto the summary."""
    concept_type = col("concept_type")
    course_totals = (
        tables["course"]
        .groupBy("patient_num")
        .agg(
            count("*").alias("course_rows"), F.sum("in_hospital").alias("hospital_days")
        )
    )
    observation_totals = (
        tables["observations"]
        .groupBy("patient_num")
        .agg(
            count("*").alias("observation_rows"),
            count_if(concept_type.isin(PROC_ICD9, PROC_ICD10)).alias("procedure_rows"),
            F.sum(when(concept_type == LAB_LOINC, col("value"))).alias("lab_total"),
        )
    )
    metric_cols = [*course_totals.columns[1:], *observation_totals.columns[1:]]
    return (
        tables["summary"]
        .join(course_totals, "patient_num", "left")
        .join(observation_totals, "patient_num", "left")
        .withColumns({name: zeroifnull(name) for name in metric_cols})
        .withColumn("lab_total", col("lab_total").cast("decimal(38,5)"))
    )


def compute_section_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts and day ranges per patient and section: summary, course or concept type."""
    sections = {
        "summary": lit("SUMMARY"),
        "course": lit("COURSE"),
        "observations": col("concept_type"),
    }
    section_days = union_all(
        tables[name].select(
            "patient_num", section.alias("section"), "days_since_admission"
        )
        for name, section in sections.items()
    )
    return section_days.groupBy("patient_num", "section").agg(
        count("*").alias("n_rows"),
        F.min("days_since_admission").alias("first_day"),
        F.max("days_since_admission").alias("last_day"),
    )


def compute_table_totals(tables: Mapping[str, DataFrame], siteid: str) -> DataFrame:
    """Return per-table counts of rows, patients and rows matching `siteid`, and the sum of days."""

    def aggregate_table(name: str, df: DataFrame) -> DataFrame:
        days = (
            col("days_since_admission")
            if "days_since_admission" in df.columns
            else lit(0)
        )
        return df.agg(
            lit(RESULT_TABLES[name].saved_name).alias("table_name"),
            count("*").alias("n_rows"),
            count_distinct("patient_num").alias("n_patients"),
            count_if(col("siteid") == siteid).alias("n_stamped"),
            zeroifnull(F.sum(days)).alias("day_total"),
        )

    return union_all(aggregate_table(name, df) for name, df in tables.items())


def reidentify_totals(totals: DataFrame, mapping: DataFrame) -> DataFrame:
    """Join totals keyed by study number back to real patient ids, which only the site can do."""
    totals_by_study_num = totals.withColumnRenamed("patient_num", "study_num")
    return mapping.select("patient_num", "study_num").join(
        totals_by_study_num, "study_num"
    )
