"""Prepare the extraction inputs from a raw registry of patients, visits and facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    isnotnull,
    lit,
    to_date,
)

from wardline.functions.joins import lookup_join
from wardline.operators.concepts import MapRule

# Standard codes in the code map. Any other code is treated as a race label.
SEXES = ("female", "male")
INPATIENT = "inpatient"
POSITIVE_TEST = "covidpos"

# An admission is linked to a positive test if it falls within this window around the test date.
DAYS_BEFORE_TEST = 7
DAYS_AFTER_TEST = 14


def date_list(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build a calendar table with one row per date `d`, including both start and end dates."""
    days = spark.range(max((end_date - start_date).days + 1, 0))
    return days.select(date_add(lit(start_date), col("id").cast("int")).alias("d"))


def recode_demographics(patients: DataFrame, code_map: DataFrame) -> DataFrame:
    """Map local sex and race codes to standard labels.

    A code with several labels gets the lexicographically greatest. Unmapped codes become null.
    """

    def build_lookup(code_col: str, label_col: str, condition: Column) -> DataFrame:
        grouped = code_map.where(condition).groupBy(col("local_code").alias(code_col))
        return grouped.agg(F.max("code").alias(label_col))

    is_sex = col("code").isin(*SEXES)
    is_race = ~col("code").isin(*SEXES, INPATIENT, POSITIVE_TEST)
    return (
        patients.transform(
            lookup_join, build_lookup("sex_cd", "sex", is_sex), "sex_cd", "left"
        )
        .transform(
            lookup_join, build_lookup("race_cd", "race", is_race), "race_cd", "left"
        )
        .select("patient_num", "sex", "age_group", "race")
    )


def _get_local_codes(code_map: DataFrame, code: str, output_col: str) -> DataFrame:
    return code_map.where(col("code") == code).select(
        col("local_code").alias(output_col)
    )


def build_positive_test_rule(code_map: DataFrame) -> MapRule:
    """Build a rule so that positive virus tests are matched in the same scan as other concepts."""
    codes = _get_local_codes(code_map, POSITIVE_TEST, "concept_cd")
    return MapRule("TEST", 0, codes.withColumn("concept_code", lit(POSITIVE_TEST)))


def positive_tests(facts: DataFrame, code_map: DataFrame) -> DataFrame:
    """Return the facts that record a positive virus test."""
    events = facts.select("patient_num", "concept_cd", "start_date")
    codes = _get_local_codes(code_map, POSITIVE_TEST, "concept_cd")
    return lookup_join(events, codes, "concept_cd", "left_semi")


def filter_inpatient_visits(visits: DataFrame, code_map: DataFrame) -> DataFrame:
    """Return inpatient visits with a non-null start date."""
    valid_visits = visits.where(isnotnull("start_date"))
    inpatient_types = _get_local_codes(code_map, INPATIENT, "visit_type")
    return lookup_join(valid_visits, inpatient_types, "visit_type", "left_semi")


def build_inpatient_stays(
    visits: DataFrame, code_map: DataFrame, as_of: date
) -> DataFrame:
    """Build deduplicated inpatient stays, defaulting missing discharge dates to `as_of`."""
    return (
        filter_inpatient_visits(visits, code_map)
        .select(
            "patient_num",
            col("start_date").alias("admission_date"),
            coalesce("end_date", lit(as_of)).alias("discharge_date"),
        )
        .distinct()
    )


def build_index_cohort(
    facts: DataFrame,
    stays: DataFrame,
    code_map: DataFrame,
    days_before: int = DAYS_BEFORE_TEST,
    days_after: int = DAYS_AFTER_TEST,
) -> DataFrame:
    """Build the cohort of patients admitted within a window around their first positive test.

    The earliest qualifying stay is the index admission. Before the join, tests are aggregated to
    one row per patient and stays are deduplicated by patient and admission date.
    """
    first_tests = (
        positive_tests(facts, code_map)
        .groupBy("patient_num")
        .agg(to_date(F.min("start_date")).alias("first_positive_date"))
    )
    days_since_test = datediff("admission_date", "first_positive_date")
    return (
        stays.select("patient_num", "admission_date")
        .distinct()
        .join(first_tests, "patient_num")
        .where(days_since_test.between(-days_before, days_after))
        .groupBy("patient_num", "first_positive_date")
        .agg(F.min("admission_date").alias("admission_date"))
    )
