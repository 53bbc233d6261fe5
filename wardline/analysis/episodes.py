"""Continuous periods of care derived from individual stays and medication records."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    when,
)

from wardline.functions.columns import month_of
from wardline.functions.intervals import number_runs
from wardline.operators import concepts
from wardline.operators.observations import observations


def _stay_starts(stays: DataFrame) -> DataFrame:
    """Aggregate stays by patient and admission date, dropping any that end before they start."""
    return (
        stays.where(col("discharge_date") >= col("admission_date"))
        .groupBy("patient_num", col("admission_date").alias("start_date"))
        .agg(
            F.max("discharge_date").alias("end_date"),
            count_distinct("discharge_date").alias("n_stays"),
        )
    )


def _build_episodes(intervals: DataFrame, *passthrough_columns: str) -> DataFrame:
    episode_start = F.min("start_date")
    episode_end = F.max("end_date")
    return (
        number_runs(
            intervals, ["patient_num"], "start_date", "end_date", 1, "episode_no"
        )
        .groupBy("patient_num", *passthrough_columns, "episode_no")
        .agg(
            episode_start.alias("start_date"),
            episode_end.alias("end_date"),
            (datediff(episode_end, episode_start) + 1).alias("n_days"),
            F.sum("n_stays").alias("n_stays"),
        )
    )


def hospital_episodes(stays: DataFrame) -> DataFrame:
    """Merge each patient's overlapping stays and next-day transfers into continuous episodes."""
    return _build_episodes(_stay_starts(stays))


def readmission_rates(
    cohort: DataFrame, stays: DataFrame, as_of: date, within_days: int = 30
) -> DataFrame:
    """Compute mean first-episode length and readmission rate by discharge month and severity.

    Only patients discharged alive at least `within_days` before the as-of date are included,
    so that every patient has a complete follow-up window.
    """

    def get_episode_value(episode_no: int, column: str) -> Column:
        return F.max(when(col("episode_no") == episode_no, col(column)))

    intervals = (
        _stay_starts(stays)
        .join(cohort, "patient_num")
        .where("start_date >= admission_date")
    )
    patients = (
        _build_episodes(intervals, "severe", "death_date")
        .groupBy("patient_num", "severe", "death_date")
        .agg(
            get_episode_value(1, "end_date").alias("left_on"),
            get_episode_value(1, "n_days").alias("n_days"),
            get_episode_value(2, "start_date").alias("back_on"),
        )
    )
    discharge_date = col("left_on")
    n_readmitted = count_if(datediff("back_on", discharge_date) <= within_days)
    return (
        patients.where(discharge_date <= as_of - timedelta(days=within_days))
        .where(isnull("death_date") | (col("death_date") > discharge_date))
        .groupBy(month_of(discharge_date).alias("discharge_month"), "severe")
        .agg(
            count("*").alias("n_discharged"),
            n_readmitted.alias("n_readmitted"),
            (n_readmitted / count("*")).alias("readmission_rate"),
            avg("n_days").alias("mean_days"),
        )
    )


def medication_eras(
    facts: DataFrame, cohort: DataFrame, med_map: DataFrame, max_gap_days: int = 30
) -> DataFrame:
    """Build treatment periods per patient and drug class, allowing gaps of up to `max_gap_days`."""
    day_col = "days_since_admission"
    medication_days = observations(
        facts, cohort, [concepts.build_medication_class_rule(med_map)]
    ).select("patient_num", col("concept_code").alias("med_class"), day_col)
    return (
        number_runs(
            medication_days,
            ["patient_num", "med_class"],
            day_col,
            day_col,
            max_gap_days,
            "era_no",
        )
        .groupBy("patient_num", "med_class", "era_no")
        .agg(
            F.min(day_col).alias("first_day"),
            F.max(day_col).alias("last_day"),
            count("*").alias("n_days"),
        )
    )
