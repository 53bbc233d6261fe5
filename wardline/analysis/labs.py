"""Baseline, peak and forward-filled lab values for analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

BASELINE_DAYS = 2
PEAK_DAYS = 14
MAX_AGE_DAYS = 3


def baseline_labs(
    daily_values: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    peak_days: int = PEAK_DAYS,
) -> DataFrame:
    """Return the baseline and peak value for each patient and lab test.

    The baseline is the value closest to admission (day 0), within `baseline_days` of it. The peak
    is the maximum on days 0 to `peak_days`. Ties go to the earlier day.
    """
    day = col("days_since_admission")
    value = col("value")
    baseline_sort_key = struct(F.abs(day), day.alias("day"), value)
    peak_sort_key = struct(-value, day.alias("day"), value)
    return (
        daily_values.where(day.between(-baseline_days, peak_days))
        .groupBy("patient_num", "loinc")
        .agg(
            F.min(when(day <= baseline_days, baseline_sort_key)).alias("baseline"),
            F.min(when(day >= 0, peak_sort_key)).alias("peak"),
            count("*").alias("n_days"),
        )
        .select(
            "patient_num",
            "loinc",
            col("baseline.day").alias("baseline_day"),
            col("baseline.value").alias("baseline_value"),
            col("peak.day").alias("peak_day"),
            col("peak.value").alias("peak_value"),
            "n_days",
        )
    )


def labs_carried_forward(
    daily_values: DataFrame, target_days: DataFrame, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Forward-fill each test's latest value to the target patient-days, up to `max_age_days`.

    Each value is exploded over the few days on which it is the latest, which turns the as-of join
    into an equi-join on patient and day.
    """
    day = col("days_since_admission")
    next_day = lead(day).over(Window.partitionBy("patient_num", "loinc").orderBy(day))
    return (
        daily_values.withColumn("max_age", least(next_day - day - 1, lit(max_age_days)))
        .withColumn("age_days", explode(sequence(lit(0), "max_age")))
        .withColumn("days_since_admission", day + col("age_days"))
        .join(target_days, ["patient_num", "days_since_admission"], "left_semi")
        .select("patient_num", "days_since_admission", "loinc", "value", "age_days")
    )
