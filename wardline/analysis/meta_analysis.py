"""Random-effects meta-analysis of extracts from multiple sites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from wardline.functions.joins import lookup_join
from wardline.operators.concepts import LAB_LOINC
from wardline.storage.scratch import materialize

PATIENT_KEY = ["siteid", "patient_num"]
TEST_DAY_KEY = ["loinc", "days_since_admission"]


def site_lab_effects(summary: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute the severe vs. non-severe effect size and its variance per site, test and day.

    The effect is the difference in mean log value, using each patient's maximum positive value, so
    site-specific units cancel out. Patients are included if they have exactly one summary row, with
    `severe` 0 or 1. A site is included if it has at least two values in each group, and the values
    vary within at least one group.
    """
    patient_severity = (
        summary.groupBy(PATIENT_KEY)
        .agg(count("*").alias("n_rows"), F.max("severe").alias("severe"))
        .where("n_rows = 1 AND severe IN (0, 1)")
    )
    value, log_value = col("value"), log("value")
    daily_max = materialize(
        observations.where((col("concept_type") == LAB_LOINC) & (value > 0))
        .groupBy(
            *PATIENT_KEY, col("concept_code").alias("loinc"), "days_since_admission"
        )
        .agg(F.max(value).alias("value"))
    )
    group_stats = (
        lookup_join(
            daily_max,
            patient_severity,
            PATIENT_KEY,
            no_larger_than=summary.select(*PATIENT_KEY, "severe"),
        )
        .groupBy("siteid", *TEST_DAY_KEY, "severe")
        .agg(
            count("*").alias("n"),
            avg(log_value).alias("mean"),
            var_samp(log_value).alias("spread"),
            (F.min(log_value) < F.max(log_value)).alias("varies"),
        )
    )
    return (
        group_stats.where("n >= 2")
        .groupBy("siteid", *TEST_DAY_KEY)
        .agg(
            F.sum("n").alias("n_patients"),
            F.sum((2 * col("severe") - 1) * col("mean")).alias("effect"),
            F.sum(col("spread") / col("n")).alias("variance"),
            ((count("*") == 2) & bool_or("varies")).alias("contributes"),
        )
        .where("contributes")
        .drop("contributes")
    )


def pool_effects(effects: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pool the sites' log `effect`s for each key (DerSimonian and Laird, 1986).

    `tau2` is the between-site variance, `ratio` is the pooled effect on the original scale, and
    `std_error` is the standard error of the log ratio. Each window partition has one row per site.
    """

    def sum_over_sites(term: Column) -> Column:
        return F.sum(term).over(Window.partitionBy(*keys))

    effect = col("effect")
    precision = 1 / col("variance")
    n_sites = sum_over_sites(lit(1))
    excess_q = sum_over_sites(precision * (effect - col("common")) ** 2) - (n_sites - 1)
    scale = sum_over_sites(precision) - sum_over_sites(precision**2) / sum_over_sites(
        precision
    )
    tau2 = greatest(when(n_sites > 1, try_divide(excess_q, scale)), lit(0.0))
    weight = 1 / (col("variance") + col("tau2"))
    return (
        effects.withColumn(
            "common", sum_over_sites(precision * effect) / sum_over_sites(precision)
        )
        .withColumn("tau2", tau2)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_sites"),
            F.sum("n_patients").alias("n_patients"),
            exp(F.sum(weight * effect) / F.sum(weight)).alias("ratio"),
            (1 / sqrt(F.sum(weight))).alias("std_error"),
            F.max("tau2").alias("tau2"),
        )
    )
