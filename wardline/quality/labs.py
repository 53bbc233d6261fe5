"""Data quality checks for lab results and their unit conversion factors."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from wardline.functions.columns import flag
from wardline.functions.joins import lookup_join
from wardline.functions.quantiles import exact_quantiles
from wardline.operators.concepts import lab_readings
from wardline.operators.observations import compute_daily_lab_values
from wardline.storage.scratch import materialize


def lab_scale_check(
    facts: DataFrame, lab_map: DataFrame, max_ratio: int = 5
) -> DataFrame:
    """Compare each local code's median with its LOINC median and flag large ratios as `suspect`."""
    is_rollup = col("whole_test")
    histogram = (
        lab_readings(facts, lab_map)
        .groupBy("loinc", "concept_cd", col("reading").alias("value"))
        .count()
        .withColumn("whole_test", explode(array(lit(False), lit(True))))
        .withColumn("concept_cd", when(is_rollup, "").otherwise(col("concept_cd")))
    )
    medians = exact_quantiles(
        histogram,
        ["loinc", "whole_test", "concept_cd"],
        {"code_median": Fraction(1, 2)},
    )
    code_median = col("code_median")
    loinc_median = col("loinc_median")
    loinc_window = Window.partitionBy("loinc")
    return (
        medians.withColumn(
            "loinc_median", F.max(when(is_rollup, code_median)).over(loinc_window)
        )
        .where(~is_rollup)
        .select(
            "loinc",
            col("concept_cd").alias("local_lab_code"),
            col("n").alias("n_readings"),
            code_median.cast("double"),
            loinc_median.cast("double"),
            flag(
                (code_median > loinc_median * max_ratio)
                | (loinc_median > code_median * max_ratio)
            ).alias("suspect"),
        )
    )


def lab_outliers(
    facts: DataFrame, cohort: DataFrame, lab_map: DataFrame, iqr_multiplier: int = 3
) -> DataFrame:
    """Return daily values more than `iqr_multiplier` IQRs outside their test's quartiles."""
    daily_values = materialize(compute_daily_lab_values(facts, cohort, lab_map))
    quartiles = exact_quantiles(
        daily_values.groupBy("loinc", "value").count(),
        ["loinc"],
        {"q1": Fraction(1, 4), "q3": Fraction(3, 4)},
    )
    margin = (col("q3") - col("q1")) * iqr_multiplier
    tukey_fences = quartiles.select(
        "loinc",
        (col("q1") - margin).cast("decimal(20,5)").alias("low_fence"),
        (col("q3") + margin).cast("decimal(20,5)").alias("high_fence"),
    )
    return (
        lookup_join(daily_values, tukey_fences, "loinc", no_larger_than=lab_map)
        .where(~col("value").between(col("low_fence"), col("high_fence")))
        .select(
            "patient_num",
            "loinc",
            "days_since_admission",
            "value",
            "low_fence",
            "high_fence",
        )
    )
