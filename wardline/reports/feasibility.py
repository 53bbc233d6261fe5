"""Approximate warehouse-wide statistics, computed in a single scan with fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
)

from wardline.functions.columns import month_label, month_of
from wardline.operators.concepts import lab_readings

# 2^13 HyperLogLog registers give a standard error of about 1.2%. Small counts are nearly exact.
SKETCH_BITS = 13
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def estimate_concept_patient_counts(facts: DataFrame) -> DataFrame:
    """Count facts and estimate distinct patients per code, by month and across 'all' months.

    The overall estimate merges the monthly sketches, so each fact is processed only once.
    """
    monthly_sketches = facts.groupBy(
        "concept_cd", month_of("start_date").alias("month")
    ).agg(
        count("*").alias("n_facts"),
        hll_sketch_agg("patient_num", SKETCH_BITS).alias("sketch"),
    )
    n_facts = F.sum("n_facts")
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        monthly_sketches.withColumn(
            "fact_month", explode(array(month_label("month"), lit("all")))
        )
        .groupBy("concept_cd", "fact_month")
        .agg(
            n_facts.alias("n_facts"), least(estimate, n_facts).alias("approx_patients")
        )
    )


def estimate_lab_percentiles(
    facts: DataFrame, lab_map: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each lab test's readings, for use as site-specific normal ranges."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        col("reading").cast("double"), quantiles, PERCENTILE_ACCURACY
    )
    return (
        lab_readings(facts, lab_map)
        .groupBy("loinc")
        .agg(count("*").alias("n_readings"), estimates.alias("approx_value"))
        .withColumn("pct", lit(list(percentiles)))
        .select("loinc", "n_readings", inline(arrays_zip("pct", "approx_value")))
        .select("loinc", "pct", "n_readings", "approx_value")
    )
