"""Build z-score vectors from patients' lab results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    log1p,
    map_from_entries,
    percentile,
    stddev_pop,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from wardline.analysis.features import ADMISSION_LAB_DAYS
from wardline.functions.columns import flag
from wardline.functions.frames import nested_literal
from wardline.operators.observations import compute_daily_lab_values
from wardline.storage.scratch import materialize


def log_transform(value: Column) -> Column:
    """Apply ln(1 + value) to make skewed lab results roughly normal. Negatives are clipped to 0."""
    return log1p(greatest(value.cast("double"), lit(0.0)))


def collect_map_by_test(loinc: Column, value: Column) -> Column:
    """Aggregate a patient's rows into a map by LOINC, with at most one entry per mapped test."""
    return map_from_entries(collect_list(when(value.isNotNull(), struct(loinc, value))))


@dataclass(frozen=True)
class LabScales:
    """Scaling parameters (centre and spread) per test. The lab map bounds the number of tests."""

    tests: list[str]
    centres: list[float]
    spreads: list[float]

    @classmethod
    def fit(cls, patients: DataFrame, robust: bool = False) -> LabScales:
        """Fit to the `levels` map: mean and standard deviation, or median and IQR if `robust`."""
        level = col("level")
        centre = avg(level)
        spread = stddev_pop(level) * flag(F.min(level) < F.max(level))
        if robust:
            # Rounding bounds the number of distinct values the exact percentile holds in memory.
            quartiles = percentile(F.round(level, 3), [0.25, 0.5, 0.75])
            centre = quartiles[1]
            spread = (quartiles[2] - quartiles[0]) / 1.349
        levels = patients.select(explode("levels").alias("loinc", "level"))
        rows = sorted(levels.groupBy("loinc").agg(centre, spread).collect())
        return cls(*([row[index] for row in rows] for index in range(3)))

    def varying(self) -> LabScales:
        """Return the scales of only those tests with non-zero spread."""
        varying_indices = [
            index for index, spread in enumerate(self.spreads) if spread > 0
        ]
        fields = (self.tests, self.centres, self.spreads)
        return LabScales(
            *([field[index] for index in varying_indices] for field in fields)
        )

    def scores(self, fill_value: float = 0.0, limit: float | None = None) -> Column:
        """Convert `levels` to a z-score array in the order of `tests`, clipped to +/- `limit`."""

        def compute_z_score(scale: Column) -> Column:
            level = try_element_at("levels", scale.loinc)
            z_score = zeroifnull(try_divide(level - scale.centre, scale.spread))
            if limit is not None:
                z_score = least(greatest(z_score, lit(-limit)), lit(limit))
            return when(level.isNull(), fill_value).otherwise(z_score)

        scales = [
            {"loinc": loinc, "centre": centre, "spread": spread}
            for loinc, centre, spread in zip(
                self.tests, self.centres, self.spreads, strict=True
            )
        ]
        schema = "array<struct<loinc string, centre double, spread double>>"
        return transform(nested_literal(scales, schema), compute_z_score)


def get_admission_labs(
    facts: DataFrame, cohort: DataFrame, lab_map: DataFrame, carry: str
) -> DataFrame:
    """Return daily lab values for the first days in hospital, with the cohort column `carry`."""
    daily_labs = compute_daily_lab_values(
        facts, cohort, lab_map, lookback_days=0, carry=[carry]
    )
    return daily_labs.where(col("days_since_admission") <= ADMISSION_LAB_DAYS)


def build_lab_profiles(
    facts: DataFrame, cohort: DataFrame, lab_map: DataFrame
) -> DataFrame:
    """Return `severe`, `n_labs` and a zero-imputed `profile` per patient with admission labs."""
    mean_value = avg(col("value").cast("decimal(28,15)"))
    patients = materialize(
        get_admission_labs(facts, cohort, lab_map, carry="severe")
        .groupBy("patient_num", "severe", "loinc")
        .agg(log_transform(mean_value).alias("level"))
        .groupBy("patient_num", "severe")
        .agg(
            collect_map_by_test(col("loinc"), col("level")).alias("levels"),
            count("*").alias("n_labs"),
        )
    )
    return patients.withColumn("profile", LabScales.fit(patients).scores()).drop(
        "levels"
    )
