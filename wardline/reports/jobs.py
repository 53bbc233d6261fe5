"""Job entry points that run each report on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import concepts
from wardline.operators.drafts import build_course, build_concept_rules, summary_of
from wardline.reports import counts, disclosure, feasibility
from wardline.settings import DEFAULT_AS_OF
from wardline.sources.warehouse import Warehouse


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admitted, severe, deceased and hospitalised patients for each calendar day."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return counts.daily_counts(warehouse.cohort, warehouse.stays, warehouse.date_list)


def course_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients still in hospital by number of days since admission."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return counts.course_counts(build_course(warehouse, inpatient_days_only=True))


def demographic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients, severe cases and deaths by sex, age group and race, with all subtotals."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return counts.demographic_counts(summary_of(warehouse, DEFAULT_AS_OF))


def lab_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lab test's daily mean and standard deviation for all and ever-severe patients."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    rule = concepts.labs(warehouse.lab_map)
    return counts.lab_statistics(
        counts.build_observations_with_severity(warehouse, [rule])
    )


def diagnosis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients with each diagnosis category before and since admission."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    rules = [
        concepts.diagnoses_icd9(warehouse.site),
        concepts.build_icd10_diagnosis_rule(warehouse.site),
    ]
    return counts.diagnosis_counts(
        counts.build_observations_with_severity(warehouse, rules)
    )


def medication_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients given each drug class before and since admission."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    rule = concepts.build_medication_class_rule(warehouse.med_map)
    return counts.medication_counts(
        counts.build_observations_with_severity(warehouse, [rule]), warehouse.med_map
    )


def obfuscated_counts(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Count patients per concept and admission month, with noise and small-count suppression."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    exact_counts = disclosure.count_monthly_concept_patients(
        warehouse.facts, warehouse.cohort, build_concept_rules(warehouse)
    )
    return disclosure.obfuscate(exact_counts, secret=secret)


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's k-anonymity group sizes by demographics and admission day or month."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return disclosure.reidentification_risk(summary_of(warehouse, DEFAULT_AS_OF))


def approx_concept_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many patients have each code, by month and overall, to size a future study."""
    return feasibility.estimate_concept_patient_counts(
        Warehouse.from_folder(spark, data_dir).facts
    )


def approx_lab_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of every standard lab test over the whole warehouse."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return feasibility.estimate_lab_percentiles(warehouse.facts, warehouse.lab_map)
