"""Job entry points that run each analysis on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardline.analysis import diagnoses, episodes, features, forecast, labs, survival
from wardline.analysis.meta_analysis import TEST_DAY_KEY, pool_effects, site_lab_effects
from wardline.operators import concepts
from wardline.operators.drafts import build_course, build_observations, summary_of
from wardline.operators.observations import compute_daily_lab_values
from wardline.operators.summary import with_demographics
from wardline.settings import DEFAULT_AS_OF
from wardline.sources.warehouse import Warehouse


def hospital_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping stays and transfers into continuous hospital episodes."""
    return episodes.hospital_episodes(Warehouse.from_folder(spark, data_dir).stays)


def readmission_rates(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report length of stay and 30-day readmission by discharge month and severity."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return episodes.readmission_rates(warehouse.cohort, warehouse.stays, as_of)


def medication_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge medication records into treatment periods per patient and drug class."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return episodes.medication_eras(
        warehouse.facts, warehouse.cohort, warehouse.med_map
    )


def baseline_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the admission baseline and two-week peak per patient and lab test."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return labs.baseline_labs(
        compute_daily_lab_values(
            warehouse.facts, warehouse.cohort, warehouse.lab_map, labs.BASELINE_DAYS
        )
    )


def labs_carried_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each lab test's latest value across hospital days, for up to three days."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return labs.labs_carried_forward(
        compute_daily_lab_values(
            warehouse.facts, warehouse.cohort, warehouse.lab_map, labs.MAX_AGE_DAYS
        ),
        build_course(warehouse, inpatient_days_only=True),
    )


def new_onset_diagnoses(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the incidence of each ICD-10 category one to three months after admission."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    rule = concepts.build_icd10_diagnosis_rule(warehouse.site)
    return diagnoses.new_onset_diagnoses(warehouse.facts, warehouse.cohort, rule, as_of)


def adjusted_severity_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sex- and age-adjusted severity odds ratios for prior diagnoses and drug classes."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    rules = concepts.build_history_rules(warehouse.site, warehouse.med_map)
    return diagnoses.adjusted_severity_odds(
        warehouse.facts, warehouse.cohort, warehouse.demographics, rules
    )


def frequent_diagnosis_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of prior ICD-10 categories, with counts of severe patients."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    rule = concepts.build_icd10_diagnosis_rule(warehouse.site)
    return diagnoses.find_frequent_code_sets(warehouse.facts, warehouse.cohort, rule)


def survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate survival after admission for each age group."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    patients = with_demographics(warehouse.cohort, warehouse.demographics)
    return survival.survival_curve(patients, "age_group", as_of)


def mortality_hazard_ratios(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate post-admission mortality hazard ratios for sex and age group in a joint model."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    patients = with_demographics(warehouse.cohort, warehouse.demographics)
    return survival.hazard_ratios(patients, ["sex", "age_group"], as_of)


def state_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast patient counts per state (home, ward, severe, dead) over four weeks."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return forecast.state_forecast(build_course(warehouse), warehouse.calendar.last)


def patient_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine summary, course and observations into one feature row per patient."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return features.patient_feature_table(
        summary_of(warehouse, DEFAULT_AS_OF),
        build_course(warehouse, inpatient_days_only=True),
        build_observations(warehouse),
    )


def lab_meta_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool severe vs. non-severe effect sizes across sites for each lab test and day."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    effects = site_lab_effects(
        warehouse.received_summary, warehouse.received_observations
    )
    return pool_effects(effects, TEST_DAY_KEY)
