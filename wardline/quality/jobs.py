"""Job entry points that run each data quality check on a directory of input tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardline.operators.drafts import (
    build_course,
    build_patient_tables,
    build_concept_rules,
)
from wardline.quality import (
    codes,
    identities,
    inputs,
    lab_mapping,
    labs,
    reconciliation,
)
from wardline.settings import DEFAULT_AS_OF
from wardline.sources.readers import require_columns
from wardline.sources.warehouse import Warehouse


def cohort_input_checks(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count the input rows that the extraction would drop, default or misread."""
    return inputs.run_input_checks(Warehouse.from_folder(spark, data_dir), as_of)


def cohort_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List cohort patients with inconsistent dates, such as a death date in the future."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return inputs.cohort_anomalies(
        warehouse.cohort, warehouse.stays, warehouse.facts, as_of
    )


def study_calendar(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List the dates the course table requires, showing any missing from the supplied calendar."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return inputs.study_calendar(warehouse.cohort, warehouse.date_list, as_of)


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile load delays by fact date to assess the completeness of recent data."""
    facts = Warehouse.from_folder(spark, data_dir).facts
    require_columns(facts, "facts", ["import_date"])
    return inputs.load_delay_profile(facts)


def fact_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts included in the observations and those excluded, by reason."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return codes.fact_attrition(
        warehouse.facts, warehouse.cohort, build_concept_rules(warehouse)
    )


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cohort codes that match no prefix or mapping, for the site to review."""
    return codes.unmapped_codes(Warehouse.from_folder(spark, data_dir))


def lab_scale_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find local lab codes whose scale factor is probably wrong."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return labs.lab_scale_check(warehouse.facts, warehouse.lab_map)


def lab_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List outliers in each lab test's daily values, for review before an export."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return labs.lab_outliers(warehouse.facts, warehouse.cohort, warehouse.lab_map)


def lab_mapping_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a LOINC code and scale factor for lab codes that are unmapped or lack a factor."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return lab_mapping.suggest_lab_mappings(warehouse.facts, warehouse.lab_map)


def severity_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cohort's severe flag and date with the first recorded ventilation."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return reconciliation.severity_evidence(
        warehouse.facts, warehouse.cohort, warehouse.site
    )


def course_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-patient differences between the dense and sparse course tables."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return reconciliation.compare_courses(
        build_course(warehouse), build_course(warehouse, inpatient_days_only=True)
    )


def contract_violations(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count the key, not-null and length violations that an unvalidated crosswalk would cause."""
    return identities.crosswalk_dry_run(Warehouse.from_folder(spark, data_dir), as_of)


def extract_consistency(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List patients with inconsistencies across the summary, course and observations tables."""
    tables = build_patient_tables(Warehouse.from_folder(spark, data_dir), as_of)
    return reconciliation.find_cross_table_violations(**tables)


def release_changes(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days_earlier: int = 31,
) -> DataFrame:
    """Count the observations added or revised by facts loaded since the last release."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    require_columns(warehouse.facts, "facts", ["import_date"])
    return reconciliation.count_changes_since(
        warehouse.facts,
        warehouse.cohort,
        build_concept_rules(warehouse),
        as_of - timedelta(days_earlier),
    )


def catch_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cohort records with too many facts to belong to a single patient."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return identities.catch_all_records(warehouse.facts, warehouse.cohort)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the crosswalk identifiers and study numbers that belong to the same person."""
    return identities.identity_clusters(
        Warehouse.from_folder(spark, data_dir).crosswalk
    )
