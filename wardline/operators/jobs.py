"""Job entry points that run each extraction step on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardline.functions.frames import union_all
from wardline.operators import alignment, concepts, preparation, study_ids, summary
from wardline.operators.drafts import (
    OBSERVATION_INPUTS,
    build_course,
    build_identified_tables,
    build_observations,
    get_summary_patients,
    summary_of,
)
from wardline.operators.observations import OBSERVATION_KEY, observations
from wardline.operators.ordering import add_row_numbers
from wardline.operators.severity import SeverityCriteria, derive_severity
from wardline.operators.study_ids import add_site_id
from wardline.schemas import FACTS
from wardline.settings import DEFAULT_AS_OF
from wardline.sources.warehouse import Warehouse
from wardline.storage.scratch import materialize


def patient_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return dates, hospital status, outcomes and demographics per hospitalised cohort patient."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return add_site_id(summary_of(warehouse, as_of), warehouse.site.siteid)


def summary_without_race(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the patient summary with race suppressed, regardless of the site settings."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    summary_df = summary.patient_summary(
        warehouse.cohort, warehouse.stays, warehouse.demographics, as_of, include_race=0
    )
    return add_site_id(summary_df, warehouse.site.siteid)


def clinical_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's daily in-hospital, severe and deceased flags since admission."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return add_site_id(build_course(warehouse), warehouse.site.siteid)


def inpatient_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's inpatient days, flagging whether they ever became severe or died."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return add_site_id(
        build_course(warehouse, inpatient_days_only=True), warehouse.site.siteid
    )


def align_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort facts from one year before admission onward, with days since admission."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    aligned = alignment.align_to_index(
        warehouse.facts, warehouse.cohort, busy_patients=lambda: warehouse.busy_patients
    )
    return aligned.select(*FACTS.required, "days_since_admission")


def patient_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnoses, drug classes, lab means and ventilation by patient and day offset."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return add_site_id(build_observations(warehouse), warehouse.site.siteid)


def diagnoses_icd9(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ICD-9 diagnosis categories by patient and day, with a one-year lookback."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    rule = concepts.diagnoses_icd9(warehouse.site)
    return observations(warehouse.facts, warehouse.cohort, [rule])


def diagnoses_icd10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ICD-10 diagnosis categories by patient and day, with a one-year lookback."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    rule = concepts.build_icd10_diagnosis_rule(warehouse.site)
    return observations(warehouse.facts, warehouse.cohort, [rule])


def medication_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drug classes by patient and day, with a one-year lookback."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    rule = concepts.build_medication_class_rule(warehouse.med_map)
    return observations(warehouse.facts, warehouse.cohort, [rule])


def daily_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lab means in standard units by patient, test and day, with a 60-day lookback."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return observations(
        warehouse.facts, warehouse.cohort, [concepts.labs(warehouse.lab_map)]
    )


def procedures_icd9(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ICD-9 intubation and ventilation procedures by patient and day since admission."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    rule = concepts.build_icd9_procedure_rule(warehouse.site)
    return observations(warehouse.facts, warehouse.cohort, [rule])


def procedures_icd10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ICD-10 intubation and ventilation procedures by patient and day since admission."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    rule = concepts.build_icd10_procedure_rule(warehouse.site)
    return observations(warehouse.facts, warehouse.cohort, [rule])


def procedures_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ICD-9/ICD-10 intubation and ventilation, including concatenated or mistyped codes."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    rules = concepts.ventilation(warehouse.site, loose=True)
    return observations(warehouse.facts, warehouse.cohort, rules)


def random_study_ids(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Number the summary patients 1..N in random order, reproducibly if `secret` is given."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    mapping = study_ids.random_study_ids(get_summary_patients(warehouse), secret)
    return add_site_id(mapping, warehouse.site.siteid)


def identity_study_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an identity mapping of summary patients, for sites that keep real patient IDs."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return add_site_id(
        study_ids.build_identity_mapping(get_summary_patients(warehouse)),
        warehouse.site.siteid,
    )


def crosswalk_study_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each summary patient's study number from the crosswalk, or the rejection reason."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return study_ids.crosswalk_study_ids(
        get_summary_patients(warehouse), warehouse.crosswalk
    )


def replace_patient_ids(
    spark: SparkSession, data_dir: str, on_unmapped: study_ids.OnUnmapped = "withhold"
) -> DataFrame:
    """Return observations with crosswalk study numbers as IDs, excluding unmapped patients."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    warehouse.require(*OBSERVATION_INPUTS, "stays", "crosswalk")
    lookup_results = materialize(
        study_ids.crosswalk_study_ids(
            get_summary_patients(warehouse), warehouse.crosswalk
        )
    )
    mapping = study_ids.get_accepted_mapping(lookup_results)
    drafts = {"observations": build_observations(warehouse, mapping=mapping)}
    mapped_tables, _ = study_ids.replace_patient_ids(
        drafts, mapping, on_unmapped, lookup_results
    )
    return add_site_id(mapped_tables["observations"], warehouse.site.siteid)


def ordered_output(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the keys and row numbers of all four result tables, numbered in standard order."""
    tables = build_identified_tables(Warehouse.from_folder(spark, data_dir), as_of)
    numbered_rows = union_all(
        df.withColumn("table_name", lit(name))
        for name, df in add_row_numbers(tables).items()
    )
    return numbered_rows.select("table_name", "row_no", *OBSERVATION_KEY)


def recode_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry patients with local sex and race codes mapped to standard labels."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return preparation.recode_demographics(warehouse.patients, warehouse.code_map)


def inpatient_stays(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return deduplicated inpatient stays from registry visits, ending open stays on `as_of`."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return preparation.build_inpatient_stays(
        warehouse.visits, warehouse.code_map, as_of
    )


def index_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry patients admitted around their first positive test, with index dates."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    stays = preparation.build_inpatient_stays(
        warehouse.visits, warehouse.code_map, DEFAULT_AS_OF
    )
    return preparation.build_index_cohort(warehouse.facts, stays, warehouse.code_map)


def severity_derivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each cohort patient's severe flag, onset date and supporting evidence from facts."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    indicators = SeverityCriteria().signs(
        warehouse.site, warehouse.med_map, warehouse.lab_map
    )
    return derive_severity(warehouse.facts, warehouse.cohort, indicators)
