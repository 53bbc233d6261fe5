"""Patient-level features from the summary, clinical course and observations tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from wardline.operators.concepts import (
    DIAG_ICD10,
    LAB_LOINC,
    MED_CLASS,
    PROC_ICD9,
    PROC_ICD10,
)

# Results from day 0 through this day (inclusive) count as admission labs.
ADMISSION_LAB_DAYS = 2


def patient_feature_table(
    summary: DataFrame, course: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return each patient's outcomes, hospital and ventilation days, history and admission labs."""
    hospital_days = course.groupBy("patient_num").agg(
        F.sum("in_hospital").alias("hospital_days")
    )
    array_columns = {
        "prior_diagnoses": "diagnoses",
        "prior_med_classes": "drugs",
        "lab_codes": "labs.concept_code",
        "lab_values": "labs.value",
    }
    return (
        summary.join(hospital_days, "patient_num", "left")
        .join(_aggregate_observation_features(observations), "patient_num", "left")
        .select(
            "patient_num",
            "sex",
            "age_group",
            "severe",
            "deceased",
            zeroifnull("hospital_days").alias("hospital_days"),
            zeroifnull("ventilation_days").alias("ventilation_days"),
            *(
                coalesce(source_col, array()).alias(name)
                for name, source_col in array_columns.items()
            ),
        )
    )


def _aggregate_observation_features(observations: DataFrame) -> DataFrame:
    """Count ventilation days and collect sorted diagnosis, drug and lab arrays per patient.

    Observations are first deduplicated to one row per patient and concept (or ventilation day),
    so each array's size is bounded by the number of distinct codes.
    """
    type_col = col("concept_type")
    code_col = col("concept_code")
    day_col = col("days_since_admission")
    is_ventilation = type_col.isin(PROC_ICD9, PROC_ICD10)
    is_history = type_col.isin(DIAG_ICD10, MED_CLASS) & (day_col < 0)
    is_admission_lab = (type_col == LAB_LOINC) & day_col.between(0, ADMISSION_LAB_DAYS)
    deduplicated = (
        observations.where(is_ventilation | is_history | is_admission_lab)
        .groupBy(
            "patient_num",
            when(is_ventilation, day_col).alias("ventilation_day"),
            when(~is_ventilation, type_col).alias("concept_type"),
            when(~is_ventilation, code_col).alias("concept_code"),
        )
        .agg(min_by("value", day_col).alias("value"))
    )

    def collect_sorted(concept_type: str, item: Column) -> Column:
        return sort_array(collect_list(when(type_col == concept_type, item)))

    return deduplicated.groupBy("patient_num").agg(
        count("ventilation_day").alias("ventilation_days"),
        collect_sorted(DIAG_ICD10, code_col).alias("diagnoses"),
        collect_sorted(MED_CLASS, code_col).alias("drugs"),
        collect_sorted(LAB_LOINC, struct(code_col, "value")).alias("labs"),
    )
