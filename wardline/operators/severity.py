"""Derive severe illness flags and dates from the fact table.

Intensive care is recorded unreliably, so the study infers it from proxy indicators:
blood gas tests, sedatives and vasoactive drugs, two respiratory diagnoses, and ventilation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, when

from wardline.functions.columns import flag
from wardline.operators import concepts
from wardline.operators.alignment import (
    aggregate_by_day,
    get_index_dates,
    prune_old_facts,
)
from wardline.operators.concepts import MapRule, Rule
from wardline.settings import SiteSettings


@dataclass(frozen=True)
class SeverityCriteria:
    """Standard codes that indicate severe illness, in addition to intubation and ventilation."""

    # Arterial carbon dioxide and oxygen pressure. Any ordered test counts, regardless of result.
    lab_tests: tuple[str, ...] = ("2019-8", "2703-7")
    # Sedatives or anaesthetics, and vasoactive drugs. Medication maps use two names for each class.
    med_classes: tuple[str, ...] = ("SIANES", "SICARDIAC", "SEDATIVE", "PRESSOR")
    # Acute respiratory distress syndrome, and ventilator-associated pneumonia.
    icd9_diagnoses: tuple[str, ...] = ("518.82", "997.31")
    icd10_diagnoses: tuple[str, ...] = ("J80", "J95.851")

    def signs(
        self, site: SiteSettings, med_map: DataFrame, lab_map: DataFrame
    ) -> dict[str, Sequence[Rule]]:
        """Return the concept rules for each sign type. All apply from the admission date."""
        lab_rule = concepts.labs(lab_map.where(col("loinc").isin(*self.lab_tests)))
        severity_meds = med_map.where(col("med_class").isin(*self.med_classes))
        return {
            "lab": [
                MapRule(concepts.LAB_LOINC, 0, lab_rule.entries.drop("scale_factor"))
            ],
            "medication": [
                concepts.build_medication_class_rule(severity_meds, lookback_days=0)
            ],
            "diagnosis": [
                concepts.listed_codes(
                    concepts.DIAG_ICD9, site.code_prefix_icd9cm, self.icd9_diagnoses
                ),
                concepts.listed_codes(
                    concepts.DIAG_ICD10, site.code_prefix_icd10cm, self.icd10_diagnoses
                ),
            ],
            "procedure": concepts.ventilation(site),
        }


def add_first_sign_dates(
    facts: DataFrame, cohort: DataFrame, signs: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Add `first_<sign_type>_date` to the cohort: the first occurrence since admission, or null."""
    matched_facts = concepts.match_concepts(
        prune_old_facts(facts, cohort, 0), [*chain(*signs.values())]
    )
    daily_facts = aggregate_by_day(
        matched_facts, get_index_dates(cohort), by=["concept_type"], first_day=0
    )
    agg_exprs = []
    for sign_type, rules in signs.items():
        matches_type = col("concept_type").isin([rule.concept_type for rule in rules])
        agg_exprs.append(
            F.min(when(matches_type, col("fact_date"))).alias(f"first_{sign_type}_date")
        )
    return cohort.join(
        daily_facts.groupBy("patient_num").agg(*agg_exprs), "patient_num", "left"
    )


def add_first_ventilation_date(
    facts: DataFrame, cohort: DataFrame, site: SiteSettings
) -> DataFrame:
    """Add `first_procedure_date` to the cohort: the first ventilation date since admission."""
    return add_first_sign_dates(
        facts, cohort, {"procedure": concepts.ventilation(site)}
    )


def derive_severity(
    facts: DataFrame, cohort: DataFrame, signs: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Return each patient's `severe` flag, `severe_date` and first date for each sign type."""
    first_date_cols = [f"first_{sign_type}_date" for sign_type in signs]
    severe_date = array_min(array(*first_date_cols))
    return add_first_sign_dates(facts, cohort, signs).select(
        "patient_num",
        "admission_date",
        flag(severe_date.isNotNull()).alias("severe"),
        severe_date.alias("severe_date"),
        *first_date_cols,
    )
