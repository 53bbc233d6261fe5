"""Rules for mapping local codes to study concepts.

Any combination of rules is applied in a single pass over the facts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    struct,
    substr,
    substring,
    when,
)

from wardline.functions.columns import any_of
from wardline.functions.frames import union_all
from wardline.functions.joins import lookup_join
from wardline.operators.alignment import HISTORY_DAYS
from wardline.schemas import FACTS, LAB_MAP
from wardline.settings import SiteSettings

# The six concept types of the exchange format.
DIAG_ICD9 = "DIAG-ICD9"
DIAG_ICD10 = "DIAG-ICD10"
MED_CLASS = "MED-CLASS"
LAB_LOINC = "LAB-LOINC"
PROC_ICD9 = "PROC-ICD9"
PROC_ICD10 = "PROC-ICD10"

LAB_HISTORY_DAYS = 60
CATEGORY_LENGTH = 3

# The study's procedure codes for endotracheal intubation and invasive mechanical ventilation.
ICD9_INTUBATION = "96.04"
ICD9_VENTILATION = ("96.70", "96.71", "96.72")
ICD10_INTUBATION = "0BH17EZ"
ICD10_VENTILATION_PREFIXES = ("5A093", "5A094", "5A095")


@dataclass(frozen=True)
class PrefixRule:
    """Extracts `concept_code` from the local code for rows where `matches` is true."""

    concept_type: str
    first_day: int
    matches: Column
    concept_code: Column


@dataclass(frozen=True)
class MapRule:
    """Maps local codes to concepts using a lookup table.

    `entries` has the columns concept_cd, concept_code and, if `measured` is set, scale_factor.
    """

    concept_type: str
    first_day: int
    entries: DataFrame
    measured: bool = False


Rule = PrefixRule | MapRule


def _has_prefix(prefix: str | None) -> Column:
    return col("concept_cd").startswith(prefix) if prefix else lit(False)


def _strip_prefix(prefix: str | None) -> Column:
    return substr("concept_cd", lit(len(prefix or "") + 1))


def diagnoses(
    concept_type: str,
    prefix: str | None,
    lookback_days: int = HISTORY_DAYS,
    category_length: int = CATEGORY_LENGTH,
) -> PrefixRule:
    """Build a rule that truncates each code in a diagnosis vocabulary to its category."""
    category = substring("concept_cd", len(prefix or "") + 1, category_length)
    return PrefixRule(concept_type, -lookback_days, _has_prefix(prefix), category)


def diagnoses_icd9(site: SiteSettings) -> PrefixRule:
    """Build the rule that maps the site's ICD-9 diagnosis codes to categories."""
    return diagnoses(DIAG_ICD9, site.code_prefix_icd9cm)


def build_icd10_diagnosis_rule(site: SiteSettings) -> PrefixRule:
    """Build the rule that maps the site's ICD-10 diagnosis codes to categories."""
    return diagnoses(DIAG_ICD10, site.code_prefix_icd10cm)


def listed_codes(
    concept_type: str,
    prefix: str | None,
    codes: Sequence[str],
    stems: Sequence[str] = (),
) -> PrefixRule:
    """Build a rule for codes that are in `codes` or start with one of `stems`.

    The rule applies from admission onward. Codes are stripped of `prefix` but not truncated.
    """
    code = _strip_prefix(prefix)
    is_listed = code.isin(*codes) | any_of(code.startswith(stem) for stem in stems)
    return PrefixRule(concept_type, 0, _has_prefix(prefix) & is_listed, code)


def mentioned_codes(
    concept_type: str, prefix: str | None, codes: Sequence[str], mentions: Sequence[str]
) -> PrefixRule:
    """Build a rule like `listed_codes` that allows concatenated codes and mistyped decimal points.

    A prefixed code from `mentions` matches anywhere in the field, and its decimal point matches
    any character except a line feed.
    """
    pattern = "|".join(
        re.escape(target).replace(r"\.", r"[^\n]") for target in mentions
    )
    has_match = col("concept_cd").rlike(f"{re.escape(prefix or '')}(?:{pattern})")
    code = _strip_prefix(prefix)
    return PrefixRule(
        concept_type, 0, _has_prefix(prefix) & (code.isin(*codes) | has_match), code
    )


def build_icd9_procedure_rule(site: SiteSettings, loose: bool = False) -> PrefixRule:
    """Build the rule for ICD-9 intubation and invasive ventilation codes."""
    prefix = site.code_prefix_icd9proc
    if loose:
        return mentioned_codes(PROC_ICD9, prefix, [ICD9_INTUBATION], ICD9_VENTILATION)
    return listed_codes(PROC_ICD9, prefix, [ICD9_INTUBATION, *ICD9_VENTILATION])


def build_icd10_procedure_rule(site: SiteSettings, loose: bool = False) -> PrefixRule:
    """Build the rule for ICD-10 intubation and invasive ventilation codes."""
    build_rule = mentioned_codes if loose else listed_codes
    return build_rule(
        PROC_ICD10,
        site.code_prefix_icd10pcs,
        [ICD10_INTUBATION],
        ICD10_VENTILATION_PREFIXES,
    )


def ventilation(site: SiteSettings, loose: bool = False) -> list[PrefixRule]:
    """Build the ICD-9 and ICD-10 rules for intubation and invasive ventilation."""
    return [
        build_icd9_procedure_rule(site, loose),
        build_icd10_procedure_rule(site, loose),
    ]


def build_medication_class_rule(
    med_map: DataFrame, lookback_days: int = HISTORY_DAYS
) -> MapRule:
    """Build the rule that maps each local drug code to all of its drug classes."""
    entries = med_map.select(
        col("local_med_code").alias("concept_cd"),
        col("med_class").alias("concept_code"),
    )
    return MapRule(MED_CLASS, -lookback_days, entries)


def labs(lab_map: DataFrame, lookback_days: int = LAB_HISTORY_DAYS) -> MapRule:
    """Build the rule that maps local lab codes to LOINC codes and unit conversion factors."""
    entries = lab_map.select(
        col("local_lab_code").alias("concept_cd"),
        col("loinc").alias("concept_code"),
        "scale_factor",
    )
    return MapRule(LAB_LOINC, -lookback_days, entries, measured=True)


def build_history_rules(site: SiteSettings, med_map: DataFrame) -> list[Rule]:
    """Build the medical history rules: ICD-9 diagnoses, ICD-10 diagnoses and drug classes."""
    return [
        diagnoses_icd9(site),
        build_icd10_diagnosis_rule(site),
        build_medication_class_rule(med_map),
    ]


def build_study_rules(
    site: SiteSettings, med_map: DataFrame, lab_map: DataFrame, loose: bool = False
) -> list[Rule]:
    """Build the rules for all six concept types."""
    return [
        *build_history_rules(site, med_map),
        labs(lab_map),
        *ventilation(site, loose),
    ]


def limit_lookback(rules: Sequence[Rule], first_day: int) -> list[Rule]:
    """Return copies of `rules` that start no earlier than `first_day`, so less data is scanned."""
    return [replace(rule, first_day=max(rule.first_day, first_day)) for rule in rules]


def match_concepts(
    facts: DataFrame, rules: Sequence[Rule], carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per fact and matching concept.

    Adds `concept_type`, `concept_code` and `reading`. `reading` is the result in standard units
    for measured concepts and null otherwise. Measured matches are dropped if the result is null
    or negative, or has no scale factor. `carry` lists extra fact columns to pass through.
    """
    prefix_rules = [rule for rule in rules if isinstance(rule, PrefixRule)]
    map_rules = [rule for rule in rules if isinstance(rule, MapRule)]
    candidates = [
        when(rule.matches, _build_concept_struct(rule, rule.concept_code))
        for rule in prefix_rules
    ]
    if not prefix_rules and all(rule.measured for rule in map_rules):
        facts = facts.where(has_result())
    if map_rules:
        lookup = union_all(_build_lookup_table(rule) for rule in map_rules)
        facts = lookup_join(
            facts, lookup, "concept_cd", "left" if prefix_rules else "inner"
        )
        candidates.append(col("mapped"))
    else:
        facts = facts.where(any_of(rule.matches for rule in prefix_rules))

    # Use explode instead of CASE: vocabularies may share a prefix, so one fact can match several.
    concept = candidates[0] if len(candidates) == 1 else explode(array(*candidates))
    factor = col("concept.scale_factor")
    return (
        facts.withColumn("concept", concept)
        .where(col("concept").isNotNull() & (factor.isNull() | has_result()))
        .select(
            *FACTS.required,
            *carry,
            "concept.concept_type",
            "concept.concept_code",
            (col("nval_num") * factor).alias("reading"),
        )
    )


def has_result() -> Column:
    """Check for a valid numeric result. Negative values are placeholders; zero is valid."""
    return col("nval_num") >= 0


def lab_readings(facts: DataFrame, lab_map: DataFrame) -> DataFrame:
    """Return valid lab results for all patients and dates, with `loinc` and `reading` columns."""
    return (
        match_concepts(facts, [labs(lab_map)])
        .withColumnRenamed("concept_code", "loinc")
        .drop("concept_type")
    )


def _build_concept_struct(
    rule: Rule, code: Column, scale_factor: Column | None = None
) -> Column:
    null_factor = lit(None).cast(LAB_MAP.columns["scale_factor"])
    return struct(
        lit(rule.concept_type).alias("concept_type"),
        code.alias("concept_code"),
        (null_factor if scale_factor is None else scale_factor).alias("scale_factor"),
    )


def _build_lookup_table(rule: MapRule) -> DataFrame:
    """Build a lookup table from `concept_cd` to the rule's concept struct.

    Only unmeasured entries are deduplicated, because duplicate measured entries weight the mean.
    """
    code = col("concept_code")
    factor = col("scale_factor")
    if rule.measured:
        valid_entries = rule.entries.where(factor.isNotNull())
        return valid_entries.select(
            "concept_cd", _build_concept_struct(rule, code, factor).alias("mapped")
        )
    return rule.entries.distinct().select(
        "concept_cd", _build_concept_struct(rule, code).alias("mapped")
    )
