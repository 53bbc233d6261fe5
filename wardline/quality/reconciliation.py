"""Reconcile patient data across sources, tables and releases."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    pmod,
    struct,
    to_date,
    transform,
    when,
    zeroifnull,
)

from wardline.operators.alignment import (
    aggregate_by_day,
    get_index_dates,
    prune_old_facts,
)
from wardline.operators.concepts import Rule, match_concepts
from wardline.operators.observations import (
    CONCEPT_KEY,
    get_lookback_start_day,
    compute_observation_value,
)
from wardline.operators.severity import add_first_ventilation_date
from wardline.settings import SiteSettings

# One bit per day, so that a block's bitmask fits in a bigint.
_BLOCK_DAYS = 64


def severity_evidence(
    facts: DataFrame, cohort: DataFrame, site: SiteSettings
) -> DataFrame:
    """Compare each patient's severe flag and date with their first recorded ventilation."""
    is_severe = col("severe") == 1
    is_ventilated = isnotnull("first_procedure_date")
    status = (
        when(is_severe & is_ventilated, "both")
        .when(is_severe, "flag_only")
        .when(is_ventilated, "procedure_only")
        .otherwise("neither")
    )
    return add_first_ventilation_date(facts, cohort, site).select(
        "patient_num",
        "first_procedure_date",
        status.alias("status"),
        datediff("first_procedure_date", "severe_date").alias("gap_days"),
    )


def compare_courses(dense: DataFrame, inpatient: DataFrame) -> DataFrame:
    """Count, per patient, the days in only one course and the shared days whose outcomes differ.

    Days with equal outcomes are aggregated into one bitmask per block, so a task holds a few
    groups per patient instead of one per day.
    """
    combined = dense.withColumn("dense", lit(True)).unionByName(
        inpatient.withColumn("dense", lit(False))
    )
    day = col("days_since_admission")
    offset = zeroifnull(pmod(day, _BLOCK_DAYS)).cast("int")
    day_bit = call_function("shiftleft", lit(1).cast("bigint"), offset)
    blocks = (
        combined.groupBy(
            "patient_num", (day - offset).alias("block"), "dense", "severe", "deceased"
        )
        .agg(bit_or(day_bit).alias("days"))
        .groupBy("patient_num", "block")
        .agg(
            bit_or(when(col("dense"), col("days")).otherwise(0)).alias("in_dense"),
            bit_or(when(~col("dense"), col("days")).otherwise(0)).alias("in_inpatient"),
            collect_list(struct("severe", "deceased", "days")).alias("states"),
        )
        .withColumns(
            {
                f"{name}_differs": _build_mismatch_bitmask(name)
                for name in ("severe", "deceased")
            }
        )
    )
    n_both = bit_count(col("in_dense").bitwiseAND(col("in_inpatient")))
    diff_mask = col("severe_differs").bitwiseOR(col("deceased_differs"))
    last_diff_day = when(diff_mask != 0, col("block") + (length(F.bin(diff_mask)) - 1))
    return blocks.groupBy("patient_num").agg(
        F.sum(n_both).alias("n_both"),
        F.sum(bit_count("in_dense") - n_both).alias("n_dense_only"),
        F.sum(bit_count("in_inpatient") - n_both).alias("n_inpatient_only"),
        F.sum(bit_count("severe_differs")).alias("n_severe_differs"),
        F.sum(bit_count("deceased_differs")).alias("n_deceased_differs"),
        F.max(last_diff_day).alias("last_differing_day"),
    )


def _build_mismatch_bitmask(outcome: str) -> Column:
    """Build a bitmask of the days on which a block's `states` have conflicting `outcome` values."""

    def merge_masks(masks: Column) -> Column:
        return aggregate(
            masks, lit(0).cast("bigint"), lambda acc, mask: acc.bitwiseOR(mask)
        )

    def get_conflict_mask(state: Column) -> Column:
        differing_states = F.filter(
            "states", lambda other: other[outcome] != state[outcome]
        )
        return state["days"].bitwiseAND(merge_masks(differing_states["days"]))

    return merge_masks(transform("states", get_conflict_mask))


def find_cross_table_violations(
    summary: DataFrame, course: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return one row per patient and violated cross-table consistency `rule`.

    Each table is valid on its own, but downstream consumers will see these cases when joining them.
    For example, a death after the as-of date sets the summary's flag but never the course's.
    """
    day = col("days_since_admission")
    course_stats = course.groupBy("patient_num").agg(
        count("*").alias("n_days"),
        F.max(day).alias("last_day"),
        max_by("in_hospital", day).alias("ends_in_hospital"),
        F.max("severe").alias("ends_severe"),
        F.max("deceased").alias("ends_deceased"),
        F.min(when(col("deceased") == 1, day)).alias("death_day"),
        F.max(when(col("in_hospital") == 1, day)).alias("last_hospital_day"),
    )
    observed_patients = observations.select(
        "patient_num", lit(True).alias("observed")
    ).distinct()
    in_summary = isnotnull("admission_date")
    in_course = isnotnull("n_days")
    rules = {
        "not_in_summary": ~in_summary,
        "no_course": in_summary & ~in_course,
        "no_observations": in_summary & isnull("observed"),
        "course_lacks_days": col("n_days") <= col("last_day"),
        "follow_up_differs": col("last_day") != day,
        "hospital_status_differs": col("ends_in_hospital") != col("still_in_hospital"),
        "severe_differs": col("ends_severe") != col("severe"),
        "deceased_differs": col("ends_deceased") != col("deceased"),
        "in_hospital_after_death": col("last_hospital_day") > col("death_day"),
    }
    return (
        summary.join(course_stats, "patient_num", "full")
        .join(observed_patients, "patient_num", "full")
        .unpivot(
            "patient_num",
            [cond.alias(rule) for rule, cond in rules.items()],
            "rule",
            "met",
        )
        .where("met")
        .drop("met")
    )


def count_changes_since(
    facts: DataFrame, cohort: DataFrame, rules: Sequence[Rule], last_release: date
) -> DataFrame:
    """Count observations added or revised by facts imported after `last_release`, per concept type.

    A single scan aggregates each observation twice: over all its facts, and as of `last_release`.
    """
    in_last_release = coalesce(to_date("import_date") <= last_release, lit(True))
    readings = {"now": col("reading"), "then": when(in_last_release, col("reading"))}
    recent_facts = prune_old_facts(facts, cohort, min(rule.first_day for rule in rules))
    totals = aggregate_by_day(
        match_concepts(recent_facts, rules, carry=["import_date"]),
        get_index_dates(cohort),
        by=CONCEPT_KEY,
        first_day=get_lookback_start_day(rules),
        measures=[
            bool_or(in_last_release).alias("existed"),
            *(
                F.sum(reading).alias(f"total_{suffix}")
                for suffix, reading in readings.items()
            ),
            *(
                count(reading).alias(f"count_{suffix}")
                for suffix, reading in readings.items()
            ),
        ],
    )
    new, old = (
        compute_observation_value(f"total_{suffix}", f"count_{suffix}")
        for suffix in readings
    )
    change = (
        when(~col("existed"), "added")
        .when(new != old, "revised")
        .otherwise("unchanged")
    )
    return totals.groupBy("concept_type", change.alias("change")).agg(
        count("*").alias("n_rows"), count_distinct("patient_num").alias("n_patients")
    )
