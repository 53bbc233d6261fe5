"""Coverage checks of a site's prefixes and mappings against the codes in its warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    isnotnull,
    isnull,
    least,
    lit,
    substring_index,
    to_date,
    when,
)

from wardline.functions.columns import any_of, flag, normalize_code
from wardline.functions.frames import union_all
from wardline.functions.joins import aggregate_with_lookup, lookup_join
from wardline.functions.numbering import number_rows
from wardline.operators.alignment import get_index_dates
from wardline.operators.concepts import MapRule, PrefixRule, Rule, has_result
from wardline.sources.warehouse import Warehouse


def fact_attrition(
    facts: DataFrame, cohort: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Count each fact once, grouped by code family and the first exclusion reason that applies.

    The outcomes are 'not_in_cohort', 'unselected_code', 'too_early', 'unusable_value' and 'used'.
    """
    enriched_facts = _add_lookback_start_days(facts, rules).withColumns(
        {
            "code_family": substring_index("concept_cd", ":", 1),
            "day": to_date("start_date"),
        }
    )
    daily_counts = aggregate_with_lookup(
        enriched_facts,
        get_index_dates(cohort),
        "patient_num",
        by=["day", "code_family", "selected_from", "usable_from"],
        measures=[count("*").alias("n_facts")],
        how="left",
    )
    day_offset = datediff("day", "admission_date")
    outcome = (
        when(isnull("admission_date"), "not_in_cohort")
        .when(isnull("selected_from"), "unselected_code")
        .when(day_offset < col("selected_from"), "too_early")
        .when(day_offset >= col("usable_from"), "used")
        .otherwise("unusable_value")
    )
    return daily_counts.groupBy("code_family", outcome.alias("outcome")).agg(
        F.sum("n_facts").alias("n_facts"),
        count_distinct("patient_num").alias("n_patients"),
    )


def _add_lookback_start_days(facts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the earliest day offsets at which any rule selects the code and can use the value."""
    null_day = lit(None).cast("int")
    prefix_start_days = [
        when(r.matches, r.first_day) for r in rules if isinstance(r, PrefixRule)
    ]
    selected_from = usable_from = least(null_day, null_day, *prefix_start_days)

    entries = [
        rule.entries.select(
            "concept_cd",
            lit(rule.first_day).alias("listed"),
            (null_day if rule.measured else lit(rule.first_day)).alias("as_is"),
            (
                when(isnotnull("scale_factor"), rule.first_day)
                if rule.measured
                else null_day
            ).alias("with_result"),
        )
        for rule in rules
        if isinstance(rule, MapRule)
    ]
    if entries:
        min_start_days = [
            F.min(name).alias(name) for name in ("listed", "as_is", "with_result")
        ]
        per_code = union_all(entries).groupBy("concept_cd").agg(*min_start_days)
        facts = lookup_join(facts, per_code, "concept_cd", "left")
        selected_from = least(selected_from, "listed")
        usable_from = least(
            usable_from, "as_is", when(has_result(), col("with_result"))
        )
    return facts.withColumns(
        {"selected_from": selected_from, "usable_from": usable_from}
    )


def unmapped_codes(warehouse: Warehouse) -> DataFrame:
    """Rank cohort codes that match no prefix or mapping. `priority` 1 has the most patients.

    `near_miss` flags codes that would match after normalizing case and trimming spaces.
    """
    code = col("concept_cd")
    prefixes = warehouse.site.prefixes
    mapped_codes = union_all(
        [
            warehouse.code_map.select(col("local_code").alias("concept_cd")),
            warehouse.med_map.select(col("local_med_code").alias("concept_cd")),
            warehouse.lab_map.select(col("local_lab_code").alias("concept_cd")),
        ]
    )
    unprefixed_facts = warehouse.facts.where(~any_of(map(code.startswith, prefixes)))
    per_patient = aggregate_with_lookup(
        lookup_join(unprefixed_facts, mapped_codes, "concept_cd", "left_anti"),
        warehouse.cohort.select("patient_num"),
        "patient_num",
        by=["concept_cd"],
        measures=[count("*").alias("n_facts"), count("nval_num").alias("n_numeric")],
    )
    per_code = per_patient.groupBy(code).agg(
        F.sum("n_facts").alias("n_facts"),
        F.sum("n_numeric").alias("n_numeric"),
        count("*").alias("n_patients"),
    )

    normalized = mapped_codes.select(normalize_code(code).alias("folded")).distinct()
    matches_normalized_prefix = any_of(
        normalize_code(code).startswith(normalize_code(lit(prefix)))
        for prefix in prefixes
        if prefix.strip(" ")
    )
    flagged = per_code.join(
        normalized, normalize_code(code) == col("folded"), "left"
    ).select(
        *per_code.columns,
        flag(isnotnull("folded") | matches_normalized_prefix).alias("near_miss"),
    )
    return number_rows(flagged, [desc("n_patients"), desc("n_facts"), code], "priority")
