"""Analyses of pre-admission history and new-onset diagnoses."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    isnull,
    posexplode,
    sort_array,
    try_divide,
)

from wardline.functions.frames import union_all
from wardline.functions.joins import lookup_join
from wardline.functions.sizing import partitions_for_growth
from wardline.operators.concepts import Rule
from wardline.operators.observations import (
    CONCEPT_KEY,
    observations,
    get_prior_concepts,
)
from wardline.operators.summary import with_demographics
from wardline.storage.scratch import materialize

STRATUM_COLUMNS = ["sex", "age_group"]


def new_onset_diagnoses(
    facts: DataFrame,
    cohort: DataFrame,
    rule: Rule,
    as_of: date,
    first_day: int = 30,
    last_day: int = 90,
) -> DataFrame:
    """Compute each code's incidence in the follow-up window among patients without it earlier.

    Patients are eligible if they survived to `first_day` and could be followed through `last_day`.
    """
    eligible = cohort.where(
        (col("admission_date") <= as_of - timedelta(days=last_day))
        & (
            isnull("death_date")
            | (datediff("death_date", "admission_date") >= first_day)
        )
    )
    is_new = col("onset").between(first_day, last_day)
    n_at_risk = eligible.select(count("*")).scalar() - col("n_earlier")
    return (
        observations(facts, eligible, [rule], carry=["severe"])
        .groupBy("patient_num", "severe", "concept_code")
        .agg(F.min("days_since_admission").alias("onset"))
        .groupBy("concept_code")
        .agg(
            count_if(col("onset") < first_day).alias("n_earlier"),
            count_if(is_new).alias("n_new"),
            count_if(is_new & (col("severe") == 1)).alias("n_new_severe"),
        )
        .where(col("n_new") > 0)
        .select("concept_code", n_at_risk.alias("n_at_risk"), "n_new", "n_new_severe")
        .withColumn("incidence", col("n_new") / col("n_at_risk"))
    )


def adjusted_severity_odds(
    facts: DataFrame, cohort: DataFrame, demographics: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Compute each prior concept's Mantel-Haenszel odds ratio for severe illness.

    Patients are stratified by sex and age group. Only exposed patients are counted per concept;
    unexposed counts are derived from the stratum totals. Strata with no exposed patients
    contribute zero to both the numerator and the denominator.
    """
    patients = with_demographics(cohort, demographics).select(
        "patient_num", "severe", *STRATUM_COLUMNS
    )
    n_severe = count_if(col("severe") == 1)
    n_mild = count_if(col("severe") != 1)
    stratum_totals = patients.groupBy(STRATUM_COLUMNS).agg(
        n_severe.alias("all_severe"), n_mild.alias("all_mild")
    )
    exposed_counts = (
        get_prior_concepts(facts, cohort, rules)
        .join(patients, "patient_num")
        .groupBy(*CONCEPT_KEY, *STRATUM_COLUMNS)
        .agg(n_severe.alias("exposed_severe"), n_mild.alias("exposed_mild"))
    )
    a = col("exposed_severe")
    b = col("exposed_mild")
    c = col("all_severe") - a
    d = col("all_mild") - b
    n = col("all_severe") + col("all_mild")
    return (
        exposed_counts.join(stratum_totals, STRATUM_COLUMNS)
        .groupBy(*CONCEPT_KEY)
        .agg(
            F.sum(a + b).alias("n_exposed"),
            F.sum(a).alias("n_exposed_severe"),
            try_divide(F.sum(a / n * d), F.sum(b / n * c)).alias("odds_ratio"),
        )
    )


def find_frequent_code_sets(
    facts: DataFrame,
    cohort: DataFrame,
    rule: Rule,
    max_size: int = 4,
    min_patients: int = 3,
    min_share: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find frequent itemsets of up to `max_size` pre-admission codes.

    Apriori-style candidate generation adds one code at a time by combining frequent itemsets
    that share a prefix. This pruning avoids enumerating billions of subsets for a patient with
    hundreds of codes. Spark's FP-growth is not used because it cannot limit the itemset size.
    """
    min_support = max(min_patients, math.ceil(cohort.count() * min_share))
    # One row per patient and candidate itemset: a prefix (`stem`) and a `code` that sorts after it.
    candidates = get_prior_concepts(facts, cohort, [rule], carry=["severe"]).select(
        "patient_num",
        "severe",
        array().cast("array<string>").alias("stem"),
        col("concept_code").alias("code"),
    )
    candidates = materialize(candidates)
    itemsets_by_size = []
    for size in range(1, max_size + 1):
        counts = candidates.groupBy("stem", "code").agg(
            count("*").alias("n_patients"),
            count_if(col("severe") == 1).alias("n_severe"),
        )
        itemsets_by_size.append(
            materialize(counts.where(col("n_patients") >= min_support))
        )
        if size < max_size:
            candidates = _extend_itemsets(
                lookup_join(
                    candidates, itemsets_by_size[-1], ["stem", "code"], "left_semi"
                )
            )

    codes = array_append("stem", col("code"))
    return union_all(itemsets_by_size).select(
        codes.alias("codes"), F.size(codes).alias("set_size"), "n_patients", "n_severe"
    )


def _extend_itemsets(frequent_itemsets: DataFrame) -> DataFrame:
    """Generate (k+1)-item candidates from each patient's frequent k-itemsets sharing a prefix."""
    prefix_groups = (
        frequent_itemsets.repartition(
            partitions_for_growth(frequent_itemsets, growth=50), "patient_num", "stem"
        )
        .groupBy("patient_num", "stem", "severe")
        .agg(sort_array(collect_list("code")).alias("codes"))
        .where(F.size("codes") > 1)
    )
    return (
        materialize(prefix_groups)
        .select("*", posexplode("codes").alias("position", "last"))
        .select(
            "patient_num",
            "severe",
            array_append("stem", col("last")).alias("stem"),
            explode(F.slice("codes", col("position") + 2, F.size("codes"))).alias(
                "code"
            ),
        )
    )
