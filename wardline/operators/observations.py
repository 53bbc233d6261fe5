"""Build the observations table: one row per cohort patient, concept and day since admission."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from wardline.functions.columns import VALUE_TYPE, decimal_mean
from wardline.operators import concepts
from wardline.operators.alignment import aggregate_by_day, prune_old_facts
from wardline.operators.concepts import Rule
from wardline.settings import MISSING_VALUE

CONCEPT_KEY = ["concept_type", "concept_code"]
OBSERVATION_KEY = ["patient_num", "days_since_admission", *CONCEPT_KEY]


def get_lookback_start_day(rules: Sequence[Rule]) -> Column:
    """Return the first day of the lookback window for each row's `concept_type`."""
    return coalesce(
        *(
            when(col("concept_type") == rule.concept_type, rule.first_day)
            for rule in rules
        )
    )


def aggregate_observations(
    facts: DataFrame,
    cohort: DataFrame,
    rules: Sequence[Rule],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Sum and count the readings per observation. Both are additive across incremental loads."""
    recent_facts = prune_old_facts(facts, cohort, min(rule.first_day for rule in rules))
    return aggregate_by_day(
        concepts.match_concepts(recent_facts, rules),
        cohort.select(*dict.fromkeys(["patient_num", "admission_date", *carry])),
        by=CONCEPT_KEY,
        first_day=get_lookback_start_day(rules),
        measures=[
            F.sum("reading").alias("reading_total"),
            count("reading").alias("n_readings"),
        ],
    )


def compute_observation_value(
    sum_col: str = "reading_total", count_col: str = "n_readings"
) -> Column:
    """Compute `value` as the mean reading, or `MISSING_VALUE` if there are no readings."""
    mean = when(col(count_col) > 0, decimal_mean(col(sum_col), col(count_col)))
    return mean.otherwise(lit(MISSING_VALUE).cast(VALUE_TYPE)).alias("value")


def observations(
    facts: DataFrame,
    cohort: DataFrame,
    rules: Sequence[Rule],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build the observations that match `rules` in a single scan of the facts.

    `carry` lists cohort columns to pass through, which avoids a second join.
    """
    aggregated = aggregate_observations(facts, cohort, rules, carry)
    return aggregated.select(*OBSERVATION_KEY, compute_observation_value(), *carry)


def compute_daily_lab_values(
    facts: DataFrame,
    cohort: DataFrame,
    lab_map: DataFrame,
    lookback_days: int = concepts.LAB_HISTORY_DAYS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute the mean lab `value` per cohort patient, `loinc` code and day."""
    return (
        observations(facts, cohort, [concepts.labs(lab_map, lookback_days)], carry)
        .withColumnRenamed("concept_code", "loinc")
        .drop("concept_type")
    )


def get_prior_concepts(
    facts: DataFrame,
    cohort: DataFrame,
    rules: Sequence[Rule],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct concepts recorded for each patient before the admission date."""
    return (
        observations(facts, cohort, rules, carry)
        .where(col("days_since_admission") < 0)
        .select("patient_num", *CONCEPT_KEY, *carry)
        .distinct()
    )
