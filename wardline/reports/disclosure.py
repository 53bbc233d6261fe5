"""Statistical disclosure control and re-identification risk metrics for released data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    count,
    explode,
    lit,
    struct,
    substring,
    to_json,
    when,
)

from wardline.functions.columns import month_label, month_of
from wardline.functions.joins import lookup_join
from wardline.functions.keyed_hash import keyed_hash
from wardline.operators.concepts import Rule, limit_lookback
from wardline.operators.observations import CONCEPT_KEY, observations
from wardline.operators.summary import DEMOGRAPHIC_COLUMNS
from wardline.storage.scratch import materialize


def count_monthly_concept_patients(
    facts: DataFrame, cohort: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return exact patient counts per concept since admission, by admission month and for 'all'."""
    patient_concepts = (
        observations(facts, cohort, limit_lookback(rules, 0), carry=["admission_date"])
        .select("patient_num", "admission_date", *CONCEPT_KEY)
        .distinct()
    )
    periods = array(month_label("admission_date"), lit("all"))
    return (
        patient_concepts.withColumn("admission_month", explode(periods))
        .groupBy(*CONCEPT_KEY, "admission_month")
        .count()
    )


def obfuscate(
    counts: DataFrame,
    max_noise: int = 3,
    mask_below: int = 10,
    secret: str | None = None,
) -> DataFrame:
    """Replace `count` with `released_count`, adding noise and suppressing small counts.

    Noise is at most `max_noise` in either direction. Noisy counts under `mask_below` become null.

    The other columns must uniquely identify each row. Noise is derived from a keyed hash of the
    whole row. With a fixed `secret` it is deterministic, so repeated queries cannot average it
    out. A changed count gets new noise, so differencing releases does not reveal the exact change.
    """
    row_json = to_json(struct(*counts.columns))
    row_hash = keyed_hash(counts.sparkSession, row_json, "count blur", secret)
    noise = (
        conv(substring(row_hash, 1, 15), 16, 10).cast("bigint") % (2 * max_noise + 1)
        - max_noise
    )
    noisy_count = col("count") + noise
    return counts.withColumn(
        "released_count", when(noisy_count >= mask_below, noisy_count)
    ).drop("count")


def reidentification_risk(summary: DataFrame) -> DataFrame:
    """Return each patient's k-anonymity group sizes by demographics and admission day or month."""
    quasi_identifiers = [*DEMOGRAPHIC_COLUMNS, "admission_date"]
    patients = materialize(summary.select("patient_num", *quasi_identifiers))
    # The window runs over pre-aggregated daily counts rather than individual patient rows.
    month_window = Window.partitionBy(*DEMOGRAPHIC_COLUMNS, month_of("admission_date"))
    group_sizes = (
        patients.groupBy(quasi_identifiers)
        .agg(count("*").alias("same_day"))
        .withColumn("same_month", F.sum("same_day").over(month_window))
    )
    patient_group_sizes = lookup_join(
        patients, materialize(group_sizes), quasi_identifiers
    )
    return patient_group_sizes.select("patient_num", "same_day", "same_month")
