"""Align facts to each patient's index admission date (day 0)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, to_date

from wardline.functions.columns import month_of
from wardline.functions.joins import aggregate_with_lookup, lookup_join
from wardline.functions.sizing import fits_broadcast
from wardline.schemas import MONTH_COLUMN

HISTORY_DAYS = 365


def get_index_dates(cohort: DataFrame) -> DataFrame:
    """Select only patient IDs and index dates, so the result is more likely to fit a broadcast."""
    return cohort.select("patient_num", "admission_date")


def prune_old_facts(facts: DataFrame, cohort: DataFrame, first_day: int) -> DataFrame:
    """Filter out facts that predate every patient's lookback window.

    A per-patient bound cannot be pushed down to the scan. A global bound enables partition pruning
    on tables partitioned by month and drops old facts before a shuffle. If neither applies, the
    filter is skipped to avoid an extra pass over the cohort.
    """
    min_date = date_add(F.min("admission_date"), first_day)
    if MONTH_COLUMN in facts.columns:
        return facts.where(
            col(MONTH_COLUMN) >= cohort.select(month_of(min_date)).scalar()
        )
    if fits_broadcast(get_index_dates(cohort)):
        return facts
    return facts.where(to_date("start_date") >= cohort.select(min_date).scalar())


def align_to_index(
    facts: DataFrame,
    cohort: DataFrame,
    lookback_days: int = HISTORY_DAYS,
    busy_patients: Callable[[], list[int]] | None = None,
) -> DataFrame:
    """Return cohort facts from `lookback_days` before admission, with `days_since_admission`.

    Offsets use calendar dates, so 23:00 on the evening before admission is day -1.
    `busy_patients` returns the skewed join keys and is only called if the cohort is too large to
    broadcast.
    """
    recent_facts = prune_old_facts(facts, cohort, -lookback_days)
    day_offset = datediff(to_date("start_date"), "admission_date")
    return (
        lookup_join(
            recent_facts, get_index_dates(cohort), "patient_num", hot=busy_patients
        )
        .where(day_offset >= -lookback_days)
        .select(*facts.columns, day_offset.alias("days_since_admission"))
    )


def aggregate_by_day(
    events: DataFrame,
    patients: DataFrame,
    by: Sequence[str],
    first_day: Column | int,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate timestamped events by patient, day and the `by` columns, from `first_day` onward.

    `patients` must have one row per patient and include `admission_date`. The result keeps its
    columns and adds `fact_date` and `days_since_admission`. To avoid skew, raw events are never
    shuffled by patient alone. The result has at most one row per patient, day and `by` key.
    """
    day_offset = datediff("fact_date", "admission_date")
    return aggregate_with_lookup(
        events.withColumn("fact_date", to_date("start_date")),
        patients,
        "patient_num",
        by=["fact_date", *by],
        measures=measures,
        where=day_offset >= first_day,
    ).withColumn("days_since_admission", day_offset)
