"""Count positive virus tests and join them to admissions as they arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    current_timestamp,
    datediff,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    to_date,
    unix_date,
)

from wardline.functions.columns import flag
from wardline.functions.frames import union_all
from wardline.operators.preparation import (
    DAYS_AFTER_TEST,
    DAYS_BEFORE_TEST,
    filter_inpatient_visits,
    positive_tests,
)
from wardline.schemas import FACTS, VISITS
from wardline.sources.warehouse import Warehouse
from wardline.streaming.runner import LiveTable, format_batch_label

COUNT_COLUMNS = ("n_tests", "n_patients", "n_first")


class LivePositiveTests(LiveTable):
    """Daily counts of positive tests, positive patients and first-time positive patients.

    Spark's state store deduplicates resent results and tracks each patient's positive dates. Each
    micro-batch emits only count deltas: a late-arriving test with an earlier date moves the
    patient's first-positive count to that date.
    """

    key = ("test_date",)
    stateful = True
    output_mode = "update"

    def batches(self, sources: Warehouse) -> DataFrame:
        tests = positive_tests(sources.facts, sources.code_map)
        test_date = to_date("start_date").alias("test_date")
        new_tests = tests.dropDuplicates().select(test_date, lit(1).alias("n_tests"))
        new_dates = tests.select("patient_num", test_date).dropDuplicates()
        return union_all([new_tests, _compute_patient_count_deltas(new_dates)]).fillna(
            0
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(
            _sum_counts_by_date(batch_df),
            _sum_counts_by_date,
            format_batch_label(batch_id),
        )


def _compute_patient_count_deltas(new_dates: DataFrame) -> DataFrame:
    """Compute a micro-batch's deltas to `n_patients` and `n_first` for each date.

    `current_timestamp` is constant within a micro-batch, so it identifies newly arrived dates.
    """
    day, batch_time = col("test_date"), col("now")
    prior_dates = F.filter("dates", lambda entry: entry["arrived"] != batch_time)
    first_dates = {
        "first": array_min("dates.test_date"),
        "former": array_min(prior_dates["test_date"]),
    }
    return (
        new_dates.withColumn("arrived", current_timestamp())
        .groupBy("patient_num")
        .agg(collect_list(struct(day, "arrived")).alias("dates"))
        .withColumns({"now": current_timestamp(), **first_dates})
        .select(batch_time, *first_dates, inline("dates"))
        .select(
            day,
            flag(col("arrived") == batch_time).alias("n_patients"),
            (flag(day == col("first")) - flag(day == col("former"))).alias("n_first"),
        )
    )


def _sum_counts_by_date(counts: DataFrame) -> DataFrame:
    return counts.groupBy("test_date").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )


class LiveCandidates(LiveTable):
    """Cohort candidates: positive tests paired with inpatient admissions near the test date."""

    streamed = (FACTS, VISITS)
    stateful = True

    def batches(self, sources: Warehouse) -> DataFrame:
        return pair_tests_with_visits(sources.facts, sources.visits, sources.code_map)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df, format_batch_label(batch_id))


def pair_tests_with_visits(
    facts: DataFrame,
    visits: DataFrame,
    code_map: DataFrame,
    days_before: int = DAYS_BEFORE_TEST,
    days_after: int = DAYS_AFTER_TEST,
) -> DataFrame:
    """Join each positive test to the patient's admissions within a window around the test date.

    Supports both streaming and batch DataFrames. The join key is the patient and a date bucket as
    wide as the window. This reduces skew by spreading patients with many tests across keys, and
    each visit is compared with tests from at most two buckets.
    """

    def date_bucket(day: Column) -> Column:
        return floor(unix_date(day) / (days_before + days_after + 1))

    admit_date = col("admission_date")
    test_date = to_date("test_time")
    tests = (
        positive_tests(facts, code_map)
        .select("patient_num", col("start_date").alias("test_time"))
        .dropDuplicates()
        .withColumn("period", date_bucket(test_date))
    )
    buckets = sequence(
        date_bucket(admit_date - days_after), date_bucket(admit_date + days_before)
    )
    admissions = (
        filter_inpatient_visits(visits, code_map)
        .select(
            "encounter_num", "patient_num", col("start_date").alias("admission_date")
        )
        .dropDuplicates()
        .withColumn("period", explode(buckets))
    )
    return (
        tests.join(admissions, ["patient_num", "period"])
        .withColumn("days_after_test", datediff(admit_date, test_date))
        .where(col("days_after_test").between(-days_before, days_after))
        .select(
            "encounter_num",
            "test_time",
            "patient_num",
            "admission_date",
            "days_after_test",
        )
    )
