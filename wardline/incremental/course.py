"""Incrementally extend the daily clinical course as the calendar advances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, greatest, lit

from wardline.functions.calendar import Calendar
from wardline.operators.course import (
    clinical_course,
    build_daily_course,
    follow_up_spans,
)
from wardline.storage.tables import StoredTable


class CourseStore:
    """Append-only store for the dense daily course. Stored days are never updated."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path)

    def extend(
        self, cohort: DataFrame, stays: DataFrame, calendar: Calendar, run_no: int
    ) -> None:
        """Append the days after each patient's last stored date, and backfill new patients.

        A patient may join the cohort some time after admission, or leave it temporarily.
        """
        label = f"run-{run_no}"
        if not self.table.has_applied(label):
            missing_days = self._missing_days(cohort, stays, calendar)
            self.table.append(missing_days.withColumn("run_no", lit(run_no)), label)

    def read(self) -> DataFrame:
        """Return the course, with the `run_no` that added each row."""
        return self.table.read()

    def _missing_days(
        self, cohort: DataFrame, stays: DataFrame, calendar: Calendar
    ) -> DataFrame:
        if not self.table.exists():
            return clinical_course(cohort, stays, calendar)
        next_day = date_add(F.max("calendar_date"), 1).alias("next_day")
        watermarks = self.read().groupBy("patient_num").agg(next_day)
        spans = follow_up_spans(cohort.join(watermarks, "patient_num", "left"), stays)
        missing_spans = spans.withColumn(
            "span_start", greatest("span_start", "next_day")
        )
        return build_daily_course(missing_spans, calendar)
