"""Date ranges on a study calendar, expanded or counted without a range join."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    explode,
    greatest,
    least,
    lit,
    make_date,
    sequence,
    year,
    zeroifnull,
)

from wardline.functions.frames import union_all
from wardline.functions.joins import lookup_join


@dataclass(frozen=True)
class Calendar:
    """The dates from `first` through `last`, restricted to `listed` if the calendar has gaps."""

    first: date
    last: date
    listed: DataFrame | None = None

    @classmethod
    def from_table(cls, dates: DataFrame) -> Calendar:
        """Build a calendar from the dates in column `d`."""
        first, last, n_days = dates.agg(
            F.min("d"), F.max("d"), count_distinct("d")
        ).first()
        if n_days == 0:
            return cls(date.max, date.min)
        has_gaps = n_days != (last - first).days + 1
        return cls(first, last, dates if has_gaps else None)

    @classmethod
    def through(cls, last: date) -> Calendar:
        """Build a calendar of every date up to and including `last`."""
        return cls(date.min, last)

    def expand(
        self, df: DataFrame, start: Column | str, end: Column | str
    ) -> DataFrame:
        """Explode each row into one row per `calendar_date` from `start` through `end`.

        A null end means the range is open-ended. A range that is reversed or lies outside the
        calendar produces no rows.
        """
        first, last = self._clipped(start, end)
        expanded = df.where(first <= last).withColumn(
            "calendar_date", explode(sequence(first, last))
        )
        if self.listed is None:
            return expanded
        calendar_dates = self.listed.select(col("d").alias("calendar_date")).distinct()
        return lookup_join(expanded, calendar_dates, "calendar_date", "left_semi")

    def most_days(self, df: DataFrame, start: Column | str, end: Column | str) -> int:
        """Return an upper bound on the row count of `expand`, exact if the calendar has no gaps."""
        first, last = self._clipped(start, end)
        total_days = zeroifnull(F.sum(datediff(last, first) + 1))
        return df.where(first <= last).select(total_days).first()[0]

    def _clipped(self, start: Column | str, end: Column | str) -> tuple[Column, Column]:
        return (
            greatest(start, lit(self.first.isoformat()).cast("date")),
            least(end, lit(self.last.isoformat()).cast("date")),
        )


def running_totals(deltas: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute each measure's cumulative sum up to and including each date `d` in `dates`.

    `deltas` has the date `d` and one column per measure. Each year starts from the sum of all
    earlier deltas, so a window partition has at most 366 rows.
    """
    measures = [name for name in deltas.columns if name != "d"]
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    carried_forward = (
        deltas.groupBy("d")
        .agg(*sum_exprs)
        .withColumn("last_year", dates.select(year(F.max("d"))).scalar())
        .where(year("d") <= col("last_year"))
        .withColumn("year", explode(sequence(year("d"), "last_year")))
        .select(greatest("d", make_date("year", lit(1), lit(1))).alias("d"), *measures)
    )
    year_window = Window.partitionBy(year("d")).orderBy("d")
    return (
        union_all([carried_forward, dates.select("d", lit(True).alias("wanted"))])
        .groupBy("d")
        .agg(F.max("wanted").alias("wanted"), *sum_exprs)
        .withColumns(
            {name: zeroifnull(F.sum(name).over(year_window)) for name in measures}
        )
        .where("wanted")
        .drop("wanted")
    )
