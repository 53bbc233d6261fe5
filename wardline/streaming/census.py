"""The daily hospital census, updated incrementally as stay records arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, explode, isnotnull, lit, when

from wardline.functions.joins import lookup_join
from wardline.operators.alignment import get_index_dates
from wardline.schemas import STAYS
from wardline.settings import DEFAULT_AS_OF
from wardline.sources.warehouse import Warehouse
from wardline.streaming.runner import LiveTable, format_batch_label


class LiveCensus(LiveTable):
    """Daily counts of cohort patients in hospital, admitted and discharged.

    Stateful deduplication by patient, date and measure prevents duplicate or overlapping stays
    from being counted twice. Each micro-batch upserts only the dates whose counts changed. A
    discharge on `as_of` marks an open stay and is not counted as a discharge.
    """

    streamed = (STAYS,)
    key = ("calendar_date",)
    stateful = True
    output_mode = "update"

    def __init__(self, warehouse: Warehouse, path: str, as_of: date = DEFAULT_AS_OF):
        super().__init__(warehouse, path)
        self.as_of = as_of

    def batches(self, sources: Warehouse) -> DataFrame:
        day = col("calendar_date")
        measures = {
            "in_hospital": lit(True),
            "n_admitted": day == col("stay_start"),
            "n_discharged": (day == col("discharge_date")) & (day != self.as_of),
        }
        matched_measures = array(*(when(cond, name) for name, cond in measures.items()))
        return (
            sources.stays.withColumnRenamed("admission_date", "stay_start")
            # Deduplicate first so that only a patient's distinct stay dates reach the cohort join.
            .dropDuplicates()
            .transform(
                lookup_join, get_index_dates(self.warehouse.cohort), "patient_num"
            )
            .where(col("stay_start") >= col("admission_date"))
            .transform(self.warehouse.calendar.expand, "stay_start", "discharge_date")
            .select("patient_num", day, explode(matched_measures).alias("measure"))
            .where(isnotnull("measure"))
            .dropDuplicates()
            .groupBy(day)
            .agg(*(count_if(col("measure") == name).alias(name) for name in measures))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, format_batch_label(batch_id))
