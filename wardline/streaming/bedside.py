"""Each cohort patient's latest labs and ventilation episodes, updated as facts arrive.

Both results are mergeable aggregates, so arrival order does not matter. Each micro-batch appends a
partial result without reading existing results, so its cost depends only on its own size. Partial
results are merged on read and during compaction.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    desc,
    flatten,
    isnotnull,
    lit,
    make_dt_interval,
    row_number,
    size,
    when,
)

from wardline.functions.columns import VALUE_TYPE
from wardline.functions.intervals import number_runs
from wardline.functions.joins import lookup_join, bloom_prefilter
from wardline.functions.sizing import fits_broadcast
from wardline.operators import concepts
from wardline.operators.alignment import aggregate_by_day, get_index_dates
from wardline.sources.warehouse import Warehouse
from wardline.storage.scratch import materialize
from wardline.streaming.runner import LiveTable, format_batch_label

PATIENT_TEST_KEYS = ("patient_num", "loinc")
# Maximum wall-clock gap between consecutive ventilation records in the same episode.
MAX_GAP_HOURS = 48


class LiveLatestLabs(LiveTable):
    """The two latest results per patient and lab test. Timestamp ties use the highest value."""

    def __init__(self, warehouse: Warehouse, path: str):
        super().__init__(warehouse, path)
        self.table = replace(self.table, fold=_merge_latest_two_results)

    def batches(self, sources: Warehouse) -> DataFrame:
        return concepts.lab_readings(sources.facts, sources.lab_map).select(
            *PATIENT_TEST_KEYS,
            col("start_date").alias("time"),
            col("reading").cast(VALUE_TYPE).alias("value"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            latest_labs(batch_df, self.warehouse.cohort), format_batch_label(batch_id)
        )


def latest_labs(results: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return the two latest results for each cohort patient and lab test.

    If the cohort is too large to broadcast, aggregate to one row per patient and test before
    joining.
    """
    patients = cohort.select("patient_num")
    if fits_broadcast(patients):
        return _get_latest_two_results(
            lookup_join(results, patients, "patient_num", "left_semi")
        )
    latest_df = materialize(
        _get_latest_two_results(bloom_prefilter(results, patients, ["patient_num"]))
    )
    return lookup_join(latest_df, patients, "patient_num", "left_semi")


def _get_latest_two_results(results: DataFrame) -> DataFrame:
    """Return one row per patient and test with its latest and previous results.

    Spark pushes the rank limit below the shuffle, so no task receives a full history.
    """
    recency_window = Window.partitionBy(*PATIENT_TEST_KEYS).orderBy(desc("time"))
    agg_exprs = [
        F.max(when(col("rank") == rank, col(field))).alias(f"{prefix}_{field}")
        for rank, prefix in ((1, "latest"), (2, "previous"))
        for field in ("time", "value")
    ]
    return (
        results.groupBy(*PATIENT_TEST_KEYS, "time")
        .agg(F.max("value").alias("value"))
        .withColumn("rank", row_number().over(recency_window))
        .where(col("rank") <= 2)
        .groupBy(*PATIENT_TEST_KEYS)
        .agg(*agg_exprs)
    )


def _merge_latest_two_results(rows: DataFrame) -> DataFrame:
    unpivot = "stack(2, latest_time, latest_value, previous_time, previous_value) AS (time, value)"
    results = rows.repartition(*PATIENT_TEST_KEYS).selectExpr(
        *PATIENT_TEST_KEYS, unpivot
    )
    return _get_latest_two_results(results.where(isnotnull("time")))


class LiveVentilationEpisodes(LiveTable):
    """Intubation and ventilation episodes since admission. Late data may merge two episodes."""

    def __init__(self, warehouse: Warehouse, path: str):
        super().__init__(warehouse, path)
        self.table = replace(self.table, fold=_merge_periods_into_episodes)

    def batches(self, sources: Warehouse) -> DataFrame:
        return concepts.match_concepts(
            sources.facts, concepts.ventilation(self.warehouse.site)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Same-day records are always within MAX_GAP_HOURS, so only the first and last are needed.
        first_time = F.min("start_date")
        last_time = F.max("start_date")
        daily_df = aggregate_by_day(
            batch_df,
            get_index_dates(self.warehouse.cohort),
            by=[],
            first_day=0,
            measures=[first_time.alias("first_time"), last_time.alias("last_time")],
        ).withColumn("dates", array("fact_date"))
        self.table.append(
            _merge_periods_into_episodes(daily_df), format_batch_label(batch_id)
        )

    def read(self) -> DataFrame:
        episodes = self.table.read()
        return episodes.withColumn("n_days", size("dates").cast("bigint")).drop("dates")


def _merge_periods_into_episodes(periods: DataFrame) -> DataFrame:
    max_gap = make_dt_interval(hours=lit(MAX_GAP_HOURS))
    return (
        number_runs(
            periods, ["patient_num"], "first_time", "last_time", max_gap, "episode"
        )
        .groupBy("patient_num", "episode")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            array_distinct(flatten(collect_list("dates"))).alias("dates"),
        )
        .drop("episode")
    )
