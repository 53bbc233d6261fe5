"""Incrementally merge new loads of facts into the observations table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wardline.functions.columns import month_of
from wardline.operators.concepts import Rule
from wardline.operators.observations import (
    OBSERVATION_KEY,
    aggregate_observations,
    compute_observation_value,
)
from wardline.schemas import MONTH_COLUMN
from wardline.storage.tables import StoredTable


class ObservationStore:
    """Observations stored as sums and counts, so daily means stay exact with late-arriving data.

    A merge reads only the affected month partitions and writes only the changed rows. Earlier
    loads are not reprocessed, so changing the cohort or the mappings requires a new store.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark, path, OBSERVATION_KEY, partition_by=MONTH_COLUMN
        )

    def merge(
        self, facts: DataFrame, load_no: int, cohort: DataFrame, rules: Sequence[Rule]
    ) -> None:
        """Merge one load of facts, skipping it if `load_no` has already been applied."""
        totals = aggregate_observations(facts, cohort, rules).select(
            *OBSERVATION_KEY,
            month_of("fact_date").alias(MONTH_COLUMN),
            "reading_total",
            "n_readings",
            lit(load_no).alias("first_load"),
            lit(load_no).alias("last_load"),
        )
        self.table.merge(totals, _aggregate_totals, f"load-{load_no}")

    def read(self) -> DataFrame:
        """Return the observations, each with the first and last load that contributed to it."""
        totals = self.table.read()
        return totals.select(
            *OBSERVATION_KEY, compute_observation_value(), "first_load", "last_load"
        )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*OBSERVATION_KEY, MONTH_COLUMN).agg(
        F.sum("reading_total").alias("reading_total"),
        F.sum("n_readings").alias("n_readings"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )
