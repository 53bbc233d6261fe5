"""The observations table, updated incrementally as facts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.incremental.observations import ObservationStore
from wardline.operators.drafts import build_concept_rules
from wardline.operators.study_ids import add_site_id
from wardline.sources.warehouse import Warehouse
from wardline.streaming.runner import LiveTable


class LiveObservations(LiveTable):
    """Merges each micro-batch of facts as a numbered load. The stored table is the only state."""

    def __init__(self, warehouse: Warehouse, path: str):
        super().__init__(warehouse, path)
        self.rules = build_concept_rules(warehouse)
        self.observations = ObservationStore(warehouse.spark, path)
        self.table = self.observations.table

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.observations.merge(batch_df, batch_id, self.warehouse.cohort, self.rules)

    def read(self) -> DataFrame:
        df = self.observations.read().drop("first_load", "last_load")
        return add_site_id(df, self.warehouse.site.siteid)
