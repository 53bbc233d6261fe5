"""A mapping from patients to study IDs that is stable across releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardline.operators.study_ids import random_study_ids, require_one_to_one
from wardline.storage.scratch import materialize
from wardline.storage.tables import StoredTable


class MappingStore:
    """Append-only store of study IDs, so that recipients can link records across releases."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path)

    def extend(
        self, patients: DataFrame, release: int, secret: str | None = None
    ) -> None:
        """Assign the next available study IDs to unmapped patients, in random order.

        Nothing is written if there are no new patients or the result would not be one-to-one.
        """
        existing, n_assigned = None, 0
        if self.table.exists():
            existing = self.read()
            patients = patients.join(existing, "patient_num", "left_anti")
            if patients.isEmpty():
                return
            n_assigned = existing.count()
        new_ids = random_study_ids(patients, secret, after=n_assigned)
        new_mappings = materialize(new_ids.withColumn("first_release", lit(release)))
        require_one_to_one(
            new_mappings if existing is None else existing.unionByName(new_mappings)
        )
        self.table.append(new_mappings)

    def read(self) -> DataFrame:
        """Return the mapping, with the `first_release` that included each patient."""
        return self.table.read()

    def as_crosswalk(self) -> DataFrame:
        """Return the mapping in the crosswalk schema, to supply the IDs for an extraction."""
        return self.read().select(
            col("patient_num").cast("string").alias("patient_ide"),
            col("study_num").alias("patient_num"),
        )
