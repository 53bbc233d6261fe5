"""Maintain the latest version of each fact as facts are resent and corrected."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, lead, lit, struct

from wardline.functions.columns import month_of
from wardline.functions.frames import union_all
from wardline.functions.joins import lookup_join
from wardline.functions.sizing import PARQUET_COMPRESSION, partitions_for_growth
from wardline.schemas import MONTH_COLUMN
from wardline.sources.readers import require_columns
from wardline.storage.scratch import materialized
from wardline.storage.tables import StoredTable

FACT_KEY = ["patient_num", "concept_cd", "start_date"]


class FactStore:
    """Facts deduplicated by patient, code and time, keeping the latest `import_date`.

    Ties are broken by the highest `nval_num`; nulls sort lowest in both columns. The import dates
    of superseded versions (about 1% of rows) are kept in a history table. This keeps `n_versions`
    exact however often a version is resent, without storing an unbounded list per fact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.current = StoredTable(
            spark,
            f"{path}/current",
            FACT_KEY,
            partition_by=MONTH_COLUMN,
            ranged_upserts=True,
        )
        self.outdated = StoredTable(spark, f"{path}/outdated", FACT_KEY)

    def merge(self, facts: DataFrame, label: str) -> None:
        """Upsert a load of facts. Merging the same load again is a no-op."""
        if self.current.has_applied(label):
            return
        require_columns(facts, "facts", ["import_date"])
        month = month_of("start_date").alias(MONTH_COLUMN)
        updates = facts.select(*FACT_KEY, "nval_num", "import_date", month)
        with ExitStack() as stack:

            def stage(df: DataFrame) -> DataFrame:
                return stack.enter_context(materialized(df))

            existing = [
                t.rows_for(updates) for t in (self.current, self.outdated) if t.exists()
            ]
            versions = (
                union_all([updates, stage(union_all(existing))])
                if existing
                else updates
            )

            # Write the history table first: duplicates appended by a retry are only counted once.
            def append_history(upserted: DataFrame) -> None:
                self.outdated.append(
                    _get_superseded_versions(
                        versions, stage(upserted.where("n_versions > 1"))
                    )
                )

            latest = _get_latest_versions(versions).select("*", month)
            self.current.upsert(latest, label, append_history)

    def read(self) -> DataFrame:
        """Return the current facts, each with its count of distinct import dates."""
        return self.current.read().drop(MONTH_COLUMN)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each fact, range-partitioned by time.

    A single shuffle both co-locates a fact's versions and clusters the rows for monthly files.
    """
    partition_cols = ["start_date", "patient_num", "concept_cd"]
    version_window = Window.partitionBy(*partition_cols).orderBy("import_date")
    running_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        versions.repartitionByRange(
            partitions_for_growth(versions, PARQUET_COMPRESSION), *partition_cols
        )
        .select(
            *FACT_KEY,
            F.max(struct("import_date", "nval_num"))
            .over(running_window)
            .alias("latest"),
            dense_rank().over(version_window).cast("bigint").alias("n_versions"),
            lead(lit(False), 1, True).over(version_window).alias("is_last"),
        )
        .where("is_last")
        .select(*FACT_KEY, "latest.nval_num", "latest.import_date", "n_versions")
    )


def _get_superseded_versions(versions: DataFrame, latest: DataFrame) -> DataFrame:
    latest_imports = latest.select(*FACT_KEY, col("import_date").alias("latest_import"))
    return (
        lookup_join(versions, latest_imports, FACT_KEY)
        .where(~col("import_date").eqNullSafe(col("latest_import")))
        .select(*FACT_KEY, "import_date")
        .distinct()
    )
