"""Stream from landing directories and apply each micro-batch to a stored table exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardline.errors import StorageError
from wardline.schemas import FACTS, InputTable, to_ddl
from wardline.sources.readers import require_non_null
from wardline.sources.warehouse import Warehouse
from wardline.storage import files
from wardline.storage.scratch import materialize, scratch_scope
from wardline.storage.tables import StoredTable

# Limits the micro-batch size, which also bounds the data per patient in each batch.
DEFAULT_BATCH_BYTES = 8 * 1024**3


def read_landing_stream(
    spark: SparkSession,
    input_dir: str,
    table: InputTable,
    id_type: str = "bigint",
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from a directory, using the table's declared schema."""
    columns = {name: table.columns[name] for name in table.required} | {
        "patient_num": id_type
    }
    stream_df = (
        spark.readStream.schema(to_ddl(columns))
        .options(recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes)
        # By default, a file that was written a week before it lands would be ignored.
        .option("maxFileAge", "36500d")
        .parquet(input_dir)
    )
    return require_non_null(stream_df, table)


def format_batch_label(batch_id: int) -> str:
    """Return a micro-batch's commit label, used to skip replays after a failure."""
    return f"batch-{batch_id}"


class LiveTable(ABC):
    """Base class for tables updated from `streamed` inputs. The warehouse supplies static ones."""

    streamed: ClassVar[tuple[InputTable, ...]] = (FACTS,)
    key: ClassVar[tuple[str, ...]] = ()
    # Whether `batches` uses Spark's state store, and the output mode it requires.
    stateful: ClassVar[bool] = False
    output_mode: ClassVar[str] = "append"

    def __init__(self, warehouse: Warehouse, path: str):
        self.warehouse = warehouse
        self.table = StoredTable(warehouse.spark, path, self.key)

    def batches(self, sources: Warehouse) -> DataFrame:
        """Build the stream for `store`. Streamed tables in `sources` are streaming DataFrames."""
        return sources.facts

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the table, skipping it if already applied."""

    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""
        return self.table.read()

    def follow(self, landing_dir: str, every: str | None = None) -> StreamingQuery:
        """Start a streaming query on the Parquet files under `<landing_dir>/<table>`."""
        spark = self.warehouse.spark
        id_type = self.warehouse.id_type
        streams = {
            table.name: read_landing_stream(
                spark, f"{landing_dir}/{table.name}", table, id_type
            )
            for table in self.streamed
        }
        return self.start(every, **streams)

    def start(self, every: str | None = None, **streams: DataFrame) -> StreamingQuery:
        """Start a streaming query on the given streams.

        `every` is a trigger interval such as '5 minutes'. If omitted, the query processes all
        available data and then stops.
        """
        checkpoint = f"{self.table.path}/checkpoint"
        if self.table.exists() and not files.exists(self.table.spark, checkpoint):
            raise StorageError(
                f"{self.table.path} has rows but no checkpoint to continue from"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.batches(self.warehouse.with_tables(**streams))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(self._apply)
            .start()
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch, materializing it first if the query is stateful.

        Spark commits its state while computing a batch, so even replayed batches must be computed.
        """
        with scratch_scope(self.warehouse.spark):
            self.store(materialize(batch_df) if self.stateful else batch_df, batch_id)
