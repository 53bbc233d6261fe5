"""Helpers for running NumPy functions in Spark tasks on size-bounded blocks of rows."""

from __future__ import annotations

import io
import threading
import typing
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardline.llm.arrays import group_offsets, slices_by_weight
from wardline.llm.texts import TextBatch
from wardline.storage import files
from wardline.storage.scratch import get_scratch_root

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Target number of text bytes per block. A larger text is processed as its own block.
BLOCK_BYTES = 1 << 20

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parents[1]
        # If loaded from an archive, the library was already distributed with --py-files.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for source in package_dir.rglob("*.py"):
                    archive.writestr(
                        str(source.relative_to(package_dir.parent)), source.read_bytes()
                    )
            zip_path = f"{files.create_temp_dir(spark, get_scratch_root(spark))}/{package_dir.name}-tasks.zip"
            files.write_bytes(spark, zip_path, buffer.getvalue())
            sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema: str,
    text_column: Column | str,
    *extra_columns: Column | str,
) -> Column:
    """Apply `func(texts, *extra_columns)` as an Arrow UDF and return a struct column of results.

    Only these columns are sent to Python. The result stays in the same row, so no join is needed.
    """
    spark_schema, arrow_schema = _prepare_udf(spark, schema)

    def process_batches(
        batches: typing.Iterator[pa.Array],
    ) -> typing.Iterator[pa.Array]:
        for batch in batches:
            for block_slice in _block_slices(batch.field(0)):
                texts, *extra_arrays = batch[block_slice].flatten()
                yield to_record_batch(
                    func(TextBatch.of(texts), *extra_arrays), arrow_schema
                ).to_struct_array()

    # The UDF is deterministic, but this flag stops the optimizer from re-evaluating it in filters.
    udf = arrow_udf(process_batches, spark_schema).asNondeterministic()
    return udf(struct(text_column, *extra_columns))


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Flat-map `func` over blocks of rows, split by the byte size of the `sized_by` column."""

    def process_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return chain.from_iterable(map(func, blocks))

    return map_partitions(df, process_blocks, schema, sized_by)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    sized_by: str,
) -> DataFrame:
    """Like `map_blocks`, but `func` iterates over a partition's blocks so it can keep state."""
    spark_schema, arrow_schema = _prepare_udf(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[block_slice]
            for batch in batches
            for block_slice in _block_slices(batch[sized_by])
        )
        yield from (to_record_batch(columns, arrow_schema) for columns in func(blocks))

    return df.mapInArrow(process_batches, spark_schema)


def map_sorted_groups(
    df: DataFrame,
    group_key: str,
    sort_columns: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Flat-map `func` over batches of complete groups, sorted by `group_key` and `sort_columns`.

    This avoids the per-group call overhead of a grouped map. The key must be numeric and non-null,
    and the caller is responsible for bounding group sizes.
    """
    spark_schema, arrow_schema = _prepare_udf(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, group_key):
            yield from (
                to_record_batch(columns, arrow_schema) for columns in func(batch)
            )

    return (
        df.repartition(group_key)
        .sortWithinPartitions(group_key, *sort_columns)
        .mapInArrow(process_batches, spark_schema)
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named columns, ordered and cast to match `schema`."""

    def convert_column(field: pa.Field) -> pa.Array:
        values = columns[field.name]
        if isinstance(values, pa.Array):
            return values.cast(field.type)
        return pa.array(values, field.type)

    return pa.RecordBatch.from_arrays(
        [convert_column(field) for field in schema], schema=schema
    )


def _prepare_udf(spark: SparkSession, schema: str) -> tuple[StructType, pa.Schema]:
    ship_library(spark)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _block_slices(texts: pa.Array) -> Iterator[slice]:
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), BLOCK_BYTES
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], group_key: str
) -> Iterator[pa.RecordBatch]:
    """Yield complete groups, buffering each batch's last group as it may continue in the next."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = int(group_offsets(batch[group_key].to_numpy())[-2])
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending
