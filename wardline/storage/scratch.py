"""Materialize intermediate results in the checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardline.errors import StorageError
from wardline.functions.frames import run_concurrently
from wardline.functions.sizing import stored_bytes
from wardline.storage import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_scope_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The library's part of the shared folder that the cluster names in `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise StorageError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardline-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/wardline"


def create_scratch_dir(spark: SparkSession) -> str:
    """Return a new shared path, deleted when the active `scratch_scope` or application exits."""
    scope_dir = _scratch_scope_dir.get()
    return (
        files.generate_unique_path(scope_dir)
        if scope_dir
        else files.create_temp_dir(spark, get_scratch_root(spark))
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data that this thread materialized inside the block.

    This prevents a streaming query from filling the disk.
    """
    with files.working_folder(spark, get_scratch_root(spark)) as scope_dir:
        token = _scratch_scope_dir.set(scope_dir)
        try:
            yield
        finally:
            _scratch_scope_dir.reset(token)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage, or to a new persistent `path`, and read it back.

    This truncates the lineage, gives all downstream readers the same rows, and provides the
    planner with accurate size statistics.
    """
    return _write_and_read_parquet(
        rows, path or f"{create_scratch_dir(rows.sparkSession)}/rows"
    )


def materialize_if_size_unknown(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame if any of its sources, such as a database, lacks size statistics."""
    return materialize(rows) if stored_bytes(rows) is None else rows


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized DataFrame and delete its files when the block exits."""
    with files.working_folder(
        rows.sparkSession, get_scratch_root(rows.sparkSession)
    ) as path:
        yield _write_and_read_parquet(rows, path)


def materialize_all(
    dfs: Mapping[str, DataFrame], paths: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Materialize independent DataFrames concurrently, writing to `paths` where provided."""
    spark, paths = next(iter(dfs.values())).sparkSession, paths or {}
    return run_concurrently(
        spark, lambda name: materialize(dfs[name], paths.get(name)), dfs
    )


def _write_and_read_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
