"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from wardline.errors import StorageError
from wardline.functions.frames import checksum


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and no trailing slash."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a checksum of the names, sizes and modification times of files at or under a path."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return checksum({"files": files_df.drop("content")})


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it exists.

    Creating an empty file is atomic on all file systems.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small UTF-8 file with the same guarantees as `write_bytes`."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise StorageError(f"could not move {source} to {target}")


def generate_unique_path(parent: str, prefix: str = "") -> str:
    """Return a unique path under `parent`."""
    return f"{parent}/{prefix}{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a directory under `parent` that is deleted when the Spark application exits."""
    folder = generate_unique_path(parent)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def attempt_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique output path under `parent` and delete it if the block raises."""
    folder = generate_unique_path(parent, "attempt=")
    try:
        yield folder
    except Exception:
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)
        raise


@contextmanager
def working_folder(spark: SparkSession, parent: str, prefix: str = "") -> Iterator[str]:
    """Yield a unique temporary path under `parent` and delete it when the block exits."""
    folder = generate_unique_path(parent, prefix)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)
