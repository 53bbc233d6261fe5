from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from tests.support import physical_plan, session_settings, count_shuffled_rows, tuples
from wardline.errors import StorageError
from wardline.functions.frames import local_frame
from wardline.functions.sizing import BROADCAST_LIMIT_SETTING
from wardline.storage import files
from wardline.storage.scratch import (
    materialize,
    materialized,
    scratch_scope,
    get_scratch_root,
)
from wardline.storage.tables import StoredTable


@pytest.fixture
def rows(spark):
    return lambda *records: local_frame(spark, records, "key int, value bigint")


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), ["key"])


def test_upsert_replaces_all_rows_with_matching_keys(table, rows):
    table.upsert(rows((1, 10), (1, 11), (2, 20)), "a")
    snapshot_df = table.read()
    table.upsert(rows((1, 12), (3, 30), (3, 31)), "b")
    table.upsert(rows((3, 32)), "c")
    table.append(rows((4, 40)))
    assert tuples(table.read()) == [(1, 12), (2, 20), (3, 32), (4, 40)]
    assert tuples(snapshot_df) == [(1, 10), (1, 11), (2, 20)]


def test_merge_is_idempotent_per_label_even_after_compaction(spark, tmp_path, rows):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    table = StoredTable(spark, str(tmp_path), ["key"], compact_after=2)
    for label in ["a", "2020/1.5 é", "2020/1.5 é", "c", "a", "c"]:
        table.merge(rows((1, 1)), sum_by_key, label)
    assert tuples(table.read()) == [(1, 3)]
    assert "Join" not in physical_plan(table.read())
    assert [Path(folder).exists() for folder in table.obsolete_folders()] == [True] * 3


def test_appends_are_compacted_without_rewriting_older_rows(spark, tmp_path, rows):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    table = StoredTable(spark, str(tmp_path), compact_after=2, fold=sum_by_key)
    for batch_id in (1, 2, 3, 3, 4, 5):
        table.append(rows((1, 1)), f"batch-{batch_id}")
        assert tuples(table.read()) == [(1, batch_id)]
    commit_kinds = [commit.kind for commit in table.commits()]
    assert commit_kinds == [
        "snapshot",
        "append",
        "append",
        "bundle",
        "append",
        "append",
        "snapshot",
    ]


def test_replace_can_revert_to_earlier_version(table, rows):
    for label, value in [("a", 1), ("b", 2), ("a", 1), ("a", 9)]:
        table.replace(rows((value, value)), label)
    assert tuples(table.read()) == [(1, 1)]


def test_interrupted_write_leaves_table_unchanged(table, rows, tmp_path):
    table.upsert(rows((1, 10)), "a")
    with pytest.raises(Exception, match="lost executor"):
        table.upsert(
            rows((1, 11)).withColumn("value", raise_error("lost executor")), "b"
        )
    # Simulate orphaned files left by a process that was killed before committing.
    rows((1, 99)).write.parquet(f"{tmp_path}/data/commit_no=1/attempt=killed")

    assert tuples(table.read()) == [(1, 10)]
    table.upsert(rows((1, 11)), "b")
    assert tuples(table.read()) == [(1, 11)]


def test_concurrent_write_conflict_is_detected(table, rows, monkeypatch):
    original_write_text = files.write_text

    def inject_concurrent_write(*args):
        monkeypatch.undo()
        table.upsert(rows((1, 20)), "other")
        original_write_text(*args)

    monkeypatch.setattr(files, "write_text", inject_concurrent_write)
    with pytest.raises(StorageError, match="another job"):
        table.upsert(rows((1, 10)), "own")
    assert tuples(table.read()) == [(1, 20)]


def test_key_lookup_prunes_partitions(spark, tmp_path, rows):
    def make_partitioned_df(*records):
        return rows(*records).withColumn("ten", (col("key") / 10).cast("int"))

    table = StoredTable(spark, str(tmp_path), ["key"], partition_by="ten")
    table.upsert(make_partitioned_df(), "empty")
    assert table.read().columns == ["key", "value", "ten"]
    table.upsert(make_partitioned_df((1, 1), (2, 2), (11, 3)), "a")
    matched_df = table.rows_for(make_partitioned_df((11, 0), (12, 0)))
    assert tuples(matched_df) == [(11, 3, 1)]
    assert "PartitionFilters: [isnotnull(ten" in physical_plan(matched_df)

    table.compact()
    table.upsert(make_partitioned_df((11, 4), (21, 5)), "b")
    assert tuples(table.read()) == [(1, 1, 0), (2, 2, 0), (11, 4, 1), (21, 5, 2)]


@pytest.mark.parametrize("last_step", [400, 2])
def test_sparse_updates_avoid_full_table_shuffle(spark, tmp_path, last_step):
    def make_partitioned_df(keys_df, value):
        return keys_df.selectExpr(
            "id AS key", f"{value} AS value", "int(id div 2000) AS part"
        )

    # Every partition gets a few updates; the last may get more than the filter can handle.
    updated_keys = [*range(0, 38_000, 400), *range(38_000, 40_500, last_step)]
    updates_df = materialize(
        make_partitioned_df(local_frame(spark, zip(updated_keys), "id bigint"), 2)
    )
    table = StoredTable(spark, str(tmp_path), ["key"], partition_by="part")
    table.upsert(make_partitioned_df(spark.range(40_000), 1), "a")
    broadcast_limits = {
        BROADCAST_LIMIT_SETTING: "1024",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, broadcast_limits):
        matched_df = table.rows_for(updates_df)
        table.upsert(updates_df, "b")
        expected_values = dict.fromkeys(range(40_000), 1) | dict.fromkeys(
            updated_keys, 2
        )
        assert tuples(matched_df) == [
            (key, 1, key // 2000) for key in updated_keys if key < 40_000
        ]
        assert tuples(table.read()) == [
            (key, value, key // 2000) for key, value in expected_values.items()
        ]
        assert (
            0 < count_shuffled_rows(matched_df) < 5000
            and 0 < count_shuffled_rows(table.read()) < 5000
        )


def test_reading_unwritten_table_raises(table):
    with pytest.raises(StorageError, match="nothing has been stored"):
        table.read()


def test_materialize_writes_to_shared_scratch_directory(spark, rows):
    materialized_df = materialize(rows((1, 10)))
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert tuples(materialized_df) == [(1, 10)]


def test_materialized_context_deletes_files_on_exit(spark, rows):
    with materialized(rows((1, 10))) as materialized_df:
        scratch_files = materialized_df.inputFiles()
        assert tuples(materialized_df) == [(1, 10)]
    assert scratch_files and not any(
        files.exists(spark, path) for path in scratch_files
    )


def test_scratch_scope_deletes_only_its_own_files(spark, rows):
    existing_df = materialize(rows((1, 10)))
    with scratch_scope(spark):
        scratch_files = materialize(existing_df).inputFiles()
    assert scratch_files and not any(
        files.exists(spark, path) for path in scratch_files
    )
    assert tuples(materialize(existing_df)) == [(1, 10)]


def test_cluster_requires_checkpoint_directory():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_scratch_root(make_cluster_session({"spark.checkpoint.dir": "hdfs:/ck/"}))
        == "hdfs:/ck/wardline"
    )
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_scratch_root(make_cluster_session({}))
