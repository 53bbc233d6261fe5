"""Streaming tests covering late and duplicate rows, restarts, and replay of a committed batch."""

import os
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_frames_equal, make_input_df, rows_as_strings
from tests.warehouses import SMALL_TABLES, SMALL_AS_OF, arrow_table
from wardline.errors import StorageError
from wardline.operators.drafts import build_observations
from wardline.operators.study_ids import add_site_id
from wardline.sources.warehouse import Warehouse
from wardline.storage.tables import StoredTable
from wardline.streaming.bedside import LiveLatestLabs, LiveVentilationEpisodes
from wardline.streaming.census import LiveCensus
from wardline.streaming.observations import LiveObservations
from wardline.streaming.surveillance import LiveCandidates, LivePositiveTests

SECONDS_PER_YEAR = 365 * 86_400


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a helper that streams two files per source, the second backdated by a year.

    The first run fails right after its first table commit, forcing a replay on restart.
    """
    original_commit = StoredTable._commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise ConnectionError("lost before the checkpoint was written")

    def run_with_restart(stream, **batches_by_source):
        def write_batch(batch_index):
            for name, batches in batches_by_source.items():
                file = tmp_path / name / f"{batch_index}.parquet"
                file.parent.mkdir(exist_ok=True)
                pq.write_table(arrow_table(name, batches[batch_index]), file)
                mtime = file.stat().st_mtime - batch_index * SECONDS_PER_YEAR
                os.utime(file, (mtime, mtime))

        write_batch(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(StoredTable, "_commit", commit_then_fail)
            stream.follow(str(tmp_path)).awaitTermination()
        write_batch(1)
        stream.follow(str(tmp_path)).awaitTermination()

    return run_with_restart


@pytest.fixture
def path(tmp_path):
    return f"{tmp_path}/live"


def test_observations(small, feed, path):
    stream = LiveObservations(small, path)
    batches = SMALL_TABLES["facts"][::2], SMALL_TABLES["facts"][1::2]
    feed(stream, facts=batches)
    assert_frames_equal(stream.read(), add_site_id(build_observations(small), "SITE_A"))


def test_census(small, feed, path):
    stream = LiveCensus(small, path, SMALL_AS_OF)
    ignored_stays = [(99, "2020-04-01", "2020-04-09"), (1, "2020-04-07", "2020-04-06")]
    feed(
        stream,
        stays=(SMALL_TABLES["stays"][2:4], SMALL_TABLES["stays"] + ignored_stays),
    )
    assert rows_as_strings(stream.read()) == [
        "2020-04-03,1,1,0",
        "2020-04-04,1,0,0",
        "2020-04-05,1,0,1",
        "2020-04-06,1,1,0",
        "2020-04-07,1,1,0",
        "2020-04-08,3,2,2",
        "2020-04-09,1,0,0",
        "2020-04-10,1,0,0",
    ]


def test_late_arriving_result_updates_first_positive_date(small, feed, path):
    def make_positive_tests(*rows):
        return [(patient, "TEST:POS", f"2020-04-{time}") for patient, time in rows]

    stream = LivePositiveTests(small, path)
    initial_rows = make_positive_tests((1, "05 08:00"), (2, "05 09:00"))
    late_rows = make_positive_tests(
        (1, "05 08:00"), (1, "05 20:00"), (1, "02 08:00"), (2, "07 09:00")
    )
    feed(stream, facts=(initial_rows, late_rows + SMALL_TABLES["facts"]))
    assert rows_as_strings(stream.read()) == [
        "2020-04-02,1,1,1",
        "2020-04-05,3,2,1",
        "2020-04-07,1,1,0",
    ]


def test_candidate_join_handles_either_arrival_order(small, feed, path):
    stream = LiveCandidates(small, path)
    early_test = (1, "TEST:POS", "2020-04-10 23:00")
    late_test = (2, "TEST:POS", "2020-04-10 01:00")
    visit_dates = {1: "2020-04-02", 2: "2020-04-03", 3: "2020-04-24", 4: "2020-04-25"}
    early_visit = (5, 2, "I", "2020-04-10")
    late_visits = [(visit_id, 1, "I", day) for visit_id, day in visit_dates.items()] + [
        (6, 1, "O", "2020-04-10")
    ]
    feed(
        stream,
        facts=([early_test], [early_test, late_test, late_test]),
        visits=([early_visit], [early_visit, *late_visits]),
    )
    assert rows_as_strings(stream.read()) == [
        "2,2020-04-10 23:00:00,1,2020-04-03,-7",
        "3,2020-04-10 23:00:00,1,2020-04-24,14",
        "5,2020-04-10 01:00:00,2,2020-04-10,0",
    ]


def test_latest_labs_out_of_order(small, feed, path):
    stream = LiveLatestLabs(small, path)
    initial_rows = [(1, "LAB:2", "2020-04-09", 9), (1, "LAB:2", "2019-01-01", 1)]
    initial_rows += [(2, "LAB:2", "2010-01-01", 4), (99, "LAB:2", "2020-04-09", 9)]
    late_rows = [
        (1, "LAB:1", "2020-04-09", 1),
        (1, "LAB:2", "2020-04-05", 5),
        initial_rows[2],
    ]
    late_rows += [(1, "LAB:2", "2020-04-11", -1), (1, "LAB:2", "2020-04-05", 3)]
    feed(stream, facts=(initial_rows, late_rows))
    assert rows_as_strings(stream.read()) == [
        "1,1988-5,2020-04-09 00:00:00,10.00000,2020-04-05 00:00:00,5.00000",
        "2,1988-5,2010-01-01 00:00:00,4.00000,,",
    ]


def test_late_record_merges_episodes_across_dst_transition(spark, small, feed, path):
    def make_ventilation_facts(*times):
        return [(1, "P9:96.71", f"2020-{time}") for time in times]

    cohort = make_input_df(spark, "cohort", [(1, date(2020, 10, 29))])
    stream = LiveVentilationEpisodes(small.with_tables(cohort=cohort), path)
    initial_rows = make_ventilation_facts(
        "10-28 23:59", "10-29 06:00", "11-02 06:00", "11-04 06:00:00.000001"
    )
    late_rows = make_ventilation_facts("10-31 06:00", "10-29 01:00", "11-02 06:00")
    feed(stream, facts=(initial_rows, late_rows))
    assert rows_as_strings(stream.read()) == [
        "1,2020-10-29 01:00:00,2020-11-02 06:00:00,3",
        "1,2020-11-04 06:00:00.000001,2020-11-04 06:00:00.000001,1",
    ]


@pytest.mark.parametrize("kind", [LiveLatestLabs, LiveVentilationEpisodes])
def test_micro_batch_does_not_scan_target_table(small, path, written_plans, kind):
    stream = kind(small, path)
    for batch_id in range(2):
        stream.store(stream.batches(small), batch_id)
    assert len(written_plans) == 2 and not any(path in plan for plan in written_plans)


def test_supports_string_patient_ids(spark, text_ids_dir, tmp_path, path):
    (tmp_path / "facts").mkdir()
    shutil.copy(f"{text_ids_dir}/facts.parquet", tmp_path / "facts")
    stream = LiveVentilationEpisodes(Warehouse.from_folder(spark, text_ids_dir), path)
    stream.follow(str(tmp_path)).awaitTermination()
    assert rows_as_strings(stream.read()) == [
        "MRN-2,2020-04-06 00:00:00,2020-04-07 02:00:00,2"
    ]


def test_resuming_existing_table_without_checkpoint_raises(
    spark, small, tmp_path, path
):
    stream = LiveLatestLabs(small, path)
    stream.table.append(spark.range(1))
    (tmp_path / "facts").mkdir()
    with pytest.raises(StorageError, match="no checkpoint"):
        stream.follow(str(tmp_path))


def test_missing_required_column_fails_stream(small, tmp_path, path):
    (tmp_path / "facts").mkdir()
    invalid_table = arrow_table("facts", SMALL_TABLES["facts"]).rename_columns(
        {"patient_num": "patient_id"}
    )
    pq.write_table(invalid_table, tmp_path / "facts" / "0.parquet")
    with pytest.raises(StreamingQueryException, match="record without patient_num"):
        LiveObservations(small, path).follow(str(tmp_path)).awaitTermination()


def test_running_stream_picks_up_new_files(small, tmp_path, path):
    (tmp_path / "stays").mkdir()
    stream = LiveCensus(small, path, SMALL_AS_OF)
    query = stream.follow(str(tmp_path), every="100 milliseconds")
    try:
        for stay_index, expected_days in ((1, 3), (2, 6)):
            pq.write_table(
                arrow_table("stays", [SMALL_TABLES["stays"][stay_index]]),
                tmp_path / "upload",
            )
            (tmp_path / "upload").rename(tmp_path / "stays" / f"{stay_index}.parquet")
            query.processAllAvailable()
            assert stream.read().count() == expected_days
    finally:
        query.stop()
