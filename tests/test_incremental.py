import re
from datetime import date

import pytest
from pyspark.sql.functions import day

from tests.support import assert_frames_equal, make_input_df, rows_as_strings, tuples
from tests.warehouses import SMALL_TABLES, SMALL_AS_OF
from wardline.errors import IntegrityError
from wardline.functions.calendar import Calendar
from wardline.incremental.corrections import FactStore
from wardline.incremental.course import CourseStore
from wardline.incremental.observations import ObservationStore
from wardline.incremental.study_ids import MappingStore
from wardline.operators.drafts import (
    build_course,
    build_observations,
    build_concept_rules,
)
from wardline.storage import files
from wardline.storage.tables import StoredTable


def test_incremental_merges_match_full_extract(spark, small, tmp_path):
    late_facts = [
        (1, "LAB:2", "2020-04-04 18:00:00", 10),
        (1, "D9:250.01", "2019-04-04"),
    ]
    loads = [SMALL_TABLES["facts"], [], late_facts]
    for load_no in (0, 1, 2, 2, 0):
        facts = make_input_df(spark, "facts", loads[load_no])
        ObservationStore(spark, str(tmp_path)).merge(
            facts, load_no, small.cohort, build_concept_rules(small)
        )

    stored_df = ObservationStore(spark, str(tmp_path)).read()
    full_warehouse = small.with_tables(
        facts=make_input_df(spark, "facts", SMALL_TABLES["facts"] + late_facts)
    )
    assert_frames_equal(
        stored_df.drop("first_load", "last_load"), build_observations(full_warehouse)
    )
    assert rows_as_strings(stored_df.where("last_load > 0")) == [
        "1,-365,DIAG-ICD9,250,-999.00000,0,2",
        "1,1,LAB-LOINC,1988-5,11.66667,0,2",
    ]
    assert spark.read.parquet(f"{tmp_path}/data/commit_no=2").count() == 2


def test_course_store_appends_new_days_and_backfills_new_patients(
    spark, small, tmp_path
):
    store = CourseStore(spark, str(tmp_path))
    initial_cohort = small.cohort.where("patient_num = 1")
    store.extend(initial_cohort, small.stays, Calendar.through(date(2020, 3, 1)), 0)
    store.extend(initial_cohort, small.stays, Calendar.through(date(2020, 4, 7)), 1)
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    for run_no in (2, 2, 3):
        store.extend(small.cohort, small.stays, Calendar.through(SMALL_AS_OF), run_no)

    assert_frames_equal(store.read().drop("run_no"), build_course(small))
    appended_counts = store.read().groupBy("run_no", "patient_num").count()
    assert tuples(appended_counts) == [(1, 1, 5), (2, 1, 3), (2, 2, 5), (2, 10, 3)]
    assert {path: path.stat().st_mtime_ns for path in mtimes_before} == mtimes_before


def test_patient_rejoining_cohort_has_no_duplicate_days(spark, small, tmp_path):
    store = CourseStore(spark, str(tmp_path))
    cohorts = {
        7: small.cohort,
        8: small.cohort.where("patient_num <> 1"),
        10: small.cohort,
    }
    for last_day, cohort in cohorts.items():
        store.extend(
            cohort, small.stays, Calendar.through(date(2020, 4, last_day)), last_day
        )
    assert_frames_equal(store.read().drop("run_no"), build_course(small))


def test_existing_patients_keep_their_study_ids(spark, tmp_path):
    def make_patients_df(start, end):
        return spark.range(start, end).toDF("patient_num")

    store = MappingStore(spark, str(tmp_path))
    store.extend(make_patients_df(0, 40), 1)
    initial_mapping = tuples(store.read())
    for _ in range(2):
        store.extend(make_patients_df(10, 100), 2)
    with pytest.raises(IntegrityError):
        store.extend(make_patients_df(100, 101).union(make_patients_df(100, 101)), 3)

    extended_mapping = tuples(store.read())
    assert extended_mapping[:40] == initial_mapping
    assert sorted(study_num for _, study_num, _ in initial_mapping) == list(
        range(1, 41)
    )
    assert sorted(row[1:] for row in extended_mapping[40:]) == [
        (study_num, 2) for study_num in range(41, 101)
    ]


def make_fact_versions(spark, *rows):
    dst_gap_timestamp = "2020-03-08 02:30:00"
    facts = [
        (1, code, dst_gap_timestamp, value, None, None, None, import_date)
        for code, value, import_date in rows
    ]
    return make_input_df(spark, "facts", facts)


def current(store):
    return rows_as_strings(
        store.read().select("concept_cd", "nval_num", day("import_date"), "n_versions")
    )


def test_merge_keeps_latest_version_regardless_of_load_order(spark, tmp_path):
    store = FactStore(spark, str(tmp_path))
    first_load = [
        ("A", 1, None),
        ("A", 2, "2021-01-02"),
        ("B", 9, "2021-01-05"),
        ("C", None, None),
    ]
    second_load = [
        ("A", 1, None),
        ("A", None, "2021-01-03"),
        ("B", 1, "2021-01-04"),
        ("C", -1, None),
    ]
    second_load += [
        ("D", 1, "2021-01-06"),
        ("D", 2, "2021-01-06"),
        ("D", 2, "2021-01-06"),
    ]
    for label, rows in [
        ("first", first_load),
        ("second", second_load),
        ("second, resent", second_load),
    ]:
        store.merge(make_fact_versions(spark, *rows), label)
    assert current(store) == [
        "A,,3,3",
        "B,9.00000,5,2",
        "C,-1.00000,,1",
        "D,2.00000,6,1",
    ]


def test_merge_can_be_retried_after_upsert_failure(spark, tmp_path, monkeypatch):
    def raise_timeout(*_):
        raise TimeoutError

    store = FactStore(spark, str(tmp_path))
    store.merge(make_fact_versions(spark, ("A", 1, "2021-01-01")), "first")
    correction = make_fact_versions(spark, ("A", 2, "2021-01-02"))
    with monkeypatch.context() as patch, pytest.raises(TimeoutError):
        patch.setattr(StoredTable, "upsert", raise_timeout)
        store.merge(correction, "second")
    assert current(store) == ["A,1.00000,1,1"]

    store.merge(correction, "second")
    assert current(store) == ["A,2.00000,2,2"]


@pytest.mark.parametrize("table", ["outdated", "current"])
def test_merge_can_be_retried_after_either_commit_fails(
    spark, tmp_path, monkeypatch, table
):
    original_write_text = files.write_text

    def fail_on_commit_marker(session, path, *text):
        if f"/{table}/commits/" in path:
            raise TimeoutError
        original_write_text(session, path, *text)

    store = FactStore(spark, str(tmp_path))
    store.merge(make_fact_versions(spark, ("A", 1, "2021-01-01")), "first")
    correction = make_fact_versions(spark, ("A", 2, "2021-01-02"))
    with monkeypatch.context() as patch, pytest.raises(TimeoutError):
        patch.setattr(files, "write_text", fail_on_commit_marker)
        store.merge(correction, "second")
    assert current(store) == ["A,1.00000,1,1"]

    store.merge(correction, "second")
    store.merge(make_fact_versions(spark, ("A", 3, "2021-01-03")), "third")
    assert current(store) == ["A,3.00000,3,3"]


def test_merge_shuffles_incoming_load_once(spark, small, tmp_path, written_plans):
    FactStore(spark, str(tmp_path)).merge(small.facts, "first")
    (load_plan,) = [
        plan for plan in written_plans if "facts.parquet" in plan and "nval_" in plan
    ]
    assert "month_start" in load_plan
    assert len(re.findall(r"\) Exchange", load_plan)) == 1
