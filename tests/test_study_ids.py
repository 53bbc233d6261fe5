import numpy as np
import pytest

from tests.support import make_input_df, physical_plan, rows_as_strings, tuples
from wardline.errors import IntegrityError, UnmappedPatientError
from wardline.functions.frames import local_frame
from wardline.operators import jobs
from wardline.operators.study_ids import (
    crosswalk_study_ids,
    random_study_ids,
    replace_patient_ids,
    require_one_to_one,
)

# Dummy secret for tests only.
SECRET = "not a real secret"
N_PATIENTS = 3000


@pytest.fixture(scope="module")
def patients(spark):
    return spark.range(N_PATIENTS).toDF("patient_num")


def make_mapping_df(spark, pairs):
    return local_frame(spark, pairs, "patient_num bigint, study_num bigint")


def test_random_study_ids_are_contiguous_uncorrelated_and_stable_across_reads(patients):
    mapping_df = random_study_ids(patients)
    pairs = tuples(mapping_df)
    assert sorted(study_num for _, study_num in pairs) == list(range(1, N_PATIENTS + 1))
    assert abs(np.corrcoef(np.array(pairs).T)[0, 1]) < 5 / N_PATIENTS**0.5
    assert tuples(mapping_df.repartition(3)) == pairs
    assert tuples(random_study_ids(patients)) != pairs


def test_secret_makes_study_ids_deterministic_regardless_of_row_order(patients):
    pairs = tuples(random_study_ids(patients, SECRET))
    assert tuples(random_study_ids(patients.repartition(5), SECRET)) == pairs
    assert tuples(random_study_ids(patients, SECRET + "!")) != pairs


def test_secret_and_hash_key_do_not_leak_into_query_plan(patients):
    plan = physical_plan(random_study_ids(patients, SECRET))
    assert SECRET not in plan
    assert "hash-key-" not in plan


def test_only_patients_with_stays_get_study_ids(spark, small_dir):
    site_ids, patient_nums, study_nums = zip(
        *tuples(jobs.random_study_ids(spark, small_dir)), strict=True
    )
    assert (set(site_ids), patient_nums, sorted(study_nums)) == (
        {"SITE_A"},
        (1, 2, 10),
        [1, 2, 3],
    )


def test_crosswalk_entries_must_be_exact_and_one_to_one(spark):
    entries = [
        ("1", "A", 11),
        ("1", "B", 11),
        ("02", "A", 12),
        ("2 ", "A", 12),
        ("3", "A", 13),
    ]
    entries += [("3", "A", 14), ("4", "A", 14), ("5", "A", 15), ("99", "A", 15)]
    patients = spark.range(1, 6).toDF("patient_num")
    assert rows_as_strings(
        crosswalk_study_ids(patients, make_input_df(spark, "crosswalk", entries))
    ) == [
        "1,11,1,ok",
        "2,,0,missing",
        "3,,2,ambiguous",
        "4,,1,shared",
        "5,15,1,ok",
    ]


@pytest.mark.parametrize(
    "pairs", [[(1, 5), (1, 6)], [(1, 5), (2, 5)], [(1, 5), (1, 5)], [(1, None)]]
)
def test_rejects_mapping_that_is_not_one_to_one(spark, pairs):
    with pytest.raises(IntegrityError, match="one-to-one"):
        require_one_to_one(make_mapping_df(spark, pairs))


def test_ids_are_replaced_once_and_unmapped_patients_are_withheld_or_rejected(spark):
    rows = [("a", 1), ("b", 2), ("c", 3), ("d", 3)]
    tables = {"notes": local_frame(spark, rows, "note string, patient_num bigint")}
    mapping_df = make_mapping_df(spark, [(1, 2), (2, 3)])

    pseudonymized_tables, withheld_df = replace_patient_ids(
        tables, mapping_df, "withhold"
    )
    assert tuples(pseudonymized_tables["notes"]) == [("a", 2), ("b", 3)]
    assert tuples(withheld_df) == [(3, "no_stay", "notes", 2)]
    with pytest.raises(UnmappedPatientError, match="1 patient"):
        replace_patient_ids(tables, mapping_df)
