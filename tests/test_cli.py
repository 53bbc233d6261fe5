import shutil

import pytest

from tests.support import read_export_records, tuples
from tests.warehouses import SITE, SMALL_TABLES, write_csv
from wardline.cli import available_jobs, main
from wardline.incremental.corrections import FactStore
from wardline.incremental.course import CourseStore
from wardline.incremental.observations import ObservationStore
from wardline.incremental.study_ids import MappingStore

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(available_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_job_output(spark, small_dir, tmp_path):
    arguments = [
        "--data",
        small_dir,
        "--as-of",
        "2020-04-10",
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(["run", "patient_summary", *arguments]) == 0
    output_df = spark.read.parquet(f"{tmp_path}/out").select(
        "patient_num", "still_in_hospital"
    )
    assert tuples(output_df) == [(1, 1), (2, 0), (10, 1)]


def test_invalid_arguments_log_error_and_return_nonzero_exit_code(small_dir, caplog):
    assert main(["run", "no_such_job", "--data", small_dir]) == 1
    assert (
        main(["run", "daily_labs", "--data", small_dir, "--as-of", "2020-04-10"]) == 1
    )
    assert "there is no job" in caplog.text
    assert "does not depend on as_of" in caplog.text


def test_extract_with_secret_is_reproducible(small_dir, tmp_path):
    # Dummy secret for testing only.
    (tmp_path / "secret").write_text("not a real secret\n")
    command = ["extract", "--data", small_dir, "--output", f"{tmp_path}/out"]
    command += ["--as-of", "2020-04-10", "--secret-file", f"{tmp_path}/secret"]
    exports = []
    for _ in range(2):
        assert main(command) == 0
        exports.append(
            [
                read_export_records(tmp_path / "out" / name)
                for name in ("mapping", "course")
            ]
        )
    assert exports[0] == exports[1]
    patient_days = [tuple(map(int, record.split(",")[:2])) for record in exports[0][1]]
    assert patient_days == sorted(set(patient_days))
    assert len(patient_days) == 16


def test_load_extract_and_pool_end_to_end(spark, small_dir, tmp_path):
    write_csv(tmp_path, "site_config", [{**SITE, "siteid": "LOADED"}])
    for name in ("code_map", "med_map", "lab_map"):
        write_csv(tmp_path, name, SMALL_TABLES[name])
    facts_path = write_csv(tmp_path, "facts", [(1, "MED:3", "2020-04-05")])
    store_args = ["--store", f"{tmp_path}/store"]
    output_dir = f"{tmp_path}/out"

    assert main(["load-maps", "--source", str(tmp_path), *store_args]) == 0
    assert main(["load-facts", "--source", facts_path, *store_args]) == 0
    input_args = ["--data", small_dir, "--as-of", "2020-04-10", *store_args]
    assert (
        main(["extract", "--variant", "crosswalk", "--output", output_dir, *input_args])
        == 0
    )
    assert read_export_records(tmp_path / "out/observations") == [
        "LOADED,2,2,MED-CLASS,CLASS_B,-999"
    ]

    assert main(["pool", output_dir, "--output", f"{tmp_path}/pooled"]) == 0
    pooled = spark.read.parquet(f"{tmp_path}/pooled").select("siteid", "n_patients")
    assert tuples(pooled) == [("ALL", 2), ("LOADED", 2)]


@pytest.mark.parametrize(
    ("result", "store", "n_rows"),
    [
        ("observations", ObservationStore, 12),
        ("facts", FactStore, 26),
        ("course", CourseStore, 16),
    ],
)
def test_update_populates_store(spark, small_dir, tmp_path, result, store, n_rows):
    arguments = ["--data", small_dir, "--state", str(tmp_path), "--number", "1"]
    assert main(["update", result, *arguments]) == 0
    assert store(spark, str(tmp_path)).read().count() == n_rows


def test_extract_uses_study_ids_from_stored_mapping(spark, small_dir, tmp_path):
    data_args = ["--data", small_dir]
    state_dir = f"{tmp_path}/numbers"
    assert (
        main(["update", "mapping", *data_args, "--state", state_dir, "--number", "1"])
        == 0
    )
    extract_args = ["--as-of", "2020-04-10", "--output", str(tmp_path)]
    assert main(["extract", *data_args, *extract_args, "--mapping", state_dir]) == 0
    expected = [
        f"{patient},{study_id}"
        for patient, study_id, _ in tuples(MappingStore(spark, state_dir).read())
    ]
    assert read_export_records(tmp_path / "mapping") == expected


def test_resume_stops_after_requested_stage(small_dir, tmp_path):
    command = [
        "resume",
        "--data",
        small_dir,
        "--as-of",
        "2020-04-10",
        "--stop-after",
        "course",
    ]
    assert (
        main([*command, "--state", f"{tmp_path}/state", "--output", f"{tmp_path}/out"])
        == 0
    )
    assert sorted(path.name for path in (tmp_path / "state").iterdir()) == [
        "course",
        "summary",
    ]


def test_exports_catalog_tables_with_standard_file_names(small, tmp_path):
    for name in {*SMALL_TABLES, "site_config"}:
        small.table(name).createOrReplaceGlobalTempView(
            "events" if name == "facts" else name
        )
    command = [
        "resume",
        "--database",
        "global_temp",
        "--table",
        "facts=events",
        "--one-scan",
    ]
    command += [
        "--variant",
        "crosswalk",
        "--standard-names",
        "--as-of",
        "2020-04-10T18:00",
    ]
    assert (
        main([*command, "--state", f"{tmp_path}/state", "--output", f"{tmp_path}/out"])
        == 0
    )
    assert read_export_records(tmp_path / "out/LocalPatientMapping.csv") == [
        "SITE_A,1,2",
        "SITE_A,2,10",
    ]


def test_stream_processes_available_files_and_prints_result(
    small_dir, tmp_path, capsys
):
    (tmp_path / "stays").mkdir()
    shutil.copy(f"{small_dir}/stays.parquet", tmp_path / "stays")
    command = ["stream", "census", "--data", small_dir, "--as-of", "2020-04-10"]
    assert (
        main([*command, "--landing", str(tmp_path), "--state", f"{tmp_path}/state"])
        == 0
    )
    assert "|2020-04-10|1|0|0|" in capsys.readouterr().out.replace(" ", "")
