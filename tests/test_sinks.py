import csv
import io
from decimal import Decimal

import pytest
from pyspark.sql.functions import raise_error

from tests.support import (
    assert_frames_equal,
    read_export_files,
    session_settings,
    tuples,
)
from tests.warehouses import EDGE_CASE_TEXTS
from wardline.errors import InputError, StorageError
from wardline.functions.frames import local_frame
from wardline.schemas import OBSERVATIONS, to_ddl
from wardline.sinks import jobs
from wardline.sinks.catalog import save_tables
from wardline.sinks.csv_export import (
    SITE_FIRST_LAYOUT,
    export_csv,
    read_export,
    read_lines,
)

HEADER = "patient_num,days_since_admission,concept_type,concept_code,value\n"


def observations(spark, rows):
    records = [
        ("#S", patient, 0, "T", code, Decimal(value)) for patient, code, value in rows
    ]
    return {"observations": local_frame(spark, records, to_ddl(OBSERVATIONS.columns))}


def mapping(spark, n_rows):
    return {
        "mapping": spark.range(n_rows).selectExpr(
            "id AS patient_num", "-id AS study_num"
        )
    }


def test_plain_layout_matches_exact_output(spark, tmp_path):
    rows = [(10, " a ", "-999"), (2, 'x,"y"', "0.5"), (2, "", "0"), (2, "é\nz", "100")]
    export_csv(observations(spark, rows), str(tmp_path))
    assert read_export_files(tmp_path / "observations") == [
        HEADER + '2,0,T,,0.00000\n2,0,T,"x,""y""",0.50000\n2,0,T,"é\nz",100.00000\n'
        "10,0,T, a ,-999.00000\n"
    ]


def test_site_first_layout_matches_exact_output(spark, tmp_path):
    values = ["-999", "12.5", "100", "0.5", "0", "-0.00001"]
    rows = [
        (patient, "c", value)
        for patient, value in zip(range(6, 12), values, strict=True)
    ]
    export_csv(observations(spark, rows), str(tmp_path), SITE_FIRST_LAYOUT)
    assert read_export_files(tmp_path / "observations") == [
        f"siteid,{HEADER}#S,10,0,T,c,0\n#S,11,0,T,c,-.00001\n#S,6,0,T,c,-999\n"
        "#S,7,0,T,c,12.5\n#S,8,0,T,c,100\n#S,9,0,T,c,.5\n"
    ]


def test_edge_case_strings_round_trip_and_read_lines_matches_files(spark, tmp_path):
    tables = observations(spark, [(1, text, "1") for text in EDGE_CASE_TEXTS])
    export_csv(tables, str(tmp_path), records_per_file=4)
    file_contents = read_export_files(tmp_path / "observations")
    combined_csv = HEADER + "".join(text.removeprefix(HEADER) for text in file_contents)

    assert len(file_contents) == 4
    assert [record[3] for record in csv.reader(io.StringIO(combined_csv))][
        1:
    ] == sorted(EDGE_CASE_TEXTS)
    lines = tuples(read_lines(spark, str(tmp_path), "observations"))
    assert [line_num for line_num, _ in lines] == list(range(len(EDGE_CASE_TEXTS) + 1))
    assert "".join(f"{line}\n" for _, line in lines) == combined_csv
    round_trip_df = read_export(spark, str(tmp_path), "observations")
    assert_frames_equal(round_trip_df, tables["observations"].drop("siteid"))


def test_read_lines_numbers_across_splits_and_preserves_header(spark, tmp_path):
    (tmp_path / "mapping").mkdir()
    for part, line_nums in {99999: range(1, 200), 100000: range(200, 300)}.items():
        text = "".join(f"{line}\n" for line in ["as written", *line_nums])
        (tmp_path / "mapping" / f"part-{part}-x.csv").write_text(text)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        lines = tuples(read_lines(spark, str(tmp_path), "mapping"))
    assert lines == [
        (0, "as written"),
        *((line_num, str(line_num)) for line_num in range(1, 300)),
    ]


def test_rerun_replaces_and_archives_previous_export(spark, tmp_path):
    export_csv(mapping(spark, 50), str(tmp_path), records_per_file=7)
    lines = tuples(read_lines(spark, str(tmp_path), "mapping"))
    assert lines[1:] == [(index + 1, f"{index},{-index}") for index in range(50)]

    export_csv(mapping(spark, 0), str(tmp_path))
    assert read_export_files(tmp_path / "mapping") == ["patient_num,study_num\n"]
    (archive_dir,) = tmp_path.with_suffix(".superseded").iterdir()
    assert len(read_export_files(archive_dir / "mapping")) == 8
    assert [path.name for path in tmp_path.iterdir()] == ["mapping"]


def test_failed_export_preserves_existing_files_and_leaves_no_partial_output(
    spark, tmp_path
):
    export_csv(mapping(spark, 2), str(tmp_path))
    original_files = sorted(tmp_path.rglob("*.csv"))
    df = observations(spark, [(1, "c", "1")])["observations"]
    failing_df = df.withColumn("value", raise_error("disk full").cast("int"))
    with pytest.raises(Exception, match="disk full"):
        export_csv({**mapping(spark, 3), "observations": failing_df}, str(tmp_path))
    assert sorted(tmp_path.rglob("*.csv")) == original_files


def test_export_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "mapping").mkdir()
    (tmp_path / "mapping" / "notes.txt").write_text("keep")
    with pytest.raises(StorageError):
        export_csv(mapping(spark, 1), str(tmp_path))
    assert (tmp_path / "mapping" / "notes.txt").read_text() == "keep"


def test_mapping_export_is_sorted_by_source_patient_id(spark, small_dir, tmp_path):
    rows = tuples(jobs.mapping_csv(spark, small_dir, str(tmp_path)))
    assert [row[:2] for row in rows] == [(1, 1), (2, 2), (3, 10)]
    assert sorted(row[2] for row in rows) == [1, 2, 3]
    records = "".join(f"{patient},{study_num}\n" for _, patient, study_num in rows)
    assert read_export_files(tmp_path / "mapping") == [
        f"patient_num,study_num\n{records}"
    ]


def test_save_tables_overwrites_only_tables_with_same_name(spark, tmp_path):
    existing_tables = {"LocalPatientMapping": spark.range(9), "Other": spark.range(4)}
    save_tables(existing_tables, "sink_", str(tmp_path))
    assert save_tables(mapping(spark, 2), "sink_", str(tmp_path)) == {
        "mapping": "sink_LocalPatientMapping"
    }
    assert_frames_equal(
        spark.table("sink_LocalPatientMapping"), mapping(spark, 2)["mapping"]
    )
    assert spark.table("sink_Other").count() == 4


@pytest.mark.parametrize("prefix", ["", "1st_", "a b", "../x", "x;--"])
def test_table_prefix_must_be_valid_identifier(spark, tmp_path, prefix):
    with pytest.raises(InputError):
        save_tables(mapping(spark, 1), prefix, str(tmp_path))
