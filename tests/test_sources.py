import csv
from datetime import date

import pytest

from tests.support import (
    assert_frames_equal,
    make_input_df,
    physical_plan,
    run_sql,
    rows_as_strings,
    tuples,
)
from tests.warehouses import (
    SITE,
    SMALL_TABLES,
    SMALL_AS_OF,
    arrow_table,
    make_edge_case_tables,
    write_csv,
)
from wardline.errors import InputError
from wardline.operators.drafts import build_observations, summary_of
from wardline.schemas import CODE_MAP, COHORT, MONTH_COLUMN, STAYS
from wardline.sources import loaders
from wardline.sources.readers import read_table
from wardline.sources.warehouse import Warehouse
from wardline.storage.tables import StoredTable


def write_site(site_dir, tables):
    for name in loaders.SITE_TABLES:
        write_csv(site_dir, name, tables[name])


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv"])
def test_files_are_read_with_declared_schema(spark, small, tmp_path, file_format):
    raw_df = small.stays.selectExpr(
        "discharge_date",
        "'x' AS ward",
        "int(patient_num) AS PATIENT_NUM",
        "admission_date",
    )
    raw_df.write.save(f"{tmp_path}/stays.{file_format}", file_format, header=True)
    assert_frames_equal(
        Warehouse.from_folder(spark, str(tmp_path), file_format).stays, small.stays
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_missing_column_raises_with_column_name(spark, small, tmp_path, file_format):
    small.cohort.drop("death_date").write.save(
        f"{tmp_path}/cohort", file_format, header=True
    )
    with pytest.raises(InputError, match="cohort lacks .* death_date"):
        read_table(spark, f"{tmp_path}/cohort", COHORT, file_format)


def test_partition_columns_are_discovered(spark, small, tmp_path):
    small.stays.write.partitionBy("admission_date").parquet(f"{tmp_path}/stays")
    assert_frames_equal(read_table(spark, f"{tmp_path}/stays", STAYS), small.stays)


def test_csv_with_windows_line_endings(spark, small, tmp_path):
    with open(tmp_path / "stays.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\r\n").writerows(
            [list(STAYS.columns), *SMALL_TABLES["stays"]]
        )
    assert_frames_equal(
        read_table(spark, f"{tmp_path}/stays.csv", STAYS, "csv"), small.stays
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_quoted_line_breaks_are_preserved_with_lf_and_crlf(spark, tmp_path, ending):
    rows = [("a\nb", "c"), ("a\r\nb", "c\r\n"), ("a\rb", "c\r")]
    lines = [
        "code,local_code",
        *(f'"{code}","{local_code}"' for code, local_code in rows),
        "z,plain",
        "",
    ]
    (tmp_path / "codes.csv").write_bytes(ending.join(lines).encode())
    result_df = read_table(spark, f"{tmp_path}/codes.csv", CODE_MAP, "csv")
    assert tuples(result_df) == [*rows, ("z", "plain")]


def test_warehouse_reads_from_catalog_or_dataframes(spark, small):
    for name in ("cohort", "demographics", "site_config"):
        small.table(name).createOrReplaceGlobalTempView(name)
    small.stays.createOrReplaceGlobalTempView("admissions")
    catalog_warehouse = Warehouse.from_catalog(spark, "global_temp", stays="admissions")
    assert_frames_equal(
        summary_of(catalog_warehouse, SMALL_AS_OF), summary_of(small, SMALL_AS_OF)
    )

    with pytest.raises(InputError, match="no stays table"):
        summary_of(Warehouse.from_frames(spark, cohort=small.cohort), SMALL_AS_OF)


def test_site_table_load_is_lossless_and_idempotent(spark, tmp_path):
    tables = make_edge_case_tables()
    write_site(tmp_path, tables)
    for _ in range(2):
        warehouse = loaders.load_site_mapping(spark, str(tmp_path), f"{tmp_path}/store")
    for name in loaders.SITE_TABLES:
        assert_frames_equal(warehouse.table(name), arrow_table(name, tables[name]))

    write_csv(tmp_path, "code_map", [("white", "NA")])
    warehouse = loaders.load_site_mapping(spark, str(tmp_path), f"{tmp_path}/store")
    assert rows_as_strings(warehouse.code_map) == ["white,NA"]
    assert loaders.list_mappings(warehouse).count() == 1 + len(
        tables["med_map"] + tables["lab_map"]
    )


@pytest.mark.parametrize("settings", [[], [SITE, {**SITE, "siteid": "SITE_B"}]])
def test_site_config_row_count_is_validated_before_writing(spark, tmp_path, settings):
    write_site(tmp_path, {**SMALL_TABLES, "site_config": settings})
    with pytest.raises(InputError, match="exactly one row"):
        loaders.load_site_mapping(spark, str(tmp_path), f"{tmp_path}/store")
    assert not (tmp_path / "store").exists()


def test_fact_load_is_lossless_idempotent_and_partitioned_by_month(
    spark, awkward_dir, tmp_path
):
    source_path = write_csv(tmp_path, "facts", make_edge_case_tables()["facts"])
    for _ in range(2):
        facts = loaders.load_fact_files(spark, source_path, f"{tmp_path}/store")

    expected_sql = "SELECT patient_num, concept_cd, start_date, nval_num FROM facts"
    assert_frames_equal(facts.drop(MONTH_COLUMN), run_sql(awkward_dir, expected_sql))
    assert list(
        tmp_path.glob(f"store/facts/data/*/*/{MONTH_COLUMN}=2020-03-01/*.parquet")
    )


def test_control_totals(small):
    april_totals = loaders.compute_fact_control_totals(small.facts).where(
        f"{MONTH_COLUMN} = '{date(2020, 4, 1)}'"
    )
    assert rows_as_strings(april_totals) == [
        "2020-04-01,21,4,17,5,91.00000,2020-04-02 23:00:00,2020-04-09 10:00:00"
    ]


# Deliberately malformed records: invalid timestamp, invalid number, no patient ID, too few fields.
@pytest.mark.parametrize(
    "record",
    [
        "1,X,never,,,,,",
        "1,X,2020-01-01,many,,,,",
        ",X,2020-01-01,,,,,",
        "1,X,2020-01-01,",
    ],
)
def test_malformed_record_fails_load(spark, tmp_path, record):
    source_path = write_csv(tmp_path, "facts", SMALL_TABLES["facts"])
    with open(source_path, "a") as file:
        file.write(f"{record}\n")
    with pytest.raises(
        Exception, match="FAILED_READ_FILE|MALFORMED|record without patient_num"
    ):
        loaders.load_fact_files(spark, source_path, f"{tmp_path}/store")
    assert not StoredTable(spark, f"{tmp_path}/store/facts").exists()


def test_extraction_prunes_old_month_partitions(spark, small, tmp_path):
    rows = [*SMALL_TABLES["facts"], (1, "D9:250.00", "2001-01-01")]
    facts = loaders.load_fact_files(
        spark, write_csv(tmp_path, "facts", rows), f"{tmp_path}/store"
    )
    result_df = build_observations(small.with_tables(facts=facts))
    assert f"PartitionFilters: [isnotnull({MONTH_COLUMN}" in physical_plan(result_df)
    assert_frames_equal(
        result_df,
        build_observations(
            small.with_tables(facts=make_input_df(spark, "facts", rows))
        ),
    )
