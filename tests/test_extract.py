from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support import (
    assert_frames_equal,
    read_export_files,
    read_export_records,
    make_input_df,
    rows_as_strings,
    tuples,
)
from tests.warehouses import SMALL_TABLES, SMALL_AS_OF
from wardline.errors import (
    InputError,
    IntegrityError,
    StorageError,
    UnmappedPatientError,
)
from wardline.operators.drafts import summary_of
from wardline.operators.observations import observations
from wardline.operators.severity import SeverityCriteria
from wardline.plans import jobs, resumable
from wardline.plans.control_totals import compute_section_totals, reidentify_totals
from wardline.plans.delivery import STANDARD_DELIVERY, deliver_from_catalog
from wardline.plans.extract import CROSSWALK_VARIANT, ExtractOptions, run_extract
from wardline.plans.registry import prepare_registry
from wardline.plans.resumable import ResumableExtract
from wardline.schemas import OBSERVATIONS, RESULT_TABLES
from wardline.sinks.csv_export import CsvLayout
from wardline.sinks.jobs import mapping_csv
from wardline.sources.warehouse import Warehouse


def test_crosswalk_variant_writes_exact_csv_output(small, tmp_path):
    result = run_extract(
        small, datetime(2020, 4, 10, 18), str(tmp_path), CROSSWALK_VARIANT
    )

    (summary,) = read_export_files(tmp_path / "summary")
    assert summary.splitlines()[1:] == [
        "SITE_A,2,2020-04-03,8,1900-01-01,1,2020-04-05,1,1900-01-01,0,female,age_2,white,1",
        "SITE_A,10,2020-04-06,5,2020-04-08,0,1900-01-01,0,2020-04-08,1,male,other,other,1",
    ]
    assert read_export_records(tmp_path / "observations")[:6] == [
        "SITE_A,10,0,LAB-LOINC,1988-5,.5",
        "SITE_A,10,1,PROC-ICD10,0BH17EZ,-999",
        "SITE_A,10,1,PROC-ICD10,5A09357,-999",
        "SITE_A,10,0,PROC-ICD9,96.71,-999",
        "SITE_A,10,0,PROC-ICD9,96.710,-999",
        "SITE_A,2,0,DIAG-ICD10,J12,-999",
    ]
    assert read_export_files(tmp_path / "mapping") == [
        "siteid,patient_num,study_num\nSITE_A,1,2\nSITE_A,2,10\n"
    ]
    assert rows_as_strings(result.withheld) == [
        "4,no_stay,observations,1",
        "10,missing,course,1",
        "10,missing,summary,1",
    ]
    assert (result.saved, result.shown) == ({}, {})


def test_options_select_output_sinks(spark, small, tmp_path):
    options = ExtractOptions(
        "keep",
        write_csv=False,
        save_tables=True,
        table_prefix="switch_",
        show_tables=True,
    )
    aggregate_df = spark.range(3)
    result = run_extract(
        small, SMALL_AS_OF, str(tmp_path), options, {"DailyCounts": aggregate_df}
    )

    assert not list(tmp_path.rglob("*.csv"))
    assert_frames_equal(spark.table("switch_DailyCounts"), aggregate_df)
    for name, table in RESULT_TABLES.items():
        assert spark.table(f"switch_{table.saved_name}").dtypes == list(
            table.columns.items()
        )
        assert result.shown[name].columns == list(table.columns)
    shown_patient_nums = [
        row.patient_num for row in result.shown["observations"].collect()
    ]
    assert shown_patient_nums == [1] * 7 + [2] * 4 + [4]


def folders_with_real_ids(output):
    output_files = (path for path in output.rglob("*") if path.is_file())
    return {
        path.relative_to(output).parts[0]
        for path in output_files
        if b"MRN-" in path.read_bytes()
    }


def test_real_string_ids_remain_only_in_mapping_after_overwriting_identified_export(
    spark, text_ids_dir, tmp_path
):
    keep_ids_options = ExtractOptions(
        "keep", csv_layout=CsvLayout(standard_names=True), save_tables=True
    )
    run_extract(
        Warehouse.from_folder(spark, text_ids_dir),
        SMALL_AS_OF,
        str(tmp_path),
        keep_ids_options,
    )
    assert len(folders_with_real_ids(tmp_path)) == 4

    totals = jobs.full_extract(spark, text_ids_dir, SMALL_AS_OF, str(tmp_path))
    assert rows_as_strings(totals["patient_num", "observation_rows"]) == [
        "MRN-1,7",
        "MRN-10,0",
        "MRN-2,4",
    ]
    assert folders_with_real_ids(tmp_path) == {"mapping"}
    mapping_df = mapping_csv(spark, text_ids_dir)
    assert rows_as_strings(mapping_df["line_no", "patient_num"]) == [
        "1,MRN-1",
        "2,MRN-10",
        "3,MRN-2",
    ]


def test_interrupted_delivery_does_not_mix_with_previous_output(
    spark, text_ids_dir, tmp_path
):
    warehouse = Warehouse.from_folder(spark, text_ids_dir)
    output = tmp_path / "out"
    views = {name: f"delivery_{name}" for name in {*SMALL_TABLES, "site_config"}}
    for name, view in views.items():
        warehouse.table(name).createOrReplaceTempView(view)
    run_extract(warehouse, SMALL_AS_OF, str(output), ExtractOptions("keep"))

    deliver_from_catalog(
        spark, views, SMALL_AS_OF, str(output), stop_after="exported-summary"
    )
    assert [path.name for path in output.iterdir()] == ["LocalPatientSummary.csv"]
    resumed_run = deliver_from_catalog(spark, views, SMALL_AS_OF, str(output))
    assert folders_with_real_ids(output) == {"LocalPatientMapping.csv"}

    uninterrupted_run = run_extract(
        warehouse, SMALL_AS_OF, f"{tmp_path}/whole", STANDARD_DELIVERY
    )
    for export in (tmp_path / "whole").iterdir():
        assert read_export_records(output / export.name) == read_export_records(export)
    assert rows_as_strings(resumed_run.result("withheld")) == rows_as_strings(
        uninterrupted_run.withheld
    )
    with pytest.raises(InputError, match="output folder"):
        deliver_from_catalog(
            spark, views, SMALL_AS_OF, str(output), state_dir=f"{output}/stages"
        )


def test_failed_validation_writes_no_output(spark, small, tmp_path):
    with pytest.raises(UnmappedPatientError, match="no_stay"):
        run_extract(
            small, SMALL_AS_OF, str(tmp_path), ExtractOptions(on_unmapped="error")
        )

    null_severity_cohort = make_input_df(spark, "cohort", [(1, "2020-04-03", None)])
    with pytest.raises(IntegrityError, match="summary.severe: null_value"):
        run_extract(
            small.with_tables(cohort=null_severity_cohort), SMALL_AS_OF, str(tmp_path)
        )

    warehouse_with_duplicates = small.with_tables(
        cohort=make_input_df(spark, "cohort", SMALL_TABLES["cohort"] * 2)
    )
    with pytest.raises(IntegrityError, match="duplicate_key"):
        run_extract(
            warehouse_with_duplicates,
            SMALL_AS_OF,
            str(tmp_path),
            ExtractOptions("keep"),
        )
    assert not list(tmp_path.iterdir())


def save_tables_options(tables_dir, prefix):
    return ExtractOptions(
        "keep",
        write_csv=False,
        save_tables=True,
        table_prefix=prefix,
        tables_dir=str(tables_dir),
    )


def test_saved_observations_are_written_once_and_overwrite_existing_table(
    spark, small, tmp_path
):
    spark.range(3).write.saveAsTable("once_LocalPatientObservations")
    result = run_extract(
        small, SMALL_AS_OF, None, save_tables_options(tmp_path / "our tables", "once_")
    )
    saved_df = spark.table(result.saved["observations"])
    computed_df = result.tables["observations"]
    assert sorted(saved_df.inputFiles()) == sorted(computed_df.inputFiles())
    assert saved_df.columns == list(OBSERVATIONS.columns)
    assert rows_as_strings(saved_df) == rows_as_strings(computed_df) != []


def test_failed_validation_preserves_saved_tables_and_adds_no_files(
    spark, small, tmp_path
):
    options = save_tables_options(tmp_path, "checked_")
    table_name = run_extract(small, SMALL_AS_OF, None, options).saved["observations"]
    rows_before = rows_as_strings(spark.table(table_name))
    paths_before = set(tmp_path.rglob("*"))

    null_severity_cohort = make_input_df(spark, "cohort", [(1, "2020-04-03", None)])
    with pytest.raises(IntegrityError, match="null_value"):
        run_extract(
            small.with_tables(cohort=null_severity_cohort), SMALL_AS_OF, None, options
        )
    assert (
        rows_as_strings(spark.table(table_name)) == rows_before
        and set(tmp_path.rglob("*")) == paths_before
    )


def test_prepare_registry_accepts_extended_severity_criteria(spark, small):
    facts = [(7, "TEST:POS", "2020-04-02"), (7, "MED:3", "2020-04-05")]
    facts += [(8, "TEST:POS", "2020-01-01"), (8, "TEST:POS", "2020-04-02")]
    registry = small.with_tables(
        facts=make_input_df(spark, "facts", facts),
        visits=make_input_df(
            spark, "visits", [(1, 7, "I", "2020-04-03"), (2, 8, "I", "2020-04-03")]
        ),
        patients=make_input_df(spark, "patients", [(7, "F", "?", "old")]),
    )
    signs = SeverityCriteria(med_classes=("CLASS_B",)).signs(
        registry.site, registry.med_map, registry.lab_map
    )
    assert rows_as_strings(
        summary_of(prepare_registry(registry, SMALL_AS_OF, signs), SMALL_AS_OF)
    ) == ["7,2020-04-03,7,1900-01-01,1,2020-04-05,1,1900-01-01,0,female,old,other,1"]


def test_rejects_invalid_study_ids_option():
    with pytest.raises(InputError):
        ExtractOptions(study_ids="Random")


def test_resume_preserves_completed_stages_and_mapping(
    spark, small, tmp_path, monkeypatch
):
    save_options = ExtractOptions(
        write_csv=False, save_tables=True, table_prefix="resume_"
    )

    def make_extract(warehouse=small, as_of=SMALL_AS_OF, options=save_options):
        return ResumableExtract(warehouse, as_of, f"{tmp_path}/state", options=options)

    def failing_scan(facts, cohort, rules):
        error_expr = when(col("nval_num") == 10, raise_error("lost connection")).cast(
            "int"
        )
        return observations(facts.withColumn("nval_num", error_expr), cohort, rules)

    assert make_extract().run("DIAG-ICD10") == [
        "summary",
        "course",
        "DIAG-ICD9",
        "DIAG-ICD10",
    ]

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost connection"
    ):
        patch.setattr(resumable, "observations", failing_scan)
        make_extract().run()
    assert not make_extract().is_finished("LAB-LOINC")
    assert not [
        path for path in (tmp_path / "state/LAB-LOINC").rglob("*") if path.is_file()
    ]

    assert "summary" not in make_extract().run("numbered-summary")
    original_mapping = tuples(make_extract().result("numbered-mapping"))
    assert make_extract().run()[:2] == ["numbered-course", "numbered-observations"]
    assert make_extract().run() == []

    tables = {
        name: spark.table(table_name)
        for name, table_name in make_extract().saved_tables().items()
    }
    assert tuples(tables["mapping"].drop("siteid")) == original_mapping
    totals = reidentify_totals(compute_section_totals(tables), tables["mapping"])
    assert tuples(totals.groupBy("patient_num").sum("n_rows")) == [
        (1, 16),
        (2, 10),
        (10, 4),
    ]
    corrected_facts = small.facts.replace("MED:9", "MED:3")
    for changed_item, modified_extract in (
        ("as-of time", make_extract(as_of=date(2020, 5, 1))),
        ("options", make_extract(options=replace(save_options, table_prefix="other_"))),
        ("inputs", make_extract(small.with_tables(facts=corrected_facts))),
    ):
        with pytest.raises(StorageError, match=f"the {changed_item} changed"):
            modified_extract.run()
    with pytest.raises(InputError, match="no stage"):
        make_extract().run("unknown")
