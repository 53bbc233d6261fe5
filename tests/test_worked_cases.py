"""Job tests on small edge-case inputs, with manually calculated expected results."""

from datetime import date, timedelta

import pytest

from tests.support import rows_as_strings
from tests.warehouses import SMALL_TABLES, SMALL_AS_OF, date_range_rows, write_warehouse
from wardline.cli import available_jobs
from wardline.schemas import INPUT_TABLES

DAY_0 = date(2020, 4, 1)


def day(number):
    return DAY_0 + timedelta(number)


def make_admitted_cohort(*severities):
    """Build one cohort row per severity flag, with IDs starting at 1 and admission on day 0."""
    return [(patient, DAY_0, severe) for patient, severe in enumerate(severities, 1)]


def make_imported_fact(code, value, import_date):
    return 1, code, f"{DAY_0} 23:00", value, None, None, None, import_date


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the small warehouse. Keyword arguments named after a table override its rows."""

    def run_job(name, **kwargs):
        tables = {table: kwargs.pop(table) for table in INPUT_TABLES if table in kwargs}
        df = available_jobs()[name](
            spark, write_warehouse(tmp_path, SMALL_TABLES | tables), **kwargs
        )
        select_exprs = (
            f"round({c}, 4)" if dtype == "double" else c for c, dtype in df.dtypes
        )
        return rows_as_strings(df.selectExpr(*select_exprs))

    return run_job


def test_cohort_input_checks(run):
    stays = [*[(1, day(0), day(9))] * 3, (2, day(1), day(0)), (77, day(0), day(10))]
    cohort = [*SMALL_TABLES["cohort"], (5, day(-1), 0)]
    tables = {"cohort": cohort, "stays": stays, "demographics": [(1,), (1,), (77, "")]}
    assert run("cohort_input_checks", as_of=SMALL_AS_OF, **tables) == [
        "cohort,no_crosswalk,3,5",
        "cohort,no_demographics,4,5",
        "cohort,no_stay,3,5",
        "cohort,off_calendar,1,5",
        "crosswalk,repeated,0,4",
        "demographics,empty,2,3",
        "demographics,not_in_cohort,1,3",
        "demographics,repeated,1,3",
        "stays,future_discharge,1,5",
        "stays,not_in_cohort,1,5",
        "stays,repeated,2,5",
        "stays,reversed,1,5",
    ]


def test_cohort_anomalies(run):
    cohort = [(1, day(0), 1, day(0), day(0)), (2, day(10), 0, day(9), day(9))]
    cohort.append((3, day(9), 1, None, day(10)))
    stays = [(1, day(0), day(5)), (2, day(10), day(10)), (2, day(10), day(10))]
    facts = [(1, "X", f"{day(0)} 23:59:59"), (1, "X", day(1))]
    assert run(
        "cohort_anomalies", as_of=day(9), cohort=cohort, stays=stays, facts=facts
    ) == [
        "1,fact_after_death,1",
        "2,date_without_severe,1",
        "2,death_before_admission,1",
        "2,future_admission,1",
        "2,severe_before_admission,1",
        "2,stay_after_death,2",
        "3,future_death,1",
        "3,no_index_stay,1",
        "3,severe_without_date,1",
    ]


def test_study_calendar_includes_leap_day(run):
    tables = {
        "cohort": [(1, "2020-02-28"), (2, "2020-03-01")],
        "date_list": [("2020-03-01",)],
    }
    actual = run("study_calendar", as_of=date(2020, 3, 1), **tables)
    assert actual == ["2020-02-28,0,1", "2020-02-29,0,1", "2020-03-01,1,2"]


def test_load_delay_profile_bucket_boundaries(run):
    facts = [
        make_imported_fact("X", 1, import_date)
        for import_date in (None, *map(day, (-1, 0, 1, 2, 7, 8)))
    ]
    assert run("load_delay_profile", facts=facts) == ["2020-04-01,7,1,1,2,2,1,8"]


def test_fact_attrition(run):
    assert run("fact_attrition") == [
        "D10,not_in_cohort,1,1",
        "D10,used,4,2",
        "D9,too_early,1,1",
        "D9,used,2,1",
        "LAB,too_early,1,1",
        "LAB,unusable_value,3,1",
        "LAB,used,4,2",
        "MED,unselected_code,1,1",
        "MED,used,2,1",
        "P10,unselected_code,1,1",
        "P10,used,2,1",
        "P9,too_early,1,1",
        "P9,unselected_code,2,1",
        "P9,used,1,1",
    ]


def test_unmapped_codes_rank_by_patients_then_facts_then_code(run):
    patient_codes = [
        (1, "b"),
        (2, "b"),
        *[(1, " lab:1")] * 3,
        (1, "d9:1"),
        (1, "Z"),
        (99, "Z"),
        (1, "D9:"),
    ]
    facts = [
        (patient, code, DAY_0, 1 if code == "b" else None)
        for patient, code in patient_codes
    ]
    actual = run("unmapped_codes", facts=facts)
    assert actual == [
        " lab:1,3,0,1,1,2",
        "Z,1,0,1,0,3",
        "b,2,2,2,0,1",
        "d9:1,1,0,1,1,4",
    ]


def test_lab_scale_check_flags_over_fivefold_deviation_from_lower_median(run):
    values_by_code = {"A": [10, 10, 20, 30], "B": [5], "C": [1]}
    facts = [
        (1, code, DAY_0, value)
        for code, values in values_by_code.items()
        for value in values
    ]
    lab_map = [("T", "A", 1), ("T", "B", 10), ("T", "C", "1.99")]
    assert run("lab_scale_check", facts=facts, lab_map=lab_map) == [
        "T,A,4,10.0,10.0,0",
        "T,B,1,50.0,10.0,0",
        "T,C,1,1.99,10.0,1",
    ]


def test_lab_outliers_exclude_boundary_values(run):
    values = ["3.99999", 4, 10, 11, 11, 11, 12, 18, "18.00001"]
    facts = [(1, "LAB:2", day(offset), value) for offset, value in enumerate(values)]
    assert run("lab_outliers", cohort=make_admitted_cohort(0), facts=facts) == [
        "1,1988-5,0,3.99999,4.00000,18.00000",
        "1,1988-5,8,18.00001,4.00000,18.00000",
    ]


def test_severity_evidence(run):
    cohort = [(1, day(0), 1, day(3)), *make_admitted_cohort(1, 1, 0, 0)[1:]]
    facts = [
        (1, "P9:96.04", day(1)),
        (2, "P9:96.04", day(-1)),
        (3, "P10:5A094Z", day(0)),
    ]
    assert run("severity_evidence", cohort=cohort, facts=facts) == [
        "1,2020-04-02,both,-2",
        "2,,flag_only,",
        "3,2020-04-01,procedure_only,",
        "4,,neither,",
    ]


def test_course_variant_diff(run):
    assert run("course_variant_diff") == [
        "1,6,2,0,2,0,1",
        "2,3,2,0,0,2,1",
        "10,1,2,0,0,1,0",
    ]


def test_extract_consistency(run):
    assert run("extract_consistency", as_of=SMALL_AS_OF) == [
        "4,not_in_summary",
        "10,deceased_differs",
        "10,hospital_status_differs",
        "10,no_observations",
    ]


def test_release_changes(run):
    facts = [
        make_imported_fact("D9:1", None, None),
        make_imported_fact("D9:2", None, f"{day(9)} 23:59:59"),
    ]
    facts += [make_imported_fact(code, None, day(10)) for code in ("D9:2", "D9:3")]
    facts += [make_imported_fact(code, 2, day(9)) for code in ("LAB:2", "LAB:3")]
    facts += [
        make_imported_fact("LAB:2", 2, day(10)),
        make_imported_fact("LAB:3", 3, day(10)),
    ]
    assert run("release_changes", as_of=day(40), facts=facts) == [
        "DIAG-ICD9,added,1,1",
        "DIAG-ICD9,unchanged,2,1",
        "LAB-LOINC,revised,1,1",
        "LAB-LOINC,unchanged,1,1",
    ]


def test_catch_all_records_exceed_twenty_times_median_fact_count(run):
    fact_counts = {1: 1, 2: 2, 3: 2, 4: 40, 5: 55, 99: 70}
    facts = [
        (patient, "X", DAY_0) for patient, n in fact_counts.items() for _ in range(n)
    ]
    assert run(
        "catch_all_records", cohort=make_admitted_cohort(*[0] * 6), facts=facts
    ) == ["5,55,2,0.55"]


def test_identity_clusters_link_transitively_on_exact_matches_only(run):
    pairs = [("a", 9), ("a", 5), ("a", 5), ("b", 5), ("b", 7), ("5", 8), ("A", 8)]
    assert run(
        "identity_clusters",
        crosswalk=[(source_id, "EHR", patient) for source_id, patient in pairs],
    ) == [
        "5,8,8,2,1",
        "A,8,8,2,1",
        "a,5,5,2,3",
        "a,9,5,2,3",
        "b,5,5,2,3",
        "b,7,5,2,3",
    ]


def test_daily_counts(run):
    assert run(
        "daily_counts", date_list=date_range_rows("2020-04-02", "2020-04-09")
    ) == [
        "2020-04-02,0,0,0,0,0",
        "2020-04-03,1,0,0,1,0",
        "2020-04-04,1,0,0,1,0",
        "2020-04-05,1,1,0,1,1",
        "2020-04-06,2,1,0,1,0",
        "2020-04-07,2,1,0,1,0",
        "2020-04-08,3,1,1,3,1",
        "2020-04-09,3,1,1,1,1",
    ]


def test_course_counts(run):
    actual = run("course_counts")
    assert actual == ["0,3,1,2", "1,2,1,1", "2,2,1,1", "5,1,1,0", "6,1,1,0", "7,1,1,0"]


def test_demographic_counts(run):
    assert run(
        "demographic_counts", demographics=[(1, "all"), (2, "all"), (4, "x")]
    ) == [
        "000,all,all,all,3,1,2",
        "001,all,all,other,3,1,2",
        "010,all,other,all,3,1,2",
        "011,all,other,other,3,1,2",
        "100,all,all,all,2,1,1",
        "100,other,all,all,1,0,1",
        "101,all,all,other,2,1,1",
        "101,other,all,other,1,0,1",
        "110,all,other,all,2,1,1",
        "110,other,other,all,1,0,1",
        "111,all,other,other,2,1,1",
        "111,other,other,other,1,0,1",
    ]


def test_lab_statistics_weight_patients_equally(run):
    facts = [
        (p, "LAB:2", DAY_0, value) for p, value in [(1, 1), (1, 3), (2, 4), (3, 6)]
    ]
    actual = run("lab_statistics", cohort=make_admitted_cohort(1, 0, 0), facts=facts)
    assert actual == ["1988-5,0,all,3,4.0,2.0", "1988-5,0,ever_severe,1,2.0,"]


def test_diagnosis_counts(run):
    assert run("diagnosis_counts") == [
        "DIAG-ICD10,J12,0,1,0,1",
        "DIAG-ICD10,U07,0,2,0,1",
        "DIAG-ICD9,250,1,0,1,0",
        "DIAG-ICD9,E84,1,0,1,0",
    ]


def test_medication_counts_include_unused_classes(run):
    facts = [
        (p, "MED:1", day(offset))
        for p, offset in [(1, -365), (1, -1), (2, -366), (2, 0)]
    ]
    actual = run("medication_counts", cohort=make_admitted_cohort(1, 0), facts=facts)
    assert actual == ["CLASS_A,1,1,1,0", "CLASS_B,0,0,0,0"]


def test_reidentification_risk_distinguishes_admission_years(run):
    cohort = [(p, day(offset), 0) for p, offset in enumerate([0, 0, 29, 30, 365, 0], 1)]
    stays = [(patient, DAY_0, DAY_0) for patient in range(1, 7)]
    actual = run(
        "reidentification_risk", cohort=cohort, stays=stays, demographics=[(6, "male")]
    )
    assert actual == ["1,2,3", "2,2,3", "3,1,3", "4,1,1", "5,1,1", "6,1,1"]


def test_hospital_episodes_merge_next_day_transfers(run):
    periods = [(0, 9), (0, 9), (1, 2), (10, 11), (12, 11), (13, 13)]
    actual = run(
        "hospital_episodes", stays=[(7, day(start), day(end)) for start, end in periods]
    )
    assert actual == ["7,1,2020-04-01,2020-04-12,12,3", "7,2,2020-04-14,2020-04-14,1,1"]


def test_readmission_window_includes_day_30(run):
    stays = [(patient, day(0), day(1)) for patient in range(1, 5)]
    stays += [(1, day(31), day(32)), (2, day(32), day(33)), (3, day(2), day(4))]
    cohort = [*make_admitted_cohort(0, 0, 0), (4, day(0), 0, None, day(1))]
    assert run("readmission_rates", cohort=cohort, stays=stays) == [
        "2020-04-01,0,3,1,0.3333,3.0"
    ]


def test_medication_eras_split_on_gaps_over_30_days(run):
    facts = [(1, "MED:1", day(offset)) for offset in (-366, -30, 0, 0, 31)]
    actual = run("medication_eras", cohort=make_admitted_cohort(0), facts=facts)
    assert actual == ["1,CLASS_A,1,-30,0,2", "1,CLASS_A,2,31,31,1"]


def test_baseline_and_peak_break_ties_by_earliest_day(run):
    lab_results = [
        (1, -3, 1),
        (1, -1, 50),
        (1, 1, 9),
        (1, 14, 9),
        (1, 15, 99),
        (2, 3, 4),
        (3, -2, 5),
    ]
    facts = [
        (patient, "LAB:2", day(offset), value) for patient, offset, value in lab_results
    ]
    assert run("baseline_labs", cohort=make_admitted_cohort(0, 0, 0), facts=facts) == [
        "1,1988-5,-1,50.00000,1,9.00000,3",
        "2,1988-5,,,3,4.00000,1",
        "3,1988-5,-2,5.00000,,,1",
    ]


def test_labs_are_forward_filled_for_at_most_three_days(run):
    facts = [
        (1, "LAB:2", day(offset), value) for offset, value in [(-2, 1), (3, 2), (4, 3)]
    ]
    stays = [(1, day(0), day(5))]
    assert run(
        "labs_carried_forward", cohort=make_admitted_cohort(0), stays=stays, facts=facts
    ) == [
        "1,0,1988-5,1.00000,2",
        "1,1,1988-5,1.00000,3",
        "1,3,1988-5,2.00000,0",
        "1,4,1988-5,3.00000,0",
        "1,5,1988-5,3.00000,1",
    ]


def test_new_onset_window_includes_days_30_through_90(run):
    onsets = [(1, 30), (2, 90), (3, 29), (3, 40), (4, 91), (6, 30)]
    facts = [(patient, "D10:A01", day(offset)) for patient, offset in onsets]
    cohort = [
        *make_admitted_cohort(1, 0, 0, 0),
        (5, DAY_0, 0, None, day(30)),
        (6, DAY_0, 0, None, day(29)),
    ]
    assert run("new_onset_diagnoses", cohort=cohort, facts=facts) == ["A01,4,2,1,0.5"]


def test_odds_ratios_are_pooled_across_strata(run):
    """The expected Mantel-Haenszel odds ratio is (2 * 1 / 5 + 1 * 1 / 2) / (1 * 1 / 5) = 4.5."""
    facts = [(patient, "MED:1", day(-1)) for patient in (1, 2, 3, 6)]
    facts += [(4, "MED:1", day(0)), (1, "D9:250", day(-365))]
    tables = {
        "cohort": make_admitted_cohort(1, 1, 0, 1, 0, 1, 0),
        "demographics": [(6, "male"), (7, "male")],
    }
    actual = run("adjusted_severity_odds", facts=facts, **tables)
    assert actual == ["DIAG-ICD9,250,1,1,", "MED-CLASS,CLASS_A,4,3,4.5"]


def test_state_forecast_applies_observed_daily_discharge_rate(run):
    stays = [(1, day(0), day(2)), (2, day(0), day(1))]
    tables = {
        "cohort": make_admitted_cohort(0, 0),
        "date_list": date_range_rows("2020-04-01", "2020-04-03"),
    }
    actual = run("state_forecast", stays=stays, **tables)
    assert len(actual) == 116
    assert actual[8:12] == [
        "2,dead,0.0",
        "2,home,1.4375",
        "2,severe,0.0",
        "2,ward,0.5625",
    ]


def test_patient_feature_table(run):
    history = [(2, code, day(4)) for code in ("D10:b01", "D10:C02", "MED:3")]
    assert run("patient_feature_table", facts=SMALL_TABLES["facts"] + history) == [
        "1,female,age_2,1,0,6,0,[],[],['1988-5'],[Decimal('12.50000')]",
        "2,male,other,0,1,3,2,['C02', 'b01'],['CLASS_B'],['1988-5'],[Decimal('0.50000')]",
        "10,other,other,0,1,1,0,[],[],[],[]",
    ]


def test_facts_are_aligned_by_calendar_date(run):
    times = [f"{day(-366)} 23:59:59", day(-365), f"{day(-1)} 23:00"]
    facts = [*((1, "X", time) for time in times), (2, "X", DAY_0)]
    actual = run("align_to_index", cohort=make_admitted_cohort(0), facts=facts)
    assert actual == ["1,X,2019-04-02 00:00:00,,-365", "1,X,2020-03-31 23:00:00,,-1"]


def test_output_sorts_ids_numerically_and_strings_by_code_point(run):
    cohort = [(10, day(8), 0), (9, day(9), 0)]
    stays = [(patient, day(9), day(9)) for patient in (9, 10)]
    facts = [(9, "D9:a", day(9)), (9, "D9:B", day(10))]
    assert run(
        "ordered_output", as_of=day(9), cohort=cohort, stays=stays, facts=facts
    ) == [
        "course,1,9,0,,",
        "course,2,10,0,,",
        "course,3,10,1,,",
        "mapping,1,9,,,",
        "mapping,2,10,,,",
        "observations,1,9,1,DIAG-ICD9,B",
        "observations,2,9,0,DIAG-ICD9,a",
        "summary,1,10,1,,",
        "summary,2,9,0,,",
    ]


def test_all_ten_tables_are_saved(run):
    assert run("save_study_tables", as_of=SMALL_AS_OF, table_prefix="worked_") == [
        "ClinicalCourse,6",
        "DailyCounts,10",
        "Demographics,19",
        "Diagnoses,4",
        "Labs,5",
        "LocalPatientClinicalCourse,16",
        "LocalPatientMapping,3",
        "LocalPatientObservations,12",
        "LocalPatientSummary,3",
        "Medications,2",
    ]


def test_meta_analysis_pools_sites_with_different_units(run):
    """In units of ln 2, the effects are 1 and 5 with variance 2 each, so tau2 is 6."""
    values_by_site = {
        "A": [2, 8, 1, 4, 7, 7],
        "B": [32_000, 128_000, 1000, 4000],
        "C": [3, 3, 2, 2],
    }
    severities = [(0, 1), (1, 1), (2, 0), (3, 0), (4, 1), (4, 1), (5, None)]
    summary = [
        {"siteid": site, "patient_num": patient, "severe": severe}
        for site in values_by_site
        for patient, severe in severities
    ]
    observations = [
        (site, patient, 0, "LAB-LOINC", "T", result)
        for site, site_values in values_by_site.items()
        for patient, value in enumerate(site_values)
        for result in (value, value / 3, -999)
    ]
    rounded = [(*row[:-1], round(row[-1], 2)) for row in observations]
    actual = run(
        "lab_meta_analysis", received_summary=summary, received_observations=rounded
    )
    assert actual == ["T,0,2,8,8.0,1.3863,2.8827"]
