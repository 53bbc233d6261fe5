from dataclasses import replace

import pytest

from tests.support import assert_frames_equal, make_input_df, rows_as_strings
from wardline.functions.frames import union_all
from wardline.operators import concepts
from wardline.operators.drafts import build_observations, build_concept_rules
from wardline.operators.observations import observations
from wardline.operators.severity import SeverityCriteria, derive_severity

EXPECTED = [
    "1,-365,DIAG-ICD9,250,-999.00000",
    "1,-60,LAB-LOINC,48065-7,0.00000",
    "1,-1,DIAG-ICD9,E84,-999.00000",
    "1,0,DIAG-ICD10,J12,-999.00000",
    "1,1,LAB-LOINC,1988-5,12.50000",
    "1,1,MED-CLASS,CLASS_A,-999.00000",
    "1,28,DIAG-ICD10,U07,-999.00000",
    "2,0,LAB-LOINC,1988-5,0.50000",
    "2,0,PROC-ICD9,96.71,-999.00000",
    "2,1,PROC-ICD10,0BH17EZ,-999.00000",
    "2,1,PROC-ICD10,5A09357,-999.00000",
    "4,0,DIAG-ICD10,U07,-999.00000",
]


def test_build_observations_returns_expected_rows(small):
    assert rows_as_strings(build_observations(small)) == EXPECTED


def test_loose_matching_includes_malformed_procedure_code(small):
    loose_rows = rows_as_strings(build_observations(small, loose_procedures=True))
    assert sorted(loose_rows) == sorted([*EXPECTED, "2,0,PROC-ICD9,96.710,-999.00000"])


def test_single_scan_matches_union_of_per_rule_scans(small):
    per_rule_union = union_all(
        observations(small.facts, small.cohort, [r]) for r in build_concept_rules(small)
    )
    assert_frames_equal(build_observations(small), per_rule_union)


@pytest.mark.parametrize("prefix", [None, ""])
def test_vocabulary_without_prefix_matches_no_rows(spark, small, prefix):
    site = replace(small.site, code_prefix_icd10cm=prefix, code_prefix_icd9proc=prefix)
    facts = make_input_df(
        spark, "facts", [(1, "96.71", "2020-04-04"), (1, "J12.81", "2020-04-04")]
    )
    rules = [
        concepts.build_icd10_diagnosis_rule(site),
        concepts.build_icd9_procedure_rule(site, loose=True),
    ]
    assert observations(facts, small.cohort, rules).isEmpty()


def test_lookback_and_category_length_are_configurable(small):
    rule = concepts.diagnoses("DX", "D9:", lookback_days=366, category_length=5)
    codes_df = observations(small.facts, small.cohort, [rule]).select("concept_code")
    assert rows_as_strings(codes_df) == ["250.0", "401.9", "E849."]


def test_each_severity_criterion_flags_patients_on_or_after_admission(spark, small):
    cohort = make_input_df(
        spark, "cohort", [(patient_num, "2020-04-03") for patient_num in range(1, 6)]
    )
    facts = [
        (
            1,
            "LAB:4",
            "2020-04-04",
        ),  # A blood gas test qualifies even without a result or scale factor
        (1, "MED:3", "2020-04-06"),
        (2, "MED:3", "2020-04-03"),
        (3, "D10:J80", "2020-04-07"),
        (4, "P9:96.04", "2020-04-08"),
        (5, "D10:J80", "2020-04-02 23:59:59"),
        (5, "D10:J95.8", "2020-04-05"),
        (5, "MED:1", "2020-04-05"),
    ]
    criteria = SeverityCriteria(med_classes=("CLASS_B",))
    signs = criteria.signs(small.site, small.med_map, small.lab_map)
    severity_df = derive_severity(make_input_df(spark, "facts", facts), cohort, signs)
    assert rows_as_strings(severity_df.drop("admission_date")) == [
        "1,1,2020-04-04,2020-04-04,2020-04-06,,",
        "2,1,2020-04-03,,2020-04-03,,",
        "3,1,2020-04-07,,,2020-04-07,",
        "4,1,2020-04-08,,,,2020-04-08",
        "5,0,,,,,",
    ]
