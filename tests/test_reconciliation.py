import re
from random import Random

from tests.support import physical_plan, tuples
from wardline.functions.frames import local_frame
from wardline.operators.drafts import build_course
from wardline.quality.reconciliation import compare_courses

DAYS_SCHEMA = "patient_num bigint, days_since_admission int, severe int, deceased int"


def test_course_comparison_does_not_group_by_day(small):
    comparison_df = compare_courses(
        build_course(small), build_course(small, inpatient_days_only=True)
    )
    grouping_keys = re.findall(r"^Keys .*", physical_plan(comparison_df), re.MULTILINE)
    assert grouping_keys and "days_since_admission" not in " ".join(grouping_keys)


def test_detects_mismatches_at_block_boundaries(spark):
    boundaries = [-65, -64, -1, 0, 62, 63, 64, 127, 128]
    dense = [
        (boundary, day, 0, 0) for boundary in boundaries for day in range(-70, 130)
    ]
    inpatient = [(boundary, boundary, 1, 0) for boundary in boundaries]
    comparison_df = compare_courses(
        local_frame(spark, dense, DAYS_SCHEMA),
        local_frame(spark, inpatient, DAYS_SCHEMA),
    )
    assert tuples(comparison_df) == [
        (boundary, 1, 199, 0, 1, 0, boundary) for boundary in boundaries
    ]


def test_duplicate_days_and_invalid_outcomes_match_per_day_reference(spark):
    choice = Random(7).choice
    days = [None, *range(-5, 140)]
    values = [0, 0, 0, 1, 2, None]
    dense, inpatient = (
        [
            (choice(range(6)), choice(days), choice(values), choice(values))
            for _ in range(n_rows)
        ]
        for n_rows in (900, 300)
    )

    def compute_expected_row(patient):
        left, right = (
            {row[1] for row in course if row[0] == patient}
            for course in (dense, inpatient)
        )
        patient_rows = [row for row in dense + inpatient if row[0] == patient]
        severe_mismatches, deceased_mismatches = (
            {
                day
                for day in days
                if len(
                    {row[col_index] for row in patient_rows if row[1] == day} - {None}
                )
                > 1
            }
            for col_index in (2, 3)
        )
        counts = map(
            len,
            (
                left & right,
                left - right,
                right - left,
                severe_mismatches,
                deceased_mismatches,
            ),
        )
        return (
            patient,
            *counts,
            max((severe_mismatches | deceased_mismatches) - {None}),
        )

    comparison_df = compare_courses(
        local_frame(spark, dense, DAYS_SCHEMA),
        local_frame(spark, inpatient, DAYS_SCHEMA),
    )
    assert tuples(comparison_df) == [
        compute_expected_row(patient) for patient in range(6)
    ]
