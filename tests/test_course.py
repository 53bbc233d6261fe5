from collections import defaultdict
from datetime import date

from tests.support import assert_frames_equal, make_input_df, rows_as_strings, tuples
from tests.warehouses import SMALL_AS_OF
from wardline.functions.calendar import Calendar
from wardline.operators.course import clinical_course
from wardline.operators.drafts import build_course
from wardline.operators.preparation import date_list


def daily_digits_by_patient(course, column):
    """Return each patient's values for `column` as a string with one digit per day."""
    by_patient = defaultdict(str)
    for patient, _, value in tuples(
        course.select("patient_num", "calendar_date", column)
    ):
        by_patient[patient] += str(value)
    return by_patient


def test_dense_course_on_small_warehouse(small):
    course = build_course(small)
    assert daily_digits_by_patient(course, "days_since_admission") == {
        1: "01234567",
        2: "01234",
        10: "012",
    }
    assert daily_digits_by_patient(course, "in_hospital") == {
        1: "11100111",
        2: "11100",
        10: "100",
    }
    assert daily_digits_by_patient(course, "severe") == {
        1: "00111111",
        2: "00000",
        10: "000",
    }
    assert daily_digits_by_patient(course, "deceased") == {
        1: "00000000",
        2: "00111",
        10: "000",
    }


def test_sparse_course_on_small_warehouse(small):
    course = build_course(small, inpatient_days_only=True)
    assert daily_digits_by_patient(course, "days_since_admission") == {
        1: "012567",
        2: "012",
        10: "0",
    }
    outcomes = course.select(
        "patient_num", "in_hospital", "severe", "deceased"
    ).distinct()
    assert tuples(outcomes) == [(1, 1, 1, 0), (2, 1, 0, 1), (10, 1, 0, 1)]


def test_nested_and_reversed_stays_do_not_truncate_longer_stay(spark):
    cohort = make_input_df(spark, "cohort", [(1, "2020-04-01", 1)])
    stays = [(1, "2020-04-02", "2020-04-07"), (1, "2020-04-03", "2020-04-03")]
    stays += [(1, "2020-04-05", "2020-04-01"), (1, "2020-04-09", "2020-04-08")]
    course = clinical_course(
        cohort, make_input_df(spark, "stays", stays), Calendar.through(SMALL_AS_OF)
    )
    assert daily_digits_by_patient(course, "in_hospital") == {1: "0111111000"}
    assert daily_digits_by_patient(course, "severe") == {1: "1111111111"}


def test_course_includes_only_dates_in_date_list(spark, small):
    dates_df = make_input_df(
        spark, "date_list", [("2020-04-04",), ("2020-04-07",), ("2020-04-09",)]
    )
    course = build_course(small.with_tables(date_list=dates_df))
    assert daily_digits_by_patient(course, "days_since_admission") == {
        1: "146",
        2: "13",
        10: "1",
    }
    assert build_course(small.with_tables(date_list=dates_df.limit(0))).isEmpty()


def test_calendar_table_is_optional(small):
    course = clinical_course(small.cohort, small.stays, Calendar.through(SMALL_AS_OF))
    assert_frames_equal(course, build_course(small))


def test_date_list_includes_endpoints_and_leap_days(spark):
    first, last = date(2020, 2, 28), date(2020, 3, 1)
    assert rows_as_strings(date_list(spark, first, last)) == [
        "2020-02-28",
        "2020-02-29",
        "2020-03-01",
    ]
    assert date_list(spark, last, first).isEmpty()
