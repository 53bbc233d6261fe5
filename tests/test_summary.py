from datetime import date, datetime

import pytest

from tests.support import make_input_df, rows_as_strings, tuples
from tests.warehouses import SMALL_AS_OF
from wardline.operators.drafts import summary_of
from wardline.operators.summary import (
    compute_follow_up_days,
    hospital_status,
    last_discharge,
    patient_summary,
)


def test_patient_summary_for_small_warehouse(small):
    assert rows_as_strings(summary_of(small, SMALL_AS_OF)) == [
        "1,2020-04-03,7,1900-01-01,1,2020-04-05,1,1900-01-01,0,female,age_2,white,1",
        "2,2020-04-06,4,2020-04-08,0,1900-01-01,0,2020-04-08,1,male,other,other,1",
        "10,2020-04-08,2,1900-01-01,1,1900-01-01,0,2021-01-01,1,other,other,other,1",
    ]


def test_race_is_masked_when_release_is_not_permitted(small):
    summary_df = patient_summary(
        small.cohort, small.stays, small.demographics, SMALL_AS_OF, 0
    )
    assert tuples(summary_df.select("race", "race_collected")) == [("other", 0)] * 3


@pytest.mark.parametrize(
    ("as_of", "nearest_day", "expected"),
    [
        (datetime(2020, 4, 10, 23, 59), False, [7, -1, -2]),
        (date(2020, 4, 10), True, [7, -1, -2]),
        (datetime(2020, 4, 10, 11, 59), True, [7, -1, -2]),
        (datetime(2020, 4, 10, 12), True, [8, -1, -2]),
        (datetime(2020, 4, 10, 18), True, [8, 0, -1]),
    ],
)
def test_follow_up_days(spark, as_of, nearest_day, expected):
    cohort = make_input_df(
        spark, "cohort", [(1, "2020-04-03"), (2, "2020-04-11"), (3, "2020-04-12")]
    )
    follow_up_df = cohort.select(
        "patient_num", compute_follow_up_days(as_of, nearest_day)
    )
    assert [row[1] for row in tuples(follow_up_df)] == expected


def test_still_in_hospital_only_when_last_discharge_equals_as_of_date(spark):
    stays = [(1, None, "2020-04-09"), (2, None, "2020-04-10")]
    stays += [(3, None, "2020-04-10"), (3, None, "2020-04-11")]
    status_df = hospital_status(
        last_discharge(make_input_df(spark, "stays", stays)), SMALL_AS_OF
    )
    assert rows_as_strings(status_df) == [
        "1,2020-04-09,0",
        "2,1900-01-01,1",
        "3,2020-04-11,0",
    ]
