"""Markov chain forecast of current patients' states, for capacity planning."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, datediff, lead, lit, when

from wardline.functions.frames import local_frame

STATES = ("home", "ward", "severe", "dead")


def daily_transitions(course: DataFrame) -> DataFrame:
    """Derive `state` and `next_state` for each patient-day in a dense clinical course.

    `next_state` is null if the patient has no row for the next calendar day.
    """
    state = (
        when(col("deceased") == 1, "dead")
        .when(col("in_hospital") == 0, "home")
        .when(col("severe") == 1, "severe")
        .otherwise("ward")
    )
    # A generated course is already partitioned by patient, so this window needs no shuffle.
    patient_window = Window.partitionBy("patient_num").orderBy("calendar_date")
    has_next_day = (
        datediff(lead("calendar_date").over(patient_window), "calendar_date") == 1
    )
    return course.select(
        "patient_num", "calendar_date", state.alias("state")
    ).withColumn("next_state", when(has_next_day, lead("state").over(patient_window)))


def state_forecast(course: DataFrame, as_of: date, horizon_days: int = 28) -> DataFrame:
    """Forecast daily patient counts per state from `as_of` using observed transition rates.

    Spark aggregates the course to a few dozen counts, and the projection runs on the driver.
    States with no observed outgoing transitions or self-transitions are treated as absorbing.
    """
    is_as_of_date = col("calendar_date") == lit(as_of.isoformat()).cast("date")
    counts = (
        daily_transitions(course)
        .groupBy("state", "next_state", is_as_of_date)
        .count()
        .collect()
    )

    transition_counts, state_counts = np.zeros((len(STATES), len(STATES))), np.zeros(
        len(STATES)
    )
    for state, next_state, is_current, count in counts:
        if next_state is not None:
            transition_counts[STATES.index(state), STATES.index(next_state)] += count
        if is_current:
            state_counts[STATES.index(state)] += count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    projection = []
    for days_ahead in range(horizon_days + 1):
        projection += [
            (days_ahead, *row)
            for row in zip(STATES, state_counts.tolist(), strict=True)
        ]
        state_counts = state_counts @ transition_matrix
    schema = "days_ahead int, state string, expected_patients double"
    return local_frame(course.sparkSession, projection, schema)
