"""Match severe patients to controls on demographics and admission labs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from wardline.analysis.diagnoses import STRATUM_COLUMNS
from wardline.functions.joins import lookup_join
from wardline.functions.neighbours import CELL_SIZE, nearest_neighbours
from wardline.operators.summary import with_demographics
from wardline.storage.scratch import materialize


def match_controls(
    profiles: DataFrame, demographics: DataFrame, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Match each severe patient on labs to a non-severe control of the same sex and age group."""
    patients = materialize(
        with_demographics(profiles, demographics).select(
            *STRATUM_COLUMNS,
            "severe",
            col("patient_num").alias("id"),
            col("profile").alias("vector"),
        )
    )
    cases = patients.where("severe = 1")
    candidates = patients.where("severe <> 1")
    return (
        lookup_join(
            cases,
            materialize(candidates.groupBy(STRATUM_COLUMNS).count()),
            STRATUM_COLUMNS,
            "left",
        )
        .join(
            nearest_neighbours(cases, candidates, STRATUM_COLUMNS, cell_size),
            "id",
            "left",
        )
        .select(
            col("id").alias("patient_num"),
            zeroifnull("count").alias("n_candidates"),
            col("neighbour").alias("control_num"),
            "distance",
        )
    )
