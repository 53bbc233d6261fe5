"""Survival after admission: Kaplan-Meier curves and Cox hazard ratios.

Both are computed from a life table, which Spark aggregates from the patient rows: the number of
deaths and censorings per group and day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    explode,
    get,
    least,
    lit,
    posexplode,
)

from wardline.errors import ConvergenceError
from wardline.functions.frames import nested_literal, local_frame
from wardline.functions.joins import lookup_join
from wardline.storage.scratch import materialize

MAX_NEWTON_STEPS = 100
# Newton's method converges quadratically, so only rounding error remains after a step this small.
CONVERGENCE_TOLERANCE = 1e-6


def life_table(
    patients: DataFrame, group_cols: Sequence[str], as_of: date
) -> DataFrame:
    """Count deaths and censorings by group and day. Deaths after `as_of` count as censored."""
    died = coalesce(col("death_date") <= as_of, lit(False))
    follow_up_days = datediff(least("death_date", lit(as_of)), "admission_date")
    return (
        patients.where(follow_up_days >= 0)
        .groupBy(*group_cols, follow_up_days.alias("days_since_admission"))
        .agg(count_if(died).alias("n_died"), count_if(~died).alias("n_censored"))
    )


def survival_curve(patients: DataFrame, group_col: str, as_of: date) -> DataFrame:
    """Compute each group's Kaplan-Meier estimate for every day with a death or censoring."""
    day_window = Window.partitionBy(group_col).orderBy("days_since_admission")
    at_risk_window = day_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    n_at_risk = F.sum(col("n_died") + col("n_censored")).over(at_risk_window)
    return (
        life_table(patients, [group_col], as_of)
        .select(
            group_col,
            "days_since_admission",
            n_at_risk.alias("n_at_risk"),
            "n_died",
            "n_censored",
        )
        .withColumn(
            "survival", F.product(1 - col("n_died") / col("n_at_risk")).over(day_window)
        )
    )


def hazard_ratios(
    patients: DataFrame, attributes: Sequence[str], as_of: date
) -> DataFrame:
    """Fit one Cox model, with Breslow's method for ties, and return each label's hazard ratio.

    A ridge penalty of half the squared coefficients removes the need for a reference category and
    keeps the ratios of rare labels finite. The life table stays in Spark, and each iteration
    collects only aggregates by day and label and by label pair.
    """
    spark = patients.sparkSession
    n_exits = col("n_died") + col("n_censored")
    counts = materialize(
        life_table(patients, attributes, as_of).withColumn("n_exits", n_exits)
    )
    label_totals = sorted(
        counts.unpivot(["n_exits", "n_died"], list(attributes), "attribute", "label")
        .groupBy("attribute", "label")
        .agg(F.sum("n_exits"), F.sum("n_died").alias("n_died"))
        .collect()
    )
    for name in attributes:
        label_indices = [
            (row.label, index)
            for index, row in enumerate(label_totals)
            if row.attribute == name
        ]
        counts = lookup_join(
            counts,
            local_frame(spark, label_indices, f"{name} string, {name}_no int"),
            name,
        )
    encoded = counts.select(
        col("days_since_admission").alias("day"),
        array(*(f"{name}_no" for name in attributes)).alias("labels"),
        "n_died",
        "n_exits",
    )
    ratios = np.exp(
        _fit_cox_coefficients(
            materialize(encoded), np.array([row.n_died for row in label_totals])
        )
    )
    return local_frame(
        spark,
        [
            (*row, ratio)
            for row, ratio in zip(label_totals, ratios.tolist(), strict=True)
        ],
        "attribute string, label string, n_patients bigint, n_died bigint, hazard_ratio double",
    )


@dataclass(frozen=True)
class _RiskSets:
    """Daily deaths, total risk and each label's share of that risk, given coefficients `beta`."""

    beta: np.ndarray
    days: np.ndarray
    deaths: np.ndarray
    risk: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, beta: np.ndarray) -> _RiskSets:
        sums = (
            counts.select("day", "n_died", _exit_risk(beta), posexplode("labels"))
            .groupBy("day", "pos", "col")
            .agg(F.sum("n_died"), F.sum("risk"))
            .toArrow()
        )
        day, attribute_index, label_index, n_died, exit_risk = (
            column.to_numpy() for column in sums.columns
        )
        days, day_index = np.unique(day, return_inverse=True)
        exit_risk_by_label = np.zeros((len(days), len(beta)))
        exit_risk_by_label[day_index, label_index] = exit_risk
        risk_by_label = np.cumsum(exit_risk_by_label[::-1], axis=0)[::-1]
        # Each patient has one label per attribute, so the sum counts them once per attribute.
        risk = risk_by_label.sum(axis=1) / (attribute_index.max() + 1)
        deaths = np.bincount(day_index, n_died * (attribute_index == 0))
        return cls(beta, days, deaths, risk, risk_by_label / risk[:, None])

    def objective(self, label_deaths: np.ndarray) -> float:
        return (label_deaths - self.beta / 2) @ self.beta - self.deaths @ np.log(
            self.risk
        )

    def newton_step(self, counts: DataFrame, label_deaths: np.ndarray) -> np.ndarray:
        cumulative_hazard = np.cumsum(
            np.bincount(self.days, self.deaths / self.risk)
        ).tolist()
        expected_deaths = _exit_risk(self.beta) * get(
            nested_literal(cumulative_hazard, "array<double>"), "day"
        )
        label_pairs = (
            counts.select(
                "labels",
                expected_deaths.alias("expected"),
                explode("labels").alias("one"),
            )
            .withColumn("other", explode("labels"))
            .groupBy("one", "other")
            .sum("expected")
            .toArrow()
        )
        row_index, col_index, pair_weights = (
            column.to_numpy() for column in label_pairs.columns
        )

        def apply_information_matrix(direction: np.ndarray) -> np.ndarray:
            second_moment_term = np.bincount(
                row_index, pair_weights * direction[col_index], len(direction)
            )
            return (
                direction
                + second_moment_term
                - (self.deaths * (self.shares @ direction)) @ self.shares
            )

        return _solve_conjugate_gradient(
            apply_information_matrix,
            label_deaths - self.deaths @ self.shares - self.beta,
        )


def _exit_risk(beta: np.ndarray) -> Column:
    coefficients = nested_literal(beta.tolist(), "array<double>")
    linear_predictor = aggregate(
        "labels", lit(0.0), lambda acc, label: acc + coefficients[label]
    )
    return (col("n_exits") * exp(linear_predictor)).alias("risk")


def _fit_cox_coefficients(counts: DataFrame, label_deaths: np.ndarray) -> np.ndarray:
    if not label_deaths.any():
        return np.zeros(len(label_deaths))
    current = _RiskSets.of(counts, np.zeros(len(label_deaths)))
    for _ in range(MAX_NEWTON_STEPS):
        step = current.newton_step(counts, label_deaths)
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return current.beta + step
        current_objective = current.objective(label_deaths)
        trial = _RiskSets.of(counts, current.beta + step)
        # Skip step halving near the optimum, where rounding noise in the objective would reject
        # good steps.
        while (
            np.abs(step).max() > 1e-4
            and not trial.objective(label_deaths) >= current_objective
        ):
            step /= 2
            trial = _RiskSets.of(counts, current.beta + step)
        current = trial
    raise ConvergenceError(
        f"the hazard ratios did not settle in {MAX_NEWTON_STEPS} steps"
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a linear system by conjugate gradients, without building a label-by-label matrix."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > 1e-20 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution
