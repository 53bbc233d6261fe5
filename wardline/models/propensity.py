"""Compare outcomes of early treatment using propensity score matching."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    avg,
    col,
    collect_set,
    concat,
    count_if,
    date_add,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    map_filter,
    map_from_arrays,
    size,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardline.functions.columns import flag
from wardline.functions.frames import cached, nested_literal, run_concurrently
from wardline.functions.joins import lookup_join
from wardline.models.regression import (
    MAX_Z_SCORE,
    FeatureEncoder,
    RidgeModel,
    get_feature_observations,
    build_admission_features,
)
from wardline.operators.concepts import MED_CLASS
from wardline.operators.course import deceased_from, severe_from
from wardline.operators.summary import filter_hospitalised
from wardline.sources.warehouse import Warehouse
from wardline.storage.scratch import materialize

# Treatment given by this day counts as early. Outcome follow-up starts here.
LANDMARK_DAY = 2
# Last day of follow-up (inclusive), so that every patient has the same follow-up period.
HORIZON_DAY = 28
# Strong regularisation prevents overfitting to the few patients on a rare drug.
L2_PENALTY = 20.0
# Matched patients' log odds of treatment differ by less than this many standard deviations.
CALIPER = 0.2


def build_landmark_cohort(
    warehouse: Warehouse,
    as_of: date,
    landmark_day: int = LANDMARK_DAY,
    horizon_day: int = HORIZON_DAY,
) -> DataFrame:
    """Return covariates, treatments and outcomes of patients alive and not severe at the landmark.

    `early_classes` lists the drug classes given by the landmark day; `death` and `severe` are later
    outcomes. Starting follow-up at the landmark avoids immortal time bias and reverse causation,
    where a drug appears to cause the deterioration it was given for. `levels` and `traits` only use
    data through the day before admission, so early treatment cannot have affected them. Patients
    whose follow-up ends after `as_of` are excluded.
    """
    day = col("days_since_admission")
    observations = materialize(
        get_feature_observations(warehouse).where(day <= landmark_day)
    )
    treatments = (
        observations.where((col("concept_type") == MED_CLASS) & (day >= 0))
        .groupBy("patient_num")
        .agg(collect_set("concept_code").alias("early_classes"))
    )
    landmark, horizon = (
        date_add("admission_date", offset) for offset in (landmark_day, horizon_day)
    )
    return (
        filter_hospitalised(
            build_admission_features(warehouse, observations, last_lab_day=-1),
            warehouse.stays,
        )
        .where(
            (horizon <= as_of)
            & (least(severe_from(), deceased_from(), horizon) > landmark)
        )
        .join(treatments, "patient_num", "left")
        .select(
            "levels",
            "traits",
            "early_classes",
            flag(deceased_from() <= horizon).alias("death"),
            flag(severe_from() <= horizon).alias("severe"),
        )
    )


def compute_propensity_scores(patients: DataFrame) -> DataFrame:
    """Return `treated` and the fitted `log_odds` of treatment per landmark patient and drug class.

    `covariates` maps the patient's traits to 1 and their lab tests to z-scores.
    """
    patients = materialize(patients)
    class_rows = patients.select(explode("early_classes")).distinct().collect()
    med_classes = sorted(row[0] for row in class_rows)
    labels = {name: flag(array_contains("early_classes", name)) for name in med_classes}

    encoder = FeatureEncoder.fit(patients)
    scored = encoder.transform(patients)
    with cached(scored) as training:
        fit_model = partial(
            RidgeModel.fit, training, encoder, family="binomial", penalty=L2_PENALTY
        )
        models = run_concurrently(
            patients.sparkSession, lambda name: fit_model(labels[name]), med_classes
        )
    score_columns = [f"propensity_{index}" for index in range(len(med_classes))]
    for name, column in zip(med_classes, score_columns, strict=True):
        scored = models[name].predict(scored, column)

    names = concat("traits", nested_literal(encoder.scales.tests, "array<string>"))
    trait_indicators = array_repeat(lit(1.0), size("traits"))
    values = concat(trait_indicators, encoder.scales.scores(limit=MAX_Z_SCORE))
    covariates = map_filter(map_from_arrays(names, values), lambda _, value: value != 0)
    scored = materialize(
        scored.select(
            "early_classes",
            "death",
            "severe",
            *score_columns,
            covariates.alias("covariates"),
        )
    )

    propensities = map_from_arrays(lit(med_classes), array(*score_columns)).cast(
        "map<string,double>"
    )
    propensity = col("propensity")
    return scored.select(
        "*", explode(propensities).alias("med_class", "propensity")
    ).select(
        "med_class",
        flag(array_contains("early_classes", col("med_class"))).alias("treated"),
        zeroifnull(log(try_divide(propensity, 1 - propensity))).alias("log_odds"),
        "death",
        "severe",
        "covariates",
    )


def compare_matched_outcomes(scores: DataFrame, caliper: float = CALIPER) -> DataFrame:
    """Compare death and severe illness in treated patients and matched controls, per drug class.

    Scores are binned into strata one caliper wide. Each treated patient is matched to all untreated
    patients in the same stratum, whose weights sum to 1. This uses every control and needs only
    per-stratum counts, not explicit pairs. `imbalance_before` and `imbalance_after` are the
    standardised mean difference (SMD) of the score; `covariate_gap_before` and
    `covariate_gap_after` are the largest absolute SMD of any covariate. Only measured confounders
    are adjusted for.
    """
    n_treated = col("n_treated")
    n_control = col("n_control")
    n_matched = n_treated * flag(n_control > 0)

    def weighted_mean(metric: str, weight: Column) -> Column:
        return try_divide(F.sum(weight * col(metric)), F.sum(weight))

    def compute_imbalance(treated_weight: Column, control_weight: Column) -> Column:
        mean_diff = weighted_mean("log_odds_treated", treated_weight) - weighted_mean(
            "log_odds_control", control_weight
        )
        return mean_diff / F.max("spread")

    def build_outcome_columns(outcome: str) -> list[Column]:
        treated_rate = col(f"{outcome}_treated")
        control_rate = col(f"{outcome}_control")
        variance = try_divide(
            treated_rate * (1 - treated_rate), n_treated
        ) + try_divide(control_rate * (1 - control_rate), n_control)
        rates = {
            arm: weighted_mean(f"{outcome}_{arm}", n_matched)
            for arm in ("treated", "control")
        }
        standard_error = try_divide(
            sqrt(F.sum(n_matched**2 * variance)), F.sum(n_matched)
        )
        return [
            *(rate.alias(f"{outcome}_rate_{arm}") for arm, rate in rates.items()),
            (rates["treated"] - rates["control"]).alias(f"{outcome}_difference"),
            standard_error.alias(f"{outcome}_standard_error"),
        ]

    stddev = greatest(stddev_pop("log_odds"), lit(1e-6)).alias("spread")
    stddev_by_class = materialize(scores.groupBy("med_class").agg(stddev))
    binned_scores = lookup_join(scores, stddev_by_class, "med_class").withColumn(
        "band", floor(col("log_odds") / (caliper * col("spread")))
    )
    strata = materialize(_aggregate_strata(binned_scores))
    outcomes = strata.groupBy("med_class").agg(
        F.sum(n_treated).alias("n_treated"),
        F.sum(n_matched).alias("n_matched"),
        F.sum(n_control * flag(n_treated > 0)).alias("n_controls"),
        compute_imbalance(n_treated, n_control).alias("imbalance_before"),
        compute_imbalance(n_matched, n_matched).alias("imbalance_after"),
        *build_outcome_columns("death"),
        *build_outcome_columns("severe"),
    )
    return outcomes.join(
        _compute_covariate_imbalance(binned_scores, strata), "med_class", "left"
    )


def _aggregate_strata(binned_scores: DataFrame) -> DataFrame:
    """Compute each arm's size, mean score and outcome rates per drug class and score stratum."""
    arm_filters = {"treated": col("treated") == 1, "control": col("treated") == 0}
    return binned_scores.groupBy("med_class", "spread", "band").agg(
        *(count_if(in_arm).alias(f"n_{arm}") for arm, in_arm in arm_filters.items()),
        *(
            avg(when(in_arm, col(metric))).alias(f"{metric}_{arm}")
            for arm, in_arm in arm_filters.items()
            for metric in ("log_odds", "death", "severe")
        ),
    )


def _compute_covariate_imbalance(
    binned_scores: DataFrame, strata: DataFrame
) -> DataFrame:
    """Compute the largest absolute standardised mean difference of any covariate per drug class."""
    n_treated = col("n_treated")
    n_control = col("n_control")
    value = col("value")
    n_matched = n_treated * flag(n_control > 0)

    def sum_over_class(count: Column) -> Column:
        return F.sum(count).over(Window.partitionBy("med_class"))

    def build_arm_weights(
        share: Column, control_count: Column, treated_count: Column
    ) -> Column:
        """Return signed [control, treated] per-patient weights for the difference in means."""
        return array(
            -try_divide(share, control_count), try_divide(share, treated_count)
        )

    stratum_weights = strata.select(
        "med_class",
        "band",
        sum_over_class(n_treated + n_control).alias("n"),
        build_arm_weights(
            lit(1), sum_over_class(n_control), sum_over_class(n_treated)
        ).alias("before"),
        build_arm_weights(
            try_divide(n_matched, sum_over_class(n_matched)), n_control, n_treated
        ).alias("after"),
    )
    variance = F.sum(value**2) / col("n") - (F.sum(value) / col("n")) ** 2
    stddev = when(variance > 1e-12, sqrt(variance))
    return (
        lookup_join(
            binned_scores, stratum_weights, ["med_class", "band"], no_larger_than=strata
        )
        .select("*", explode("covariates").alias("covariate", "value"))
        .groupBy("med_class", "n", "covariate")
        .agg(
            *(
                (F.abs(F.sum(value * get(stage, "treated"))) / stddev).alias(stage)
                for stage in ("before", "after")
            )
        )
        .groupBy("med_class")
        .agg(
            F.max("before").alias("covariate_gap_before"),
            F.max("after").alias("covariate_gap_after"),
            F.max(struct("after", "covariate"))["covariate"].alias(
                "least_balanced_covariate"
            ),
        )
    )
