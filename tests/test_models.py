"""Test model accuracy on a temporal holdout of later admissions and check for data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import assert_frames_equal, make_input_df, run_sql, tuples
from wardline.functions.frames import local_frame
from wardline.models import jobs
from wardline.models.imputation import impute_labs
from wardline.models.outcomes import predict_severity_risk, predict_length_of_stay
from wardline.models.phenotypes import cluster_lab_phenotypes
from wardline.models.propensity import (
    build_landmark_cohort,
    compare_matched_outcomes,
    compute_propensity_scores,
)
from wardline.models.regression import (
    TRAIN_CUTOFF_DATE,
    FeatureEncoder,
    RidgeModel,
    build_admission_features,
)
from wardline.settings import DEFAULT_AS_OF
from wardline.sources.warehouse import Warehouse
from wardline.storage.scratch import materialize

ADMISSION_LABS_SQL = """
    SELECT patient_num, concept_code AS loinc, avg(value) AS mean,
           arg_min(value, days_since_admission) AS earliest
    FROM $daily_labs WHERE days_since_admission BETWEEN 0 AND 2 GROUP BY ALL
"""


def standardized_lab_profiles(data_dir):
    means = run_sql(data_dir, ADMISSION_LABS_SQL).to_pandas()
    log_means = np.log1p(
        means.pivot(index="patient_num", columns="loinc", values="mean").clip(0)
    )
    has_variance = log_means.max() > log_means.min()
    return (
        (log_means - log_means.mean()) / log_means.std(ddof=0).where(has_variance)
    ).fillna(0)


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return Warehouse.from_folder(spark, awkward_dir)


def test_admission_features_exclude_future_data(spark, small):
    facts = [
        (1, "D10:A01", "2020-04-02 23:59:59"),
        (1, "MED:3", "2020-04-02"),
        (1, "LAB:2", "2020-04-04 23:59:59", 0),
        (1, "LAB:3", "2020-02-03", 0),
        (1, "D10:B02", "2020-04-03"),
        (1, "MED:1", "2020-04-03"),
        (1, "LAB:3", "2020-04-05", 5),
        (1, "P9:96.04", "2020-04-03"),
    ]
    features = build_admission_features(
        small.with_tables(facts=make_input_df(spark, "facts", facts))
    )
    patient = features.where("patient_num = 1").first()
    assert patient.levels == {"1988-5": 0.0, "earlier 48065-7": 0.0}
    assert sorted(patient.traits) == [
        "DIAG-ICD10=A01",
        "MED-CLASS=CLASS_B",
        "age_group=age_2",
        "race=white",
        "sex=female",
    ]


def test_rare_categorical_features_are_retained(spark):
    patients = spark.range(5000).selectExpr(
        "array('shared', string(id)) AS traits",
        "map('1-1', double(id)) AS levels",
        "id % 2 AS odd",
    )
    encoder = FeatureEncoder.fit(patients)
    assert set(encoder.traits) == set(map(str, range(5000)))
    for family in ("binomial", "gaussian"):
        model = RidgeModel.fit(
            encoder.transform(patients), encoder, col("odd"), family, 50.0
        )
        assert model.regression.coefficients.numNonzeros() == 5001


def test_severity_risk_auc_and_calibration_on_holdout(spark, large_sample_dir):
    predictions = jobs.severity_risk_model(spark, large_sample_dir).toPandas()
    test_df = predictions[predictions.split == "test"]
    severe_scores, non_severe_scores = (
        test_df.risk[test_df.label == label].to_numpy() for label in (1, 0)
    )
    assert predictions.risk.between(0, 1).all()
    assert len(test_df) > 1000
    assert (severe_scores[:, None] > non_severe_scores).mean() >= 0.8
    assert test_df.risk.mean() == pytest.approx(test_df.label.mean(), abs=0.04)


def test_length_of_stay_model_beats_median_baseline_on_holdout(spark, large_sample_dir):
    predictions = jobs.stay_length_model(spark, large_sample_dir).toPandas()
    assert (predictions.predicted_days >= 0).all()
    train_df, test_df = (
        predictions[predictions.split == split].dropna() for split in ("train", "test")
    )
    model_mae = (test_df.predicted_days - test_df.actual_days).abs().mean()
    assert (
        model_mae
        <= 0.92 * (train_df.actual_days.median() - test_df.actual_days).abs().mean()
    )


def test_holdout_labels_do_not_affect_predictions(awkward, awkward_dir):
    features = materialize(build_admission_features(awkward))
    is_holdout = col("admission_date") >= TRAIN_CUTOFF_DATE
    relabelled = features.withColumn(
        "severe", when(is_holdout, 1).otherwise(col("severe"))
    )
    assert_frames_equal(
        predict_severity_risk(features).drop("label"),
        predict_severity_risk(relabelled).drop("label"),
    )

    predictions = predict_length_of_stay(features, awkward.stays, DEFAULT_AS_OF)
    train_stays = awkward.stays.join(
        features.where(is_holdout), "patient_num", "left_anti"
    )
    blinded_predictions = predict_length_of_stay(features, train_stays, DEFAULT_AS_OF)
    assert_frames_equal(
        predictions.drop("actual_days"), blinded_predictions.drop("actual_days")
    )
    expected_lengths = run_sql(awkward_dir, "FROM $index_stay_lengths")
    assert_frames_equal(predictions.drop("predicted_days"), expected_lengths)


def test_degenerate_training_set_falls_back_to_training_mean(small):
    features = materialize(build_admission_features(small))
    single_class_predictions = predict_severity_risk(
        features.withColumn("severe", lit(1))
    )
    assert [row.risk for row in single_class_predictions.collect()] == [1] * 4
    empty_train_predictions = predict_severity_risk(
        features, train_before=TRAIN_CUTOFF_DATE.replace(year=2000)
    )
    assert [row.risk for row in empty_train_predictions.collect()] == [0] * 4


@pytest.mark.parametrize("warehouse", ["large_sample_dir", "awkward_dir"])
def test_phenotype_clusters_are_compact_with_nearest_centroid_assignment(
    spark, request, warehouse
):
    data_dir = request.getfixturevalue(warehouse)
    profiles = standardized_lab_profiles(data_dir)
    assignments = (
        jobs.lab_phenotypes(spark, data_dir)
        .toPandas()
        .set_index("patient_num")
        .sort_index()
    )
    assert list(assignments.index) == list(profiles.index)

    centroids = profiles.groupby(assignments.phenotype).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(assignments.distance) == pytest.approx(
        distances[range(len(assignments)), assignments.phenotype]
    )
    assert (distances.argmin(axis=1) == assignments.phenotype).mean() >= 0.98
    assert (assignments.distance**2).sum() <= 0.92 * (profiles.to_numpy() ** 2).sum()


@pytest.mark.parametrize("rare", [[], [1.0], [1e-4, 5.0, 5.0001]])
def test_few_distinct_profiles_each_form_their_own_cluster(spark, rare):
    rows = [
        (patient_num, 1, [score])
        for patient_num, score in enumerate([0.0] * 500 + rare)
    ]
    profiles = local_frame(
        spark, rows, "patient_num int, n_labs int, profile array<double>"
    )
    clusters = (
        cluster_lab_phenotypes(profiles).select("phenotype", "distance").distinct()
    )
    assert tuples(clusters) == [
        (cluster_id, 0.0) for cluster_id in range(len(rare) + 1)
    ]


@pytest.mark.parametrize("warehouse", ["sample_dir", "awkward_dir"])
def test_controls_are_nearest_neighbours_within_stratum(spark, request, warehouse):
    data_dir = request.getfixturevalue(warehouse)
    profiles = standardized_lab_profiles(data_dir)
    cohort = (
        run_sql(data_dir, "FROM $described_cohort").to_pandas().set_index("patient_num")
    )
    cohort = cohort.loc[profiles.index]
    matches = tuples(jobs.matched_controls(spark, data_dir))

    assert [row[0] for row in matches] == list(cohort.index[cohort.severe == 1])
    for case, n_candidates, control, distance in matches:
        same_stratum = (cohort.sex == cohort.sex[case]) & (
            cohort.age_group == cohort.age_group[case]
        )
        differences = profiles[same_stratum & (cohort.severe != 1)] - profiles.loc[case]
        distances = (differences**2).sum(axis=1) ** 0.5
        assert n_candidates == len(distances)
        if n_candidates:
            assert [distances[control], distances.min()] == pytest.approx(
                [distance] * 2
            )
        else:
            assert (control, distance) == (None, None)


def test_approximate_control_matching_is_close_to_exact_in_large_strata(
    spark, large_sample_dir
):
    exact, approximate = (
        jobs.matched_controls(spark, large_sample_dir, cell_size)
        .toPandas()
        .set_index("patient_num")
        for cell_size in (10_000, 64)
    )
    in_large_stratum = exact.n_candidates > 128
    assert in_large_stratum.mean() > 0.5
    assert (approximate.distance / exact.distance)[in_large_stratum].le(
        1.2
    ).mean() >= 0.9


def test_imputation_beats_median_baseline_on_holdout(spark, large_sample_dir):
    imputed_df = jobs.lab_imputation(spark, large_sample_dir).toArrow().to_pandas()
    assert (
        len(imputed_df) == imputed_df.patient_num.nunique() * imputed_df.loinc.nunique()
    )
    assert imputed_df.estimate.between(0, 1e12).all()

    observed_df = imputed_df.dropna().astype({"observed": float})
    medians = (
        observed_df[observed_df.split == "train"].groupby("loinc")["observed"].median()
    )
    test_df = observed_df[observed_df.split == "test"]
    model_log_mae, baseline_log_mae = (
        (np.log1p(estimates) - np.log1p(test_df.observed)).abs().mean()
        for estimates in (test_df.estimate, test_df.loinc.map(medians))
    )
    assert model_log_mae <= 0.85 * baseline_log_mae


def test_imputed_estimate_does_not_leak_observed_value(spark, small):
    rng = np.random.default_rng(1)
    lab_values = rng.lognormal(size=60).round(3)
    cohort = [(patient, "2020-04-01") for patient in range(60)]
    cohort += [(patient, "2020-12-01") for patient in (100, 101, 102)]
    facts = [
        (patient, code, "2020-04-01", value)
        for patient, value in enumerate(lab_values)
        for code in ("LAB:2", "LAB:3")
    ]
    facts += [(patient, "LAB:3", "2020-12-01", 4) for patient in (100, 101, 102)]
    facts += [(100, "LAB:2", "2020-12-02", 1), (101, "LAB:2", "2020-12-02", 900)]
    facts += [(100, "LAB:2", "2020-12-03", 7), (102, "NEW", "2020-12-01", 3)]
    lab_map = small.lab_map.union(make_input_df(spark, "lab_map", [("9-9", "NEW", 1)]))

    imputed_df = impute_labs(
        make_input_df(spark, "facts", facts),
        make_input_df(spark, "cohort", cohort),
        lab_map,
    )
    test_rows = tuples(imputed_df.where("split = 'test' AND loinc = '1988-5'"))
    assert imputed_df.count() == 63 * 3
    assert [row[3] for row in test_rows] == [1, 900, None]
    assert [row[4] for row in test_rows] == pytest.approx([test_rows[0][4]] * 3)
    assert test_rows[0][4] > 2 * np.median(lab_values)


def test_imputation_reports_earliest_observed_values(spark, awkward_dir):
    observed_df = jobs.lab_imputation(spark, awkward_dir).dropna()
    earliest_sql = (
        f"SELECT patient_num, loinc, earliest AS observed FROM ({ADMISSION_LABS_SQL})"
    )
    assert_frames_equal(
        observed_df.select("patient_num", "loinc", "observed"),
        run_sql(awkward_dir, earliest_sql),
    )


def test_matching_removes_confounding_and_preserves_treatment_effect(spark):
    rng = np.random.default_rng(1)
    n = 20_000
    illness = rng.normal(size=n)
    propensity = 1 / (1 + np.exp(-illness))
    placebo, cure = rng.random((2, n)) < propensity
    death = rng.random(n) < 0.2 + 0.6 * propensity - 0.15 * cure
    patients = pd.DataFrame(
        {
            "illness": illness,
            "placebo": placebo,
            "cure": cure,
            "death": death * 1,
            "severe": 0,
        }
    )
    landmark_cohort = spark.createDataFrame(patients).selectExpr(
        "map('1-1', illness) AS levels",
        "array('sex=other') AS traits",
        "array_compact(array(if(placebo, 'PLACEBO', NULL), if(cure, 'CURE', NULL)))"
        " AS early_classes",
        "death",
        "severe",
    )
    outcomes = {
        row.med_class: row
        for row in compare_matched_outcomes(
            compute_propensity_scores(landmark_cohort)
        ).collect()
    }

    assert death[placebo].mean() - death[~placebo].mean() > 0.06
    assert outcomes["PLACEBO"].death_difference == pytest.approx(0, abs=0.02)
    assert outcomes["CURE"].death_difference == pytest.approx(-0.15, abs=0.02)
    assert outcomes["CURE"].death_standard_error == pytest.approx(0.008, abs=0.003)
    assert outcomes["CURE"].n_treated == cure.sum()
    assert (
        outcomes["CURE"].imbalance_before
        > 0.7
        > 0.02
        > abs(outcomes["CURE"].imbalance_after)
    )


def test_matching_adjusts_for_rare_confounder(spark):
    rng = np.random.default_rng(2)
    n = 20_000
    frail = rng.random(n) < 0.01
    treated, death = rng.random((2, n)) < np.where(frail, 0.7, 0.02)
    noise_covariate = rng.integers(0, 40, n)
    patients = pd.DataFrame(
        {"frail": frail, "treated": treated, "death": death * 1, "x": noise_covariate}
    )
    landmark_cohort = spark.createDataFrame(patients).selectExpr(
        "map('1-1', 1.0D) AS levels",
        "array_compact(array(string(x), if(frail, 'frail', NULL))) AS traits",
        "if(treated, array('PLACEBO'), NULL) AS early_classes",
        "death",
        "0 AS severe",
    )
    (result,) = compare_matched_outcomes(
        compute_propensity_scores(landmark_cohort)
    ).collect()

    assert death[treated].mean() - death[~treated].mean() > 0.15
    assert result.death_difference == pytest.approx(0, abs=0.04)
    standardized_mean_diff = (
        frail[treated].mean() - frail[~treated].mean()
    ) / frail.std()
    assert result.covariate_gap_before == pytest.approx(standardized_mean_diff)
    assert result.covariate_gap_after < 0.1 * standardized_mean_diff


def test_landmark_cohort_excludes_early_outcomes(spark, small):
    cohort = [
        (1, "2020-04-03", 1, "2020-04-06"),
        (2, "2020-04-06", 0, None, "2020-04-08"),
    ]
    cohort += [(4, "2020-04-09", 0), (10, "2020-04-08", 1)]
    landmark_cohort = build_landmark_cohort(
        small.with_tables(cohort=make_input_df(spark, "cohort", cohort)), DEFAULT_AS_OF
    )
    assert tuples(landmark_cohort.select("early_classes", "death", "severe")) == [
        (["CLASS_A"], 0, 1)
    ]
    assert landmark_cohort.first().levels.keys() == {"earlier 48065-7"}


def test_landmark_cohort_uses_fixed_follow_up_window(spark, small):
    cohort = [
        (1, "2020-04-01", 0, None, "2020-04-29"),
        (2, "2020-03-31", 0, None, "2020-04-29"),
    ]
    cohort = make_input_df(
        spark, "cohort", [*cohort, (10, "2020-04-02", 0, None, "2020-04-20")]
    )
    landmark_cohort = build_landmark_cohort(
        small.with_tables(cohort=cohort), date(2020, 4, 29)
    )
    assert tuples(landmark_cohort.select("death")) == [(0,), (1,)]


def test_matched_outcomes_on_edge_case_data(spark, awkward_dir):
    rows = jobs.propensity_matched_outcomes(spark, awkward_dir).collect()
    assert rows
    for row in rows:
        assert 0 <= row.n_matched <= row.n_treated
        assert (row.death_difference is None) == (row.n_matched == 0)
