"""Job entry points that run each model on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.neighbours import CELL_SIZE
from wardline.models import imputation, matching, outcomes, phenotypes, propensity
from wardline.models.profiles import build_lab_profiles
from wardline.models.regression import build_admission_features
from wardline.settings import DEFAULT_AS_OF
from wardline.sources.warehouse import Warehouse


def severity_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each patient's risk of severe illness from admission features."""
    return outcomes.predict_severity_risk(
        build_admission_features(Warehouse.from_folder(spark, data_dir))
    )


def stay_length_model(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Predict the length of each patient's index stay from admission features."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return outcomes.predict_length_of_stay(
        build_admission_features(warehouse), warehouse.stays, as_of
    )


def lab_phenotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into four phenotypes by their admission labs, without using outcomes."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    profiles = build_lab_profiles(warehouse.facts, warehouse.cohort, warehouse.lab_map)
    return phenotypes.cluster_lab_phenotypes(profiles)


def lab_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each patient's admission labs, both missing and observed, from their other labs."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return imputation.impute_labs(warehouse.facts, warehouse.cohort, warehouse.lab_map)


def matched_controls(
    spark: SparkSession, data_dir: str, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Match each severe patient to a similar non-severe control, for case-control studies."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    profiles = build_lab_profiles(warehouse.facts, warehouse.cohort, warehouse.lab_map)
    return matching.match_controls(profiles, warehouse.demographics, cell_size)


def propensity_matched_outcomes(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare outcomes of early-treated patients and propensity-matched controls per drug class."""
    patients = propensity.build_landmark_cohort(
        Warehouse.from_folder(spark, data_dir), as_of
    )
    return propensity.compare_matched_outcomes(
        propensity.compute_propensity_scores(patients)
    )
