"""Impute admission labs from each patient's other lab results.

Log-transformed values are assumed to be multivariate normal. Each test is estimated by its
conditional mean given the patient's other tests, so one model handles every missingness pattern.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_keys,
    min_by,
    pandas_udf,
    posexplode,
    transform_values,
    try_element_at,
)

from wardline.models.profiles import (
    LabScales,
    get_admission_labs,
    collect_map_by_test,
    log_transform,
)
from wardline.models.regression import (
    MAX_Z_SCORE,
    TRAIN_CUTOFF_DATE,
    assign_train_test_split,
)
from wardline.storage.scratch import materialize

# Maximum number of matrix entries per batched inversion in a task.
ENTRIES_PER_CHUNK = 4_000_000


def impute_labs(
    facts: DataFrame,
    cohort: DataFrame,
    lab_map: DataFrame,
    train_before: date = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Return `observed` (nullable) and `estimate` per test for each patient with admission labs.

    Estimates are leave-one-out: they never use the patient's own result for that test, so rows with
    an observed value can be used to evaluate imputation accuracy.
    """
    patients = materialize(
        get_admission_labs(facts, cohort, lab_map, carry="admission_date")
        .groupBy(
            "patient_num", assign_train_test_split(train_before).alias("split"), "loinc"
        )
        .agg(min_by("value", "days_since_admission").alias("value"))
        .groupBy("patient_num", "split")
        .agg(collect_map_by_test(col("loinc"), col("value")).alias("results"))
    ).withColumn(
        "levels", transform_values("results", lambda _, value: log_transform(value))
    )

    is_training = col("split") == "train"
    training_scales = LabScales.fit(patients.where(is_training), robust=True)
    scales = _add_unseen_tests(training_scales, patients)
    standardised = patients.withColumn(
        "scores", scales.scores(float("nan"), MAX_Z_SCORE)
    )
    covariance = _compute_covariance(standardised.where(is_training), len(scales.tests))

    estimates = _compute_conditional_estimates(col("scores"), covariance, scales)
    loinc = lit(scales.tests).cast("array<string>")[col("position")]
    return standardised.select(
        "*", posexplode(estimates).alias("position", "estimate")
    ).select(
        "patient_num",
        loinc.alias("loinc"),
        "split",
        try_element_at("results", loinc).alias("observed"),
        "estimate",
    )


def _add_unseen_tests(scales: LabScales, patients: DataFrame) -> LabScales:
    """Add tests absent from the training set, defaulting their centre and spread to 0."""
    test_rows = patients.select(explode(map_keys("results"))).distinct().collect()
    unseen_tests = sorted({row[0] for row in test_rows} - set(scales.tests))
    zeros = [0.0] * len(unseen_tests)
    return LabScales(
        scales.tests + unseen_tests, scales.centres + zeros, scales.spreads + zeros
    )


def _compute_covariance(training: DataFrame, n_tests: int) -> np.ndarray:
    """Estimate the covariance of the z-scores from pairwise-complete second moments."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products, pair_counts = np.zeros((2, n_tests, n_tests))
        for batch in batches:
            scores = np.stack(batch.scores.to_numpy())
            values = np.nan_to_num(scores)
            observed_mask = np.isfinite(scores).astype(float)
            products += values.T @ values
            pair_counts += observed_mask.T @ observed_mask
        yield pd.DataFrame(
            {
                "entry": np.arange(n_tests * n_tests),
                "product": products.ravel(),
                "pairs": pair_counts.ravel(),
            }
        )

    sums = (
        training.select("scores")
        .mapInPandas(compute_partial_sums, "entry bigint, product double, pairs double")
        .groupBy("entry")
        .sum("product", "pairs")
        .collect()
    )
    products, pair_counts = np.zeros((2, n_tests, n_tests))
    for flat_index, product, count in sums:
        products.flat[flat_index], pair_counts.flat[flat_index] = product, count

    # A pairwise estimate may not be positive semidefinite. Clip negative eigenvalues to zero and
    # add a ridge term that shrinks as the number of patients grows.
    eigenvalues, eigenvectors = np.linalg.eigh(products / np.maximum(pair_counts, 1))
    ridge = 0.05 + 3 * n_tests / pair_counts.max(initial=1)
    return (eigenvectors * (np.maximum(eigenvalues, 0) + ridge)) @ eigenvectors.T


def _compute_conditional_estimates(
    scores: Column, covariance: np.ndarray, scales: LabScales
) -> Column:
    centres = scales.centres
    spreads = scales.spreads
    identity = np.eye(len(covariance))

    def compute_conditional_means(z_scores: np.ndarray) -> np.ndarray:
        values = np.nan_to_num(z_scores)
        observed_mask = np.isfinite(z_scores)
        pair_mask = observed_mask[:, :, None] & observed_mask[:, None, :]
        precision = np.linalg.inv(np.where(pair_mask, covariance, identity))
        imputed_scores = np.einsum("pij,pj->pi", precision, values) @ covariance
        leave_one_out_sums = np.einsum("pij,pj->pi", precision * (identity - 1), values)
        return np.where(
            observed_mask,
            leave_one_out_sums / np.einsum("pii->pi", precision),
            imputed_scores,
        )

    @pandas_udf("array<double>")
    def estimate_labs(batch: pd.Series) -> pd.Series:
        n_chunks = 1 + len(batch) * covariance.size // ENTRIES_PER_CHUNK
        chunks = np.array_split(np.stack(batch.to_numpy()), n_chunks)
        log_values = (
            np.concatenate([compute_conditional_means(chunk) for chunk in chunks])
            * spreads
            + centres
        )
        return pd.Series(list(np.expm1(np.maximum(log_values, 0))))

    return estimate_labs(scores)
