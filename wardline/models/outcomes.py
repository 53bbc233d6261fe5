"""Predict severity risk and length of stay from admission features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    when,
)

from wardline.functions.columns import flag
from wardline.functions.frames import cached
from wardline.models.regression import (
    TRAIN_CUTOFF_DATE,
    FeatureEncoder,
    RidgeModel,
    assign_train_test_split,
)
from wardline.storage.scratch import materialize

RISK_PENALTY, STAY_PENALTY = 50.0, 200.0


def predict_severity_risk(
    features: DataFrame, train_before: date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Predict each patient's severity `risk` with logistic regression fit on earlier admissions."""
    patients = materialize(
        features.withColumns(
            {
                "split": assign_train_test_split(train_before),
                "label": flag(col("severe") == 1),
            }
        )
    )
    is_training = col("split") == "train"
    encoder = FeatureEncoder.fit(patients.where(is_training))
    encoded = encoder.transform(patients)
    with cached(encoded.where(is_training)) as training:
        model = RidgeModel.fit(
            training, encoder, col("label"), "binomial", RISK_PENALTY
        )
    return model.predict(encoded, "risk").select(
        "patient_num", "split", "label", "risk"
    )


def predict_length_of_stay(
    features: DataFrame,
    stays: DataFrame,
    as_of: date,
    train_before: date = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Return `predicted_days` for each patient's index stay, and `actual_days` if it has ended.

    The target is log-transformed, so the prediction represents a typical stay rather than a mean
    inflated by a few very long stays.
    """
    discharge_date = F.max("discharge_date")
    stay_days = datediff(discharge_date, "admission_date")
    stay_lengths = stays.groupBy("patient_num", "admission_date").agg(
        when((stay_days >= 0) & (discharge_date < as_of), stay_days).alias(
            "actual_days"
        )
    )
    patients = materialize(
        features.join(
            stay_lengths, ["patient_num", "admission_date"], "left"
        ).withColumn("split", assign_train_test_split(train_before))
    )
    is_training = (col("split") == "train") & isnotnull("actual_days")
    encoder = FeatureEncoder.fit(patients.where(is_training))
    encoded = encoder.transform(patients)
    with cached(encoded.where(is_training)) as training:
        model = RidgeModel.fit(
            training, encoder, log1p("actual_days"), "gaussian", STAY_PENALTY
        )
    predicted_days = greatest(expm1("log_days"), lit(0.0))
    return model.predict(encoded, "log_days").select(
        "patient_num", "split", "actual_days", predicted_days.alias("predicted_days")
    )
