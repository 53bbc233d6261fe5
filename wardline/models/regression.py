"""Ridge regression on patient features available at admission."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    when,
)

from wardline.errors import ConvergenceError
from wardline.models.profiles import LabScales, collect_map_by_test, log_transform
from wardline.operators import concepts
from wardline.operators.drafts import OBSERVATION_INPUTS
from wardline.operators.observations import CONCEPT_KEY, observations
from wardline.operators.summary import DEMOGRAPHIC_COLUMNS, with_demographics
from wardline.sources.warehouse import Warehouse

# Train on admissions before this date and test on the rest, to mirror prospective use.
TRAIN_CUTOFF_DATE = date(2020, 11, 1)

# Admission lab window, in days since admission. Earlier labs become separate features.
FIRST_LAB_DAY, LAST_LAB_DAY = -2, 1
# Clip z-scores at this limit so that a result recorded in the wrong unit cannot dominate.
MAX_Z_SCORE = 3.0
MAX_ITERATIONS, TOLERANCE = 1000, 1e-5


def assign_train_test_split(cutoff_date: date) -> Column:
    """Return 'train' if `admission_date` is before `cutoff_date`, otherwise 'test'."""
    return when(col("admission_date") < cutoff_date, "train").otherwise("test")


def get_feature_observations(warehouse: Warehouse) -> DataFrame:
    """Return the observations used to build features: one year of medical history, plus labs."""
    warehouse.require(*OBSERVATION_INPUTS, "demographics")
    history_rules = concepts.build_history_rules(warehouse.site, warehouse.med_map)
    rules = [*history_rules, concepts.labs(warehouse.lab_map)]
    return observations(warehouse.facts, warehouse.cohort, rules)


def build_admission_features(
    warehouse: Warehouse,
    observations_df: DataFrame | None = None,
    last_lab_day: int = LAST_LAB_DAY,
) -> DataFrame:
    """Add admission features to the cohort, excluding later data to prevent leakage.

    `levels` maps each test to its mean log-transformed value in the admission window, and
    'earlier <test>' to the mean before that window. `traits` lists the categorical features:
    demographics, plus diagnosis categories and drug classes from the prior year. Pass
    `observations_df` to reuse an existing result of `get_feature_observations`.
    """
    is_lab = col("concept_type") == concepts.LAB_LOINC
    day_offset = col("days_since_admission")
    period_prefix = when(is_lab & (day_offset < FIRST_LAB_DAY), "earlier")
    patient_features = (
        (
            get_feature_observations(warehouse)
            if observations_df is None
            else observations_df
        )
        .where(day_offset <= when(is_lab, last_lab_day).otherwise(-1))
        .withColumn("concept_code", concat_ws(" ", period_prefix, "concept_code"))
        .groupBy("patient_num", *CONCEPT_KEY)
        .agg(avg(when(is_lab, log_transform(col("value")))).alias("level"))
        .groupBy("patient_num")
        .agg(
            collect_map_by_test(col("concept_code"), col("level")).alias("levels"),
            collect_list(when(~is_lab, concat_ws("=", *CONCEPT_KEY))).alias("traits"),
        )
    )
    demographics = array(
        *(concat(lit(f"{name}="), name) for name in DEMOGRAPHIC_COLUMNS)
    )
    return (
        with_demographics(
            warehouse.cohort, warehouse.demographics, warehouse.site.include_race
        )
        .join(patient_features, "patient_num", "left")
        .withColumn("traits", concat(demographics, coalesce("traits", array())))
        .select(*warehouse.cohort.columns, "levels", "traits")
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes `levels` and `traits` as `features`, using the training scales and vocabulary."""

    scales: LabScales
    traits: list[str]

    @classmethod
    def fit(cls, train_df: DataFrame) -> FeatureEncoder:
        """Fit the encoder, keeping every non-constant test and trait regardless of frequency."""
        n_patients = train_df.select(count("*")).scalar()
        counts = (
            train_df.select(explode("traits").alias("trait")).groupBy("trait").count()
        )
        non_constant = counts.where(col("count") < n_patients).collect()
        return cls(
            LabScales.fit(train_df).varying(), sorted(row.trait for row in non_constant)
        )

    @property
    def size(self) -> int:
        """The number of features."""
        return len(self.scales.tests) + len(self.traits)

    def transform(self, patients: DataFrame) -> DataFrame:
        """Add the sparse vector column `features`, imputing missing labs with the mean."""
        input_cols = []
        if self.scales.tests:
            z_scores = array_to_vector(self.scales.scores(limit=MAX_Z_SCORE))
            size_hint = VectorSizeHint(
                inputCol="lab_part",
                size=len(self.scales.tests),
                handleInvalid="optimistic",
            )
            patients = size_hint.transform(patients.withColumn("lab_part", z_scores))
            input_cols.append("lab_part")
        if self.traits:
            vectorizer = CountVectorizerModel.from_vocabulary(
                self.traits, "traits", "trait_part"
            )
            patients = vectorizer.transform(patients)
            input_cols.append("trait_part")
        assembled = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(patients)
        return assembled.drop(*input_cols)


@dataclass(frozen=True)
class RidgeModel:
    """A fitted regression, or the training mean if there are no features or no label variance."""

    mean: float
    regression: LogisticRegressionModel | LinearRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        encoder: FeatureEncoder,
        label: Column,
        family: Literal["binomial", "gaussian"],
        penalty: float,
    ) -> RidgeModel:
        """Fit a ridge regression on encoded training data.

        Features are not standardized, so regularization shrinks rare ones the most. `penalty` is
        relative to the summed loss, so its effect decreases as the training set grows.
        """
        examples = train_df.select("features", label.cast("double").alias("label"))
        n_rows, label_mean, has_variance = examples.agg(
            count("*"), avg("label"), F.min("label") < F.max("label")
        ).first()
        if not (has_variance and encoder.size):
            return cls(label_mean or 0.0)
        estimators = {"binomial": LogisticRegression, "gaussian": LinearRegression}
        estimator = estimators[family](
            regParam=penalty / n_rows,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        )
        model = estimator.fit(examples)
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise ConvergenceError(
                f"the regression did not settle in {MAX_ITERATIONS} steps"
            )
        return cls(label_mean, model)

    def predict(self, patients: DataFrame, output_col: str) -> DataFrame:
        """Add each encoded patient's predicted value or probability as `output_col`."""
        model = self.regression
        if model is None:
            return patients.withColumn(output_col, lit(self.mean))
        if isinstance(model, LinearRegressionModel):
            return model.transform(patients, {model.predictionCol: output_col})
        params = {
            model.probabilityCol: output_col,
            model.predictionCol: "",
            model.rawPredictionCol: "",
        }
        return model.transform(patients, params).withColumn(
            output_col, vector_to_array(output_col)[1]
        )
