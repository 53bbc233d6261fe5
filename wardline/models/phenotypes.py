"""Cluster patients by their admission labs using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, broadcast, col, lit, sqrt, zip_with

from wardline.errors import ConvergenceError
from wardline.storage.scratch import materialize

N_PHENOTYPES = 4
# K-means converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01
MAX_FIT_ATTEMPTS = 10


def cluster_lab_phenotypes(profiles: DataFrame, k: int = N_PHENOTYPES) -> DataFrame:
    """Return each patient's `phenotype` cluster (0 to k - 1) and `distance` to its centroid."""
    features = array_to_vector("profile")
    # Deduplicate and weight by count so that identical profiles cannot take every initial centroid.
    weighted_profiles = materialize(profiles.groupBy("profile").count()).withColumn(
        "features", features
    )
    k = min(k, weighted_profiles.count())
    model = _fit_kmeans(weighted_profiles, k) if k > 1 else None

    patients = profiles.withColumn("features", features)
    clustered = (
        model.transform(patients) if model else patients.withColumn("phenotype", lit(0))
    )
    # There are at most k centroids, so they are always safe to broadcast.
    centroids = clustered.groupBy("phenotype").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    squared_diffs = zip_with("profile", "mean", lambda x, mean: (x - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(broadcast(centroids), "phenotype").select(
        "patient_num", "n_labs", "phenotype", distance.alias("distance")
    )


def _fit_kmeans(weighted_profiles: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    kmeans = KMeans(
        k=k,
        weightCol="count",
        predictionCol="phenotype",
        initSteps=3,
        maxIter=200,
        tol=TOLERANCE,
    )
    for seed in range(MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed).fit(weighted_profiles)
        if all(model.summary.clusterSizes):
            return model
    raise ConvergenceError(
        f"a phenotype stayed empty in {MAX_FIT_ATTEMPTS} starts; ask for fewer"
    )
