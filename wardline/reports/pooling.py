"""Pool the summary exports that sites submit to the study's coordinating centre."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, nullif

from wardline.errors import IntegrityError
from wardline.functions.columns import month_of
from wardline.settings import MISSING_DATE
from wardline.sinks.csv_export import SITE_FIRST_LAYOUT, read_export

ALL_SITES = "ALL"


def read_site_summaries(spark: SparkSession, export_dirs: Sequence[str]) -> DataFrame:
    """Read all sites' summary exports, raising `IntegrityError` on duplicate patients.

    Study numbers start at 1 at every site, so the unique key is (`siteid`, `patient_num`).
    """
    summaries = read_export(spark, export_dirs, "summary", SITE_FIRST_LAYOUT)
    n_duplicates = (
        summaries.groupBy("siteid", "patient_num").count().where("count > 1").count()
    )
    if n_duplicates:
        raise IntegrityError(
            f"{n_duplicates} study number(s) occur more than once within a site"
        )
    return summaries


def compute_pooled_outcomes(summaries: DataFrame) -> DataFrame:
    """Count outcomes by admission month, per site and across all sites."""
    discharge_date = nullif(col("last_discharge_date"), lit(MISSING_DATE))
    return (
        summaries.withColumn("siteid", explode(array("siteid", lit(ALL_SITES))))
        .groupBy("siteid", month_of("admission_date").alias("admission_month"))
        .agg(
            count("*").alias("n_patients"),
            count_if(col("severe") == 1).alias("n_severe"),
            count_if(col("deceased") == 1).alias("n_deceased"),
            count_if(col("still_in_hospital") == 1).alias("n_in_hospital"),
            F.max(discharge_date).alias("last_discharge"),
        )
    )
