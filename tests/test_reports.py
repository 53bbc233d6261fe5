import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.support import run_sql, rows_as_strings, tuples
from tests.warehouses import SMALL_AS_OF
from wardline.errors import IntegrityError
from wardline.operators.drafts import summary_of
from wardline.operators.study_ids import add_site_id
from wardline.reports import jobs
from wardline.reports.disclosure import count_monthly_concept_patients, obfuscate
from wardline.reports.pooling import compute_pooled_outcomes, read_site_summaries
from wardline.sinks.csv_export import SITE_FIRST_LAYOUT, export_csv

# Dummy secret for tests only.
SECRET = "not a real secret"


def test_obfuscation_noise_is_uniform_and_deterministic_only_with_secret(spark):
    counts_df = spark.range(7000).withColumn("count", lit(100))
    obfuscated_rows = tuples(obfuscate(counts_df, secret=SECRET))
    histogram = Counter(count for _, count in obfuscated_rows)
    assert sorted(histogram) == list(range(97, 104))
    assert all(850 < frequency < 1150 for frequency in histogram.values())
    assert tuples(obfuscate(counts_df.repartition(3), secret=SECRET)) == obfuscated_rows
    assert tuples(obfuscate(counts_df)) != tuples(obfuscate(counts_df))


@pytest.mark.parametrize("warehouse", ["large_sample_dir", "awkward_dir"])
def test_estimated_patient_counts(spark, request, warehouse):
    data_dir = request.getfixturevalue(warehouse)
    estimated = tuples(jobs.approx_concept_patients(spark, data_dir))
    exact = tuples(run_sql(data_dir, "FROM $exact_concept_patients"))
    for (*key, n_facts, estimate), (*expected_fields, exact_count) in zip(
        estimated, exact, strict=True
    ):
        assert [*key, n_facts] == expected_fields
        assert 1 <= estimate <= n_facts
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


@pytest.mark.parametrize("warehouse", ["large_sample_dir", "awkward_dir"])
def test_estimated_percentiles_are_within_half_percent_rank_error(
    spark, request, warehouse
):
    data_dir = request.getfixturevalue(warehouse)
    sorted_readings_sql = (
        "SELECT loinc, list(reading ORDER BY reading) FROM $lab_readings GROUP BY ALL"
    )
    readings = dict(tuples(run_sql(data_dir, sorted_readings_sql)))
    estimates = tuples(jobs.approx_lab_percentiles(spark, data_dir))

    assert [row[:2] for row in estimates] == [
        (loinc, pct) for loinc in sorted(readings) for pct in (1, 5, 25, 50, 75, 95, 99)
    ]
    for loinc, pct, n, value in estimates:
        min_rank = max(math.floor(n * (pct - 0.5) / 100), 1)
        max_rank = math.ceil(n * (pct + 0.5) / 100)
        assert n == len(readings[loinc])
        assert (
            float(readings[loinc][min_rank - 1])
            <= value
            <= float(readings[loinc][max_rank - 1])
        )


def test_pooling_allows_id_collisions_across_sites_but_rejects_resubmissions(
    spark, small, tmp_path
):
    summary_df = summary_of(small, SMALL_AS_OF)
    first_patient_df = summary_df.where("patient_num = 1")
    exports = {
        "a": ("A", summary_df),
        "b": ("B", first_patient_df),
        "c": ("B", summary_df),
    }
    for export_dir, (siteid, df) in exports.items():
        export_csv(
            {"summary": add_site_id(df, siteid)},
            f"{tmp_path}/{export_dir}",
            SITE_FIRST_LAYOUT,
        )

    pooled_df = compute_pooled_outcomes(
        read_site_summaries(spark, [f"{tmp_path}/a", f"{tmp_path}/b"])
    )
    assert rows_as_strings(pooled_df) == [
        "A,2020-04-01,3,1,2,2,2020-04-08",
        "ALL,2020-04-01,4,2,2,3,2020-04-08",
        "B,2020-04-01,1,1,0,1,",
    ]
    with pytest.raises(IntegrityError, match="1 study number"):
        read_site_summaries(spark, [f"{tmp_path}/b", f"{tmp_path}/c"])
