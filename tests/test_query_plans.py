"""Query plan tests for scalability regressions that small inputs would not expose."""

import re
from datetime import date
from itertools import takewhile

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import make_input_df, physical_plan
from tests.warehouses import SMALL_AS_OF
from wardline.analysis.forecast import daily_transitions
from wardline.cli import available_jobs
from wardline.functions import sizing
from wardline.functions.calendar import Calendar
from wardline.functions.sizing import stored_bytes
from wardline.operators import concepts, validation
from wardline.operators.course import follow_up_spans
from wardline.operators.drafts import (
    build_partitioned_course,
    build_course,
    build_observations,
)
from wardline.operators.observations import observations
from wardline.operators.study_ids import add_site_id
from wardline.plans import extract
from wardline.schemas import COURSE, OBSERVATIONS
from wardline.sinks.csv_export import PLAIN_LAYOUT
from wardline.storage.scratch import materialize
from wardline.streaming.bedside import LiveLatestLabs


def operators(df_or_plan):
    """Return the main plan's operator names, from the root down to the scans."""
    tree = (
        df_or_plan if isinstance(df_or_plan, str) else physical_plan(df_or_plan)
    ).split("\n\n")[0]
    return re.findall(r"([A-Z]\w+)[^\n]* \(\d+\)", tree)


def patient_shuffle_columns(plans):
    """Return the input columns of all exchanges partitioned only by patient_num."""
    exchange_pattern = (
        r"\) Exchange\nInput (.*)\nArguments: hashpartitioning\(patient_num#\w+, \d+\)"
    )
    return " ".join(re.findall(exchange_pattern, "".join(plans)))


def test_observations_use_one_pruned_scan_and_one_shuffle(small):
    df = build_observations(small)
    scan_schemas = re.findall(
        r"ReadSchema: struct<(.*concept_cd.*)>", physical_plan(df)
    )
    assert scan_schemas == [
        "patient_num:bigint,concept_cd:string,start_date:timestamp_ntz,nval_num:decimal(18,5)"
    ]
    plan_nodes = operators(df)
    assert plan_nodes[: plan_nodes.index("Scan")].count("Exchange") == 1


def test_prefix_and_value_filters_are_pushed_down(small):
    def get_pushed_filters(rule):
        plan = physical_plan(observations(small.facts, small.cohort, [rule]))
        return " ".join(re.findall(r"PushedFilters: .*", plan))

    assert "StringStartsWith(concept_cd,D10:)" in get_pushed_filters(
        concepts.build_icd10_diagnosis_rule(small.site)
    )
    assert "GreaterThanOrEqual(nval_num,0" in get_pushed_filters(
        concepts.labs(small.lab_map)
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", ["diagnoses_icd9", "fact_attrition"])
def test_facts_are_aggregated_before_joining_large_cohort(
    spark, small_dir, written_plans, name
):
    final_plan = physical_plan(available_jobs()[name](spark, small_dir))
    (facts_plan,) = [
        plan for plan in [*written_plans, final_plan] if "facts.parquet" in plan
    ]
    assert operators(facts_plan)[1] == "HashAggregate"
    assert not re.search(r"Left keys.*patient_num", facts_plan)
    assert "BroadcastExchange" not in facts_plan + final_plan
    assert re.search(r"Left keys \[2\]: \[patient_num#\w+, _salt", final_plan)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name", ["replace_patient_ids", "contract_violations", "full_extract"]
)
def test_observations_are_never_shuffled_by_patient_alone(
    spark, small_dir, written_plans, name
):
    final_plan = physical_plan(available_jobs()[name](spark, small_dir))
    shuffled_columns = patient_shuffle_columns([*written_plans, final_plan])
    assert "admission_date" in shuffled_columns and "concept_c" not in shuffled_columns


@pytest.mark.usefixtures("no_broadcast")
def test_lab_readings_are_never_shuffled_by_patient_alone(
    small, tmp_path, written_plans
):
    stream = LiveLatestLabs(small, str(tmp_path))
    stream.store(stream.batches(small), 0)
    assert written_plans and "loinc" not in patient_shuffle_columns(written_plans)


def test_key_validation_and_export_share_one_shuffle(small, tmp_path, monkeypatch):
    plan_nodes = []

    def capture_export_plans(tables, *_):
        df = tables["observations"]
        for query_df in (
            df.groupBy(*OBSERVATIONS.key).count(),
            df.orderBy(*OBSERVATIONS.order),
        ):
            plan_nodes.extend(takewhile("InMemoryRelation".__ne__, operators(query_df)))

    monkeypatch.setattr(extract, "export_csv", capture_export_plans)
    extract.run_extract(small, SMALL_AS_OF, str(tmp_path))
    assert plan_nodes.count("InMemoryTableScan") == 2 and not {
        "Exchange",
        "Sort",
    } & set(plan_nodes)


def test_partition_size_stays_bounded_for_long_follow_up(spark):
    cohort = make_input_df(
        spark, "cohort", [(patient, "2001-01-01", 0) for patient in range(2000)]
    )
    stays = cohort.withColumn("discharge_date", col("admission_date"))
    spans = {"course": materialize(add_site_id(follow_up_spans(cohort, stays), "SITE"))}
    course_df = extract.prepare_delivery_tables(
        spans, Calendar.through(date(2020, 12, 31)), PLAIN_LAYOUT
    )["course"]
    partition_sizes = [
        n_days
        for _, n_days in course_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 * 7305 and max(partition_sizes) < 750_000


@pytest.mark.parametrize("name", ["resume_extract", "save_extract_tables"])
def test_key_validation_partition_count_scales_with_data_size(
    spark, small_dir, monkeypatch, name
):
    partition_counts = {}
    plan_nodes = {}
    original_table_violations = validation.table_violations

    def capture_validation_plan(df, table):
        violation_counts = original_table_violations(df, table)
        partition_counts[table.name], plan_nodes[table.name] = (
            df.rdd.getNumPartitions(),
            operators(violation_counts),
        )
        return violation_counts

    monkeypatch.setattr(sizing, "PARTITION_BYTES", 1024)
    monkeypatch.setattr(validation, "table_violations", capture_validation_plan)
    available_jobs()[name](spark, small_dir)
    assert partition_counts["observations"] > sizing.shuffle_partitions(spark)
    # One exchange repartitions the observations or spans, and one aggregates the totals.
    assert (
        plan_nodes["observations"].count("Exchange")
        == plan_nodes["course"].count("Exchange")
        == 2
    )


def test_lookup_table_of_unknown_size_is_measured_and_broadcast(spark, small):
    lab_map = spark.createDataFrame(small.lab_map.rdd, small.lab_map.schema)
    assert stored_bytes(lab_map) is None
    plan_nodes = operators(concepts.lab_readings(small.facts, lab_map))
    assert "BroadcastHashJoin" in plan_nodes and "Exchange" not in plan_nodes


def test_two_releases_are_compared_in_one_scan(spark, small_dir):
    plan = physical_plan(available_jobs()["release_changes"](spark, small_dir))
    assert plan.count("facts.parquet") == 1


@pytest.mark.usefixtures("no_broadcast")
def test_patient_days_are_never_shuffled(small):
    dense_df = build_course(small)
    sparse_df = build_course(small, inpatient_days_only=True)
    sorted_dfs = [
        build_partitioned_course(small, as_text).orderBy(*COURSE.order)
        for as_text in (False, True)
    ]
    for df in (dense_df, sparse_df, daily_transitions(dense_df), *sorted_dfs):
        plan_nodes = operators(df)
        assert "Exchange" not in plan_nodes[: plan_nodes.index("Generate")]


@pytest.mark.parametrize(
    "name",
    [
        "patient_summary",
        "clinical_course",
        "patient_observations",
        "random_study_ids",
        "crosswalk_study_ids",
        "daily_counts",
        "study_calendar",
        "labs_carried_forward",
        "new_onset_diagnoses",
        "adjusted_severity_odds",
    ],
)
def test_no_nested_loop_joins_python_udfs_or_single_partition_stages(
    spark, small_dir, name
):
    df = available_jobs()[name](spark, small_dir)
    main_plan = physical_plan(df).split("===== Subqueries =====")[0]
    assert not re.search(
        "NestedLoop|Cartesian|EvalPython|InPandas|SinglePartition", main_plan
    )
