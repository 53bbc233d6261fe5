"""Patient identity checks for merged, re-registered and shared records."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from wardline.functions.frames import union_all
from wardline.functions.graphs import connected_components
from wardline.functions.joins import aggregate_with_lookup, lookup_join
from wardline.functions.quantiles import exact_quantiles
from wardline.operators.course import build_daily_course, follow_up_spans
from wardline.operators.drafts import EXTRACT_INPUTS, build_concept_rules, summary_of
from wardline.operators.observations import observations
from wardline.operators.study_ids import get_crosswalk_candidates, add_site_id
from wardline.operators.validation import table_violations
from wardline.schemas import RESULT_TABLES
from wardline.sources.warehouse import Warehouse
from wardline.storage.scratch import materialize


def identity_clusters(crosswalk: DataFrame) -> DataFrame:
    """Cluster the crosswalk's identifiers and study numbers into connected components.

    Each distinct pair gets its cluster's lowest number as `cluster_num`, and the cluster's size.
    Only identifiers with multiple numbers can link two numbers, so the graph is limited to those.
    """
    pairs = materialize(crosswalk.select("patient_ide", "patient_num").distinct())
    multi_number_ids = (
        pairs.groupBy("patient_ide")
        .agg(F.min("patient_num").alias("anchor"), count("*").alias("n_numbers"))
        .where(col("n_numbers") > 1)
    )
    edges = lookup_join(pairs, multi_number_ids, "patient_ide").select(
        "patient_num", "anchor"
    )
    components = connected_components(edges).withColumnRenamed("node", "patient_num")
    labelled_pairs = materialize(
        lookup_join(
            pairs, components, "patient_num", "left", no_larger_than=pairs
        ).withColumn("component", coalesce("component", "patient_num"))
    )
    clusters = labelled_pairs.groupBy("component").agg(
        F.min("patient_num").alias("cluster_num"),
        count_distinct("patient_ide").alias("n_identifiers"),
        count_distinct("patient_num").alias("n_numbers"),
    )
    return lookup_join(labelled_pairs, clusters, "component").select(
        "patient_ide", "patient_num", "cluster_num", "n_identifiers", "n_numbers"
    )


def crosswalk_dry_run(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Report the constraint violations that using each patient's lowest study number would cause.

    Study numbers are joined to the cohort and carried through to the result tables. Only patients
    who share a number can produce duplicate keys, so only their daily rows are shuffled.
    """
    warehouse.require(*EXTRACT_INPUTS, "crosswalk")
    mapping = materialize(
        get_crosswalk_candidates(warehouse.cohort, warehouse.crosswalk)
        .groupBy("patient_num")
        .agg(F.min("study_num").alias("study_num"))
    )
    shared_flags = mapping.groupBy("study_num").agg((count("*") > 1).alias("shared"))
    mapping = lookup_join(mapping, shared_flags, "study_num", no_larger_than=mapping)
    cohort = materialize(warehouse.cohort.join(mapping, "patient_num", "left"))
    carry_cols = ["study_num", "shared"]
    tables = {
        "summary": summary_of(warehouse, as_of).join(mapping, "patient_num", "left"),
        "course": build_daily_course(
            follow_up_spans(cohort, warehouse.stays), warehouse.calendar, carry_cols
        ),
        "observations": observations(
            warehouse.facts, cohort, build_concept_rules(warehouse), carry_cols
        ),
    }
    return union_all(
        table_violations(
            add_site_id(
                df.withColumn("patient_num", col("study_num")), warehouse.site.siteid
            ),
            RESULT_TABLES[name],
            may_repeat=col("shared"),
        )
        for name, df in tables.items()
    )


def catch_all_records(
    facts: DataFrame, cohort: DataFrame, median_factor: int = 20
) -> DataFrame:
    """Return cohort records with over `median_factor` times the median non-zero fact count.

    Hospitals record unidentified results under a placeholder patient. If that record enters the
    cohort, it passes every other check and skews every statistic.
    """
    fact_counts = materialize(
        aggregate_with_lookup(
            facts,
            cohort.select("patient_num"),
            "patient_num",
            [],
            [count("*").alias("n_facts")],
        )
    )
    histogram = fact_counts.groupBy(
        lit(0).alias("everyone"), col("n_facts").alias("value")
    ).count()
    medians = exact_quantiles(histogram, ["everyone"], {"median": Fraction(1, 2)})
    return fact_counts.select(
        "*",
        medians.select("median").scalar().alias("median_facts"),
        (col("n_facts") / fact_counts.select(F.sum("n_facts")).scalar()).alias(
            "share_of_facts"
        ),
    ).where(col("n_facts") > median_factor * col("median_facts"))
