"""Pre-extraction checks of the cohort and related input tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
    zeroifnull,
)

from wardline.functions.calendar import running_totals
from wardline.functions.columns import flag
from wardline.functions.frames import union_all
from wardline.functions.joins import aggregate_with_lookup, lookup_join
from wardline.operators import preparation
from wardline.operators.summary import DEMOGRAPHIC_COLUMNS
from wardline.sources.warehouse import Warehouse


def run_input_checks(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Count the rows (`n_rows`) that would be dropped, defaulted or misread, per table and rule."""
    cohort = warehouse.cohort
    stay_rules = {
        "reversed": col("discharge_date") < col("admission_date"),
        "future_discharge": col("discharge_date") > as_of,
    }
    demographic_rules = {"empty": coalesce(*DEMOGRAPHIC_COLUMNS).isNull()}
    counts = {
        "cohort": _count_cohort_violations(warehouse),
        "stays": _add_non_cohort_counts(
            _count_row_violations(warehouse.stays, stay_rules), cohort
        ),
        "demographics": _add_non_cohort_counts(
            _count_row_violations(warehouse.demographics, demographic_rules), cohort
        ),
        "crosswalk": _count_row_violations(warehouse.crosswalk, {}),
    }
    return union_all(
        _aggregate_rule_counts(name, df.drop("patient_num"))
        for name, df in counts.items()
    )


def _count_cohort_violations(warehouse: Warehouse) -> DataFrame:
    def flag_keys(df: DataFrame, join_key: str, flag_name: str) -> DataFrame:
        return df.select(join_key).distinct().withColumn(flag_name, lit(True))

    patients = warehouse.cohort.selectExpr(
        "patient_num", "string(patient_num) AS patient_ide", "admission_date AS d"
    )
    return (
        lookup_join(
            patients, flag_keys(warehouse.date_list, "d", "on_calendar"), "d", "left"
        )
        .join(flag_keys(warehouse.stays, "patient_num", "stay"), "patient_num", "left")
        .join(
            flag_keys(warehouse.demographics, "patient_num", "described"),
            "patient_num",
            "left",
        )
        .join(
            flag_keys(warehouse.crosswalk, "patient_ide", "numbered"),
            "patient_ide",
            "left",
        )
        .select(
            lit(1).alias("table_rows"),
            flag(isnull("stay")).alias("no_stay"),
            flag(isnull("described")).alias("no_demographics"),
            flag(isnull("numbered")).alias("no_crosswalk"),
            flag(isnull("on_calendar")).alias("off_calendar"),
        )
    )


def _count_row_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the duplicates and rule violations for each distinct row."""
    row_count = col("count")
    return (
        df.groupBy(df.columns)
        .count()
        .select(
            "patient_num",
            row_count.alias("table_rows"),
            (row_count - 1).alias("repeated"),
            *(
                (row_count * flag(condition)).alias(name)
                for name, condition in rules.items()
            ),
        )
    )


def _add_non_cohort_counts(counts: DataFrame, cohort: DataFrame) -> DataFrame:
    cohort_members = cohort.select("patient_num", lit(True).alias("member"))
    return (
        counts.groupBy("patient_num")
        .agg(*(F.sum(name).alias(name) for name in counts.columns[1:]))
        .join(cohort_members, "patient_num", "left")
        .withColumn("not_in_cohort", col("table_rows") * flag(isnull("member")))
        .drop("member")
    )


def _aggregate_rule_counts(table_name: str, counts: DataFrame) -> DataFrame:
    return (
        counts.agg(*(zeroifnull(F.sum(name)).alias(name) for name in counts.columns))
        .unpivot("table_rows", None, "rule", "n_rows")
        .select(lit(table_name).alias("table_name"), "rule", "n_rows", "table_rows")
    )


def cohort_anomalies(
    cohort: DataFrame, stays: DataFrame, facts: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per patient and violated date `rule`, with the violation count in `n_rows`."""
    admit_date = col("admission_date")
    death_date = col("death_date")
    severe_date = col("severe_date")
    violations = {
        "future_death": death_date > as_of,
        "future_admission": admit_date > as_of,
        "death_before_admission": death_date < admit_date,
        "severe_before_admission": severe_date < admit_date,
        "severe_without_date": (col("severe") == 1) & severe_date.isNull(),
        "date_without_severe": (col("severe") != 1) & severe_date.isNotNull(),
        "no_index_stay": zeroifnull("index_stays") == 0,
        "stay_after_death": col("late_stays"),
        "fact_after_death": col("late_facts"),
    }
    counts = [
        violation.cast("bigint").alias(rule) for rule, violation in violations.items()
    ]
    return (
        cohort.join(_check_stay_dates(cohort, stays), "patient_num", "left")
        .join(_count_facts_after_death(cohort, facts), "patient_num", "left")
        .unpivot("patient_num", counts, "rule", "n_rows")
        .where(col("n_rows") > 0)
    )


def _check_stay_dates(cohort: DataFrame, stays: DataFrame) -> DataFrame:
    """Check each patient for a stay starting on the index date, and count admissions after death."""
    day = col("day")
    daily_admissions = aggregate_with_lookup(
        stays.select("patient_num", col("admission_date").alias("day")),
        cohort.select("patient_num", "admission_date", "death_date"),
        "patient_num",
        by=["day"],
        measures=[count("*").alias("count")],
    )
    return daily_admissions.groupBy("patient_num").agg(
        count_if(day == col("admission_date")).alias("index_stays"),
        F.sum(when(day > col("death_date"), col("count"))).alias("late_stays"),
    )


def _count_facts_after_death(cohort: DataFrame, facts: DataFrame) -> DataFrame:
    daily_counts = aggregate_with_lookup(
        facts.select("patient_num", to_date("start_date").alias("day")),
        cohort.where(isnotnull("death_date")).select("patient_num", "death_date"),
        "patient_num",
        by=["day"],
        measures=[count("*").alias("count")],
        where=col("day") > col("death_date"),
    )
    return daily_counts.groupBy("patient_num").agg(F.sum("count").alias("late_facts"))


def study_calendar(cohort: DataFrame, date_list: DataFrame, as_of: date) -> DataFrame:
    """Return each follow-up date `d`, its `listed` flag and the cumulative admission count."""
    first_admission = cohort.agg(F.min("admission_date")).first()[0]
    date_spine = preparation.date_list(
        cohort.sparkSession, first_admission or date.max, as_of
    )
    admissions = cohort.select(
        col("admission_date").alias("d"), lit(1).alias("n_followed")
    )
    listed_dates = date_list.select("d", lit(1).alias("listed"))
    return (
        running_totals(admissions, date_spine)
        .join(listed_dates, "d", "left")
        .select("d", zeroifnull("listed").alias("listed"), "n_followed")
    )


def load_delay_profile(facts: DataFrame) -> DataFrame:
    """Profile the warehouse load delay, in days, for each `fact_date`."""
    delay = datediff(to_date("import_date"), to_date("start_date"))
    return facts.groupBy(to_date("start_date").alias("fact_date")).agg(
        count("*").alias("n_facts"),
        count_if(delay.isNull()).alias("n_unstamped"),
        count_if(delay < 0).alias("n_early"),
        count_if(delay.between(0, 1)).alias("n_on_time"),
        count_if(delay.between(2, 7)).alias("n_within_week"),
        count_if(delay > 7).alias("n_later"),
        F.max(delay).alias("max_delay"),
    )
