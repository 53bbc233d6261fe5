"""Replace patient ids with study numbers in all data exported from the site.

A mapping holds the real id in `patient_num` and its pseudonym in `study_num`. Dates and
demographics are unchanged, so the results are pseudonymous, not anonymous.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    substring,
    when,
    zeroifnull,
)

from wardline.errors import IntegrityError, UnmappedPatientError
from wardline.functions.frames import union_all
from wardline.functions.joins import lookup_join
from wardline.functions.keyed_hash import keyed_hash
from wardline.functions.numbering import number_in_blocks
from wardline.storage.scratch import materialize, materialize_all

logger = logging.getLogger(__name__)

OnUnmapped = Literal["error", "withhold"]

# Patients are ranked within 16^3 evenly distributed blocks, keyed by hash prefix.
BLOCK_DIGITS = 3


def random_study_ids(
    patients: DataFrame, secret: str | None = None, after: int = 0
) -> DataFrame:
    """Assign consecutive study numbers from `after` + 1 to distinct patients in random order.

    Patients are ordered by a keyed hash of their id, so the result is stable under recomputation
    and independent of input row order. Each call uses a new order unless `secret` is given.
    """
    real_id = col("patient_num").cast("string")
    id_hash = keyed_hash(patients.sparkSession, real_id, "study numbers", secret)
    hashed = patients.select("patient_num", id_hash.alias("draw"))
    block_id = conv(substring("draw", 1, BLOCK_DIGITS), 16, 10)
    ranked = number_in_blocks(hashed, block_id, ["draw"], "rank")
    return ranked.select("patient_num", (col("rank") + after).alias("study_num"))


def build_identity_mapping(patients: DataFrame) -> DataFrame:
    """Map each patient id to itself, for runs that keep real ids."""
    return patients.select("patient_num", col("patient_num").alias("study_num"))


def get_crosswalk_candidates(patients: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return each patient's distinct crosswalk study numbers, joining on the id cast to string."""
    entries = crosswalk.select("patient_ide", col("patient_num").alias("study_num"))
    patient_ids = patients.select(
        "patient_num", col("patient_num").cast("string").alias("patient_ide")
    )
    return (
        lookup_join(entries, patient_ids, "patient_ide")
        .select("patient_num", "study_num")
        .distinct()
    )


def crosswalk_study_ids(patients: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Look up each patient in the crosswalk, accepting only one-to-one matches.

    `status` is 'ok', 'missing' (no number), 'ambiguous' (multiple numbers) or 'shared' (the number
    also maps to another patient). Only 'ok' patients have a `study_num`.
    """
    candidates = get_crosswalk_candidates(patients, crosswalk)
    candidate_counts = candidates.groupBy("patient_num").agg(
        count("*").alias("n_candidates")
    )
    # Regroup the unshared numbers by patient to avoid joining on `study_num`, which may be skewed.
    unshared_numbers = (
        candidates.groupBy("study_num")
        .agg(count("*").alias("n_patients"), F.min("patient_num").alias("patient_num"))
        .where(col("n_patients") == 1)
        .groupBy("patient_num")
        .agg(F.min("study_num").alias("study_num"))
    )
    n_candidates = zeroifnull("n_candidates")
    status = (
        when(n_candidates == 0, "missing")
        .when(n_candidates > 1, "ambiguous")
        .when(col("study_num").isNull(), "shared")
        .otherwise("ok")
    )
    return (
        patients.select("patient_num")
        .join(candidate_counts, "patient_num", "left")
        .join(unshared_numbers, "patient_num", "left")
        .select(
            "patient_num",
            when(n_candidates == 1, col("study_num")).alias("study_num"),
            n_candidates.alias("n_candidates"),
            status.alias("status"),
        )
    )


def get_accepted_mapping(lookups: DataFrame) -> DataFrame:
    """Return the mapping for patients with status 'ok' (see `crosswalk_study_ids`)."""
    return lookups.where(col("status") == "ok").select("patient_num", "study_num")


def require_one_to_one(mapping: DataFrame) -> None:
    """Raise `IntegrityError` if any patient id or study number is duplicated or null."""
    stacked_ids = mapping.selectExpr(
        "stack(2, 'patient id', string(patient_num), 'study number', string(study_num))"
        " AS (side, id)"
    )
    invalid_ids = (
        stacked_ids.groupBy("side", "id").count().where("count > 1 OR id IS NULL")
    )
    invalid_sides = sorted(
        row.side for row in invalid_ids.select("side").distinct().collect()
    )
    if invalid_sides:
        raise IntegrityError(
            f"the mapping is not one-to-one: a {' and a '.join(invalid_sides)} is repeated or null"
        )


def apply_mapping(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace real ids with study numbers, dropping unmapped rows so that no real id leaks."""
    return replace_ids_with_study_numbers(with_study_numbers(df, mapping))


def split_by_mapping(
    tables: Mapping[str, DataFrame], mapping: DataFrame
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Validate the mapping and split each table into pseudonymised rows and unmapped rows.

    Each table is materialized once, and both outputs scan that result. Tables built on the output
    of `add_cohort_study_numbers` already have `study_num` and skip the join.
    """
    require_one_to_one(mapping)
    joined = materialize_all(
        {name: with_study_numbers(tables[name], mapping) for name in tables}
    )
    mapped_tables = {
        name: replace_ids_with_study_numbers(df) for name, df in joined.items()
    }
    return mapped_tables, {
        name: filter_unmapped_rows(df) for name, df in joined.items()
    }


def add_cohort_study_numbers(cohort: DataFrame, mapping: DataFrame) -> DataFrame:
    """Materialize the cohort with a nullable `study_num` for large downstream tables to inherit."""
    return materialize(
        cohort.join(mapping["patient_num", "study_num"], "patient_num", "left")
    )


def with_study_numbers(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add `study_num` (null for unmapped patients) unless the column already exists."""
    if "study_num" in df.columns:
        return df
    joined = lookup_join(df, mapping["patient_num", "study_num"], "patient_num", "left")
    return joined.select(*df.columns, "study_num")


def replace_ids_with_study_numbers(df: DataFrame) -> DataFrame:
    """Replace `patient_num` values with `study_num`, dropping rows where it is null."""
    mapped = df.where(isnotnull("study_num"))
    return mapped.withColumn("patient_num", col("study_num")).drop("study_num")


def filter_unmapped_rows(df: DataFrame) -> DataFrame:
    """Return rows with a null `study_num`, which `replace_ids_with_study_numbers` drops."""
    return df.where(isnull("study_num"))


def report_withheld(
    unmapped_tables: Mapping[str, DataFrame],
    on_unmapped: OnUnmapped = "error",
    lookups: DataFrame | None = None,
) -> DataFrame:
    """Count unmapped rows per patient and table, and warn or raise according to `on_unmapped`.

    `reason` is the patient's status in the crosswalk `lookups`, defaulting to 'no_stay' because
    only patients without a stay skip assignment. The result contains real ids; the log does not.
    """
    withheld = (
        union_all(
            df.select("patient_num", lit(name).alias("table_name"))
            for name, df in unmapped_tables.items()
        )
        .groupBy("patient_num", "table_name")
        .agg(count("*").alias("n_rows"))
    )
    reason = lit("no_stay")
    if lookups is not None:
        withheld = withheld.join(lookups, "patient_num", "left")
        reason = coalesce("status", reason)
    withheld = withheld.select(
        "patient_num", reason.alias("reason"), "table_name", "n_rows"
    )

    totals = withheld.groupBy("reason").agg(
        count_distinct("patient_num"), F.sum("n_rows")
    )
    details = "; ".join(
        f"{reason_code}: {n_patients} patient(s), {n_rows} row(s)"
        for reason_code, n_patients, n_rows in sorted(totals.collect())
    )
    if details and on_unmapped != "withhold":
        raise UnmappedPatientError(f"some patients have no study number ({details})")
    if details:
        logger.warning("Withheld for lack of a study number (%s)", details)
    return withheld


def replace_patient_ids(
    tables: Mapping[str, DataFrame],
    mapping: DataFrame,
    on_unmapped: OnUnmapped = "error",
    lookups: DataFrame | None = None,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Validate and apply the mapping, returning the mapped tables and the withheld patients."""
    mapped_tables, unmapped_tables = split_by_mapping(tables, mapping)
    return mapped_tables, report_withheld(unmapped_tables, on_unmapped, lookups)


def cast_ids_to_string(df: DataFrame) -> DataFrame:
    """Cast patient ids and study numbers to strings, which sort lexicographically."""
    id_cols = [name for name in ("patient_num", "study_num") if name in df.columns]
    return df.withColumns({name: col(name).cast("string") for name in id_cols})


def add_site_id(df: DataFrame, siteid: str) -> DataFrame:
    """Add `siteid` as the first column. With the study number, it forms the cross-site key."""
    other_cols = [name for name in df.columns if name != "siteid"]
    return df.select(lit(siteid).alias("siteid"), *other_cols)
