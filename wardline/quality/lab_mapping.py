"""Suggest missing entries for a site's lab map based on its lab results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atanh,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    percentile_approx,
    regexp_extract,
    sqrt,
    stddev_pop,
    struct,
    tanh,
    try_divide,
    when,
    zeroifnull,
)

from wardline.functions.columns import normalize_code
from wardline.functions.joins import lookup_join
from wardline.schemas import LAB_MAP
from wardline.storage.scratch import materialize

# Minimum lower 95% confidence limit of the correlation to suggest a test from results alone.
MIN_CORRELATION = 0.35
MIN_SHARED_PATIENTS = 10


def suggest_lab_mappings(facts: DataFrame, lab_map: DataFrame) -> DataFrame:
    """Suggest a LOINC code and scale factor for each lab code without a usable mapping.

    Includes every such code with values above zero, even vital signs. `code_family` is the prefix
    before the colon, and `family_in_map` flags whether the map contains that family. `basis` gives
    the source of the suggested test:

    - 'listed': the map specifies the test but no scale factor.
    - 'spelling': the code matches a map entry after normalizing case and trimming spaces.
    - 'results': the code correlates best with that test among patients who have both. Correlation
      on a log scale is unit-independent. Spelling variants of the code get the same suggestion.
    - 'none': no match is strong enough, so manual review is needed.

    Spelling matches take their scale factor from the map. Otherwise, it is the median per-patient
    ratio of the test's geometric mean to the code's.
    """
    entries = lab_map.select(
        col("local_lab_code").alias("concept_cd"), "loinc", "scale_factor"
    )
    usable_entries = entries.where(isnotnull("scale_factor")).distinct()
    log_means = materialize(_compute_patient_log_means(facts))
    unmapped_log_means = lookup_join(
        log_means, usable_entries, "concept_cd", "left_anti"
    )
    loinc_log_means = (
        lookup_join(log_means, usable_entries.where("scale_factor > 0"), "concept_cd")
        .groupBy("patient_num", "loinc")
        .agg(avg(col("level") + log("scale_factor")).alias("test_level"))
    )
    agreement = _compute_agreement(unmapped_log_means, loinc_log_means)

    codes = unmapped_log_means.groupBy("concept_cd").agg(
        F.sum("n_results").alias("n_results"), count("*").alias("n_patients")
    )
    return _select_best_mappings(codes, entries, agreement)


def _select_best_mappings(
    codes: DataFrame, entries: DataFrame, agreement: DataFrame
) -> DataFrame:
    """Select each code's test and scale factor from the highest-priority `basis` available."""
    max_entry = F.max(struct("scale_factor", "loinc"))
    exact_matches = entries.groupBy("concept_cd").agg(max_entry.alias("listed"))
    normalized_matches = entries.groupBy(_normalise_concept_code().alias("folded")).agg(
        max_entry.alias("respelt")
    )
    correlation_matches = (
        agreement.where(col("lower_limit") >= MIN_CORRELATION)
        .groupBy(_normalise_concept_code().alias("folded"))
        .agg(F.max(struct("lower_limit", "loinc", "ratio")).alias("closest"))
    )
    basis = (
        when(isnotnull("listed"), "listed")
        .when(isnotnull("respelt"), "spelling")
        .when(isnotnull("closest"), "results")
        .otherwise("none")
    )
    mapped_factor = when(isnull("listed"), col("respelt.scale_factor"))
    ratio = when(basis == "results", col("closest.ratio")).otherwise(col("ratio"))
    estimated_factor = ratio.try_cast(LAB_MAP.columns["scale_factor"])
    families = entries.select(
        _extract_code_family(), lit(1).alias("family_in_map")
    ).distinct()
    return (
        codes.select(
            "*", _normalise_concept_code().alias("folded"), _extract_code_family()
        )
        .transform(lookup_join, families, "code_family", "left", no_larger_than=entries)
        .join(exact_matches, "concept_cd", "left")
        .join(normalized_matches, "folded", "left")
        .join(correlation_matches, "folded", "left")
        .withColumn("loinc", coalesce("listed.loinc", "respelt.loinc", "closest.loinc"))
        .join(agreement, ["concept_cd", "loinc"], "left")
        .select(
            col("concept_cd").alias("local_lab_code"),
            "code_family",
            zeroifnull("family_in_map").alias("family_in_map"),
            "n_results",
            "n_patients",
            basis.alias("basis"),
            col("loinc").alias("suggested_loinc"),
            coalesce(mapped_factor, estimated_factor).alias("suggested_scale_factor"),
            zeroifnull("n_shared").alias("n_shared_patients"),
            "correlation",
        )
    )


def _normalise_concept_code() -> Column:
    return normalize_code(col("concept_cd"))


def _extract_code_family() -> Column:
    return normalize_code(regexp_extract("concept_cd", "^([^:]*):", 1)).alias(
        "code_family"
    )


def _compute_patient_log_means(facts: DataFrame) -> DataFrame:
    """Compute the mean log result per patient and code, so that patients are weighted equally."""
    return (
        facts.where(col("nval_num") > 0)
        .groupBy("patient_num", "concept_cd")
        .agg(avg(log("nval_num")).alias("level"), count("*").alias("n_results"))
    )


def _compute_agreement(
    code_log_means: DataFrame, loinc_log_means: DataFrame
) -> DataFrame:
    """Compute the correlation and median ratio of each code-test pair over patients with both.

    Join fan-out is bounded: each patient-code row matches at most one row per test in the map.
    """
    n = count("*")
    correlation = try_divide(
        covar_pop("level", "test_level"), stddev_pop("level") * stddev_pop("test_level")
    )
    fisher_z = atanh(least(greatest(correlation, lit(-0.999)), lit(0.999)))
    lower_limit = when(n >= MIN_SHARED_PATIENTS, tanh(fisher_z - 1.96 / sqrt(n - 3)))
    ratio = exp(percentile_approx(col("test_level") - col("level"), 0.5, 1000))
    return materialize(
        code_log_means.join(loinc_log_means, "patient_num")
        .groupBy("concept_cd", "loinc")
        .agg(
            n.alias("n_shared"),
            correlation.alias("correlation"),
            lower_limit.alias("lower_limit"),
            ratio.alias("ratio"),
        )
    )
