"""Build the four CSV outputs required by the study centre from a site's catalog tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import SparkSession

from wardline.plans.extract import CROSSWALK_VARIANT, ExtractOptions
from wardline.plans.resumable import ResumableExtract
from wardline.sinks.csv_export import SITE_FIRST_LAYOUT, get_sibling_path
from wardline.sources.warehouse import Warehouse

STANDARD_DELIVERY = replace(
    CROSSWALK_VARIANT, csv_layout=replace(SITE_FIRST_LAYOUT, standard_names=True)
)


def deliver_from_catalog(
    spark: SparkSession,
    tables: Mapping[str, str],
    as_of: date | datetime,
    output_dir: str,
    options: ExtractOptions = STANDARD_DELIVERY,
    state_dir: str | None = None,
    stop_after: str | None = None,
) -> ResumableExtract:
    """Run a delivery's pending stages and return the extract, which exposes their results.

    `tables` maps each input to its catalog name. Patient ids may be arbitrary strings. Stages are
    checkpointed in `state_dir` (default `<output_dir>.stages`); use a new directory per release.
    """
    warehouse = Warehouse.from_catalog(spark, **tables)
    state_dir = state_dir or get_sibling_path(spark, output_dir, "stages")
    extract = ResumableExtract(
        warehouse, as_of, state_dir, output_dir, options, by_concept_type=False
    )
    extract.run(stop_after)
    return extract
