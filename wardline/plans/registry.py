"""Prepare a raw registry as input for the extraction pipeline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import chain

from wardline.operators.concepts import Rule, match_concepts, ventilation
from wardline.operators.preparation import (
    build_index_cohort,
    build_inpatient_stays,
    build_positive_test_rule,
    recode_demographics,
)
from wardline.operators.severity import derive_severity
from wardline.schemas import FACTS
from wardline.sources.warehouse import Warehouse
from wardline.storage.scratch import materialize, materialize_all


def prepare_registry(
    registry: Warehouse, as_of: date, signs: Mapping[str, Sequence[Rule]] | None = None
) -> Warehouse:
    """Add cohort, stays and demographics derived from the registry's patients, visits and facts.

    Severity starts at the earliest match in `signs`, which defaults to intubation or ventilation.
    Use `SeverityCriteria.signs` for the broader criteria. Positive tests and severity signs are a
    small subset of the facts, so both are materialized in a single scan.
    """
    signs = signs or {"procedure": ventilation(registry.site)}
    rules = [build_positive_test_rule(registry.code_map), *chain(*signs.values())]
    materialized = materialize_all(
        {
            "facts": match_concepts(registry.facts, rules).select(FACTS.required),
            "stays": build_inpatient_stays(registry.visits, registry.code_map, as_of),
        }
    )
    facts = materialized["facts"]
    stays = materialized["stays"]
    index_cohort = materialize(build_index_cohort(facts, stays, registry.code_map))
    death_dates = registry.patients.select("patient_num", "death_date")
    cohort = derive_severity(facts, index_cohort, signs).join(
        death_dates, "patient_num", "left"
    )
    return registry.with_tables(
        cohort=materialize(cohort),
        stays=stays,
        demographics=recode_demographics(registry.patients, registry.code_map),
    )
