import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, lit

from tests.support import make_input_df, rows_as_strings, tuples
from wardline.quality import jobs
from wardline.quality.lab_mapping import suggest_lab_mappings
from wardline.sources.warehouse import Warehouse


def test_suggests_mappings_for_each_match_basis(spark):
    rng = np.random.default_rng(1)
    facts = []
    for patient, (lab1, lab2, unrelated) in enumerate(
        rng.integers(1, 500, (80, 3)).tolist()
    ):
        results = {
            "L:1": lab1,
            "L:2": lab2,
            "L:blank": lab2 * 4,
            "L:new": lab1 * 50,
            " l:2": lab2,
        }
        results |= {
            "L:odd": unrelated,
            "L:flat": 1,
            "LOINC:9": lab1,
            "L:text": None,
            "L:void": -999,
        }
        facts += [
            (patient, code, "2020-04-01", value) for code, value in results.items()
        ]
    facts.append((0, "L:NEW ", "2020-04-01", 3))
    lab_map = [
        ("1-1", "L:1", 10),
        ("1-1", "L:1", 10),
        ("2-2", "L:2", 1),
        ("2-2", "L:blank", None),
    ]

    suggestions = suggest_lab_mappings(
        make_input_df(spark, "facts", facts),
        make_input_df(spark, "lab_map", [*lab_map, ("3-3", None, 1)]),
    )
    suggestion_cols = [
        "local_lab_code",
        "basis",
        "suggested_loinc",
        "suggested_scale_factor",
    ]
    assert rows_as_strings(suggestions.select(suggestion_cols)) == [
        " l:2,spelling,2-2,1.000000",
        "L:NEW ,results,1-1,0.200000",
        "L:blank,listed,2-2,0.250000",
        "L:flat,none,,",
        "L:new,results,1-1,0.200000",
        "L:odd,none,,",
        "LOINC:9,results,1-1,10.000000",
    ]
    assert rows_as_strings(
        suggestions.select("code_family", "family_in_map").distinct()
    ) == ["l,1", "loinc,0"]


def test_recovers_held_out_mappings(spark, large_sample_dir):
    warehouse = Warehouse.from_folder(spark, large_sample_dir)
    has_unit_conversion = coalesce(col("scale_factor").isin(0.1, 10, 1000), lit(False))
    held_out = tuples(warehouse.lab_map.where(has_unit_conversion).distinct())
    suggestions = suggest_lab_mappings(
        warehouse.facts, warehouse.lab_map.where(~has_unit_conversion)
    )
    suggestions_by_code = {row.local_lab_code: row for row in suggestions.collect()}

    correct_matches = [
        (code, factor)
        for loinc, code, factor, *_ in held_out
        if suggestions_by_code[code].suggested_loinc == loinc
    ]
    assert len(correct_matches) >= 0.8 * len(held_out) > 0
    for code, factor in correct_matches:
        assert float(suggestions_by_code[code].suggested_scale_factor) == pytest.approx(
            float(factor), rel=0.1
        )


def test_one_suggestion_per_code_on_edge_case_data(spark, awkward_dir):
    suggestions = jobs.lab_mapping_suggestions(spark, awkward_dir)
    codes = [row.local_lab_code for row in suggestions.collect()]
    assert len(codes) == len(set(codes))
    assert {"L:3", "L:4", " L:1", "l:2 "} <= set(codes)
