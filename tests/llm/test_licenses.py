"""Test license detection on synthetic notices that use real public license names."""

import random
import re

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import physical_plan, tuples
from wardline.errors import InputError
from wardline.llm.license_rules import RULES, parse_rules
from wardline.llm.licenses import SEPARATORS, scan_licenses

NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "CC BY-NC-SA, photo CC-BY": ["cc-by", "cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd-4.0"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License, version 3": ["agpl-3.0"],
    "GNU General Public License as published by\n * the Free Software Foundation; either version 2"
    " of the License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0": [
        "classpath-exception",
        "gpl-2.0-only",
    ],
    "Apache License, Version 2.0, or the MIT License": ["apache-2.0", "mit"],
    "a 3-clause BSD license": ["bsd-3-clause"],
    "Alle Rechte vorbehalten. Tous droits réservés.": ["all-rights-reserved"],
    "Ein Auto mit Lizenz. Submit license; accc by; émit license; mit licenses.": [],
}


def detections_by_brute_force(text, rules):
    words = [
        word
        for word in re.split(SEPARATORS, (text or "").encode().lower().decode())
        if word
    ]
    normalized, hits = f" {' '.join(words)} ", []
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized):
            start = normalized.count(" ", 0, match.start())
            hits.append((start, start + match[0].count(" "), rule_index, rule.priority))

    def suppresses(other, hit):
        if other[3] != hit[3]:
            return other[3] > hit[3] and other[0] < hit[1] and hit[0] < other[1]
        if other[:2] == hit[:2]:
            return other[2] < hit[2]
        return other[0] <= hit[0] and hit[1] <= other[1]

    detections = [
        (*hit[:3], any(suppresses(other, hit) for other in hits))
        for hit in sorted(hits)
    ]
    return len(words), detections


def test_assigns_most_specific_labels(spark):
    actual = collect_by_id(scan_licenses(documents(spark, enumerate(NOTICES))))
    assert [actual[i]["labels"] for i in range(len(NOTICES))] == list(NOTICES.values())
    assert (actual[0]["score"], actual[len(NOTICES) - 1]["score"]) == (0.9, 0)


def test_scan_matches_brute_force(spark):
    rng = random.Random(3)
    mixed_texts = [
        " ".join(rng.choices([*NOTICES, prose(1, 5)], k=12)) for _ in range(30)
    ]
    texts = [*EDGE_CASE_TEXTS, *NOTICES, *mixed_texts]
    actual = collect_by_id(
        scan_licenses(with_conflicting_columns(documents(spark, enumerate(texts))))
    )
    for doc_id, text in enumerate(texts):
        detections = [
            (
                detection["start"],
                detection["end"],
                detection["rule"],
                detection["suppressed"],
            )
            for detection in actual[doc_id]["detections"]
        ]
        assert (actual[doc_id]["n_words"], detections) == detections_by_brute_force(
            text, RULES
        )


def test_every_rule_match_contains_a_keyword():
    assert len(RULES) > 200
    for rule in RULES:

        @settings(
            max_examples=12,
            deadline=None,
            derandomize=True,
            phases=[Phase.generate],
            suppress_health_check=list(HealthCheck),
        )
        @given(st.from_regex(rule.pattern.replace(r"\S+", "any"), fullmatch=True))
        def assert_has_keyword(match):
            assert set(match.split(" ")) & set(rule.keywords), rule

        assert_has_keyword()


def test_resolves_overlaps_by_priority_then_containment_then_rule_order(spark):
    rules = parse_rules("""
        first   name     a  a b
        second  name     b  a b
        inner   name     d  d
        outer   name     d  c d e
        crosses name     e  e f
        weak    family   x  x y z
        strong  variant  y  y
        wide    name     p  p(?: d){30} q
        """)
    docs = documents(spark, enumerate(["a b", "c d e f", "x y z", f"p {'d ' * 30} q"]))
    assert tuples(scan_licenses(docs, rules)["doc_id", "labels"]) == [
        (0, ["first"]),
        (1, ["crosses", "outer"]),
        (2, ["strong"]),
        (3, ["wide"]),
    ]


def test_handles_long_text_with_many_notices(spark):
    result_df = scan_licenses(
        documents(spark, {1: "CC BY-SA. " * 30_000 + "zlib license"})
    )
    assert tuples(result_df.selectExpr("n_words", "size(detections)", "labels")) == [
        (90_002, 60_001, ["cc-by-sa", "zlib"])
    ]


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    result_df = scan_licenses(documents(spark, [(None, "cc by"), (1, None), (1, None)]))
    assert tuples(result_df["doc_id", "labels"]) == [
        (None, ["cc-by"]),
        (1, []),
        (1, []),
    ]
    assert not re.search("Python|Arrow|Exchange", physical_plan(result_df))
    assert scan_licenses(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "line", ["too few", "a urgent a a", "a name a (a", "a name a <UNKNOWN>"]
)
def test_rejects_invalid_rule(line):
    with pytest.raises(InputError):
        parse_rules(line)
