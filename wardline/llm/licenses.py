"""Detect licence notices with ordered signature rules, using only Spark built-in functions.

A single pass splits each text into words and prefilters the rules by keyword, so only candidate
rules' regexes are evaluated. Overlapping detections are resolved by priority and containment.
There is no shuffle, and the query plan size is independent of the number of rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from wardline.functions.frames import nested_literal
from wardline.llm.documents import text_or_empty
from wardline.llm.expressions import let, sorted_set
from wardline.llm.license_rules import CONFIDENCE, RULES, Rule

# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULE_TYPE = "struct<label: string, priority: int, confidence: double, regex: string>"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `doc_id`, `n_words`, licence `detections`, `labels` and `score` for each input row.

    Text is split on `SEPARATORS` after lowercasing A-Z. Each detection has a half-open word range
    from `start` to `end`, the `rule` index, that rule's `label`, `priority` and `confidence`, and
    a `suppressed` flag. A detection is suppressed if it overlaps one of higher priority or is
    contained in one of equal priority; ties on range and priority go to the earlier rule. `labels`
    holds the sorted labels of unsuppressed detections, and `score` their maximum confidence, or 0.

    Null text is treated as empty. Texts are scanned in linear time without truncation. Rows are
    processed independently, so null ids and duplicates pass through. Other columns are ignored,
    and empty input gives empty output.
    """

    def scan(words: Column) -> Column:
        detections = let(
            _candidate_rules(words, rules),
            lambda rule_ids: _detect_licenses(words, rule_ids, rules),
        )
        n_words = size(words).cast("bigint")
        return struct(n_words.alias("n_words"), detections.alias("detections"))

    # Use a generator so the scan runs once per row regardless of how its fields are used downstream.
    scanned = docs.select(
        "doc_id", inline(transform(array(_words(text_or_empty())), scan))
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return scanned.withColumns(
        {
            "labels": sorted_set(unsuppressed["label"]),
            "score": coalesce(array_max(unsuppressed["confidence"]), lit(0.0)),
        }
    )


def _words(text: Column) -> Column:
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    return array_remove(split(lowercased, SEPARATORS), "")


def _candidate_rules(words: Column, rules: Sequence[Rule]) -> Column:
    """Return the indices of the rules with at least one keyword in `words`."""
    keyword_index: dict[str, list[int]] = {}
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            keyword_index.setdefault(keyword, []).append(rule_id)
    rule_lookup = nested_literal(keyword_index, "map<string, array<int>>")
    matched = array_intersect(
        words, nested_literal(list(keyword_index), "array<string>")
    )
    return array_distinct(
        flatten(transform(matched, lambda keyword: rule_lookup[keyword]))
    )


def _detect_licenses(words: Column, rule_ids: Column, rules: Sequence[Rule]) -> Column:
    """Match rules against indexed words (' 0:mit 1:license '), as Spark regexes give no offsets."""
    compiled = nested_literal(
        [_compile_rule(rule) for rule in rules], f"array<{_RULE_TYPE}>"
    )
    indexed = transform(words, lambda word, i: concat(i.cast("string"), lit(":"), word))
    text = when(size(rule_ids) > 0, concat_ws(" ", lit(""), indexed, lit("")))

    def match_rule(text: Column, rule_id: Column) -> Column:
        def to_detection(match: Column) -> Column:
            last_word = substring_index(match, " ", -1)
            return struct(
                substring_index(match, ":", 1).cast("int").alias("start"),
                (substring_index(last_word, ":", 1).cast("int") + 1).alias("end"),
                rule_id.alias("rule"),
                *(
                    compiled[rule_id][name].alias(name)
                    for name in ("label", "priority", "confidence")
                ),
            )

        return transform(
            regexp_extract_all(text, compiled[rule_id]["regex"], 1), to_detection
        )

    detections = let(
        text, lambda text: flatten(transform(rule_ids, lambda i: match_rule(text, i)))
    )
    return let(sort_array(detections), _mark_suppressed)


def _compile_rule(rule: Rule) -> dict:
    pattern = rule.pattern.replace(" ", r"(?: \d++:)")
    return {
        "label": rule.label,
        "priority": rule.priority,
        "confidence": CONFIDENCE[rule.priority],
        "regex": rf" (\d++:(?:{pattern}))(?= )",
    }


def _mark_suppressed(detections: Column) -> Column:
    """Add a `suppressed` flag to each detection. The array must be sorted by `start`.

    The starts of overlapping detections differ by less than the longest detection's length, and
    each rule has at most one detection starting at a given word. This bounds the search radius
    for overlaps within the array.
    """
    max_length = array_max(
        transform(detections, lambda span: span["end"] - span["start"])
    )
    n_rules = size(array_distinct(detections["rule"]))

    def suppresses(other: Column, current: Column) -> Column:
        overlaps = (other["start"] < current["end"]) & (current["start"] < other["end"])
        contains = (other["start"] <= current["start"]) & (
            current["end"] <= other["end"]
        )
        is_longer = other["end"] - other["start"] > current["end"] - current["start"]
        wins_tie = contains & (is_longer | (other["rule"] < current["rule"]))
        outranks = overlaps & (other["priority"] > current["priority"])
        return when(other["priority"] == current["priority"], wins_tie).otherwise(
            outranks
        )

    def add_flag(current: Column, i: Column, radius: Column) -> Column:
        window = F.slice(detections, greatest(i + 1 - radius, lit(1)), 2 * radius + 1)
        return current.withField(
            "suppressed", exists(window, lambda other: suppresses(other, current))
        )

    return let(
        max_length * n_rules,
        lambda radius: transform(
            detections, lambda current, i: add_flag(current, i, radius)
        ),
    )
