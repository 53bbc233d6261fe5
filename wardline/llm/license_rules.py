"""Signature rules for licence detection, loaded from `license_rules.txt`."""

from __future__ import annotations

import re
from enum import IntEnum
from importlib import resources
from typing import NamedTuple

from wardline.errors import InputError


class Priority(IntEnum):
    """Specificity of a detection. Higher priorities suppress overlapping lower ones."""

    HINT = 1
    FAMILY = 2
    NAME = 3
    VARIANT = 4
    WORDING = 5


CONFIDENCE = {
    Priority.HINT: 0.3,
    Priority.FAMILY: 0.6,
    Priority.NAME: 0.8,
    Priority.VARIANT: 0.9,
    Priority.WORDING: 1.0,
}

# Shared regex fragments. VERSION matches only the prefix before the number in 'v2' or 'version 2'.
PATTERN_MACROS = {
    "LICENSE": "licen[sc]e",
    "VERSION": "(?:(?:version|ver|v) |v)?",
    "FSF": "(?: as published by the free software foundation(?: inc)?)?(?: either)?",
    "LATER": "(?: of the licen[sc]e)? or (?:at your option )?(?:any )?(?:later|newer|higher)",
    "COMMONS": "creative commons attribution",
    "NONCOMMERCIAL": "non ?commercial",
    "SHAREALIKE": "share ?alike",
    "NODERIVATIVES": "no ?deriv(?:s|atives|ative works)",
}


class Rule(NamedTuple):
    """A regex rule matched against lowercase words separated by single spaces.

    It matches whole words. Every match must contain one of the `keywords`, since texts are
    prefiltered on them. Spaces are not allowed in character classes: use `\\S+` for any word.
    """

    label: str
    priority: Priority
    keywords: tuple[str, ...]
    pattern: str


def parse_rules(text: str) -> tuple[Rule, ...]:
    """Parse rules in order, one per line: label, priority, comma-separated keywords, pattern."""
    rules = []
    for line in filter(None, map(str.strip, text.splitlines())):
        if not line.startswith("#"):
            try:
                label, priority_name, keywords, pattern = line.split(maxsplit=3)
                pattern = re.sub(
                    "<([A-Z]+)>", lambda match: PATTERN_MACROS[match[1]], pattern
                )
                re.compile(pattern)
                priority = Priority[priority_name.upper()]
            except (KeyError, ValueError, re.error) as error:
                raise InputError(f"not a licence rule: {line}") from error
            rules.append(Rule(label, priority, tuple(keywords.split(",")), pattern))
    return tuple(rules)


RULES = parse_rules(
    (resources.files(__package__) / "license_rules.txt").read_text("utf-8")
)
