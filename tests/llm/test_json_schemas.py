"""Test validation with JSON Schemas like those generated from typed models, on synthetic values."""

import pytest
from pyspark.sql.functions import col, parse_json

from wardline.errors import InputError
from wardline.functions.frames import local_frame
from wardline.llm.json_schemas import schema_violations

PLACE_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "properties": {"city": {"type": "string"}},
}
PLACE_REFERENCE = {"$ref": "#/$defs/geo~1Place"}

# Case name -> (schema, expected violations for each JSON value).
CASES = {
    "references": (
        {
            "$defs": {"geo/Place": PLACE_SCHEMA},
            "properties": {
                "from": PLACE_REFERENCE | {"maxProperties": 1},
                "to": {"anyOf": [PLACE_REFERENCE, {"type": "null"}], "default": None},
                "$ref": {"const": PLACE_REFERENCE},
            },
        },
        {
            '{"from": {"city": "a"}, "to": null}': [],
            '{"to": {"city": "b"}, "$ref": {"$ref": "#/$defs/geo~1Place"}}': [],
            '{"from": {}, "to": {}}': ["$.from: required city", "$.to: anyOf"],
            '{"from": {"city": 1, "zip": 2}}': [
                "$.from: maxProperties",
                "$.from.city: type",
            ],
            '{"$ref": {"city": "a"}}': ["$.$ref: const"],
        },
    ),
    "choices": (
        {
            "oneOf": [{"type": "integer"}, {"type": "number", "minimum": 2}],
            "not": {"const": 0},
        },
        {
            "1": [],
            "2.5": [],
            "3": ["$: oneOf"],
            "null": ["$: oneOf"],
            "0.0": ["$: not"],
            None: [],
        },
    ),
    "multiples": (
        {"allOf": [{"multipleOf": 0.1}, {"minProperties": 1}]},
        {
            "0.3": [],
            "-7": [],
            '"0.35"': [],
            "0.35": ["$: multipleOf"],
            "1e-30": ["$: multipleOf"],
            "{}": ["$: minProperties"],
        },
    ),
    "tuples": (
        {"prefixItems": [{"type": "string"}, True], "items": False},
        {
            "[]": [],
            '["a", 1]': [],
            "7": [],
            "[null]": ["$[0]: type"],
            '["a", 1, 2]': ["$[*]: not"],
        },
    ),
    "sets": (
        {"uniqueItems": True},
        {
            '[1, "1", true, null]': [],
            '"aa"': [],
            "[1, 1.0]": ["$: uniqueItems"],
            "[null, null]": ["$: uniqueItems"],
            '[{"a": 1, "b": 2}, {"b": 2, "a": 1}]': ["$: uniqueItems"],
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_reports_each_schema_violation(spark, name):
    schema, expected = CASES[name]
    df = local_frame(spark, zip(expected), "text string")
    assert (
        dict(df.select("text", schema_violations(parse_json("text"), schema)).collect())
        == expected
    )


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ({"anyOf": [{"patternProperties": {}}]}, "cannot check patternProperties"),
        ({"properties": {"child": {"$ref": "#"}}}, "contains itself"),
        ({"$ref": "#/$defs/Missing"}, "cannot find"),
        (
            {"$ref": "other.json#/$defs/Place", "$defs": {"Place": PLACE_SCHEMA}},
            "cannot find",
        ),
        ({"items": [PLACE_SCHEMA]}, "is no schema"),
        ({"multipleOf": 0}, "positive"),
    ],
)
def test_rejects_invalid_or_unsupported_schema(spark, schema, complaint):
    with pytest.raises(InputError, match=complaint):
        schema_violations(col("value"), schema)
