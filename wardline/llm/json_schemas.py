"""Compile JSON Schemas into built-in expressions over Spark's variant type."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Iterator, Mapping
from decimal import Decimal
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    flatten,
    get,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    size,
    to_json,
    transform,
    try_variant_get,
    when,
)

from wardline.errors import InputError
from wardline.llm.expressions import let

# Range and size keywords, mapped to their JSON type and the comparison that signals a violation.
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
    "minProperties": ("object", operator.lt),
    "maxProperties": ("object", operator.gt),
}
_SCHEMA_LIST_KEYWORDS = {"allOf", "anyOf", "oneOf", "prefixItems"}
_VALIDATION_KEYWORDS = {
    *_BOUND_KEYWORDS,
    *_SCHEMA_LIST_KEYWORDS,
    *"type enum const pattern multipleOf not".split(),
    *"items uniqueItems properties required additionalProperties".split(),
}
_ANNOTATION_KEYWORDS = {
    *"$schema $comment $defs definitions title description default examples format".split(),
    *"deprecated readOnly writeOnly discriminator".split(),
}

# Regexes that identify a value's type from its canonical JSON.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": r"^[-\d]",
}


def schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's violations as an array of 'path: keyword'. A missing value has none.

    Raises `InputError` on an unsupported keyword, so that a schema is never partially enforced,
    and on an external or circular `$ref`.
    """
    return _collect_violations(value, _inline_refs(schema, root=schema), path)


def has_type(value: Column, type_name: str) -> Column:
    """Check a variant's JSON type. A number with no fractional part counts as an integer."""
    if type_name == "integer":
        return has_type(value, "number") & (_cast_variant(value, "double") % 1 == 0)
    if type_name not in _TYPE_PATTERNS:
        raise InputError(f"{type_name} is no JSON type")
    return to_json(value).rlike(_TYPE_PATTERNS[type_name])


def _inline_refs(
    schema: Mapping | bool, root: Mapping, followed: tuple[str, ...] = ()
) -> dict:
    """Return the schema with each `$ref` inlined and boolean schemas expanded to object form."""
    if isinstance(schema, bool):
        return {} if schema else {"not": {}}
    if not isinstance(schema, Mapping):
        raise InputError(f"{schema!r} is no schema")
    inline = partial(_inline_refs, root=root, followed=followed)
    resolved = dict(schema)
    for keyword, value in schema.items():
        if keyword in _SCHEMA_LIST_KEYWORDS:
            if not value:
                raise InputError(f"{keyword} needs at least one schema")
            resolved[keyword] = list(map(inline, value))
        elif keyword == "properties":
            resolved[keyword] = {
                name: inline(subschema) for name, subschema in value.items()
            }
        elif keyword in ("items", "not") or (
            keyword == "additionalProperties" and value
        ):
            resolved[keyword] = inline(value)
    if (reference := resolved.pop("$ref", None)) is not None:
        if reference in followed:
            raise InputError(f"cannot check {reference}, which contains itself")
        target = _inline_refs(
            _resolve_ref(root, reference), root, (*followed, reference)
        )
        resolved["allOf"] = [target, *resolved.get("allOf", ())]
    return resolved


def _resolve_ref(root: Mapping, reference: str) -> Mapping | bool:
    document, *segments = unquote(reference).split("/")
    target = root if document == "#" else None
    for segment in segments:
        name = segment.replace("~1", "/").replace("~0", "~")
        target = target.get(name) if isinstance(target, Mapping) else None
    if target is None:
        raise InputError(f"cannot find {reference} in the schema")
    return target


def _collect_violations(value: Column, schema: Mapping, path: str) -> Column:
    unsupported = sorted(schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS)
    if unsupported:
        raise InputError(f"cannot check {', '.join(unsupported)} at {path}")
    empty = array().cast("array<string>")

    def validate(value: Column) -> Column:
        checks = [
            *_value_checks(value, schema),
            *_combinator_checks(value, schema, path),
        ]
        messages = (
            when(violated, f"{path}: {keyword}") for keyword, violated in checks
        )
        arrays = array(
            empty, *map(array, messages), *_nested_violations(value, schema, path)
        )
        violations = array_compact(flatten(array_compact(arrays)))
        return when(value.isNotNull(), violations).otherwise(empty)

    return let(value, validate)


def _cast_variant(value: Column, data_type: str) -> Column:
    return try_variant_get(value, "$", data_type)


def _value_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    """Yield (keyword, violation condition) pairs for constraints on the value itself."""
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", ~array_max(array(*(has_type(value, name) for name in type_names)))
    if "enum" in schema:
        yield "enum", ~_matches_enum(value, schema["enum"])
    if "const" in schema:
        yield "const", ~_matches_enum(value, [schema["const"]])
    if "multipleOf" in schema:
        yield "multipleOf", has_type(value, "number") & ~_is_multiple(
            value, schema["multipleOf"]
        )
    if schema.get("uniqueItems"):
        json_items = transform(_array_items(value), lambda item: to_json(item))
        yield "uniqueItems", size(array_distinct(json_items)) < size(json_items)
    if "pattern" in schema:
        yield "pattern", has_type(value, "string") & ~_cast_variant(
            value, "string"
        ).rlike(schema["pattern"])
    operands = {
        "number": _cast_variant(value, "double"),
        "string": length(_cast_variant(value, "string")),
        "array": size(_array_items(value)),
        "object": size(_object_members(value)),
    }
    for keyword, (type_name, violates) in _BOUND_KEYWORDS.items():
        if keyword in schema:
            yield keyword, has_type(value, type_name) & violates(
                operands[type_name], schema[keyword]
            )
    for name in schema.get("required", ()):
        yield f"required {name}", ~map_contains_key(_object_members(value), name)
    if schema.get("additionalProperties") is False:
        yield "additionalProperties", size(_additional_properties(value, schema)) > 0


def _matches_enum(value: Column, allowed: Iterable) -> Column:
    return to_json(value).isin(
        *(to_json(parse_json(lit(json.dumps(x)))) for x in allowed)
    )


def _is_multiple(value: Column, divisor: float) -> Column:
    """Check divisibility in decimal if the value fits: as floats, 0.3 is not a multiple of 0.1."""
    if divisor <= 0:
        raise InputError("multipleOf must be positive")
    exact = _cast_variant(value, "decimal(38,18)")
    approx = _cast_variant(value, "double")
    return when(exact == approx, exact % Decimal(str(divisor)) == 0).otherwise(
        approx % divisor == 0
    )


def _combinator_checks(
    value: Column, schema: Mapping, path: str
) -> Iterator[tuple[str, Column]]:
    """Like `_value_checks`, but for the `anyOf`, `oneOf` and `not` combinators."""

    def count_matches(subschemas: Iterable[Mapping]) -> Column:
        return sum(
            (size(_collect_violations(value, subschema, path)) == 0).cast("int")
            for subschema in subschemas
        )

    if "anyOf" in schema:
        yield "anyOf", count_matches(schema["anyOf"]) == 0
    if "oneOf" in schema:
        yield "oneOf", count_matches(schema["oneOf"]) != 1
    if "not" in schema:
        yield "not", count_matches([schema["not"]]) == 1


def _nested_violations(value: Column, schema: Mapping, path: str) -> Iterator[Column]:
    """Yield violation arrays for `allOf` subschemas, object properties and array items."""

    def validate_items(items: Column, subschema: Mapping, suffix: str) -> Column:
        return flatten(
            transform(
                items, lambda item: _collect_violations(item, subschema, path + suffix)
            )
        )

    for subschema in schema.get("allOf", ()):
        yield _collect_violations(value, subschema, path)
    for name, subschema in schema.get("properties", {}).items():
        yield _collect_violations(
            _object_members(value)[name], subschema, f"{path}.{name}"
        )
    items = _array_items(value)
    prefix = schema.get("prefixItems", ())
    for i, subschema in enumerate(prefix):
        yield _collect_violations(get(items, i), subschema, f"{path}[{i}]")
    if "items" in schema:
        remaining = F.filter(items, lambda _, i: i >= len(prefix)) if prefix else items
        yield validate_items(remaining, schema["items"], "[*]")
    if isinstance(schema.get("additionalProperties"), Mapping):
        yield validate_items(
            _additional_properties(value, schema), schema["additionalProperties"], ".*"
        )


def _array_items(value: Column) -> Column:
    return _cast_variant(value, "array<variant>")


def _object_members(value: Column) -> Column:
    return _cast_variant(value, "map<string, variant>")


def _additional_properties(value: Column, schema: Mapping) -> Column:
    declared = list(schema.get("properties", ()))
    return map_values(
        map_filter(_object_members(value), lambda name, _: ~name.isin(declared))
    )
