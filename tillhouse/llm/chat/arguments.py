"""Validate tool call arguments against JSON schemas."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    concat,
    concat_ws,
    flatten,
    format_string,
    length,
    lit,
    map_keys,
    parse_json,
    rint,
    to_json,
    transform,
    try_variant_get,
    when,
)

KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "minLength", "maxLength", "pattern"),
    *(
        "properties",
        "required",
        "additionalProperties",
        "items",
        "minItems",
        "maxItems",
    ),
}
ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}

# The first character of a JSON value determines its type; any character not listed starts a number.
JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def validate_arguments(
    tool_name: Column, arguments: Column, tool_schemas: Mapping[str, Mapping]
) -> Column:
    """Return a call's validation errors as a string array. ``arguments`` is a variant, or null for malformed JSON."""
    errors = when(arguments.isNull(), lit(["malformed_arguments"]))
    for tool, schema in tool_schemas.items():
        errors = errors.when(tool_name == tool, violations(arguments, schema, lit("$")))
    return errors.otherwise(lit(["unknown_tool"]))


def violations(value: Column, schema: Mapping, path: Column) -> Column:
    """Return a variant's schema violations, each as ``<path>: <keyword>``. A missing value has no violations.

    Keywords outside ``KEYWORDS`` and ``ANNOTATIONS`` raise ``ValueError`` rather than being silently ignored.
    """
    if unsupported := schema.keys() - KEYWORDS - ANNOTATIONS:
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    keyword_errors = [
        when(is_violated, concat(path, lit(f": {keyword}")))
        for keyword, is_violated in _keyword_checks(value, schema)
    ]
    error_arrays = [
        array(*keyword_errors).cast("array<string>"),
        *_member_violations(value, schema, path),
    ]
    return array_compact(flatten(array_compact(array(*error_arrays))))


def _keyword_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    json_text = to_json(value)
    json_type = when(json_text.isNull(), None)
    for first_char, type_name in JSON_TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(json_text.startswith(first_char), type_name)
    json_type = json_type.otherwise("number")
    number = when(json_type == "number", try_variant_get(value, "$", "double"))
    string = when(json_type == "string", try_variant_get(value, "$", "string"))
    if "type" in schema:
        allowed_types = (
            [schema["type"]]
            if isinstance(schema["type"], str)
            else list(schema["type"])
        )
        is_allowed_integer = (
            lit("integer" in allowed_types)
            & (json_type == "number")
            & (rint(number) == number)
        )
        yield "type", ~(
            json_type.isin(allowed_types) | is_allowed_integer
        ) & json_text.isNotNull()
    if "enum" in schema:
        yield "enum", ~json_text.isin(
            *[to_json(parse_json(lit(json.dumps(choice)))) for choice in schema["enum"]]
        )
    if "pattern" in schema:
        yield "pattern", ~string.rlike(schema["pattern"])
    for min_keyword, max_keyword, actual in (
        ("minimum", "maximum", number),
        ("minLength", "maxLength", length(string)),
        ("minItems", "maxItems", array_size(_array_elements(value))),
    ):
        if min_keyword in schema:
            yield min_keyword, actual < schema[min_keyword]
        if max_keyword in schema:
            yield max_keyword, actual > schema[max_keyword]


def _member_violations(
    value: Column, schema: Mapping, path: Column
) -> Iterator[Column]:
    fields = try_variant_get(value, "$", "map<string,variant>")
    properties = schema.get("properties", {})
    present_keys = map_keys(fields)

    def format_errors(names: Column, keyword: str) -> Column:
        return transform(
            names, lambda name: concat(path, lit("."), name, lit(f": {keyword}"))
        )

    if schema.get("required"):
        yield format_errors(
            array_except(lit(list(schema["required"])), present_keys), "required"
        )
    for name, subschema in properties.items():
        yield violations(fields[name], subschema, concat(path, lit(f".{name}")))
    additional_keys = array_except(
        present_keys, lit(list(properties)).cast("array<string>")
    )
    match schema.get("additionalProperties", True):
        case False:
            yield format_errors(additional_keys, "additionalProperties")
        case Mapping() as subschema:
            errors = transform(
                additional_keys,
                lambda name: violations(
                    fields[name], subschema, concat_ws(".", path, name)
                ),
            )
            yield flatten(errors)
    if "items" in schema:

        def validate_item(item: Column, index: Column) -> Column:
            return violations(
                item, schema["items"], format_string("%s[%d]", path, index)
            )

        yield flatten(transform(_array_elements(value), validate_item))


def _array_elements(value: Column) -> Column:
    return try_variant_get(value, "$", "array<variant>")
