"""Validate tool arguments against JSON schemas using column expressions over variant values."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each JSON type to a regex for the prefix of Spark's variant type name.
_TYPE_NAMES = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "number": "BIGINT|DECIMAL|DOUBLE",
}
_VALIDATION_KEYWORDS = {
    *("type", "enum", "required", "properties", "additionalProperties", "items"),
    *(
        "minimum",
        "maximum",
        "minLength",
        "maxLength",
        "pattern",
        "minItems",
        "maxItems",
    ),
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _cast_if_type(value, "number", "double") % 1 == 0
    return F.schema_of_variant(value).rlike(f"^({_TYPE_NAMES[json_type]})")


def _cast_if_type(value: Column, json_type: str, spark_type: str) -> Column:
    """Cast the value to ``spark_type`` if it has the given JSON type; otherwise return null."""
    return F.when(
        _has_type(value, json_type), F.try_variant_get(value, "$", spark_type)
    )


def _iter_violations(value: Column, schema: Mapping, path: str) -> Iterator[Column]:
    """Yield a nullable array of error messages per rule. Rules for other JSON types pass."""
    if unsupported := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords at {path}: {', '.join(sorted(unsupported))}"
        )
    fields = _cast_if_type(value, "object", "map<string, variant>")
    items = _cast_if_type(value, "array", "array<variant>")
    text = _cast_if_type(value, "string", "string")
    number = _cast_if_type(value, "number", "double")

    def violation_if(condition: Column, keyword: str, error_path: str = path) -> Column:
        return F.when(condition, F.array(F.lit(f"{error_path}: {keyword}")))

    if json_types := schema.get("type"):
        json_types = [json_types] if isinstance(json_types, str) else json_types
        matches_type = F.greatest(
            F.lit(False), *(_has_type(value, json_type) for json_type in json_types)
        )
        yield violation_if(value.isNotNull() & ~matches_type, "type")
    if "enum" in schema:
        allowed_values = (
            F.to_json(F.parse_json(F.lit(json.dumps(option))))
            for option in schema["enum"]
        )
        yield violation_if(~F.to_json(value).isin(*allowed_values), "enum")
    for actual, min_keyword, max_keyword in (
        (number, "minimum", "maximum"),
        (F.length(text), "minLength", "maxLength"),
        (F.array_size(items), "minItems", "maxItems"),
    ):
        if min_keyword in schema:
            yield violation_if(actual < schema[min_keyword], min_keyword)
        if max_keyword in schema:
            yield violation_if(actual > schema[max_keyword], max_keyword)
    if "pattern" in schema:
        yield violation_if(~text.rlike(schema["pattern"]), "pattern")
    if "items" in schema:
        item_violations = F.transform(
            items,
            lambda item: find_schema_violations(item, schema["items"], f"{path}[]"),
        )
        yield F.flatten(item_violations)

    properties = schema.get("properties", {})
    additional_schema = schema.get("additionalProperties", True)
    for name in schema.get("required", ()):
        yield violation_if(
            ~F.map_contains_key(fields, name), "required", f"{path}.{name}"
        )
    for name, subschema in properties.items():
        yield find_schema_violations(
            F.try_element_at(fields, F.lit(name)), subschema, f"{path}.{name}"
        )
    additional_values = F.map_values(
        F.map_filter(fields, lambda name, _: ~name.isin(*properties))
    )
    if additional_schema is False:
        yield violation_if(F.array_size(additional_values) > 0, "additionalProperties")
    elif additional_schema is not True:
        yield F.flatten(
            F.transform(
                additional_values,
                lambda field: find_schema_violations(
                    field, additional_schema, f"{path}.*"
                ),
            )
        )


def find_schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's schema violations as ``path: keyword`` strings; empty for SQL null.

    Unsupported schema keywords raise ``ValueError`` instead of being silently ignored.
    """
    violations_by_rule = F.array(
        F.array().cast("array<string>"), *_iter_violations(value, schema, path)
    )
    return F.array_distinct(F.flatten(F.array_compact(violations_by_rule)))
