"""Checking JSON values against JSON schemas with built-in functions only."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    concat,
    concat_ws,
    create_map,
    exists,
    flatten,
    format_string,
    left,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    sequence,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_NODES_SCHEMA = "array<struct<path string, value variant, schema variant>>"
# The JSON types by the first character of a value.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def canonicalize_json(text: Column | str) -> Column:
    """JSON text with sorted keys, plain numbers and no white space; null if it is malformed."""
    return to_json(try_parse_json(text))


def find_schema_violations(text: Column, schema: Column) -> Column:
    """`<path>: <keyword>` for each rule of the JSON `schema` that the JSON `text` breaks.

    The keywords are `type`, `enum`, `const`, `minimum`, `maximum` and their exclusive forms, `minLength`,
    `maxLength`, `minItems`, `maxItems`, `uniqueItems`, `required`, `properties`, `items` and
    `additionalProperties`, at any depth; others are ignored. Null or malformed input breaks no rule.
    """

    def next_level(state: Column, _: Column) -> Column:
        children, broken = (
            flatten(transform(state["nodes"], f))
            for f in (_get_child_nodes, _find_node_violations)
        )
        return struct(
            children.alias("nodes"), concat(state["broken"], broken).alias("broken")
        )

    root = array(_make_node(lit("$"), try_parse_json(text), try_parse_json(schema)))
    start = struct(
        root.cast(_NODES_SCHEMA).alias("nodes"),
        array().cast("array<string>").alias("broken"),
    )
    # A schema is no deeper than it has opening braces.
    levels = sequence(lit(0), coalesce(regexp_count(schema, lit(r"\{")), lit(0)))
    return aggregate(levels, start, next_level, lambda state: state["broken"])


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_child_nodes(node: Column) -> Column:
    """The members or items of a value, each with the schema that applies to it."""
    path = node["path"]
    value = node["value"]
    schema = node["schema"]
    named = try_variant_get(schema, "$.properties", _OBJECT)
    others = try_variant_get(schema, "$.additionalProperties", "variant")
    each = try_variant_get(schema, "$.items", "variant")
    members = transform(
        map_entries(try_variant_get(value, "$", _OBJECT)),
        lambda member: _make_node(
            concat_ws(".", path, member["key"]),
            member["value"],
            coalesce(try_element_at(named, member["key"]), others),
        ),
    )
    items = transform(
        try_variant_get(value, "$", _ARRAY),
        lambda item, i: _make_node(format_string("%s[%d]", path, i), item, each),
    )
    return F.filter(
        coalesce(members, items, array().cast(_NODES_SCHEMA)),
        lambda child: child["schema"].isNotNull(),
    )


def _find_node_violations(node: Column) -> Column:
    value, schema = node["value"], node["schema"]
    text = to_json(value)
    types = create_map(
        *[lit(part) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for part in pair]
    )
    kind = coalesce(
        try_element_at(types, left(text, lit(1))), when(text.isNotNull(), "number")
    )
    number = when(kind == "number", text.try_cast("double"))
    length = when(kind == "string", F.length(value.cast("string")))
    items = transform(try_variant_get(value, "$", _ARRAY), lambda item: to_json(item))

    def rule(keyword: str, rule_type: str) -> Column:
        return try_variant_get(schema, f"$.{keyword}", rule_type)

    allowed = coalesce(rule("type", "array<string>"), array(rule("type", "string")))
    is_integer = coalesce(number % 1 == 0, lit(False)) & array_contains(
        allowed, "integer"
    )
    absent = array_except(
        rule("required", "array<string>"),
        map_keys(try_variant_get(value, "$", _OBJECT)),
    )
    broken = {
        "additionalProperties": to_json(schema) == "false",
        "type": ~(array_contains(allowed, kind) | is_integer),
        "enum": ~exists(rule("enum", _ARRAY), lambda choice: to_json(choice) == text),
        # The rule stands first, so that the value is not even measured if the schema lacks it.
        "const": to_json(rule("const", "variant")) != text,
        "minimum": rule("minimum", "double") > number,
        "maximum": rule("maximum", "double") < number,
        "exclusiveMinimum": rule("exclusiveMinimum", "string").try_cast("double")
        >= number,
        "exclusiveMaximum": rule("exclusiveMaximum", "string").try_cast("double")
        <= number,
        "minLength": rule("minLength", "long") > length,
        "maxLength": rule("maxLength", "long") < length,
        "minItems": rule("minItems", "long") > array_size(items),
        "maxItems": rule("maxItems", "long") < array_size(items),
        "uniqueItems": when(
            rule("uniqueItems", "boolean"), array_distinct(items) != items
        ),
        "required": size(absent) > 0,
    }
    found = [
        when(is_broken, concat(node["path"], lit(f": {name}")))
        for name, is_broken in broken.items()
    ]
    return array_compact(array(*found))
