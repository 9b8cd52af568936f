"""Inspect the structure of arbitrarily nested JSON, which no fixed Spark schema can describe.

Each document's variant is traversed level by level within its row. A Python fallback handles the
rare documents that Spark cannot parse.
"""

import datetime
import re
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from baleyard.functions.arrow import apply_arrow_udf
from baleyard.functions.common import first_matching_label, let
from baleyard.functions.json_values import REFUSED, VARIANT
from baleyard.functions.strict_json import Real, loads, storable
from baleyard.functions.times import DATE_PATTERN, RFC3339_PATTERN

_TIMESTAMP_OR_DATE_RE = re.compile(f"{RFC3339_PATTERN}|{DATE_PATTERN}")
_JSON_TYPE_NAMES = {
    dict: "RECORD",
    list: "ARRAY",
    bool: "BOOLEAN",
    int: "INTEGER",
    Real: "FLOAT",
    type(None): "NULL",
}
_NODES_SCHEMA = "array<struct<field_path: string, trail: string, kind: string>>"

# Path token for array elements. It cannot collide with an escaped key in a JSON Pointer.
_ARRAY_ELEMENT_TOKEN = "~*"

# Traverse levels in chunks to stop early, since every iteration copies the result even if it adds nothing.
# The sizes add up to more than the maximum nesting depth of Spark's parser.
_DEPTH_CHUNK_SIZES = (4, 11, 50, 1000)


def encode_pointer_segment(name: str) -> str:
    """Encode a field name as a JSON Pointer segment, which is unambiguous even if it contains dots."""
    return "/" + name.replace("~", "~0").replace("/", "~1")


def route_of(trail: Column) -> Column:
    """Strip the array element tokens from ``trail``, leaving a JSON Pointer of field names."""
    return F.replace(trail, F.lit(_ARRAY_ELEMENT_TOKEN))


def decode_json_pointer(pointer: Column) -> Column:
    segments = F.split(F.substr(pointer, F.lit(2)), "/")
    return F.transform(
        segments,
        lambda segment: F.regexp_replace(
            F.regexp_replace(segment, "~1", "/"), "~0", "~"
        ),
    )


def descendant_prefix_sql(node: str) -> str:
    """Return SQL for the ``trail`` prefix that matches exactly the node's descendants."""
    separator = f"CASE {node}.kind WHEN 'RECORD' THEN '/' WHEN 'ARRAY' THEN '{_ARRAY_ELEMENT_TOKEN}' ELSE '~.' END"
    return f"concat({node}.trail, {separator})"


def is_array_element_sql(trail: str) -> str:
    """Return a SQL predicate that checks whether a node is a direct element of an array."""
    return f"endswith({trail}, '{_ARRAY_ELEMENT_TOKEN}')"


def is_in_nested_array_sql(trail: str) -> str:
    """Return a SQL predicate that matches descendants of an array nested directly in another array."""
    return f"contains({trail}, '{_ARRAY_ELEMENT_TOKEN * 2}')"


def _infer_type(value: Any) -> str:
    if type(value) is not str:
        return _JSON_TYPE_NAMES[type(value)]
    if not _TIMESTAMP_OR_DATE_RE.fullmatch(value):
        return "STRING"
    try:
        datetime.date.fromisoformat(value[:10])
    except ValueError:
        return "STRING"
    return "DATE" if len(value) == 10 else "TIMESTAMP"


def _infer_type_sql(value: str) -> str:
    """Return SQL that infers a variant's type. Casts detect containers without a full ``schema_of_variant`` scan."""
    text = f"string({value})"
    return rf"""CASE
        WHEN try_cast({value} AS struct<>) IS NOT NULL THEN 'RECORD'
        WHEN try_cast({value} AS array<struct<>>) IS NOT NULL THEN 'ARRAY'
        ELSE aggregate(array(), schema_of_variant({value}), (type, _) -> type, type -> CASE type
            WHEN 'BIGINT' THEN 'INTEGER'
            WHEN 'STRING' THEN if(
                {text} RLIKE r'\A(?:{_TIMESTAMP_OR_DATE_RE.pattern})\z'
                    AND try_cast(left({text}, 10) AS date) IS NOT NULL,
                if(length({text}) = 10, 'DATE', 'TIMESTAMP'),
                'STRING')
            WHEN 'BOOLEAN' THEN 'BOOLEAN'
            WHEN 'VOID' THEN 'NULL'
            ELSE 'FLOAT' END)
        END"""


def _fold_levels(
    first_level: str, next_level: str, initial_result: str, merge_level: str
) -> Column:
    """Traverse a document breadth-first, aggregating each level into a result.

    The ``next_level`` and ``merge_level`` SQL expressions can reference ``walk.level`` and ``walk.result``.
    """
    next_state = f"named_struct('level', {next_level}, 'result', {merge_level})"
    chunk_sql = f"aggregate(sequence(1, n_levels), walk, (walk, _) -> {next_state})"
    initial_state = f"named_struct('level', {first_level}, 'result', {initial_result})"
    merge_chunk = f"(walk, n_levels) -> if(size(walk.level) = 0, walk, {chunk_sql})"
    traversal_sql = (
        f"aggregate(array{_DEPTH_CHUNK_SIZES}, {initial_state}, {merge_chunk})"
    )
    return F.when(F.col(VARIANT).isNotNull(), F.expr(traversal_sql).result)


def shape() -> Column:
    """Return a parsed document's schema string, or null if it is ambiguous.

    This is much cheaper than a traversal. Array elements are merged into one type, so the schema
    gives the JSON type at every path unless some path has mixed types.
    """
    merged_schema = F.schema_of_variant(VARIANT)
    return let(merged_schema, lambda text: F.when(~text.contains("VARIANT"), text))


def _payload_nodes(text: str) -> list[tuple]:
    nodes, stack = [], [("raw", "/raw", loads(text))]
    while stack:
        path, trail, value = stack.pop()
        nodes.append((path, trail, _infer_type(value)))
        if type(value) is list:
            stack += (
                (path, trail + _ARRAY_ELEMENT_TOKEN, element) for element in value
            )
        elif type(value) is dict:
            members = zip(map(storable, value), value.values())
            stack += (
                (f"{path}.{name}", trail + encode_pointer_segment(name), member)
                for name, member in members
            )
    return nodes


def extract_payload_nodes() -> Column:
    """Return one struct per value in a valid payload, rooted at ``raw``. Requires ``with_parsed_json``.

    * ``field_path``: the dot-separated field names.
    * ``trail``: the same path as a JSON Pointer, with a token for each enclosing array.
    * ``kind``: NULL, ARRAY, or the narrowest schema type for the value.
    """

    def build_node_sql(path: str, trail: str, value: str) -> str:
        metadata_sql = f"struct({path} AS field_path, {trail} AS trail, {_infer_type_sql(value)} AS kind)"
        return f"struct({metadata_sql} AS node, {value} AS value)"

    segment_sql = "replace(replace(member.key, '~', '~0'), '/', '~1')"
    member_sql = build_node_sql(
        "concat(at.node.field_path, '.', member.key)",
        f"concat(at.node.trail, '/', {segment_sql})",
        "member.value",
    )
    element_sql = build_node_sql(
        "at.node.field_path",
        f"concat(at.node.trail, '{_ARRAY_ELEMENT_TOKEN}')",
        "element",
    )
    children_sql = f"""flatten(transform(filter(walk.level, at -> at.node.kind IN ('RECORD', 'ARRAY')), at -> if(
        at.node.kind = 'RECORD',
        transform(map_entries(CAST(at.value AS map<string, variant>)), member -> {member_sql}),
        transform(CAST(at.value AS array<variant>), element -> {element_sql}))))"""
    root_sql = build_node_sql("'raw'", "'/raw'", VARIANT)
    native_nodes = _fold_levels(
        f"array({root_sql})",
        children_sql,
        f"CAST(array() AS {_NODES_SCHEMA})",
        "concat(walk.result, walk.level.node)",
    )
    return F.coalesce(
        native_nodes, apply_arrow_udf(_payload_nodes, F.col(REFUSED), _NODES_SCHEMA)
    )


def _array_contents(text: str) -> list[list[str]]:
    types_per_array, stack = [], [loads(text)]
    while stack:
        value = stack.pop()
        if type(value) is dict:
            stack += value.values()
        elif type(value) is list:
            types_per_array.append(list(set(map(_infer_type, value))))
            stack += value
    return types_per_array


def count_array_violations() -> Column:
    """Count a parsed document's mixed-type arrays (``n_mixed``) and arrays of arrays (``n_nested``)."""
    elements_sql = "try_cast(value AS array<variant>)"
    children_sql = f"coalesce(map_values(try_cast(value AS map<string, variant>)), {elements_sql}, array())"
    types_sql = f"array_distinct(transform({elements_sql}, element -> {_infer_type_sql('element')}))"
    native_types = _fold_levels(
        f"array({VARIANT})",
        f"flatten(transform(walk.level, value -> {children_sql}))",
        "CAST(array() AS array<array<string>>)",
        f"concat(walk.result, filter(transform(walk.level, value -> {types_sql}), kinds -> kinds IS NOT NULL))",
    )
    has_no_violations = ~shape().contains("ARRAY<ARRAY<")
    fallback_types = apply_arrow_udf(
        _array_contents, F.col(REFUSED), "array<array<string>>"
    )
    types_per_array = F.coalesce(
        F.when(has_no_violations, F.array()), native_types, fallback_types
    )

    def update_counts(counts: Column, element_types: Column) -> Column:
        def to_json_type(kind: Column) -> Column:
            return first_matching_label(
                {"FLOAT": kind == "INTEGER", "STRING": kind.isin("DATE", "TIMESTAMP")},
                kind,
            )

        is_mixed = (
            F.size(
                F.array_distinct(
                    F.transform(F.array_remove(element_types, "NULL"), to_json_type)
                )
            )
            > 1
        )
        violations = {
            "n_mixed": is_mixed,
            "n_nested": F.array_contains(element_types, "ARRAY"),
        }
        return F.struct(
            *(
                (counts[name] + flag.cast("long")).alias(name)
                for name, flag in violations.items()
            )
        )

    return F.aggregate(
        types_per_array,
        F.expr("named_struct('n_mixed', 0L, 'n_nested', 0L)"),
        update_counts,
    )


def outer_type(text: Column) -> Column:
    """Infer the top-level type of a valid JSON document from its first non-whitespace character."""
    first_char = F.substring(F.ltrim(text, F.lit(" \t\r\n")), 1, 1)
    rules = {
        "object": first_char == "{",
        "array": first_char == "[",
        "string": first_char == '"',
        "boolean": first_char.isin("t", "f"),
        "null": first_char == "n",
        "number": first_char.isNotNull(),
    }
    return first_matching_label(rules)


def is_json_object(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
