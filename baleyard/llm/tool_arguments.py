"""Parse, validate and canonicalize the JSON arguments of a tool call."""

import json
import math
import operator
import re
from collections.abc import Iterator
from typing import Any

_JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}

# Maps each JSON Schema range or length keyword to its applicable types and comparison operator.
_BOUND_CHECKS = {
    "minimum": ((int, float), operator.ge),
    "maximum": ((int, float), operator.le),
    "exclusiveMinimum": ((int, float), operator.gt),
    "exclusiveMaximum": ((int, float), operator.lt),
    "minLength": ((str,), operator.ge),
    "maxLength": ((str,), operator.le),
    "minItems": ((list,), operator.ge),
    "maxItems": ((list,), operator.le),
}
_SURROGATE_RE = re.compile("[\ud800-\udfff]")

# An argument of the form {"$result": "<id>"} references the result of the call with that ID.
REFERENCE_KEY = "$result"


def _parse_number(text: str) -> int | float:
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(f"{text} is no finite number")
    return int(value) if value.is_integer() and abs(value) <= 2**53 else value


def parse_strict_json(text: str) -> Any:
    """Parse strict JSON, normalizing 1, 1.0 and 1e0 to one number. Duplicate keys keep the last value."""
    return json.loads(text, parse_float=_parse_number, parse_constant=_parse_number)


def canonical(value: Any) -> str:
    """Serialize a value as canonical JSON: sorted keys, no extra whitespace and minimal escaping."""
    text = json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))
    return _SURROGATE_RE.sub(lambda match: f"\\u{ord(match[0]):04x}", text)


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(REFERENCE_KEY), str)
    )


def _iter_references(value: Any) -> Iterator[str]:
    if _is_reference(value):
        yield value[REFERENCE_KEY]
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from _iter_references(child)


def parse_arguments(text: str | None) -> tuple[Any, list[str]]:
    """Return a call's parsed arguments (``{}`` if missing) and the IDs of the calls they reference.

    Raises ``ValueError`` if the text is not strict JSON or is nested too deeply to validate.
    """
    try:
        arguments = parse_strict_json(text or "{}")
        return arguments, sorted(set(_iter_references(arguments)))
    except RecursionError as error:
        raise ValueError("the arguments are nested too deeply") from error


def violations(value: Any, schema: dict | bool, path: str = "$") -> Iterator[str]:
    """Validate a value against a JSON Schema, yielding each violation as ``<path>: <keyword>``.

    Supports types, ``enum``, ``const``, ``anyOf``, ``oneOf``, ``allOf``, bounds, ``pattern``, ``items``,
    ``required``, ``properties`` and ``additionalProperties``. Result references act as wildcards.
    """
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or _is_reference(value):
        return
    yield from (
        f"{path}: {keyword}"
        for keyword in sorted(schema)
        if not _satisfies_constraint(value, keyword, schema[keyword])
    )
    for subschema in schema.get("allOf", ()):
        yield from violations(value, subschema, path)
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from violations(item, schema.get("items", True), f"{path}[{index}]")
    elif isinstance(value, dict):
        yield from (
            f"{path}.{name}: required"
            for name in schema.get("required", ())
            if name not in value
        )
        additional_schema = schema.get("additionalProperties", True)
        for name in sorted(value):
            yield from violations(
                value[name],
                schema.get("properties", {}).get(name, additional_schema),
                f"{path}.{name}",
            )


def _satisfies_constraint(value: Any, keyword: str, constraint: Any) -> bool:
    match keyword:
        case "type":
            allowed = {constraint} if isinstance(constraint, str) else set(constraint)
            return _JSON_TYPE_NAMES[type(value)] in allowed or (
                type(value) is int and "number" in allowed
            )
        case "enum":
            return canonical(value) in map(canonical, constraint)
        case "const":
            return canonical(value) == canonical(constraint)
        case "anyOf" | "oneOf":
            n_matches = sum(
                not any(violations(value, subschema)) for subschema in constraint
            )
            return n_matches == 1 or (n_matches > 1 and keyword == "anyOf")
        case "pattern":
            return (
                not isinstance(value, str) or re.search(constraint, value) is not None
            )
    types, compare = _BOUND_CHECKS.get(keyword, ((), None))
    return type(value) not in types or compare(
        len(value) if isinstance(value, str | list) else value, constraint
    )
