"""Strict RFC 8259 wrapper around the standard library's JSON decoder, without its size limits."""

import json
import re
from typing import Any, NoReturn

_WHITESPACE_RE = re.compile(r"[ \t\n\r]*")
_STRING_OR_BRACKET_RE = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[\[\]{}]')

# Use possessive quantifiers so that long tokens don't accumulate backtracking state.
_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_LEAF_PATTERN = rf"{_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null|\[{_WHITESPACE_PATTERN}\]|\{{{_WHITESPACE_PATTERN}\}}"
_ELEMENT_RE = re.compile(
    rf"{_WHITESPACE_PATTERN}(?:{_LEAF_PATTERN}|(?P<opener>[\[{{])){_WHITESPACE_PATTERN}"
)
_MEMBER_RE = re.compile(
    rf"{_WHITESPACE_PATTERN}{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_ELEMENT_RE.pattern}"
)


def _reject_constant(token: str) -> NoReturn:
    raise ValueError(f"{token} is not JSON")


class Real(float):
    """A JSON number that is not a 64-bit integer. ``token`` preserves its full original text."""

    def __init__(self, token: str):
        self.token = token


def _parse_integer(token: str) -> int | Real:
    return (
        int(token)
        if len(token) <= 20 and -(2**63) <= int(token) < 2**63
        else Real(token)
    )


_NUMBER_PARSERS = {"parse_int": _parse_integer, "parse_float": Real}
_DECODER = json.JSONDecoder(**_NUMBER_PARSERS, parse_constant=_reject_constant)


def skip_whitespace(text: str, position: int) -> int:
    return _WHITESPACE_RE.match(text, position).end()


def read_value(text: str, start: int = 0) -> tuple[Any, int]:
    """Decode the next value from ``start`` and return it with the position of the following token."""
    start = skip_whitespace(text, start)
    try:
        value, end = _DECODER.raw_decode(text, start)
    except RecursionError:
        value, end = _decode_bottom_up(text, start)
    return value, skip_whitespace(text, end)


def loads(text: str) -> Any:
    """Parse ``text`` as a single JSON value. Duplicate object keys keep their last value."""
    value, end = read_value(text)
    if end != len(text):
        raise ValueError("text follows the value")
    return value


def is_valid(text: str) -> bool:
    """Return whether ``loads`` would accept ``text``, without decoding it.

    Decoded values can take 100x the memory of their text. This check uses one byte per open container.
    """
    bracket_stack, position = bytearray(), 0
    while token := (_MEMBER_RE if bracket_stack.endswith(b"}") else _ELEMENT_RE).match(
        text, position
    ):
        position = token.end()
        if token["opener"]:
            bracket_stack += b"]" if token["opener"] == "[" else b"}"
            continue
        while bracket_stack and text.startswith(chr(bracket_stack[-1]), position):
            bracket_stack.pop()
            position = skip_whitespace(text, position + 1)
        if not bracket_stack or not text.startswith(",", position):
            return not bracket_stack and position == len(text)
        position += 1
    return False


def dumps(value: Any) -> str:
    """Serialize a decoded value of any nesting depth to compact JSON with sorted keys."""
    # Tuples on the stack wrap text that is already serialized.
    chunks, stack = [], [value]
    while stack:
        match stack.pop():
            case tuple([text]) | Real(token=text):
                chunks.append(text)
            case list(items):
                parts = [part for item in items for part in ((",",), item)]
                stack += reversed([("[",), *parts[1:], ("]",)])
            case dict(members):
                parts = [
                    part
                    for key in sorted(members)
                    for part in ((",",), key, (":",), members[key])
                ]
                stack += reversed([("{",), *parts[1:], ("}",)])
            case scalar:
                chunks.append(json.dumps(scalar, ensure_ascii=False))
    return storable("".join(chunks))


def storable(value: Any) -> str | None:
    """Replace lone surrogates in a string with ``?``, as Spark does. Return None for non-strings."""
    if not isinstance(value, str):
        return None
    return value if value.isascii() else value.encode(errors="replace").decode()


def _decode_bottom_up(text: str, start: int) -> tuple[Any, int]:
    """Decode containers innermost first, using ``NaN`` as a placeholder for decoded children."""
    containers: list[tuple[list[str], list]] = []
    for token in _STRING_OR_BRACKET_RE.finditer(text, start):
        if token.group() in ("[", "{"):
            if containers:
                containers[-1][0].append(text[start : token.start()] + "NaN")
            containers.append(([], []))
            start = token.start()
        elif token.group() in ("]", "}"):
            chunks, children = containers.pop()
            value = _decode_with_placeholders(
                "".join(chunks) + text[start : token.end()], children[::-1]
            )
            start = token.end()
            if not containers:
                return value, start
            containers[-1][1].append(value)
    raise ValueError("a container is never closed")


def _decode_with_placeholders(text: str, stack: list) -> Any:
    return json.loads(
        text,
        **_NUMBER_PARSERS,
        parse_constant=lambda name: stack.pop() if stack else _reject_constant(name),
    )
