"""Compile a table schema into a regex that cheaply checks whether valid JSON conforms to it.

A match guarantees that the payload conforms, but some conforming payloads do not match: those with an
escaped field name, a leap day or a 19-digit integer fall back to full validation.
"""

import re
from collections import defaultdict

from pyspark.sql import Column

from baleyard.functions.arrow import apply_arrow_udf
from baleyard.functions.times import DATE_PATTERN, RFC3339_PATTERN

_VALID_DATE_PATTERN = (
    r"(?!0000)\d{4}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31)"
)
_SCALAR_PATTERNS = {
    "STRING": r'"(?:[^"\\]++|\\.)*+"',
    "BOOLEAN": "true|false",
    "INTEGER": r"-?\d{1,18}+(?![\d.eE])",
    "FLOAT": r"-?\d[\d.eE+-]*+",
    "DATE": f'"{_VALID_DATE_PATTERN}"',
    "TIMESTAMP": f'"{RFC3339_PATTERN.replace(DATE_PATTERN, _VALID_DATE_PATTERN)}"',
}
_ANY_SCALAR_PATTERN = "|".join(
    _SCALAR_PATTERNS[name] for name in ("STRING", "BOOLEAN", "FLOAT")
)
_SIMPLE_NAME_RE = re.compile(r"[\w -]+", re.ASCII)
_NEVER_MATCH_PATTERN = "(?!)"

# Java compiles and matches regexes recursively, so deeper fields also fall back to full validation.
_MAX_DEPTH = 32


def _pattern(columns: list[dict]) -> str:
    def zero_or_more(item_pattern: str) -> str:
        return rf"\s*+(?:(?:{item_pattern})[\s,]*+)*+"

    patterns_by_parent = defaultdict(dict)
    for column in sorted(columns, key=lambda column: -column["depth"]):
        if not (
            column["counts"]
            and column["depth"] <= _MAX_DEPTH
            and _SIMPLE_NAME_RE.fullmatch(column["name"])
        ):
            continue
        pattern = _SCALAR_PATTERNS.get(column["type"], _ANY_SCALAR_PATTERN)
        if column["type"] == "RECORD":
            members = (
                rf'"{name}"\s*+:\s*+(?:{child})'
                for name, child in patterns_by_parent[column["route"]].items()
            )
            pattern = (
                rf"\{{{zero_or_more('|'.join(members) or _NEVER_MATCH_PATTERN)}\}}"
            )
        if column["mode"] == "REPEATED":
            pattern = rf"\[{zero_or_more(pattern + '|null')}\]"
        patterns_by_parent[column["route"].rpartition("/")[0]][column["name"]] = (
            pattern + "|null"
        )
    return rf"\A\s*+(?:{patterns_by_parent[''].get('raw', _NEVER_MATCH_PATTERN)})\s*+\z"


def build_schema_pattern(columns: Column) -> Column:
    """Build the validation regex from a published schema's flattened ``columns``."""
    return apply_arrow_udf(_pattern, columns, "string")
