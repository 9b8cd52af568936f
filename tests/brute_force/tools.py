"""Shared helpers for the brute-force reference jobs."""

import hashlib
import json
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from types import SimpleNamespace

INVALID = object()
SECOND = timedelta(seconds=1)
MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(days=1)
TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%fZ"
TIME_ADDED_FORMAT = "%Y/%m/%dT%H%M%S.%fZ"


class Record(SimpleNamespace):
    def plus(self, **values):
        return Record(**{**vars(self), **values})

    def pick(self, fields):
        return tuple(getattr(self, field) for field in fields.split())


def pick(records, fields):
    return [record.pick(fields) for record in records]


def sort_records(records, order_by):
    return sorted(records, key=lambda record: record.pick(order_by))


def group_records(records, keys):
    groups = defaultdict(list)
    for record in records:
        groups[record.pick(keys)].append(record)
    return dict(groups)


def latest_per_key(records, keys, order_by):
    return [
        group[-1]
        for group in group_records(sort_records(records, order_by), keys).values()
    ]


def first_matching_label(*rules, otherwise=None):
    return next((label for label, condition in rules if condition), otherwise)


def digest(data):
    return hashlib.sha256(
        data if isinstance(data, bytes) else data.encode()
    ).hexdigest()


def quote(text):
    return json.dumps(text, ensure_ascii=False)


def percentile(values, percent):
    return sorted(values)[-(-percent * len(values) // 100) - 1] if values else None


def _reject_json_constant(token):
    raise ValueError(token)


DECODER = json.JSONDecoder(
    parse_constant=_reject_json_constant,
    parse_int=lambda text: int(text) if len(text) < 99 else float(text),
)


def parse_json(text):
    try:
        return DECODER.decode(text)
    except ValueError:
        return INVALID


def member(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def parse_time_strict(text, fmt):
    try:
        parsed = datetime.strptime(text, fmt)
    except (TypeError, ValueError):
        return None
    return (
        parsed
        if parsed.strftime(fmt.replace("%Y", f"{parsed.year:04}")) == text
        else None
    )


def typed(value, column_type):
    """Convert ``value`` to ``column_type``, or return None if it is incompatible."""
    if column_type == "INTEGER":
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    if column_type == "FLOAT":
        return float(value) if type(value) in (int, float) else None
    if column_type in ("TIMESTAMP", "DATE"):
        return (
            _parse_date_or_timestamp(value, column_type) if type(value) is str else None
        )
    expected_type = {"STRING": str, "BOOLEAN": bool, "RECORD": dict}.get(
        column_type, type(value)
    )
    return value if type(value) is expected_type else None


def _parse_date_or_timestamp(text, column_type):
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)"
    try:
        if column_type == "DATE":
            return (
                date.fromisoformat(text)
                if re.fullmatch(date_pattern, text, re.A)
                else None
            )
        if not re.fullmatch(date_pattern + time_pattern, text, re.A | re.I):
            return None
        parsed = datetime.fromisoformat(text.upper())
        return parsed.replace(tzinfo=None) - parsed.utcoffset()
    except ValueError:
        return None


def parse_node_name(name):
    """Parse a node name into (scheme, machine, site, prefix, project)."""
    labels = (name or "").split(".")
    if len(labels) == 4 and all(re.fullmatch("[a-z0-9-]+", label) for label in labels):
        *prefix, machine, site = ["", *labels[0].split("-")]
        candidates = [
            ("v1", labels[0], labels[1], None, None),
            (
                "v2",
                machine,
                site,
                "-".join(prefix[1:]) if prefix[1:] else None,
                labels[1],
            ),
        ]
        for candidate in candidates:
            if (
                re.fullmatch(r"[a-z]+\d [a-z]{3}\d\d", " ".join(candidate[1:3]))
                and candidate[3] != ""
            ):
                return candidate
    return "invalid", None, None, None, None
