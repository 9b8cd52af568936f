"""Convert schema documents to and from flat arrays of columns.

A schema document is a JSON array of columns in which records can be nested to any depth.
The flattened form lists columns depth-first, with each record before its children, so schemas
can be built, compared and serialized with built-in array functions.
"""

from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from baleyard.functions.arrow import apply_arrow_udf
from baleyard.functions.envelope import ARCHIVER_COLUMNS
from baleyard.functions.json_shapes import encode_pointer_segment
from baleyard.functions.strict_json import loads, storable

# Supported column types, type aliases and column definition keys in a datatype schema.
TYPES = (
    "STRING",
    "BYTES",
    "INTEGER",
    "FLOAT",
    "NUMERIC",
    "BIGNUMERIC",
    "BOOLEAN",
    "TIMESTAMP",
    "DATE",
    "TIME",
    "DATETIME",
    "GEOGRAPHY",
    "JSON",
    "RECORD",
)
TYPE_ALIASES = {
    "INT64": "INTEGER",
    "FLOAT64": "FLOAT",
    "BOOL": "BOOLEAN",
    "STRUCT": "RECORD",
}
COLUMN_KEYS = {"name", "type", "mode", "description", "fields"}

# Columns common to every table, as (path, type, mode). Datatype columns are nested under raw.
STANDARD_COLUMNS = (
    ("date", "DATE", "REQUIRED"),
    ("archiver", "RECORD", "REQUIRED"),
    *((f"archiver.{name}", "STRING", "REQUIRED") for name in ARCHIVER_COLUMNS),
    ("raw", "RECORD", "NULLABLE"),
)

_PARSED_DOCUMENT_SCHEMA = (
    "status string, columns array<struct<field_path: string, route: string, depth: int,"
    " name: string, type: string, mode: string, description: string,"
    " unsupported_option: boolean, repeated_name: boolean, counts: boolean>>"
)


class _ColumnDefinition(NamedTuple):
    name: str
    type: str
    mode: str
    description: str | None
    children: list


def _parse_datatype_column(column: dict) -> _ColumnDefinition | None:
    name = storable(column.get("name"))
    declared_type = storable(column.get("type"))
    column_type = TYPE_ALIASES.get(declared_type, declared_type)
    children = column.get("fields") if column_type == "RECORD" else []
    if not name or column_type not in TYPES:
        return None
    if column_type == "RECORD" and not (isinstance(children, list) and children):
        return None
    mode = (
        column["mode"] if column.get("mode") in ("REPEATED", "REQUIRED") else "NULLABLE"
    )
    return _ColumnDefinition(
        name, column_type, mode, storable(column.get("description")) or None, children
    )


def _parse_published_column(column: dict) -> _ColumnDefinition | None:
    name, column_type, description = (
        storable(column.get(key, column.get(key.title())))
        for key in ("name", "type", "description")
    )
    child_arrays = [
        column[key] for key in ("Schema", "fields") if isinstance(column.get(key), list)
    ]
    if (
        name is None
        or column_type is None
        or (column_type == "RECORD" and not child_arrays)
    ):
        return None
    modes = (
        mode
        for mode in ("REPEATED", "REQUIRED")
        if column.get("mode") == mode or column.get(mode.title()) is True
    )
    children = child_arrays[0] if column_type == "RECORD" else []
    return _ColumnDefinition(
        name, column_type, next(modes, "NULLABLE"), description or None, children
    )


def _flatten_columns(
    root_columns: list, parse_column: Callable[[dict], _ColumnDefinition | None]
) -> list[tuple] | None:
    """Flatten nested columns depth-first. Return None if any column definition is invalid."""
    flattened, stack = [], [(None, root_columns)]
    while stack:
        parent, columns = stack.pop()
        if parent:
            flattened.append(parent)
        prefix, pointer, depth = (
            (parent[0] + ".", *parent[1:3]) if parent else ("", "", 0)
        )
        siblings = [
            parse_column(column) if isinstance(column, dict) else None
            for column in columns
        ]
        if None in siblings:
            return None
        name_counts = Counter(sibling.name for sibling in siblings)
        for column, (name, *attributes, children) in zip(columns[::-1], siblings[::-1]):
            location = (
                prefix + name,
                pointer + encode_pointer_segment(name),
                depth + 1,
            )
            validation_flags = (
                not COLUMN_KEYS.issuperset(column),
                name_counts[name] > 1,
            )
            stack.append(((*location, name, *attributes, *validation_flags), children))
    last_index_by_path = {column[0]: index for index, column in enumerate(flattened)}
    return [
        (*column, last_index_by_path[column[0]] == index)
        for index, column in enumerate(flattened)
    ]


def _parse_json_array(body: str) -> list | None:
    try:
        value = loads(body)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def _read_datatype_schema(body: str) -> tuple[str, list | None]:
    root_columns = _parse_json_array(body)
    if root_columns is None:
        return "malformed", None
    columns = _flatten_columns(root_columns, _parse_datatype_column)
    return ("ok", columns) if columns else ("invalid", None)


def _read_table_schema(body: str) -> tuple[str, list | None]:
    root_columns = _parse_json_array(body)
    if root_columns == []:
        return "empty", None
    columns = root_columns and _flatten_columns(root_columns, _parse_published_column)
    return ("ok", columns) if columns else ("malformed", None)


def read_datatype_schema(body: Column) -> Column:
    """Parse a schema file into ``status`` (``ok``, ``invalid`` or ``malformed``) and flattened ``columns``.

    Type aliases are resolved. If a path is duplicated, the last occurrence takes precedence
    and ``counts`` is false for the earlier ones.
    """
    return apply_arrow_udf(_read_datatype_schema, body, _PARSED_DOCUMENT_SCHEMA)


def read_table_schema(body: Column) -> Column:
    """Parse a published schema into ``status`` (``ok``, ``empty`` or ``malformed``) and flattened ``columns``.

    Also supports the legacy keys: ``Name``, ``Type``, ``Description``, ``Schema`` for nested
    fields, and the booleans ``Repeated`` and ``Required``. Type names are not normalized.
    """
    return apply_arrow_udf(_read_table_schema, body, _PARSED_DOCUMENT_SCHEMA)


def build_table_columns(datatype_columns: Column) -> Column:
    """Build a table schema from the standard columns, nesting the datatype's columns under ``raw``."""
    standard_columns_sql = ", ".join(
        f"struct('{path}' AS field_path, '/{path.replace('.', '/')}' AS route,"
        f" {path.count('.') + 1} AS depth, '{path.rpartition('.')[2]}' AS name, '{column_type}' AS type,"
        f" '{mode}' AS mode, string(NULL) AS description, false AS unsupported_option,"
        " false AS repeated_name, true AS counts)"
        for path, column_type, mode in STANDARD_COLUMNS
    )

    def nest_under_raw(column: Column) -> Column:
        return (
            column.withField(
                "field_path", F.concat(F.lit("raw."), column["field_path"])
            )
            .withField("route", F.concat(F.lit("/raw"), column["route"]))
            .withField("depth", column["depth"] + 1)
        )

    return F.concat(
        F.expr(f"array({standard_columns_sql})"),
        F.transform(datatype_columns, nest_under_raw),
    )


def deduplicate_columns(columns: Column) -> Column:
    """Deduplicate columns by path, keeping the last occurrence."""
    return F.filter(columns, lambda column: column["counts"])


def field_types(columns: Column) -> Column:
    """Map each field path to its type. Schema compatibility depends only on this mapping."""
    unique_columns = deduplicate_columns(columns)
    return F.map_from_arrays(unique_columns["field_path"], unique_columns["type"])


def to_schema_json(columns: Column) -> Column:
    """Serialize flattened columns as a nested JSON array. Every record must have children."""

    def serialize_column(column: Column, next_depth: Column) -> Column:
        keys = ("name", "type", "mode", "description")
        column_json = F.to_json(F.struct(*(column[key].alias(key) for key in keys)))
        opening = F.concat(
            F.left(column_json, F.length(column_json) - 1), F.lit(',"fields":[')
        )
        closing = F.repeat(
            F.lit("]}"), column["depth"] - F.coalesce(next_depth, F.lit(1))
        )
        separator = F.when(next_depth.isNull(), "]").otherwise(",")
        return F.when(column["type"] == "RECORD", opening).otherwise(
            F.concat(column_json, closing, separator)
        )

    next_depths = F.slice(columns["depth"], 2, F.size(columns))
    return F.concat(
        F.lit("["), F.array_join(F.zip_with(columns, next_depths, serialize_column), "")
    )
