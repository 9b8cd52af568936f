"""Parse strict JSON into Spark variants and extract typed values without implicit coercion.

Spark's variant parser handles most input, but rejects some valid JSON: duplicate keys, very long
numbers, keys and strings, and very deep nesting. Only rejected input falls back to the Python parser,
which has no such limits and produces the same results.
"""

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from baleyard.functions.arrow import apply_arrow_udf
from baleyard.functions.strict_json import Real, dumps, is_valid, loads, storable

# Columns added by ``with_parsed_json``: the parsed variant, or the original text if Spark rejected it.
VARIANT, REFUSED = PARSED = ("json_variant", "json_refused")

# The variant parser ignores trailing content after the first value. To detect it, parse the input as
# [<text>,"<sentinel>"] with an unguessable sentinel, and check that the sentinel is the second element.
_END_SENTINEL = uuid.uuid4().hex


def _parse_with_sentinel(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))


def _try_native_parse(text: Column) -> Column:
    """Parse with Spark unless a Unicode escape has non-ASCII characters, which it can misread as hex digits."""
    has_escape = F.contains(text.cast("binary"), F.lit(b"\\u"))
    has_non_ascii_escape = has_escape & text.rlike(r"\\u[0-9a-fA-F]{0,3}[^\x00-\x7f]")
    return F.when(~has_non_ascii_escape, _parse_with_sentinel(text))


def _is_fully_parsed(wrapped: Column) -> Column:
    return F.try_variant_get(wrapped, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def is_spark_parsable_json(text: Column) -> Column:
    """Check whether ``text`` is strict JSON that Spark can parse. In rare cases, valid JSON fails."""
    return _is_fully_parsed(_try_native_parse(text))


def _is_invalid(text: str) -> bool:
    return not is_valid(text)


def is_invalid_json(text: Column) -> Column:
    """Return true if ``text`` is non-null and is not exactly one RFC 8259 value.

    Invalid UTF-8 bytes are accepted inside strings.
    """
    fallback_input = F.when(~is_spark_parsable_json(text), text)
    return F.coalesce(
        apply_arrow_udf(_is_invalid, fallback_input, "boolean"), F.lit(False)
    )


def with_parsed_json(df: DataFrame, text: Column) -> DataFrame:
    """Add the ``PARSED`` columns, which ``cast_parsed_value`` and other helpers read without reparsing."""
    wrapped = F.col("_enclosed")
    value = F.when(
        _is_fully_parsed(wrapped), F.try_variant_get(wrapped, "$[0]", "variant")
    )
    parsed_columns = {VARIANT: value, REFUSED: F.when(~_is_fully_parsed(wrapped), text)}
    return (
        df.withColumn("_enclosed", _try_native_parse(text))
        .withColumns(parsed_columns)
        .drop("_enclosed")
    )


def with_json_struct(
    df: DataFrame, output_col: str, text: Column, schema_ddl: str
) -> DataFrame:
    """Parse ``text`` into the struct column ``output_col`` using ``schema_ddl``.

    Supported types are structs, arrays, ``string``, ``boolean``, ``bigint`` (no fraction or exponent),
    ``double`` (any number) and ``variant`` (any value, returned as JSON text). Field names must match
    exactly. A missing value or type mismatch nulls only that field or element. All fields are null if
    the input is not strict JSON.
    """
    schema = DataType.fromDDL(schema_ddl)
    fallback_value = F.col("_odd")
    native_value = F.col(VARIANT).try_cast(
        replace_leaf_types(schema, lambda _: VariantType())
    )
    # Build the struct field by field so the optimizer can prune unused fields.
    coalesced_fields = (
        F.coalesce(
            F.expr(_strict_cast_sql(f"_plain.`{field.name}`", field.dataType)),
            fallback_value[field.name],
        ).alias(field.name)
        for field in schema
    )
    return (
        with_parsed_json(df, text)
        .withColumns(
            {
                "_plain": native_value,
                "_odd": _parse_with_fallback(schema, any_as_text=False),
            }
        )
        .withColumn(output_col, F.struct(*coalesced_fields))
        .drop(*PARSED, "_plain", "_odd")
    )


def cast_parsed_value(schema: DataType, use_fallback: bool = True) -> Column:
    """Cast the ``PARSED`` value to ``schema``, which it must conform to. String fields accept any value as text."""
    native_value = F.col(VARIANT).try_cast(schema)
    return (
        F.coalesce(native_value, _parse_with_fallback(schema, any_as_text=True))
        if use_fallback
        else native_value
    )


def replace_leaf_types(
    schema: DataType, replace: Callable[[DataType], DataType]
) -> DataType:
    """Apply ``replace`` to each leaf type, preserving the struct and array nesting."""
    if isinstance(schema, ArrayType):
        return ArrayType(replace_leaf_types(schema.elementType, replace))
    if isinstance(schema, StructType):
        return StructType(
            [
                StructField(field.name, replace_leaf_types(field.dataType, replace))
                for field in schema
            ]
        )
    return replace(schema)


def _strict_cast_sql(value: str, schema: DataType) -> str:
    """Return SQL that casts the variant leaves of ``value`` to the leaf types of ``schema``."""
    match schema.typeName():
        case "array":
            return f"transform({value}, element -> {_strict_cast_sql('element', schema.elementType)})"
        case "struct":
            field_exprs = (
                f"{_strict_cast_sql(f'{value}.`{f.name}`', f.dataType)} AS `{f.name}`"
                for f in schema
            )
            return f"if({value} IS NULL, NULL, struct({', '.join(field_exprs)}))"
        case "variant":
            return f"to_json({value})"
        case "double":
            return f"if(schema_of_variant({value}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({value} AS double))"
    leaf_type = schema.simpleString().upper()
    return f"if(schema_of_variant({value}) = '{leaf_type}', try_cast({value} AS {leaf_type}), NULL)"


def _parse_with_fallback(schema: DataType, any_as_text: bool) -> Column:
    def parse_rejected_json(text: str) -> Any:
        try:
            return _coerce_to_schema(loads(text), schema, any_as_text)
        except ValueError:
            return None

    return_type = replace_leaf_types(
        schema, lambda leaf: StringType() if leaf == VariantType() else leaf
    )
    return apply_arrow_udf(parse_rejected_json, F.col(REFUSED), return_type)


def _coerce_to_schema(value: Any, schema: DataType, any_as_text: bool) -> Any:
    match schema.typeName(), value:
        case "array", list():
            return [
                _coerce_to_schema(element, schema.elementType, any_as_text)
                for element in value
            ]
        case "struct", dict():
            members = {storable(name): member for name, member in value.items()}
            return {
                f.name: _coerce_to_schema(members[f.name], f.dataType, any_as_text)
                for f in schema
                if f.name in members
            }
        case "variant", _:
            return dumps(value)
        case "string", _:
            return (
                dumps(value)
                if any_as_text and not isinstance(value, str | None)
                else storable(value)
            )
        case type_name, bool():
            return value if type_name == "boolean" else None
        case "long", int():
            return value
        case "double", int() | Real():
            return float(value)
    return None
