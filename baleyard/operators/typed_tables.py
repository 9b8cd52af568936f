"""Cast the lines of any datatype to its published table schema."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from baleyard.functions.envelope import ARCHIVER_COLUMNS
from baleyard.functions.json_values import cast_parsed_value, replace_leaf_types
from baleyard.functions.times import epoch, micros_between, parse_rfc3339

# Values of all other types aren't validated before loading, so they are kept as strings.
_SPARK_TYPES = {
    "BOOLEAN": BooleanType(),
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "TIMESTAMP": TimestampType(),
    "DATE": DateType(),
}


def to_spark_schema(columns: Sequence[Row]) -> StructType:
    """Build a nested Spark schema from a table schema's flattened columns, with descriptions as comments.

    Records with no fields are omitted, since they cannot hold any data.
    """
    children = defaultdict(list)
    for column in sorted(columns, key=lambda column: -column.depth):
        if column.counts and (column.type != "RECORD" or children[column.route]):
            children[column.route.rpartition("/")[0]].append(column)

    def to_struct_field(column: Row) -> StructField:
        nested_columns = children[column.route] if column.type == "RECORD" else []
        element_type = _SPARK_TYPES.get(column.type, StringType())
        if nested_columns:
            element_type = StructType(
                [to_struct_field(child) for child in nested_columns]
            )
        data_type = (
            ArrayType(element_type) if column.mode == "REPEATED" else element_type
        )
        metadata = {"comment": column.description} if column.description else {}
        return StructField(column.name, data_type, metadata=metadata)

    return StructType([to_struct_field(column) for column in children[""]])


def _temporal_types_to_string(data_type: DataType) -> DataType:
    return replace_leaf_types(
        data_type,
        lambda leaf: StringType() if leaf in (TimestampType(), DateType()) else leaf,
    )


def _parse_times(value: Column, data_type: DataType) -> Column:
    """Recursively parse timestamps, since Spark's built-in cast doesn't support all RFC 3339 formats."""
    if "timestamp" not in data_type.simpleString():
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _parse_times(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _parse_times(value[f.name], f.dataType).alias(f.name) for f in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return F.timestamp_micros(micros_between(epoch(), parse_rfc3339(value)))


def typed_columns(table: StructType, any_refused: bool) -> list[Column]:
    """Build the ``date``, ``archiver`` and ``raw`` columns for lines that conform to the table's schema.

    Expects lines parsed by ``with_parsed_json``. The plan calls Python only if ``any_refused`` is set.
    """

    def get_metadata(parent_type: DataType | None, name: str) -> dict:
        is_declared = isinstance(parent_type, StructType) and name in parent_type.names
        return parent_type[name].metadata if is_declared else {}

    archiver_type = table["archiver"].dataType if "archiver" in table.names else None
    archiver_fields = [
        F.col(column).alias(name, metadata=get_metadata(archiver_type, name))
        for name, column in ARCHIVER_COLUMNS.items()
    ]
    columns = {"date": F.col("file_date"), "archiver": F.struct(*archiver_fields)}
    if "raw" in table.names:
        raw_type = table["raw"].dataType
        raw = cast_parsed_value(_temporal_types_to_string(raw_type), any_refused)
        columns["raw"] = _parse_times(raw, raw_type).cast(raw_type)
    return [
        column.alias(name, metadata=get_metadata(table, name))
        for name, column in columns.items()
    ]
