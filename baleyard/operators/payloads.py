"""Validate payloads against schemas, and infer schemas from payloads.

Each payload is flattened into an array of nodes with the path and kind of every value, unless a cheaper
check is sufficient. Violations are detected per row; everything else is computed by aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baleyard.functions.common import compute_once, first_matching_label
from baleyard.functions.json_shapes import (
    is_in_nested_array_sql,
    is_array_element_sql,
    is_json_object,
    extract_payload_nodes,
    decode_json_pointer,
    route_of,
    shape,
    descendant_prefix_sql,
)
from baleyard.functions.json_values import with_parsed_json
from baleyard.functions.names import table_object
from baleyard.functions.schema_patterns import build_schema_pattern
from baleyard.operators.gate import TABLE_KEY, declared_fields
from baleyard.operators.joins import lookup_join, replicated_lookup_join
from baleyard.workspace import materialize

# Types that values are validated against, narrowest first. All other types accept any value.
CHECKED_TYPES = ("RECORD", "BOOLEAN", "INTEGER", "FLOAT", "TIMESTAMP", "DATE", "STRING")

_VIOLATIONS_TYPE = (
    "array<struct<inside: string, field_path: string, violation: string>>"
)


def type_compatibility_sql(kind: str, column_type: str) -> str:
    """Build a SQL predicate for whether a value of ``kind`` is compatible with ``column_type``."""
    return f"""({kind} = {column_type}
        OR ({column_type} = 'FLOAT' AND {kind} = 'INTEGER')
        OR ({column_type} = 'STRING' AND {kind} IN ('TIMESTAMP', 'DATE'))
        OR {column_type} NOT IN {CHECKED_TYPES})"""


def with_schema_id(df: DataFrame, published_schemas: DataFrame) -> DataFrame:
    """Add ``table_object`` to catalogued rows, and its ``schema_id`` if that schema is valid."""
    valid_schemas = published_schemas.where("status = 'ok'").select(
        *TABLE_KEY, "schema_id"
    )
    keyed_df = (
        df
        if "table_object" in df.columns
        else df.withColumn("table_object", table_object())
    )
    return replicated_lookup_join(keyed_df, valid_schemas, TABLE_KEY)


def _with_payload_nodes(lines: DataFrame) -> DataFrame:
    return with_parsed_json(lines, F.col("payload")).withColumn(
        "nodes", extract_payload_nodes()
    )


def _violations_sql() -> str:
    """Build SQL that validates ``nodes`` against the ``declared`` type and mode of each path.

    Invalid nodes are flagged, and containers of an unchecked type get an empty placeholder violation.
    Sorting by trail places flagged nodes directly after their duplicates and ancestors, so a single pass
    deduplicates them and keeps only the outermost.
    """
    needs_array = (
        f"(field.mode = 'REPEATED' AND NOT {is_array_element_sql('node.trail')})"
    )
    violation = f"""aggregate(array(), declared[node.field_path], (field, _) -> field, field -> CASE
        WHEN field IS NULL THEN 'undeclared'
        WHEN node.kind = 'NULL' THEN NULL
        WHEN {needs_array} THEN if(node.kind = 'ARRAY', NULL, 'wrong_type')
        WHEN NOT {type_compatibility_sql("node.kind", "field.type")} THEN 'wrong_type'
        WHEN node.kind IN ('RECORD', 'ARRAY') AND field.type != 'RECORD' THEN '' END)"""
    node_result = f"struct({descendant_prefix_sql('node')} AS inside, node.field_path AS field_path, {violation} AS violation)"
    flagged = f"sort_array(filter(transform(nodes, node -> {node_result}), found -> found.violation IS NOT NULL))"
    previous = "try_element_at(kept, -1)"
    is_redundant = f"found = {previous} OR (startswith(found.inside, {previous}.inside) AND found.inside != {previous}.inside)"
    outermost = f"""aggregate({flagged}, CAST(array() AS {_VIOLATIONS_TYPE}),
        (kept, found) -> if({is_redundant}, kept, concat(kept, array(found))))"""
    return f"""array_distinct(transform(filter({outermost}, found -> found.violation != ''),
        found -> struct(found.field_path AS field_path, found.violation AS violation)))"""


def _with_declared_fields(lines: DataFrame, published_schemas: DataFrame) -> DataFrame:
    """Add the ``declared`` field map for payloads that fail their schema's regex fast path."""
    fields = "filter(columns, field -> field.counts)"
    field_spec = "struct(field.type AS type, field.mode AS mode)"
    schemas = published_schemas.withColumn(
        "pattern", build_schema_pattern(F.col("columns"))
    ).selectExpr(
        "schema_id",
        "pattern",
        f"map_from_entries(transform({fields}, field -> (field.field_path, {field_spec}))) AS declared",
    )
    # Unlike RLIKE, regexp_instr caches the compiled pattern until a row has a different one.
    declared_if_unmatched = F.expr(
        "if(regexp_instr(payload, pattern) = 0, declared, NULL)"
    )
    return (
        replicated_lookup_join(lines, schemas, ["schema_id"])
        .withColumn("declared", declared_if_unmatched)
        .drop("pattern")
    )


def _with_violations(lines: DataFrame) -> DataFrame:
    nodes = F.when(F.col("declared").isNotNull(), extract_payload_nodes())
    parsed = with_parsed_json(lines, F.col("payload")).withColumn("nodes", nodes)
    return parsed.select(
        "*", compute_once({"violations": F.expr(_violations_sql())})
    ).drop("nodes", "declared")


def with_violations(lines: DataFrame, published_schemas: DataFrame) -> DataFrame:
    """Parse each payload and add its distinct ``violations`` with their field paths.

    Expects the output of ``with_schema_id``. A violation is ``undeclared`` or ``wrong_type``. Values nested
    in an invalid value or in a container of an unchecked type are not reported. The array is null or empty
    when there are no violations.
    """
    return _with_violations(_with_declared_fields(lines, published_schemas))


def violations(
    lines: DataFrame, published_schemas: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return one row per payload, field path and violation, with ``schema_id`` and ``passthrough_cols``."""
    validated = _with_violations(
        _with_declared_fields(lines, published_schemas).where(
            F.col("declared").isNotNull()
        )
    )
    return validated.select(*passthrough_cols, "schema_id", F.inline("violations"))


def fill_rates(lines: DataFrame, published_schemas: DataFrame) -> DataFrame:
    """Compute the fill rate of each declared payload field over its schema's readable lines."""
    value_nodes = F.filter("nodes", lambda node: ~node["kind"].isin("NULL", "ARRAY"))
    # Also count every line under the empty route to get the totals in the same pass.
    routes = F.array_union(
        F.coalesce(F.transform(value_nodes["trail"], route_of), F.array()),
        F.array(F.lit("")),
    )
    # Payloads with the same shape populate the same fields, so flatten only one per shape.
    shape_samples = (
        with_parsed_json(lines.where(F.col("schema_id").isNotNull()), F.col("payload"))
        .groupBy("schema_id", F.coalesce(shape(), "payload").alias("shape"))
        .agg(F.count("*").alias("count"), F.first("payload").alias("payload"))
    )
    route_counts = (
        _with_payload_nodes(shape_samples)
        .select("schema_id", "count", F.explode(routes).alias("route"))
        .groupBy("schema_id", "route")
        .agg(F.sum("count").alias("count"))
    )

    def count_where(condition: str) -> Column:
        return F.expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0)")

    return (
        declared_fields(published_schemas)
        .where(F.col("field_path").startswith("raw."))
        .select(
            "schema_id",
            "field_path",
            F.explode(F.array("route", F.lit(""))).alias("route"),
        )
        .join(route_counts, ["schema_id", "route"], "left")
        .groupBy("schema_id", "field_path")
        .agg(
            count_where("route = ''").alias("n_lines"),
            count_where("route != ''").alias("n_filled"),
        )
        .withColumn("fill_rate", F.try_divide("n_filled", "n_lines"))
    )


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer the type and mode that fit the most payload values, per datatype and field path.

    ``routes`` lists the JSON Pointers that map to a path. There are several only if keys contain dots.
    """
    kind_counts = [
        F.sum(F.when(F.col("kind") == kind, F.col("count")).otherwise(0)).alias(kind)
        for kind in CHECKED_TYPES
    ]
    max_count = F.greatest(*CHECKED_TYPES)
    dominant_type = first_matching_label(
        {kind: F.col(kind) == max_count for kind in CHECKED_TYPES}
    )
    widened_type = F.when(
        (dominant_type == "INTEGER") & (F.col("FLOAT") > 0), "FLOAT"
    ).otherwise(dominant_type)
    mismatch_counts = [
        F.expr(f"if({type_compatibility_sql(repr(kind), 'type')}, 0, `{kind}`)")
        for kind in CHECKED_TYPES
    ]
    return (
        _with_payload_nodes(lines.where(is_json_object(F.col("payload"))))
        .select("datatype", F.inline_outer("nodes"))
        .groupBy("datatype", "field_path", "trail", "kind")
        .count()
        .where(
            f"NOT {is_in_nested_array_sql('trail')} AND kind NOT IN ('NULL', 'ARRAY') AND field_path != 'raw'"
        )
        .groupBy(
            "datatype",
            F.substr("field_path", F.lit(len("raw.") + 1)).alias("field_path"),
        )
        .agg(
            *kind_counts,
            F.sum("count").alias("n_values"),
            F.sum(
                F.when(F.expr(is_array_element_sql("trail")), F.col("count")).otherwise(
                    0
                )
            ).alias("n_elements"),
            F.collect_set(route_of(F.col("trail"))).alias("routes"),
        )
        .withColumn("type", widened_type)
        .select(
            "datatype",
            "field_path",
            "type",
            F.expr("if(2 * n_elements > n_values, 'REPEATED', 'NULLABLE')").alias(
                "mode"
            ),
            "n_values",
            sum(mismatch_counts).alias("n_misfit"),
            "routes",
        )
    )


def schema_file_lines(fields: DataFrame) -> DataFrame:
    """Render materialized inferred fields as the ``line`` values of one nested schema file per datatype.

    ``ordinal`` sorts a record before its children and its closing line after them. Fields nested under
    a non-record are dropped, and a record with no fields becomes JSON, since a schema file can
    express neither.
    """
    field_key = ["datatype", "names"]
    field_paths = (
        fields.withColumn("route", F.explode("routes"))
        .withColumn(
            "names", decode_json_pointer(F.substr("route", F.lit(len("/raw") + 1)))
        )
        .where("NOT array_contains(names, '')")
    )
    ancestors = field_paths.selectExpr(
        "datatype",
        "route",
        "explode(transform(names, (name, i) -> slice(names, 1, i))) AS names",
    )
    orphans = lookup_join(
        ancestors.where("size(names) > 0"),
        field_paths.where("type = 'RECORD'"),
        field_key,
        "left_anti",
    )
    columns = materialize(
        field_paths.join(orphans, ["datatype", "route"], "left_anti").selectExpr(
            *field_key, "type", "mode", "slice(names, 1, size(names) - 1) AS parent"
        )
    )
    first_children = columns.groupBy("datatype", "parent").agg(
        F.min("names").alias("first_child")
    )
    parents = first_children.selectExpr(
        "datatype", "parent AS names", "true AS has_children"
    )

    column_type = F.expr("if(type = 'RECORD' AND has_children IS NULL, 'JSON', type)")
    field_json = F.to_json(
        F.struct(
            F.element_at("names", -1).alias("name"), column_type.alias("type"), "mode"
        )
    )
    definition = F.when(
        F.col("has_children"), F.regexp_replace(field_json, r"\}\z", ',"fields":')
    ).otherwise(field_json)
    separator = F.expr(
        "concat(repeat('  ', size(parent)), if(names = first_child, '[', ','))"
    )
    # Prefix each name with a space so that it sorts before the closing bracket.
    ordinal = F.expr("transform(names, name -> concat(' ', name))")
    field_lines = lookup_join(
        lookup_join(columns, first_children, ["datatype", "parent"]), parents, field_key
    ).select(
        "datatype",
        ordinal.alias("ordinal"),
        F.concat(separator, definition).alias("line"),
    )
    closing_lines = parents.select(
        "datatype",
        F.array_append(ordinal, "]").alias("ordinal"),
        F.expr(
            "concat(repeat('  ', size(names)), if(size(names) = 0, ']', ']}'))"
        ).alias("line"),
    )
    return field_lines.unionByName(closing_lines)
