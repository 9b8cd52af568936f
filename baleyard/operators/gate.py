"""Schema compatibility gate: decide whether to accept, publish or refuse a launch's schema.

A table schema may add fields, but no field may change its type. Most launches share their
schemas with other launches, so each distinct pair of schemas is compared only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baleyard.functions.common import first_matching_label
from baleyard.functions.schema_documents import (
    deduplicate_columns,
    field_types,
    read_table_schema,
    to_schema_json,
    build_table_columns,
)
from baleyard.operators.joins import replicated_lookup_join, salted_lookup_join
from baleyard.workspace import materialize

TABLE_KEY = ["bucket", "table_object"]
SCHEMA_PAIR = ["body_id", "schema_id"]

# Maps (verdict, upload_schema flag) to a decision. All other combinations are refused.
DECISIONS = {
    ("not_found", True): "publish",
    ("new_fields", True): "publish",
    ("only_in_old", False): "accept",
    ("match", True): "accept",
    ("match", False): "accept",
}


def parse_published_schemas(table_schemas: DataFrame) -> DataFrame:
    """Parse registry schemas into ``status`` and flat ``columns``, renaming ``name`` to ``table_object``."""
    parsed = table_schemas.withColumn("schema", read_table_schema(F.col("body")))
    flattened = parsed.select(*table_schemas.columns, "schema.*")
    return flattened.withColumnRenamed("name", "table_object")


def declared_fields(published: DataFrame) -> DataFrame:
    """Return one row per valid published schema and field path."""
    return published.select(
        "schema_id", F.inline(deduplicate_columns(F.col("columns")))
    )


def compiled_bodies(schemas: DataFrame) -> DataFrame:
    """Compile each valid datatype schema into a table schema document, returned as ``body``."""
    compiled = schemas.where("status = 'ok'").withColumn(
        "columns", build_table_columns(F.col("columns"))
    )
    return compiled.select("body_id", to_schema_json(F.col("columns")).alias("body"))


def filter_gate_candidates(validated_launches: DataFrame) -> DataFrame:
    """Select the launches eligible for the compatibility check: daemon launches without errors."""
    return validated_launches.where("error IS NULL AND NOT local_mode").select(
        "launch_id",
        "agent_id",
        "started_at",
        "position",
        "datatype",
        "upload_schema",
        *TABLE_KEY,
        F.when(F.col("status") == "ok", F.col("body_id")).alias("body_id"),
    )


def _join_published_schemas(candidates: DataFrame, published: DataFrame) -> DataFrame:
    registry = published.select(*TABLE_KEY, "schema_id")
    return materialize(replicated_lookup_join(candidates, registry, TABLE_KEY))


def _distinct_schema_pairs(
    matched: DataFrame, schemas: DataFrame, published: DataFrame
) -> DataFrame:
    """Return the ``new`` and ``old`` columns of each distinct pair of valid schemas used by a launch."""
    old_schemas = published.where("status = 'ok'").select(
        "schema_id", F.col("columns").alias("old")
    )
    return (
        matched.select(*SCHEMA_PAIR)
        .distinct()
        .join(old_schemas, "schema_id")
        .join(schemas, "body_id")
        .select(*SCHEMA_PAIR, "old", build_table_columns(F.col("columns")).alias("new"))
    )


def _decision_expr() -> Column:
    case_expr = F
    for (verdict, upload_schema), decision in DECISIONS.items():
        condition = (F.col("verdict") == verdict) & (
            F.col("upload_schema") == upload_schema
        )
        case_expr = case_expr.when(condition, decision)
    return case_expr.otherwise("refuse")


def check_schema_compatibility(
    candidates: DataFrame, schemas: DataFrame, published: DataFrame
) -> DataFrame:
    """Check each row from ``filter_gate_candidates`` independently against the current registry.

    Adds the counts of field paths that changed type, were added or were removed (``n_type``,
    ``n_new``, ``n_old``), the ``verdict`` and the ``decision``.
    """

    def count_left_only(left: Column, right: Column) -> Column:
        return F.size(F.array_except(left, right)).cast("long")

    matched = _join_published_schemas(candidates, published)
    n_new = count_left_only(F.map_keys("new"), F.map_keys("old"))
    diff_counts = (
        _distinct_schema_pairs(matched, schemas, published)
        .withColumns({side: field_types(F.col(side)) for side in ("new", "old")})
        .select(
            *SCHEMA_PAIR,
            (count_left_only(F.map_entries("new"), F.map_entries("old")) - n_new).alias(
                "n_type"
            ),
            n_new.alias("n_new"),
            count_left_only(F.map_keys("old"), F.map_keys("new")).alias("n_old"),
        )
    )
    verdict_rules = {
        "invalid": F.col("body_id").isNull(),
        "not_found": F.col("schema_id").isNull(),
        "compare_error": F.col("n_type").isNull(),
        "type_mismatch": F.col("n_type") > 0,
        "new_fields": F.col("n_new") > 0,
        "only_in_old": F.col("n_old") > 0,
    }
    return (
        salted_lookup_join(matched, diff_counts, SCHEMA_PAIR, ["launch_id"])
        .withColumn("verdict", first_matching_label(verdict_rules, "match"))
        .withColumn("decision", _decision_expr())
    )


def diff_schema_fields(
    candidates: DataFrame, schemas: DataFrame, published: DataFrame
) -> DataFrame:
    """Return one row per candidate and field path that differs from the published schema."""

    def pivot_attribute(side: str, attr: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(attr))).alias(f"{side}_{attr}")

    matched = _join_published_schemas(candidates, published)
    change_rules = {
        "only_in_new": F.col("old_type").isNull(),
        "only_in_old": F.col("new_type").isNull(),
        "type_changed": F.col("old_type") != F.col("new_type"),
        "mode_changed": F.col("old_mode") != F.col("new_mode"),
    }
    report_window = Window.partitionBy(*SCHEMA_PAIR).orderBy("field_path")
    changed_fields = (
        _distinct_schema_pairs(matched, schemas, published)
        .unpivot(SCHEMA_PAIR, ["old", "new"], "side", "columns")
        .select(*SCHEMA_PAIR, "side", F.inline(deduplicate_columns(F.col("columns"))))
        .groupBy(*SCHEMA_PAIR, "field_path")
        .agg(
            *(
                pivot_attribute(side, attr)
                for attr in ("type", "mode")
                for side in ("old", "new")
            )
        )
        .withColumn("change", first_matching_label(change_rules))
        .where(F.col("change").isNotNull())
        .withColumn("report_no", F.row_number().over(report_window))
    )
    return salted_lookup_join(
        matched, changed_fields, SCHEMA_PAIR, ["launch_id"], "inner"
    )


def plan_schema_changes(
    tables: DataFrame, old_schemas: DataFrame, new_schemas: DataFrame
) -> DataFrame:
    """Plan each stored table's migration from its old published schema to the new one.

    Adds ``action``, ``n_added`` (the number of field paths the action adds) and ``lost_fields``
    (old fields that were removed or changed type or mode).
    """

    def select_fields(published: DataFrame, output_col: str) -> DataFrame:
        def to_field_struct(column: Column) -> Column:
            return F.struct(
                *(column[attr].alias(attr) for attr in ("field_path", "type", "mode"))
            )

        return published.select(
            *TABLE_KEY,
            F.transform(deduplicate_columns(F.col("columns")), to_field_struct).alias(
                output_col
            ),
        )

    n_added = F.array_size("new") - F.coalesce(F.array_size("old"), F.lit(0))
    action_rules = {
        "no_schema": F.col("new").isNull(),
        "created": F.col("old").isNull(),
        "blocked": F.array_size("lost_fields") > 0,
        "widened": n_added > 0,
    }
    return (
        tables.join(select_fields(old_schemas, "old"), TABLE_KEY, "left")
        .join(select_fields(new_schemas, "new"), TABLE_KEY, "left")
        .withColumn("lost_fields", F.array_except("old", "new"))
        .withColumn("action", first_matching_label(action_rules, "unchanged"))
        .withColumn(
            "n_added",
            F.when(F.col("action").isin("created", "widened"), n_added)
            .otherwise(0)
            .cast("long"),
        )
        .drop("old", "new")
    )
