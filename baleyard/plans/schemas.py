"""Jobs for launches, their datatype schema files and the table schema registry."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from baleyard.functions.names import parse_node_name, detect_naming_scheme
from baleyard.functions.schema_documents import deduplicate_columns, build_table_columns
from baleyard.operators.gate import (
    TABLE_KEY,
    filter_gate_candidates,
    compiled_bodies,
    diff_schema_fields,
    check_schema_compatibility,
    parse_published_schemas,
)
from baleyard.operators.joins import latest_per_key, union_all
from baleyard.operators.launches import LAUNCH_ORDER, is_before_first_match
from baleyard.operators.registry import (
    initial_registry,
    latest_publications,
    replay_launches,
    upsert_publications,
    write_table_schemas,
)
from baleyard.plans.inputs import InputTables
from baleyard.sinks.objects import write_documents
from baleyard.sinks.tables import SnapshotTable
from baleyard.storage import Folder
from baleyard.workspace import materialize, output_folder

_LAUNCH_DATATYPE_KEY = ["launch_id", "datatype"]


def node_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each launch's node name into the machine and site used in object names."""
    name = F.col("node_name")
    parts = {"scheme": detect_naming_scheme(name), **parse_node_name(name)}
    return (
        InputTables(spark, data_dir)
        .table("launches")
        .withColumns(parts)
        .select("launch_id", *parts)
    )


def launch_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first error in each launch's flags or schema files, and its cause."""
    unique_launches = InputTables(spark, data_dir).launches.where(
        "nvl(position, 0) = 0"
    )
    return unique_launches.select("launch_id", "error", "culprit")


def datatype_schema_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the schema file and its validation status for each launch and datatype."""
    inputs = InputTables(spark, data_dir)
    field_counts = inputs.schemas.selectExpr(
        "body_id", "bigint(array_size(columns)) AS n_fields"
    )
    return (
        inputs.launches.where(F.col("datatype").isNotNull())
        .join(field_counts, "body_id", "left")
        .select(*_LAUNCH_DATATYPE_KEY, "schema_path", "status", "n_fields")
    )


def published_schema_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every published table schema to dotted field paths; an invalid schema yields one row."""
    return (
        parse_published_schemas(InputTables(spark, data_dir).table("table_schemas"))
        .select(
            "schema_id", "status", F.inline_outer(deduplicate_columns(F.col("columns")))
        )
        .select("schema_id", "status", "field_path", "type", "mode", "depth")
    )


def compile_table_schemas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compile the table schemas of local-mode launches for inspection, without publishing them.

    Writes ``<launch_id>/<datatype>-table.json`` and returns every column in depth-first order.
    A launch stops at its first invalid schema file.
    """
    inputs = InputTables(spark, data_dir)
    compiled = materialize(
        inputs.launches.where("local_mode AND error IS NULL")
        .withColumn("reached", is_before_first_match(F.col("status") != "ok"))
        .where("reached")
        .select(*_LAUNCH_DATATYPE_KEY, "body_id")
    )
    name = F.expr("concat(launch_id, '/', datatype, '-table.json')")
    documents = compiled.join(compiled_bodies(inputs.schemas), "body_id").withColumn(
        "name", name
    )
    write_documents(
        documents, Folder(output_folder(spark, out_dir, "compile_table_schemas"))
    )
    field_attrs = [
        f"column.{attr}" for attr in ("field_path", "type", "mode", "description")
    ]
    return (
        compiled.join(inputs.schemas, "body_id")
        .select(
            *_LAUNCH_DATATYPE_KEY,
            F.posexplode(build_table_columns(F.col("columns"))).alias(
                "position", "column"
            ),
        )
        .select(*_LAUNCH_DATATYPE_KEY, "position", *field_attrs)
    )


def schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the schema gate: report whether each launch's schema would now be published, accepted or rejected."""
    inputs = InputTables(spark, data_dir)
    decisions = check_schema_compatibility(
        filter_gate_candidates(inputs.launches), inputs.schemas, inputs.published
    )
    return decisions.select(
        *_LAUNCH_DATATYPE_KEY,
        "table_object",
        "n_type",
        "n_new",
        "n_old",
        "verdict",
        "decision",
    )


def schema_field_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level diff between each launch's schema and the published schema.

    Includes mode changes, which the schema gate allows.
    """
    inputs = InputTables(spark, data_dir)
    changes = diff_schema_fields(
        filter_gate_candidates(inputs.launches), inputs.schemas, inputs.published
    )
    diff_columns = ["old_type", "new_type", "old_mode", "new_mode"]
    return changes.select(
        *_LAUNCH_DATATYPE_KEY, "field_path", "change", *diff_columns, "report_no"
    )


def publish_table_schemas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay all launches in chronological order and publish the schemas that the gate allows.

    Published schemas are written to ``store/<bucket>/<name>``; no other object is modified.
    Overwrites the ``registry`` table with the full updated registry. Returns every gate decision.
    """
    inputs = InputTables(spark, data_dir)
    out_dir = output_folder(spark, out_dir, "publish_table_schemas")
    registry = initial_registry(inputs.table("table_schemas"))
    decisions = replay_launches(
        filter_gate_candidates(inputs.launches), inputs.schemas, registry
    )
    updated_registry = upsert_publications(
        registry, latest_publications(decisions, inputs.schemas)
    )
    stored_registry = SnapshotTable(spark, f"{out_dir}/registry").replace(
        updated_registry
    )
    write_table_schemas(
        stored_registry.where("n_published > 0"), Folder(f"{out_dir}/store")
    )
    return decisions.select(
        *_LAUNCH_DATATYPE_KEY, *TABLE_KEY, "verdict", "decision", "revision"
    )


def dropped_published_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that schema publications would drop from their tables, without writing anything.

    The gate publishes a schema that adds a field even if it drops others, and payloads that still
    populate the dropped fields are then rejected. Returns one row per publication and dropped field.
    """
    inputs = InputTables(spark, data_dir)
    registry = initial_registry(inputs.table("table_schemas"))
    decisions = replay_launches(
        filter_gate_candidates(inputs.launches), inputs.schemas, registry
    )
    revisions = (
        decisions.where("decision = 'publish'")
        .join(inputs.schemas, "body_id")
        .withColumn("columns", build_table_columns(F.col("columns")))
    )
    previous_revisions = union_all(revisions, inputs.published).select(
        *TABLE_KEY,
        F.expr("nvl(revision, 0) + 1").alias("revision"),
        deduplicate_columns(F.col("columns")).alias("old"),
    )
    publication_columns = ["launch_id", "started_at", *TABLE_KEY, "revision"]
    dropped_fields = F.expr(
        "filter(old, column -> NOT array_contains(columns.field_path, column.field_path))"
    )
    return (
        revisions.join(previous_revisions, [*TABLE_KEY, "revision"])
        .select(*publication_columns, F.inline(dropped_fields))
        .select(*publication_columns, "field_path", "type")
    )


def _aggregate_schema_usage(launches: DataFrame) -> DataFrame:
    """Return the launch count, first launch time and last launch per datatype, valid schema and agent."""
    return (
        launches.where("status = 'ok'")
        .groupBy("datatype", "body_id", "agent_id")
        .agg(
            F.count("*").alias("n_launches"),
            F.min("started_at").alias("first_seen"),
            F.max(F.struct(*LAUNCH_ORDER)).alias("last_launch"),
        )
    )


def _first_last_seen_aggregates() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_launch.started_at").alias("last_seen"),
    ]


def schema_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns in the fleet's schema files that violate lint rules."""
    inputs = InputTables(spark, data_dir)
    rules = {
        "required_mode": F.col("mode") == "REQUIRED",
        "no_description": F.col("description").isNull(),
        "unsupported_option": F.col("unsupported_option"),
        "repeated_name": F.col("repeated_name"),
    }
    violated_rules = F.array_compact(
        F.array(*(F.when(rule, name) for name, rule in rules.items()))
    )
    findings = (
        inputs.schemas.select("body_id", F.inline("columns"))
        .select("body_id", "field_path", F.explode(violated_rules).alias("finding"))
        .distinct()
    )
    return (
        _aggregate_schema_usage(inputs.launches)
        .join(findings, "body_id")
        .groupBy("datatype", "field_path", "finding")
        .agg(
            F.sum("n_launches").alias("n_launches"),
            F.count_distinct("agent_id").alias("n_agents"),
            *_first_last_seen_aggregates(),
        )
    )


def fleet_schema_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track schema rollouts by listing each datatype's distinct sets of field paths and types over time.

    ``n_current`` counts the agents whose latest launch of the datatype uses that variant.
    """
    inputs = InputTables(spark, data_dir)
    field_signatures = F.transform(
        deduplicate_columns(F.col("columns")),
        lambda column: F.concat_ws(":", column["field_path"], column["type"]),
    )
    variants = inputs.schemas.select(
        "body_id",
        F.sha2(F.array_join(F.sort_array(field_signatures), "\n"), 256).alias(
            "fingerprint"
        ),
        F.array_size(field_signatures).cast("long").alias("n_fields"),
    )
    usage = materialize(
        _aggregate_schema_usage(inputs.launches).join(variants, "body_id")
    )
    variant_key = ["datatype", "fingerprint"]
    current_counts = (
        latest_per_key(usage, ["datatype", "agent_id"], ["last_launch"])
        .groupBy(*variant_key)
        .agg(F.count("*").alias("n_current"))
    )
    return (
        usage.groupBy(*variant_key, "n_fields")
        .agg(F.sum("n_launches").alias("n_launches"), *_first_last_seen_aggregates())
        .join(current_counts, variant_key, "left")
        .fillna({"n_current": 0})
    )
