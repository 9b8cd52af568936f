"""Expose each uploader stage as a separate table for inspection before archiving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baleyard.functions.json_shapes import count_array_violations, outer_type
from baleyard.functions.json_values import with_parsed_json
from baleyard.functions.times import seconds
from baleyard.operators.admission import (
    apply_admission_rules,
    validate_contents,
    build_quarantine_rows,
)
from baleyard.operators.bundles import (
    ARRIVAL_ORDER,
    BUNDLE_GROUP_KEY,
    assign_to_bundles,
    build_bundle_lines,
    with_bundle_names,
    with_payloads,
)
from baleyard.operators.delivery import Archive
from baleyard.operators.notifications import (
    UPLOAD_TIMEOUT_S,
    missed_files,
    pending_paths,
)
from baleyard.plans.inputs import InputTables
from baleyard.workspace import materialize, output_folder


def file_admission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether each spool entry is eligible for bundling, and the first rule it violates.

    Watched entries that are rejected are appended to the quarantine table.
    """
    inputs = InputTables(spark, data_dir)
    columns = ["file_id", "clean_path", "watched", "reason", "admitted", "file_date"]
    entries = apply_admission_rules(inputs.entries, inputs.settings)
    files = materialize(
        entries.select(
            *columns, "agent_id", "datatype", "path", "arrived_at"
        ).distinct()
    )
    archive = Archive(spark, output_folder(spark, out_dir, "file_admission"))
    unread_files = files.withColumn("verdict", F.lit(None).cast("string"))
    archive.quarantine.append_new(build_quarantine_rows(unread_files), ["file_id"])
    return files.select(*columns)


def content_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each regular file contains strict single-line JSON, and hash the valid payloads."""
    files = validate_contents(
        InputTables(spark, data_dir).entries.where("kind = 'file'")
    )
    digest = F.when(F.col("verdict") == "ok", F.sha2("payload", 256))
    return files.select(
        "file_id", "verdict", "raw_bytes", digest.alias("raw_sha256")
    ).distinct()


def payload_format_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid JSON that cannot be loaded into a table: a non-object root, or mixed-type or nested arrays."""
    files = validate_contents(
        InputTables(spark, data_dir).entries.where("kind = 'file'")
    )
    payload = F.col("payload")
    return (
        with_parsed_json(files.where("verdict = 'ok'"), payload)
        .withColumns(
            {"outer_type": outer_type(payload), "faults": count_array_violations()}
        )
        .select("file_id", "datatype", "outer_type", "faults.*")
        .where("outer_type != 'object' OR n_mixed > 0 OR n_nested > 0")
        .distinct()
    )


def bundle_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each admitted file to a bundle, with its position and the bundle's running size."""
    assigned = assign_to_bundles(InputTables(spark, data_dir).files)
    return assigned.select(
        "file_id", *BUNDLE_GROUP_KEY, "ordinal", "line_bytes", "running_bytes"
    )


def bundle_object_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bundles built from the spool, with their open and close times, object names and URLs."""
    inputs = InputTables(spark, data_dir)
    return with_bundle_names(
        assign_to_bundles(inputs.files).where("opens_bundle"), inputs.settings
    ).select(
        *BUNDLE_GROUP_KEY,
        "opened_at",
        "closed_at",
        "close_reason",
        "bundle_id",
        "data_object",
        "index_object",
        "archive_url",
    )


def envelope_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each valid file's payload, byte for byte, in the standard envelope and build its index line."""
    inputs = InputTables(spark, data_dir)
    files = with_payloads(
        with_bundle_names(assign_to_bundles(inputs.files), inputs.settings),
        inputs.entries,
    )
    return files.withColumns(build_bundle_lines()).select(
        "file_id", "line", "line_bytes", "index_line"
    )


def bundle_acknowledgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived and invalid paths to acknowledge after each bundle is uploaded.

    ``n_repeated`` counts files that duplicate a path already in the bundle.
    """
    sortable_path = F.struct(*ARRIVAL_ORDER, "path")
    path_lists = [
        F.sort_array(F.collect_list(F.when(condition, sortable_path)))["path"].alias(
            name
        )
        for name, condition in [
            ("archived_paths", F.col("ordinal").isNotNull()),
            ("bad_paths", F.col("ordinal").isNull()),
        ]
    ]
    n_distinct_paths = F.size(F.array_union("archived_paths", "bad_paths"))
    return (
        assign_to_bundles(InputTables(spark, data_dir).files)
        .groupBy(*BUNDLE_GROUP_KEY)
        .agg(*path_lists, F.count("*").alias("n_acknowledged"))
        .withColumn("n_repeated", F.col("n_acknowledged") - n_distinct_paths)
    )


def pending_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths sent to an uploader but never acknowledged. Rescans skip these paths.

    A path is ``stuck`` once it has been pending longer than its bundle's age limit plus the upload timeout.
    """
    inputs = InputTables(spark, data_dir)
    events = inputs.table("watch_events")
    agents = inputs.table("agents")
    pending = pending_paths(events, agents)
    wait_time = events.agg(F.max("event_at")).scalar() - F.col("notified_at")
    is_stuck = wait_time > seconds(F.col("age_max_s") + UPLOAD_TIMEOUT_S)
    return pending.join(agents, "agent_id").select(
        *pending.columns, is_stuck.alias("stuck")
    )


def missed_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale files that are still on disk and that no uploader is processing."""
    inputs = InputTables(spark, data_dir)
    return missed_files(*map(inputs.table, ("spool_files", "watch_events", "agents")))
