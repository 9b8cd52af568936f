"""Archive repair, compaction and migration. New objects are written to ``store/<bucket>/<name>``.

These jobs never modify or delete their source objects.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from baleyard.functions.envelope import index_line
from baleyard.functions.names import (
    DATA_SUFFIX,
    AUTOLOAD_V1_PREFIX,
    ORGANIZATION_PATTERN,
    AUTOLOAD_V2_PREFIX,
    get_index_object_name,
)
from baleyard.functions.paths import parent_path
from baleyard.functions.times import format_compact_timestamp, format_time_added
from baleyard.operators.catalog import BUNDLE_KEY, pair_objects
from baleyard.operators.joins import union_all
from baleyard.operators.lines import (
    LINE_KEY,
    parse_data_lines,
    parse_index_lines,
    unreadable_lines,
)
from baleyard.operators.packing import pack_files
from baleyard.operators.packing_rules import UNLIMITED
from baleyard.operators.reconcile import row_faults
from baleyard.operators.sequences import build_sequences
from baleyard.plans.inputs import InputTables
from baleyard.sinks.objects import raise_on_write_failure, write_bundles, write_objects
from baleyard.sinks.tables import LogTable, SnapshotTable
from baleyard.storage import Folder
from baleyard.workspace import materialize, output_folder


def _write_bundles(lines: DataFrame, index_entry: Column, out_dir: str) -> DataFrame:
    """Write each row's ``line`` and ``index_entry`` to data and index bundles, and return the write results."""
    lines = lines.withColumn(
        "index_object", get_index_object_name(F.col("data_object"))
    )
    write_results = materialize(
        write_bundles(lines, Folder(f"{out_dir}/store"), F.col("line"), index_entry)
    )
    raise_on_write_failure(write_results)
    return write_results


def rebuild_missing_indexes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Complete interrupted uploads by rebuilding the index for each data object that is missing one.

    The original timestamps are unrecoverable, so every entry uses the bundle's ``opened_at``. Bundles
    with unreadable lines cannot be repaired and are recorded in the ``unrepairable`` table. Returns
    the new index lines.
    """
    inputs = InputTables(spark, data_dir)
    out_dir = output_folder(spark, out_dir, "rebuild_missing_indexes")
    unindexed_bundles = materialize(
        pair_objects(inputs.objects)
        .where("status = 'missing_index'")
        .selectExpr(*BUNDLE_KEY, "opened_at", "data_id AS object_id")
        .withColumn("index_object", get_index_object_name(F.col("data_object")))
    )
    index_entry = index_line(
        F.col("filename"), F.col("line_bytes"), format_time_added(F.col("opened_at"))
    )
    parsed = parse_data_lines(inputs.lines.of(unindexed_bundles))
    lines = materialize(
        parsed.select(
            "bucket",
            "index_object",
            *LINE_KEY,
            "readable",
            index_entry.alias("index_line"),
        )
    )
    corrupt_bundles = (
        lines.where("NOT readable")
        .groupBy("object_id")
        .agg(F.count("*").alias("n_unreadable"))
    )
    SnapshotTable(spark, f"{out_dir}/unrepairable").replace(
        unindexed_bundles.join(corrupt_bundles, "object_id")
    )

    # Add a placeholder row with a null line per bundle so that empty bundles still get an index.
    index_rows = union_all(lines, unindexed_bundles).join(
        corrupt_bundles, "object_id", "left_anti"
    )
    object_lines = index_rows.selectExpr(
        "concat(bucket, '/', index_object) AS name",
        "line_no AS ordinal",
        "index_line AS line",
    )
    write_objects(object_lines, Folder(f"{out_dir}/store"), replace=False)
    return index_rows.select("bucket", "index_object", "line_no", "index_line").dropna()


def compact_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size_max: int = 20 * 2**20,
) -> DataFrame:
    """Compact small bundles from all nodes into fewer, larger bundles per directory, with new indexes.

    Lines are copied unchanged, ordered by their source bundle's ``opened_at``. The new object names
    use ``merged-all`` for machine and site. Unreadable lines go to the ``quarantine`` table.
    """
    inputs = InputTables(spark, data_dir)
    out_dir = output_folder(spark, out_dir, "compact_archive")
    metadata_columns = [
        *LINE_KEY,
        "bucket",
        "name",
        "experiment",
        "datatype",
        "opened_at",
        "line_bytes",
    ]
    line_metadata = materialize(
        inputs.data_lines().selectExpr(
            *metadata_columns, "readable", "if(readable, NULL, line) AS line"
        )
    )
    LogTable(spark, f"{out_dir}/quarantine").append_new(
        unreadable_lines(line_metadata), LINE_KEY
    )

    lines_to_pack = line_metadata.where("readable").select(
        *LINE_KEY,
        "bucket",
        parent_path(F.col("name")).alias("folder"),
        F.concat_ws("-", "datatype", F.lit("merged-all"), "experiment").alias("tag"),
        F.col("opened_at").alias("arrived_at"),
        F.col("line_bytes").alias("size"),
        "line_bytes",
        F.lit(size_max).alias("size_max"),
        F.lit(UNLIMITED).alias("age_max_s"),
    )
    timestamp = format_compact_timestamp(F.col("stamp"))
    object_name = F.concat(
        "folder", F.lit("/"), timestamp, F.lit("-"), "tag", F.lit(DATA_SUFFIX)
    )
    packed = pack_files(
        build_sequences(lines_to_pack, ["bucket", "folder"], ["arrived_at", *LINE_KEY])
    )
    bundle_assignments = materialize(
        packed.withColumn("data_object", object_name).drop("line_bytes")
    )

    index_entry = index_line(
        F.col("filename"), F.col("size"), format_time_added(F.col("arrived_at"))
    )
    lines = parse_data_lines(
        inputs.lines.rows.hint("merge").join(bundle_assignments, LINE_KEY)
    )
    write_results = _write_bundles(lines, index_entry, out_dir)
    return (
        bundle_assignments.groupBy(*BUNDLE_KEY, "folder", "bundle_no")
        .agg(F.count_distinct("object_id").alias("n_sources"))
        .join(write_results, BUNDLE_KEY)
        .select(
            "bucket",
            "folder",
            "bundle_no",
            "n_lines",
            "n_sources",
            "line_bytes",
            "data_sha256",
        )
    )


def migrate_archive_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    organization: str = "core",
) -> DataFrame:
    """Copy bundles from the v1 directory layout to the v2 layout, which includes an organization.

    Each line's URL and each index entry's size are updated to match. Unpaired or invalid bundles
    are not migrated and are recorded in the ``skipped`` table.
    """
    if not re.fullmatch(ORGANIZATION_PATTERN, organization):
        raise ValueError(f"organization {organization!r} may hold only a-z and 0-9")
    inputs = InputTables(spark, data_dir)
    out_dir = output_folder(spark, out_dir, "migrate_archive_layout")
    lines = inputs.lines
    pairs = materialize(
        pair_objects(inputs.objects.where(F.col("home") == AUTOLOAD_V1_PREFIX))
    )
    fault_counts = (
        row_faults(lines, pairs).groupBy("data_id").agg(F.count("*").alias("n_faults"))
    )
    invalid_bundles = pairs.join(fault_counts, "data_id", "left").where(
        "status != 'paired' OR n_faults > 0"
    )
    skipped = SnapshotTable(spark, f"{out_dir}/skipped").replace(
        invalid_bundles.selectExpr(
            *BUNDLE_KEY, "if(status = 'paired', 'faulty', status) AS reason", "n_faults"
        )
    )

    path_suffix = F.substr("old_object", F.lit(len(AUTOLOAD_V1_PREFIX) + 1))
    migrations = (
        pairs.join(skipped, BUNDLE_KEY, "left_anti")
        .withColumnRenamed("data_object", "old_object")
        .withColumn(
            "data_object",
            F.concat(F.lit(f"{AUTOLOAD_V2_PREFIX}/{organization}"), path_suffix),
        )
    )
    index_objects = migrations.selectExpr("index_id AS object_id", "data_id")
    source_entries = parse_index_lines(lines.of(index_objects)).selectExpr(
        "data_id AS object_id", "line_no", "filename", "written_time"
    )
    name_position = F.instr("line", F.col("old_object"))
    updated_line = F.overlay(
        "line", "data_object", name_position, F.length("old_object")
    )
    index_entry = index_line(
        F.col("filename"), F.octet_length("line"), F.try_parse_json("written_time")
    )
    migrated_lines = (
        lines.of(migrations.withColumnRenamed("data_id", "object_id"))
        .join(source_entries, LINE_KEY)
        .withColumn(
            "line", F.when(name_position > 0, updated_line).otherwise(F.col("line"))
        )
        .select(
            *BUNDLE_KEY,
            F.col("line_no").alias("ordinal"),
            "line",
            index_entry.alias("entry"),
        )
    )
    write_results = _write_bundles(
        union_all(migrated_lines, migrations.select(*BUNDLE_KEY)),
        F.col("entry"),
        out_dir,
    )
    return migrations.join(write_results, BUNDLE_KEY).selectExpr(
        "bucket",
        "old_object",
        "data_object AS new_object",
        "n_lines",
        "line_bytes AS index_size_sum",
        "data_sha256",
    )
