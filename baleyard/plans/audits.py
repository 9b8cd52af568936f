"""Audits that reconcile file watcher events with the spool and the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baleyard.functions.common import first_matching_label
from baleyard.operators.admission import apply_admission_rules, validate_contents
from baleyard.operators.catalog import BUNDLE_KEY, NODE_KEY
from baleyard.operators.joins import (
    lookup_join,
    salted_lookup_join,
    union_all,
    with_agent,
)
from baleyard.operators.sequences import build_sequences
from baleyard.plans.inputs import InputTables
from baleyard.session import run_concurrently
from baleyard.workspace import materialize

_NODE_PATH_KEY = [*NODE_KEY, "path"]


def _acknowledged_files(inputs: InputTables) -> DataFrame:
    """As-of join each acknowledgement to the latest file to arrive at its path, using a running maximum."""
    digest = F.expr("if(verdict = 'ok', sha2(payload, 256), NULL)").alias("digest")
    files = apply_admission_rules(
        validate_contents(inputs.entries), inputs.settings
    ).select(
        "agent_id",
        "path",
        F.col("arrived_at").alias("event_at"),
        F.struct("arrived_at", "file_id", "admitted", digest).alias("file"),
    )
    acks = inputs.table("watch_events").where("op = 'ack'").drop("op")
    # File rows have a null event_id, so they sort before acknowledgements with the same timestamp.
    timeline = build_sequences(
        materialize(union_all(acks, files).distinct()),
        ["agent_id", "path"],
        ["event_at", "event_id"],
    )
    matched_acks = timeline.running({"last": ("max", F.col("file"))}).rows.where(
        "event_id IS NOT NULL"
    )
    flattened = matched_acks.select(
        *acks.columns, "last.file_id", "last.admitted", "last.digest"
    )
    return materialize(
        with_agent(flattened, inputs.settings.select("agent_id", *NODE_KEY))
    )


def _archived_contents(inputs: InputTables) -> DataFrame:
    """Return the earliest time a copy was both stored and indexed, or null, per node, path and ``digest``."""
    join_key = [*BUNDLE_KEY, "filename"]
    lines = inputs.readable_lines().select(
        *NODE_KEY,
        "data_object",
        "filename",
        "created_at",
        F.sha2("raw", 256).alias("digest")
    )
    index_entries = (
        inputs.index_lines()
        .where("readable")
        .select(*join_key, F.col("created_at").alias("indexed_at"))
    )
    secured_at = F.min(
        F.expr("if(indexed_at IS NULL, NULL, greatest(created_at, indexed_at))")
    )
    copies = lookup_join(
        lines.distinct(), index_entries.distinct(), join_key
    ).withColumnRenamed("filename", "path")
    return materialize(
        copies.groupBy(*_NODE_PATH_KEY, "digest").agg(secured_at.alias("secured_at"))
    )


def deleted_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect data loss by checking that each file was archived unchanged and indexed by its deletion time.

    Returns one row per acknowledgement from a known agent. ``outcome`` is the first failed check, or
    ``safe``. ``secured_at`` is the earliest time both a copy's data object and its index entry existed.
    """
    inputs = InputTables(spark, data_dir)
    acks, archived_contents = run_concurrently(
        spark, [lambda: _acknowledged_files(inputs), lambda: _archived_contents(inputs)]
    )
    archived_paths = archived_contents.select(
        *_NODE_PATH_KEY, F.lit(True).alias("has_line")
    ).distinct()
    acks_with_copies = salted_lookup_join(
        acks,
        archived_contents.withColumn("has_copy", F.lit(True)),
        [*_NODE_PATH_KEY, "digest"],
        ["event_id"],
    )
    outcome_conditions = {
        "unknown_file": F.col("file_id").isNull(),
        "not_admitted": ~F.col("admitted"),
        "bad": F.col("digest").isNull(),
        "not_archived": F.col("has_line").isNull(),
        "other_content": F.col("has_copy").isNull(),
        "unindexed": F.col("secured_at").isNull(),
        "deleted_early": F.col("secured_at") > F.col("event_at"),
    }
    secured_at = F.when(
        F.col("outcome").isin("deleted_early", "safe"), F.col("secured_at")
    )
    return (
        salted_lookup_join(
            materialize(acks_with_copies), archived_paths, _NODE_PATH_KEY, ["event_id"]
        )
        .withColumn("outcome", first_matching_label(outcome_conditions, "safe"))
        .select(
            "event_id",
            "agent_id",
            "path",
            "file_id",
            "outcome",
            secured_at.alias("secured_at"),
        )
    )
