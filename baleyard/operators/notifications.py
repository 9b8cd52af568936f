"""Track directory watcher notifications and detect missed files.

An agent tracks the paths it has sent to its uploader as pending. It ignores further events for
a pending path until the path is acknowledged or the agent restarts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baleyard.functions.paths import is_watched
from baleyard.functions.times import (
    microseconds,
    ceil_to_interval,
    seconds,
    count_whole_intervals,
)
from baleyard.operators.bundles import ARRIVAL_ORDER
from baleyard.operators.joins import latest_per_key, lookup_join, with_agent
from baleyard.operators.sequences import SLICE, build_sequences
from baleyard.workspace import materialize

# Event types that indicate a file is complete.
READY_OPS = ("close_write", "moved_to")
UPLOAD_TIMEOUT_S = 3600

AGENT_PATH_KEY = ["agent_id", "path"]
EVENT_ORDER = ("event_at", "event_id")


def filter_relevant_events(events: DataFrame, agents: DataFrame) -> DataFrame:
    """Return relevant events from known agents, with ``op`` normalized to ``ready``, ``ack`` or ``restart``."""
    op, path = F.col("op"), F.col("path")
    is_ready = op.isin(*READY_OPS) & is_watched(path, F.col("extensions"))
    return (
        with_agent(events, agents.select("agent_id", "extensions"))
        .where((op == "restart") | (path.isNotNull() & (is_ready | (op == "ack"))))
        .withColumn("op", F.when(op.isin(*READY_OPS), "ready").otherwise(op))
        .drop("extensions")
    )


def find_unacknowledged_events(events: DataFrame) -> DataFrame:
    """Return the ``ready`` events from ``filter_relevant_events`` with no later acknowledgement or restart.

    Uses aggregations to avoid replaying the events in order.
    """
    events = events.withColumn("at", F.struct(*EVENT_ORDER))
    restarts = (
        events.where("op = 'restart'")
        .groupBy("agent_id")
        .agg(F.max("at").alias("restart"))
    )
    acks = (
        events.where("op = 'ack'")
        .groupBy(*AGENT_PATH_KEY)
        .agg(F.max("at").alias("ack"))
    )
    ready_events = events.where("op = 'ready'").select(*AGENT_PATH_KEY, "at").distinct()
    since_restart = lookup_join(ready_events, restarts, ["agent_id"]).where(
        "restart IS NULL OR at > restart"
    )
    since_ack = lookup_join(since_restart, acks, AGENT_PATH_KEY).where(
        "ack IS NULL OR at > ack"
    )
    return since_ack.select(*AGENT_PATH_KEY, "at.*")


def pending_paths(events: DataFrame, agents: DataFrame) -> DataFrame:
    """Return the paths that are still pending after the last event.

    A path's first unacknowledged notification sets ``notified_at``; the rest are counted in ``n_suppressed``.
    """
    return (
        find_unacknowledged_events(filter_relevant_events(events, agents))
        .groupBy(*AGENT_PATH_KEY)
        .agg(
            F.min("event_at").alias("notified_at"),
            (F.count("*") - 1).alias("n_suppressed"),
        )
    )


def deduplicate_notifications(events: DataFrame) -> DataFrame:
    """Return the ``ready`` events for paths that are not already pending.

    A path is pending if its previous event is a ``ready`` event since the agent's last restart.
    ``events`` must be the distinct, materialized output of ``filter_relevant_events``.
    """
    op, sort_key = F.col("op"), F.struct(*EVENT_ORDER)
    by_agent = build_sequences(events, ["agent_id"], EVENT_ORDER)
    with_restart = by_agent.running(
        {"restart": ("max", F.when(op == "restart", sort_key))}
    ).rows
    by_path = build_sequences(
        materialize(with_restart.where(op != "restart").drop(SLICE)),
        AGENT_PATH_KEY,
        EVENT_ORDER,
    )
    with_previous = by_path.running(
        {"previous": ("max", F.struct(sort_key.alias("at"), op))}, own_row=False
    ).rows
    is_new = "previous IS NULL OR previous.op = 'ack' OR previous.at < restart"
    return with_previous.where(op == "ready").where(is_new).select(*events.columns)


def filter_scannable_files(entries: DataFrame, agents: DataFrame) -> DataFrame:
    """Return watched regular files that have a modification time, joined with their agents' rescan settings."""
    rescan_settings = agents.select(
        "agent_id", "extensions", "missed_age_s", "missed_interval_s"
    )
    return (
        with_agent(entries, rescan_settings)
        .where("kind = 'file' AND modified_at IS NOT NULL")
        .where(is_watched(F.col("path"), F.col("extensions")))
    )


def first_scan_time() -> Column:
    """Return the first rescan time at which a file from ``filter_scannable_files`` exists and is old enough."""
    eligible_at = (
        F.col("modified_at") + seconds(F.col("missed_age_s")) + microseconds(1)
    )
    return ceil_to_interval(
        F.greatest("arrived_at", eligible_at), F.col("missed_interval_s")
    )


def missed_files(entries: DataFrame, events: DataFrame, agents: DataFrame) -> DataFrame:
    """Return stale files that are neither acknowledged nor pending, as of the spool's last arrival."""
    scan_at = entries.agg(F.max("arrived_at")).scalar()
    file_metadata = entries.select(
        *AGENT_PATH_KEY, "file_id", "kind", "modified_at", "arrived_at"
    )
    acks = (
        events.where("op = 'ack'")
        .groupBy(*AGENT_PATH_KEY)
        .agg(F.max("event_at").alias("acked_at"))
    )
    age = F.col("scan_at") - F.col("modified_at")
    return (
        filter_scannable_files(
            latest_per_key(file_metadata, AGENT_PATH_KEY, ARRIVAL_ORDER), agents
        )
        .withColumn("scan_at", scan_at)
        .where(age > seconds(F.col("missed_age_s")))
        .join(acks, AGENT_PATH_KEY, "left")
        .where("acked_at IS NULL OR acked_at < arrived_at")
        .join(pending_paths(events, agents), AGENT_PATH_KEY, "left_anti")
        .select(
            "file_id",
            *AGENT_PATH_KEY,
            "scan_at",
            count_whole_intervals(age, seconds(1)).alias("age_s")
        )
    )
