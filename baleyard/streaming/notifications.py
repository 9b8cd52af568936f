"""Deduplicate raw watcher events into one notification per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from baleyard.operators.joins import latest_per_key, union_all
from baleyard.operators.notifications import (
    AGENT_PATH_KEY,
    EVENT_ORDER,
    deduplicate_notifications,
    filter_relevant_events,
    find_unacknowledged_events,
)
from baleyard.session import run_concurrently
from baleyard.sinks.tables import LogTable, SnapshotTable
from baleyard.sources.tables import read_table
from baleyard.streaming.runner import play, replay_table, running, start_query
from baleyard.workspace import materialize, output_folder


def notification_log(spark: SparkSession, out_dir: str) -> LogTable:
    schema = "event_id bigint, agent_id bigint, path string, event_at timestamp_ntz"
    return LogTable(spark, f"{out_dir}/notifications", schema)


def start_file_notifications(
    events: DataFrame, agents: DataFrame, out_dir: str
) -> StreamingQuery:
    """Log ready events from a time-ordered stream, skipping paths that are already pending.

    State is stored in the ``pending`` table: the latest ready event for each path that is neither
    acknowledged nor cleared by a restart. It is unioned with the next batch's events. Keyed state
    would have to shuffle all of a busy agent's events to one task, since a restart affects them all.
    """
    spark = events.sparkSession
    log = notification_log(spark, out_dir)
    pending = SnapshotTable(spark, f"{out_dir}/pending")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        combined_events = union_all(
            batch.withColumn("is_new", F.lit(True)), pending.read(before=batch_id)
        )
        distinct_events = combined_events.groupBy(*batch.columns).agg(
            F.bool_and("is_new").alias("is_new")
        )
        staged_events = materialize(distinct_events, spark)

        def append_notifications() -> None:
            new_notifications = deduplicate_notifications(staged_events).where("is_new")
            log.append(
                new_notifications.select("event_id", *AGENT_PATH_KEY, "event_at"),
                batch_id,
            )

        def update_pending_state() -> None:
            latest_events = latest_per_key(
                find_unacknowledged_events(staged_events), AGENT_PATH_KEY, EVENT_ORDER
            )
            pending.replace(
                latest_events.selectExpr("*", "'ready' AS op", "false AS is_new"),
                batch_id,
            )

        run_concurrently(spark, [append_notifications, update_pending_state])

    return start_query(filter_relevant_events(events, agents), process_batch, out_dir)


def stream_file_notifications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay watcher events and log each file once until it is acknowledged or its agent restarts.

    Returns the append-only ``notifications`` table.
    """
    out_dir = output_folder(spark, out_dir, "stream_file_notifications")
    events = replay_table(spark, data_dir, "watch_events", out_dir, EVENT_ORDER)
    agents = read_table(spark, data_dir, "agents")
    with running(start_file_notifications(events.stream, agents, out_dir)) as query:
        play(query, events)
    return notification_log(spark, out_dir).read()
