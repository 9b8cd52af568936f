"""Merge live notifications and periodic rescans into one feed that emits each file exactly once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from baleyard.functions.times import epoch
from baleyard.operators.bundles import ARRIVAL_ORDER
from baleyard.operators.joins import union_all
from baleyard.operators.notifications import (
    AGENT_PATH_KEY,
    EVENT_ORDER,
    READY_OPS,
    first_scan_time,
    filter_scannable_files,
)
from baleyard.operators.sequences import build_sequences
from baleyard.session import run_concurrently
from baleyard.sinks.tables import LogTable, SnapshotTable
from baleyard.sources.tables import read_table
from baleyard.streaming.repeats import Arrivals
from baleyard.streaming.runner import (
    batch_commit,
    flush_commit,
    play,
    replay_table,
    running,
    start_query,
)
from baleyard.workspace import materialize, output_folder

_PENDING_COLUMNS = ["file_id", *AGENT_PATH_KEY, "at", "scan_at"]


def _select_entry_times(files_df: DataFrame, notified_at: Column) -> DataFrame:
    return files_df.select(
        "file_id",
        F.least(notified_at, "scan_at").alias("entered_at"),
        F.coalesce(F.col("scan_at") < notified_at, F.lit(True)).alias("missed"),
    )


class BackfillMerge:
    """An as-of join of two time-ordered streams, either of which may lag far behind the other.

    A file stays in state until its notification arrives or the event watermark passes its rescan
    time. A notification stays until the file watermark passes it. A stream-stream join could evict
    neither, since these delays have no fixed bound. Output is appended to the ``feed`` table.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self._spark = spark
        self._out_dir = out_dir
        self._waiting = SnapshotTable(spark, f"{out_dir}/waiting")
        self.feed = LogTable(
            spark,
            f"{out_dir}/feed",
            "file_id bigint, entered_at timestamp_ntz, missed boolean",
        )

    def start(
        self, entries_df: DataFrame, events_df: DataFrame, agents_df: DataFrame
    ) -> StreamingQuery:
        files_df = (
            filter_scannable_files(entries_df, agents_df)
            .withColumns({"at": F.col("arrived_at"), "scan_at": first_scan_time()})
            .select(*_PENDING_COLUMNS)
        )
        notifications_df = events_df.where(F.col("op").isin(*READY_OPS)).selectExpr(
            *AGENT_PATH_KEY, "event_at AS at"
        )
        return start_query(
            union_all(files_df, notifications_df), self._on_batch, self._out_dir
        )

    def flush(self) -> None:
        """Emit all pending files at their rescan times. Call after both streams have ended."""
        commit_id = flush_commit(self._waiting.commits())
        if (pending_df := self._waiting.read(before=commit_id)) is not None:
            files_df = pending_df.where(F.col("file_id").isNotNull())
            self.feed.append(_select_entry_times(files_df, F.lit(None)), commit_id)
            self._waiting.replace(pending_df.limit(0), commit_id, self._waiting.label())

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_id = batch_commit(batch_id)
        event_time = F.col("at")
        is_file = F.col("file_id").isNotNull()
        if self._waiting.has_commit(commit_id):
            return
        batch_df = materialize(batch_df.distinct(), self._spark)
        pending_df = self._waiting.read()
        files_df, dedup_state = Arrivals.of(batch_df, "at", clock="at").without_repeats(
            self._waiting.label(),
            lambda: [
                pending_df,
                self.feed.read(n for n in self.feed.commits() if n < commit_id),
            ],
        )
        combined_df = union_all(batch_df.where(~is_file), files_df, pending_df)
        watermarks_df = combined_df.agg(
            *(
                F.max(F.when(side, event_time)).cast("string")
                for side in (is_file, ~is_file)
            )
        )
        file_watermark, event_watermark = (
            F.lit(ts).cast("timestamp_ntz") for ts in watermarks_df.first()
        )

        # Sort newest first. Events have a null file_id, so they precede files with the same timestamp.
        timeline = build_sequences(
            combined_df.withColumn("recency", epoch() - event_time),
            AGENT_PATH_KEY,
            ["recency", "file_id"],
        )
        matched_df = timeline.running(
            {"notified_at": ("min", F.when(~is_file, event_time))}
        ).rows
        notified_at = F.col("notified_at")
        is_discovered = notified_at.isNotNull() | (F.col("scan_at") < event_watermark)
        is_resolved = (
            F.when(is_file, is_discovered)
            .otherwise(event_time < file_watermark)
            .eqNullSafe(True)
        )
        self.feed.append(
            _select_entry_times(matched_df.where(is_file & is_resolved), notified_at),
            commit_id,
        )
        self._waiting.replace(
            matched_df.where(~is_resolved).select(*_PENDING_COLUMNS),
            commit_id,
            dedup_state,
        )


def stream_backfill_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay files and watcher events, returning each file's entry time and whether the watcher missed it."""
    out_dir = output_folder(spark, out_dir, "stream_backfill_merge")
    spool_source, event_source = run_concurrently(
        spark,
        [
            lambda: replay_table(
                spark, data_dir, "spool_files", out_dir, ARRIVAL_ORDER
            ),
            lambda: replay_table(spark, data_dir, "watch_events", out_dir, EVENT_ORDER),
        ],
    )
    merge = BackfillMerge(spark, out_dir)
    agents_df = read_table(spark, data_dir, "agents")
    with running(
        merge.start(spool_source.stream, event_source.stream, agents_df)
    ) as query:
        play(query, spool_source, event_source)
    merge.flush()
    return merge.feed.read()
