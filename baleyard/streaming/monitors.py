"""Streaming metrics and alerts. Each monitor maintains one table, updated once per micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from baleyard.functions.times import epoch, micros_between, seconds, start_of_hour
from baleyard.operators.admission import (
    apply_admission_rules,
    fate,
    validate_contents,
    build_quarantine_rows,
)
from baleyard.operators.catalog import (
    BUNDLE_KEY,
    build_catalog,
    pair_aggregates,
    size_histogram,
)
from baleyard.operators.joins import union_all
from baleyard.operators.lines import LINE_KEY, ArchiveLines
from baleyard.operators.measurements import UPLOAD_ORDER
from baleyard.operators.notifications import UPLOAD_TIMEOUT_S
from baleyard.operators.payloads import violations, with_schema_id
from baleyard.plans.inputs import InputTables
from baleyard.session import run_concurrently
from baleyard.sinks.tables import LogTable, SnapshotTable
from baleyard.sources.replay import ReplaySource
from baleyard.streaming.repeats import once_per_file
from baleyard.streaming.runner import play, replay_table, running, start_query
from baleyard.workspace import materialize, output_folder

_HOURLY_KEY = ["experiment", "datatype", "hour_start"]
_OUTCOME_COUNT_COLUMNS = {
    "unwatched": "n_unwatched",
    "rejected": "n_rejected",
    "bad": "n_bad",
    "archived": "n_good",
}
_HOURLY_SCHEMA = (
    "experiment string, datatype string, hour_start timestamp_ntz, n_unwatched bigint,"
    " n_rejected bigint, n_bad bigint, n_good bigint, fault_rate double"
)
_VIOLATION_KEY = ["schema_id", "field_path", "violation"]
_DRIFT_SCHEMA = (
    "schema_id bigint, field_path string, violation string, n_lines bigint,"
    " first_seen timestamp_ntz, last_seen timestamp_ntz, first_object_id bigint, first_line_no int"
)


def unpaired_alerts(objects: DataFrame, lateness_s: int = 600) -> DataFrame:
    """Return streamed objects whose counterpart isn't created within the upload timeout.

    A bundle's objects are grouped in a session window, which Spark emits and evicts from state once
    the watermark has passed it. Objects may be up to ``lateness_s`` out of order. A row with only a
    ``created_at`` is a heartbeat: it advances the watermark when no uploads arrive.
    """
    timeout = seconds(UPLOAD_TIMEOUT_S)
    event_time = F.timestamp_micros(micros_between(epoch(), F.col("created_at")))
    within_timeout = (
        F.abs(F.col("index_created_at") - F.col("data_created_at")) <= timeout
    )
    return (
        build_catalog(objects)
        .where("kind != 'other' OR object_id IS NULL")
        .select(
            *BUNDLE_KEY, "kind", "object_id", "created_at", event_time.alias("instant")
        )
        .withWatermark("instant", f"{lateness_s} seconds")
        .groupBy(
            *BUNDLE_KEY, F.session_window("instant", f"{UPLOAD_TIMEOUT_S + 1} seconds")
        )
        .agg(*pair_aggregates())
        .where(~within_timeout.eqNullSafe(True))
        .selectExpr(
            *BUNDLE_KEY,
            "stack(2, 'data', data_id, data_created_at, 'index', index_id, index_created_at)"
            " AS (kind, object_id, created_at)",
        )
        .where(F.col("object_id").isNotNull())
        .select(
            "object_id",
            "bucket",
            "kind",
            "data_object",
            (F.col("created_at") + timeout).alias("due_at"),
        )
    )


def stream_unpaired_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the listing in upload order and log every object that remains unpaired for an hour.

    A final heartbeat closes all open session windows. Returns the ``alerts`` table.
    """
    out_dir = output_folder(spark, out_dir, "stream_unpaired_alerts")
    uploads = replay_table(
        spark, data_dir, "archive_objects", out_dir, ["created_at", "object_id"]
    )
    heartbeat_time = (F.max("created_at") + seconds(2 * UPLOAD_TIMEOUT_S)).alias(
        "created_at"
    )
    listing = InputTables(spark, data_dir).table("archive_objects")
    heartbeat = ReplaySource(
        listing.agg(heartbeat_time).dropna(), f"{out_dir}/replay/clock"
    )
    alerts = unpaired_alerts(union_all(uploads.stream, heartbeat.stream))
    log = LogTable(spark, f"{out_dir}/alerts", alerts.schema)
    with running(start_query(alerts, log.append, out_dir)) as query:
        play(query, uploads)
        play(query, heartbeat)
    return log.read()


def daily_size_histogram(objects: DataFrame) -> DataFrame:
    """Compute the size histogram per datatype and upload date. No watermark is set, so late rows are kept."""
    return size_histogram(
        build_catalog(objects), F.col("created_at").cast("date").alias("upload_date")
    )


def stream_size_histogram(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the listing in arbitrary order and upsert the counts into the ``histogram`` table."""
    out_dir = output_folder(spark, out_dir, "stream_size_histogram")
    uploads = replay_table(spark, data_dir, "archive_objects", out_dir)
    counts = daily_size_histogram(uploads.stream)
    table = SnapshotTable(spark, f"{out_dir}/histogram", counts.schema)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        table.upsert(materialize(updates, spark), ["datatype", "upload_date"], batch_id)

    with running(start_query(counts, process_batch, out_dir, mode="update")) as query:
        play(query, uploads)
    return table.read()


def start_reject_rates(
    entries: DataFrame, settings: DataFrame, out_dir: str
) -> StreamingQuery:
    """Deduplicate a stream of spool entries and count them by outcome in the ``hourly`` table.

    Rejected and bad files are appended to the ``quarantine`` table.
    """
    spark = entries.sparkSession
    hourly = SnapshotTable(spark, f"{out_dir}/hourly")
    quarantine = LogTable(spark, f"{out_dir}/quarantine")
    metadata_cols = [
        "file_id",
        "agent_id",
        "experiment",
        "datatype",
        "path",
        "arrived_at",
    ]
    files = apply_admission_rules(validate_contents(entries), settings).select(
        *metadata_cols, "watched", "reason", "verdict"
    )
    hour_start = start_of_hour(F.col("arrived_at"))
    indicators = {
        count_col: (fate() == outcome).cast("long")
        for outcome, count_col in _OUTCOME_COUNT_COLUMNS.items()
    }
    fault_rate = F.expr("try_divide(n_rejected + n_bad, n_rejected + n_bad + n_good)")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch, spark)
        increments = batch.withColumns({"hour_start": hour_start, **indicators})
        totals = (
            union_all(increments, hourly.read(before=batch_id))
            .groupBy(*_HOURLY_KEY)
            .agg(*(F.sum(count_col).alias(count_col) for count_col in indicators))
            .withColumn("fault_rate", fault_rate)
        )
        run_concurrently(
            spark,
            [
                lambda: hourly.replace(totals, batch_id),
                lambda: quarantine.append(build_quarantine_rows(batch), batch_id),
            ],
        )

    return start_query(once_per_file(files), process_batch, out_dir)


def stream_reject_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the spool in arbitrary order and return the hourly rate of rejected and bad files."""
    out_dir = output_folder(spark, out_dir, "stream_reject_rates")
    spool = replay_table(spark, data_dir, "spool_files", out_dir)
    with running(
        start_reject_rates(spool.stream, InputTables(spark, data_dir).settings, out_dir)
    ) as query:
        play(query, spool)
    return SnapshotTable(spark, f"{out_dir}/hourly", _HOURLY_SCHEMA).read()


def start_schema_drift(
    lines: DataFrame, objects: DataFrame, published_schemas: DataFrame, out_dir: str
) -> StreamingQuery:
    """Aggregate schema violations from a stream of archive lines into the ``drift`` table."""
    drift = SnapshotTable(lines.sparkSession, f"{out_dir}/drift")
    example_cols = ["first_seen", "first_object_id", "first_line_no"]
    objects = materialize(objects)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        readable_lines = ArchiveLines(batch).data(objects).where("readable")
        batch_violations = (
            violations(
                with_schema_id(readable_lines, published_schemas),
                published_schemas,
                *LINE_KEY,
                "created_at",
            )
            .withColumns({"n_lines": F.lit(1), "last_seen": F.col("created_at")})
            .withColumnsRenamed(dict(zip(UPLOAD_ORDER, example_cols)))
        )
        earliest_example = F.min(F.struct(*example_cols))
        merged = (
            union_all(batch_violations, drift.read(before=batch_id))
            .groupBy(*_VIOLATION_KEY)
            .agg(
                F.sum("n_lines").alias("n_lines"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                *(earliest_example[name].alias(name) for name in example_cols[1:]),
            )
        )
        drift.replace(merged, batch_id)

    return start_query(lines, process_batch, out_dir)


def stream_schema_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay archived lines in arbitrary order and report undeclared fields and type mismatches.

    Each violation includes its count, first and last seen timestamps, and earliest example.
    """
    inputs = InputTables(spark, data_dir)
    out_dir = output_folder(spark, out_dir, "stream_schema_drift")
    lines = replay_table(spark, data_dir, "archive_lines", out_dir)
    with running(
        start_schema_drift(lines.stream, inputs.objects, inputs.published, out_dir)
    ) as query:
        play(query, lines)
    return SnapshotTable(spark, f"{out_dir}/drift", _DRIFT_SCHEMA).read()
