"""Reports on spool contents and their progress through the uploaders."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baleyard.functions.paths import parent_path
from baleyard.functions.times import micros_between
from baleyard.operators.admission import apply_admission_rules, fate, validate_contents
from baleyard.operators.bundles import ARRIVAL_ORDER, assign_to_bundles
from baleyard.operators.joins import latest_per_key, union_all
from baleyard.operators.notifications import UPLOAD_TIMEOUT_S, filter_relevant_events
from baleyard.operators.sequences import exact_percentiles, build_sequences
from baleyard.plans.inputs import InputTables
from baleyard.workspace import materialize

_DATATYPE_KEY = ["experiment", "datatype"]


def _file_totals() -> list[Column]:
    return [
        F.count("*").alias("n_files"),
        F.count_distinct("agent_id").alias("n_agents"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("total_bytes"),
    ]


def spool_tree_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive file counts and byte totals for every directory of every spool.

    ``stranded_bytes`` is the size of files that aren't admitted, which no upload will ever free.
    Files are pre-aggregated per folder, so only folder rows are exploded to their ancestors.
    """
    inputs = InputTables(spark, data_dir)
    entries = apply_admission_rules(inputs.entries, inputs.settings).select(
        "agent_id",
        "clean_path",
        *ARRIVAL_ORDER,
        "kind",
        "size",
        "modified_at",
        "admitted",
    )
    folder_totals = (
        latest_per_key(entries, ["agent_id", "clean_path"], ARRIVAL_ORDER)
        .where("kind = 'file' AND startswith(clean_path, '/')")
        .fillna({"size": 0})
        .groupBy("agent_id", parent_path(F.col("clean_path")).alias("folder"))
        .agg(
            F.count("*").alias("n_files"),
            F.sum("size").alias("total_bytes"),
            F.min("modified_at").alias("oldest"),
            F.sum(F.expr("if(admitted, 0, size)")).alias("stranded_bytes"),
        )
    )
    directory = F.expr("if(depth = 0, '/', substring_index(folder, '/', depth + 1))")
    return (
        folder_totals.withColumn(
            "depth", F.expr("explode(sequence(0, regexp_count(folder, '/')))")
        )
        .groupBy("agent_id", directory.alias("directory"), "depth")
        .agg(
            F.sum("n_files").alias("n_files"),
            F.sum("total_bytes").alias("total_bytes"),
            F.min("oldest").alias("oldest"),
            F.sum("stranded_bytes").alias("stranded_bytes"),
        )
    )


def spool_fate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up all spool entries by outcome: per datatype, per experiment and overall."""
    inputs = InputTables(spark, data_dir)
    reject_reason = F.expr("if(watched, coalesce(reason, nullif(verdict, 'ok')), NULL)")
    files = (
        apply_admission_rules(validate_contents(inputs.entries), inputs.settings)
        .select(
            "file_id",
            "agent_id",
            *_DATATYPE_KEY,
            "size",
            F.concat_ws(":", fate(), reject_reason).alias("outcome"),
        )
        .distinct()
    )
    grouping_sets = [["outcome", *_DATATYPE_KEY[:level]] for level in range(3)]
    level = F.expr("int(2 - grouping(experiment) - grouping(datatype))")
    group_total = F.sum("n_files").over(Window.partitionBy("level", *_DATATYPE_KEY))
    return (
        files.groupingSets(grouping_sets, "outcome", *_DATATYPE_KEY)
        .agg(level.alias("level"), *_file_totals())
        .select(
            "level", *_DATATYPE_KEY, "outcome", "n_files", "n_agents", "total_bytes"
        )
        .withColumn("share", F.col("n_files") / group_total)
    )


def late_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days after their path date files arrive, to determine when a date is complete."""
    inputs = InputTables(spark, data_dir)
    days_late = F.datediff(F.col("arrived_at").cast("date"), "file_date")
    window = Window.partitionBy(*_DATATYPE_KEY)
    cumulative_share = F.sum("n_files").over(window.orderBy("days_late")) / F.sum(
        "n_files"
    ).over(window)
    return (
        apply_admission_rules(inputs.entries, inputs.settings)
        .where("admitted")
        .select(
            "file_id", "agent_id", *_DATATYPE_KEY, "size", days_late.alias("days_late")
        )
        .distinct()
        .groupBy(*_DATATYPE_KEY, "days_late")
        .agg(*_file_totals())
        .withColumn("arrived_share", cumulative_share)
    )


def archive_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure freshness as exact percentiles of the delay from file modification to upload."""
    inputs = InputTables(spark, data_dir)
    delay = micros_between(F.col("modified_at"), F.col("closed_at"))
    is_overdue = delay > (F.col("age_max_s") + UPLOAD_TIMEOUT_S) * 1_000_000
    delays = materialize(
        assign_to_bundles(inputs.files)
        .where("ordinal IS NOT NULL AND modified_at IS NOT NULL")
        .join(inputs.table("agents").select("agent_id", "experiment"), "agent_id")
        .select(*_DATATYPE_KEY, delay.alias("delay"), is_overdue.alias("overdue"))
    )
    percentiles = {"p50_us": 50, "p95_us": 95, "p99_us": 99, "max_us": 100}
    return (
        delays.groupBy(*_DATATYPE_KEY)
        .agg(F.count("*").alias("n_files"), F.count_if("overdue").alias("n_overdue"))
        .join(
            exact_percentiles(delays, _DATATYPE_KEY, "delay", percentiles),
            _DATATYPE_KEY,
        )
        .select(*_DATATYPE_KEY, "n_files", *percentiles, "n_overdue")
    )


def _open_bundle_deltas(assigned: DataFrame) -> DataFrame:
    """Return bundles opened and the net change in open bundles and bytes, per agent and timestamp."""
    return (
        assigned.withColumns(
            {
                "opened": F.expr("int(opens_bundle)"),
                "held": F.expr("nvl(line_bytes, 0)"),
            }
        )
        .selectExpr(
            "agent_id",
            "stack(2, arrived_at, opened, opened, held, closed_at, 0, -opened, -held)"
            " AS (at, opened, bundles, bytes)",
        )
        .groupBy("agent_id", "at")
        .agg(*(F.sum(name).alias(name) for name in ("opened", "bundles", "bytes")))
    )


def _with_running_totals(deltas: DataFrame, *order_by: str) -> DataFrame:
    aggregates = {
        "open_bundles": ("sum", F.col("bundles")),
        "open_bytes": ("sum", F.col("bytes")),
    }
    return (
        build_sequences(materialize(deltas), ["agent_id"], order_by)
        .running(aggregates)
        .rows
    )


def open_bundle_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agent's peak concurrent open bundles and buffered bytes, for memory sizing."""
    totals = _with_running_totals(
        _open_bundle_deltas(assign_to_bundles(InputTables(spark, data_dir).files)), "at"
    )

    def first_peak_time(metric: str) -> Column:
        return F.min_by("at", F.when(F.col(metric) > 0, F.struct(-F.col(metric), "at")))

    return totals.groupBy("agent_id").agg(
        F.sum("opened").alias("n_bundles"),
        F.max("open_bundles").alias("peak_bundles"),
        first_peak_time("open_bundles").alias("peak_bundles_at"),
        F.max("open_bytes").alias("peak_bytes"),
        first_peak_time("open_bytes").alias("peak_bytes_at"),
    )


def restart_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of open bundles and buffered bytes at each agent restart.

    An uploader that buffers open bundles only in memory loses them on restart, and their files wait
    for a rescan. Longer age limits increase this exposure. Bundle assignment ignores restarts, and
    events with the same timestamp as a restart are ordered before it.
    """
    inputs = InputTables(spark, data_dir)
    restarts = (
        filter_relevant_events(inputs.table("watch_events"), inputs.table("agents"))
        .where("op = 'restart'")
        .selectExpr("agent_id", "event_at AS at", "event_id")
        .distinct()
    )
    timeline = union_all(_open_bundle_deltas(assign_to_bundles(inputs.files)), restarts)
    return (
        _with_running_totals(timeline, "at", "event_id")
        .where(F.col("event_id").isNotNull())
        .selectExpr(
            "event_id", "agent_id", "at AS restarted_at", "open_bundles", "open_bytes"
        )
        .fillna(0)
    )
