"""Full and incremental loads of archived lines into tables."""

from functools import cache, partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from baleyard.functions.common import first_matching_label
from baleyard.functions.envelope import ARCHIVER_COLUMNS
from baleyard.functions.json_values import PARSED, REFUSED
from baleyard.functions.names import TABLE_SUFFIX
from baleyard.functions.times import micros_between, seconds
from baleyard.operators.gate import (
    TABLE_KEY,
    filter_gate_candidates,
    parse_published_schemas,
    plan_schema_changes,
)
from baleyard.operators.joins import union_all
from baleyard.operators.lines import LINE_KEY, parse_data_lines, unreadable_lines
from baleyard.operators.measurements import (
    MEASUREMENT_FILE_KEY,
    UPLOAD_ORDER,
    merge_measurements,
)
from baleyard.operators.payloads import with_schema_id, with_violations
from baleyard.operators.registry import (
    initial_registry,
    latest_publications,
    replay_launches,
    upsert_publications,
)
from baleyard.operators.sequences import slice_rows
from baleyard.operators.typed_tables import to_spark_schema, typed_columns
from baleyard.plans.inputs import InputTables
from baleyard.session import run_concurrently, session_settings
from baleyard.sinks.tables import DatedTable, LogTable, SnapshotTable
from baleyard.storage import escape_path
from baleyard.workspace import materialize, output_folder

_TABLE_DATE_KEY = ["bucket", "experiment", "datatype", "file_date"]
_LOAD_OUTCOMES = ("unreadable", "held", "rejected", "loaded")


def typed_table(
    spark: SparkSession, out_dir: str, bucket: str, table_object: str
) -> DatedTable:
    """Return the table that ``load_bundles_to_tables`` writes for a published schema.

    If the schema has field names that differ only in case, reading requires ``spark.sql.caseSensitive``.
    """
    table_path = escape_path(f"{bucket}/{table_object.removesuffix(TABLE_SUFFIX)}")
    return DatedTable(spark, f"{out_dir}/tables/{table_path}", "date")


def _classify_lines(lines: DataFrame, published_schemas: DataFrame) -> DataFrame:
    """Label each data line with its load outcome (``fate``) and stage it, partitioned by ``target`` schema.

    Loaded lines carry the parsed payload; the others retain their raw text and failure reasons.
    """
    outcome_conditions = {
        "unreadable": ~F.col("readable"),
        "held": F.col("schema_id").isNull(),
        "rejected": F.size("violations") > 0,
    }
    is_loaded = F.col("fate") == "loaded"
    reasons = F.transform(
        "violations", lambda v: F.concat_ws(" ", v.violation, v.field_path)
    )
    validated = with_violations(
        with_schema_id(lines, published_schemas), published_schemas
    )
    staged = validated.withColumn(
        "fate", first_matching_label(outcome_conditions, "loaded")
    ).select(
        *LINE_KEY,
        *TABLE_KEY,
        *ARCHIVER_COLUMNS.values(),
        "schema_id",
        "file_date",
        "fate",
        F.when(F.col("fate") == "rejected", F.sort_array(reasons)).alias("violations"),
        *(F.when(is_loaded, F.col(name)).alias(name) for name in PARSED),
        F.when(~is_loaded, F.col("line")).alias("line"),
        F.when(is_loaded, F.col("schema_id")).alias("target"),
    )
    return materialize(staged.hint("rebalance", "target"), partition_by=["target"])


def _select_quarantined_lines(lines: DataFrame) -> DataFrame:
    columns = [
        *LINE_KEY,
        *TABLE_KEY,
        "file_date",
        "line",
        "fate AS reason",
        "violations",
    ]
    return lines.where(F.col("target").isNull()).selectExpr(*columns)


def _count_outcomes(lines: DataFrame) -> DataFrame:
    count_exprs = (
        F.count_if(F.col("fate") == outcome).alias(f"n_{outcome}")
        for outcome in _LOAD_OUTCOMES
    )
    grouped = lines.groupBy(*TABLE_KEY, "schema_id", "file_date")
    return materialize(grouped.agg(*count_exprs, F.count(REFUSED).alias("n_refused")))


def _write_typed_tables(
    lines: DataFrame,
    counts: DataFrame,
    published_schemas: DataFrame,
    out_dir: str,
    batch_id: int | None = None,
) -> dict[int, DatedTable]:
    """Write loaded lines to their typed tables and return the tables by schema ID.

    Each table has its own schema and so needs its own query plan. The registry size bounds the number
    of plans. Date partitions are overwritten by default. With a ``batch_id``, the lines are appended
    idempotently instead.
    """
    spark = lines.sparkSession
    affected_date = F.when(
        (F.col("n_loaded") > 0) | F.lit(batch_id is None),
        F.col("file_date").cast("string"),
    )
    load_specs = counts.groupBy("schema_id").agg(
        F.collect_set(affected_date).alias("dates"),
        (F.sum("n_loaded") <= slice_rows(spark)).alias("is_small"),
        (F.sum("n_refused") > 0).alias("any_refused"),
    )
    cached_typed_columns = cache(typed_columns)

    def write_table(spec: Row) -> tuple[int, DatedTable]:
        table = typed_table(spark, out_dir, spec.bucket, spec.table_object)
        columns = cached_typed_columns(to_spark_schema(spec.columns), spec.any_refused)
        rows = lines.where(f"target = {spec.schema_id}").select(*columns)
        if batch_id is None:
            table.replace_dates(rows, spec.dates, spec.is_small)
        elif table.label() != batch_id:
            table.replace_dates(
                union_all(rows, table.read(spec.dates, rows.schema)), label=batch_id
            )
        return spec.schema_id, table

    write_tasks = [
        partial(write_table, spec)
        for spec in published_schemas.join(load_specs, "schema_id").collect()
    ]
    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        return dict(run_concurrently(spark, write_tasks))


def load_lines(
    lines: DataFrame, published_schemas: DataFrame, out_dir: str
) -> DataFrame:
    """Write parsed data lines to their typed tables or to quarantine, and return counts by outcome."""
    spark = lines.sparkSession
    lines = _classify_lines(lines, published_schemas)
    LogTable(spark, f"{out_dir}/quarantine").append_new(
        _select_quarantined_lines(lines), [*LINE_KEY, "reason"]
    )
    counts = _count_outcomes(lines)
    written_counts = DatedTable.count_all(
        spark, _write_typed_tables(lines, counts, published_schemas, out_dir)
    )
    return (
        counts.drop("n_loaded")
        .join(
            written_counts.toDF("schema_id", "file_date", "n_loaded"),
            ["schema_id", "file_date"],
            "left",
        )
        .fillna({"n_loaded": 0})
        .select(
            *TABLE_KEY, "file_date", *(f"n_{outcome}" for outcome in _LOAD_OUTCOMES)
        )
    )


def load_bundles_to_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all data bundles into typed, date-partitioned tables, one per published schema.

    Column types and comments come only from the schemas. Lines that are unreadable, have no usable
    schema (``held``) or violate it (``rejected``) go to the ``quarantine`` table. Every date partition
    in the input is overwritten, so reruns are idempotent. Returns the counts per table and date.
    """
    inputs = InputTables(spark, data_dir)
    out_dir = output_folder(spark, out_dir, "load_bundles_to_tables")
    return load_lines(inputs.data_lines(), inputs.published, out_dir)


def evolve_tables(
    tables: DataFrame, old_schemas: DataFrame, new_schemas: DataFrame, out_dir: str
) -> DataFrame:
    """Evolve the loaded ``tables`` from ``old_schemas`` to ``new_schemas``.

    For a ``created`` or ``widened`` table, a single commit applies the new schema and adds the quarantined
    lines that now pass validation. Only those lines' date partitions are rewritten; other rows read as
    null in new columns. A ``blocked`` table is left unchanged, with the reasons recorded in the
    ``blocking_fields`` table. The quarantine is updated last, so an interrupted run can be retried
    without creating duplicates.
    """
    spark = tables.sparkSession
    quarantine = LogTable(tables.sparkSession, f"{out_dir}/quarantine")
    changes = materialize(
        plan_schema_changes(tables, old_schemas, new_schemas).withColumn(
            "table_id", F.xxhash64(*TABLE_KEY)
        )
    )
    blocking_fields = changes.where("action = 'blocked'").select(
        *TABLE_KEY, F.inline("lost_fields")
    )
    SnapshotTable(spark, f"{out_dir}/blocking_fields").replace(blocking_fields)

    tables_to_evolve = changes.where("action IN ('created', 'widened')").select(
        *TABLE_KEY, F.lit(True).alias("evolves")
    )
    quarantined = quarantine.read().join(tables_to_evolve, TABLE_KEY, "left")
    is_retryable = F.expr("evolves IS TRUE AND reason != 'unreadable'")
    retry_lines = (
        quarantined.where(is_retryable)
        .select(*LINE_KEY, *TABLE_KEY, "file_date", "line")
        .distinct()
    )
    lines = _classify_lines(parse_data_lines(retry_lines), new_schemas)
    counts = _count_outcomes(lines)
    target_schemas = materialize(
        new_schemas.join(tables_to_evolve, TABLE_KEY, "left_semi")
    )
    _write_typed_tables(
        lines,
        union_all(counts, target_schemas.select("schema_id")),
        target_schemas,
        out_dir,
        quarantine.next_commit(),
    )
    remaining = quarantine.rewrite(
        _select_quarantined_lines(lines).unionByName(
            quarantined.where(~is_retryable).drop("evolves")
        )
    )

    table_keys = changes.select("table_id", *TABLE_KEY).collect()
    row_counts = DatedTable.count_all(
        spark, {row[0]: typed_table(spark, out_dir, *row[1:]) for row in table_keys}
    )
    return (
        changes.join(
            counts.groupBy(*TABLE_KEY).agg(F.sum("n_loaded").alias("n_released")),
            TABLE_KEY,
            "left",
        )
        .join(
            row_counts.groupBy("table_id").agg(F.sum("count").alias("n_loaded")),
            "table_id",
            "left",
        )
        .join(
            remaining.groupBy(*TABLE_KEY).agg(F.count("*").alias("n_quarantined")),
            TABLE_KEY,
            "left",
        )
        .select(
            *TABLE_KEY, "action", "n_added", "n_released", "n_loaded", "n_quarantined"
        )
        .fillna(0)
    )


def evolve_loaded_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evolve loaded tables to the schemas published by the launches and reprocess quarantined lines.

    The first run in ``out_dir`` loads the archive using the old schemas. Returns one row per table.
    """
    inputs = InputTables(spark, data_dir)
    out_dir = output_folder(spark, out_dir, "evolve_loaded_tables")
    initial_load = SnapshotTable(spark, f"{out_dir}/first_load")
    load_counts = initial_load.read() or initial_load.replace(
        load_lines(inputs.data_lines(), inputs.published, out_dir)
    )
    registry = initial_registry(inputs.table("table_schemas"))
    launch_results = replay_launches(
        filter_gate_candidates(inputs.launches), inputs.schemas, registry
    )
    updated_registry = upsert_publications(
        registry, latest_publications(launch_results, inputs.schemas)
    )
    new_schemas = materialize(
        parse_published_schemas(
            updated_registry.withColumn("schema_id", F.xxhash64(*TABLE_KEY, "body"))
        ).drop("body")
    )
    return evolve_tables(
        load_counts.select(*TABLE_KEY).distinct(),
        inputs.published,
        new_schemas,
        out_dir,
    )


def upsert_measurements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, increments: int = 3
) -> DataFrame:
    """Upsert the latest record for each measurement into the date-partitioned ``measurements`` table.

    The archive is merged in ``increments`` equal intervals of upload time, each committed separately.
    Unreadable lines go to the ``quarantine`` table. Returns the ``measurements`` table.
    """
    inputs = InputTables(spark, data_dir)
    out_dir = output_folder(spark, out_dir, "upsert_measurements")
    listing = inputs.table("archive_objects")
    start_time, end_time = (
        listing.agg(agg_fn("created_at")).scalar() for agg_fn in (F.min, F.max)
    )
    elapsed_fraction = micros_between(start_time, F.col("created_at")) / (
        micros_between(start_time, end_time) + 1
    )
    lines = materialize(
        inputs.data_lines().select(
            *MEASUREMENT_FILE_KEY,
            *UPLOAD_ORDER,
            "name",
            "raw",
            "readable",
            F.expr("if(readable, NULL, line)").alias("line"),
            F.least(
                F.floor(elapsed_fraction * increments), F.lit(increments - 1)
            ).alias("increment"),
        ),
        partition_by=["increment"],
    )
    LogTable(spark, f"{out_dir}/quarantine").append_new(
        unreadable_lines(lines), LINE_KEY
    )
    table = DatedTable(spark, f"{out_dir}/measurements")
    for increment in range(increments):
        merge_measurements(table, lines.where(f"readable AND increment = {increment}"))
    return table.read()


def _reload_stale_partitions(
    inputs: InputTables, is_eligible: Column, table: DatedTable, load_log: LogTable
) -> DataFrame:
    """Reload each table and date that has an eligible data object not yet recorded in ``load_log``."""
    objects = inputs.data_objects.select(
        "object_id", *_TABLE_DATE_KEY, is_eligible.alias("is_new")
    )
    if (loaded_objects := load_log.read()) is None:
        objects = objects.where("is_new")
    else:
        objects = materialize(
            objects.join(
                loaded_objects.withColumn("known", F.lit(True)), "object_id", "left"
            )
            .where("is_new OR known")
            .selectExpr("object_id", *_TABLE_DATE_KEY, "known IS NULL AS is_new")
        )
    stale_partitions = materialize(
        objects.where("is_new")
        .groupBy(*_TABLE_DATE_KEY)
        .agg(F.count("*").alias("n_new_objects"))
    )
    dates = table.dates_in(stale_partitions)
    objects_to_reload = objects.join(stale_partitions, _TABLE_DATE_KEY, "left_semi")
    reloaded = (
        parse_data_lines(inputs.lines.of(objects_to_reload))
        .where("readable")
        .select(
            *_TABLE_DATE_KEY, *LINE_KEY, "line_date", *ARCHIVER_COLUMNS.values(), "raw"
        )
    )
    existing = table.read(dates) if table.commits() else reloaded.limit(0)
    table.replace_dates(
        reloaded.unionByName(
            existing.join(stale_partitions, _TABLE_DATE_KEY, "left_anti")
        ),
        dates,
    )
    load_log.append(objects.where("is_new").select("object_id"))

    for count_column, rows in (("n_before", existing), ("n_after", table.read(dates))):
        counts = rows.groupBy(*_TABLE_DATE_KEY).agg(F.count("*").alias(count_column))
        stale_partitions = stale_partitions.join(
            counts, _TABLE_DATE_KEY, "left"
        ).fillna({count_column: 0})
    return stale_partitions


def reload_changed_dates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recent_days: int = 14,
) -> DataFrame:
    """Incrementally refresh the ``lines`` table by reloading only date partitions with new bundles.

    Uploads from before the last ``recent_days`` days are loaded first and tracked in the
    ``loaded_objects`` table. Returns the changes caused by the recent uploads. A date is
    flagged ``late`` if it precedes that lookback window.
    """
    inputs = InputTables(spark, data_dir)
    out_dir = output_folder(spark, out_dir, "reload_changed_dates")
    table = DatedTable(spark, f"{out_dir}/lines")
    load_log = LogTable(spark, f"{out_dir}/loaded_objects")
    max_created_at = (
        inputs.table("archive_objects")
        .agg(F.max("created_at").cast("string"))
        .first()[0]
    )
    cutoff = F.lit(max_created_at).cast("timestamp_ntz") - seconds(recent_days * 86400)
    _reload_stale_partitions(inputs, F.col("created_at") < cutoff, table, load_log)
    reload_counts = _reload_stale_partitions(inputs, F.lit(True), table, load_log)
    return reload_counts.withColumn("late", F.col("file_date") < cutoff.cast("date"))
