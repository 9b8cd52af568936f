"""Reports on the size, coverage and history of an archive."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baleyard.functions.common import first_matching_label
from baleyard.operators.catalog import NODE_KEY, size_histogram
from baleyard.operators.joins import lookup_join
from baleyard.operators.lines import line_totals, parse_data_lines
from baleyard.operators.sequences import build_sequences
from baleyard.plans.inputs import InputTables
from baleyard.workspace import materialize

_DATATYPE_KEY = ["experiment", "datatype"]
_BASELINE_DAYS = 7
_MAD_THRESHOLD = 3


def bundle_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cumulative histogram of compressed object sizes per datatype.

    Indexes are treated as a separate datatype.
    """
    return size_histogram(InputTables(spark, data_dir).objects)


def archive_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up object, line and byte counts and compression ratio by experiment, datatype and date."""
    inputs = InputTables(spark, data_dir)
    rollup_columns = [*_DATATYPE_KEY, "file_date"]
    aggregations = {
        "n_objects": F.count("*"),
        "n_lines": F.expr("sum(nvl(n_lines, 0))"),
        "n_nodes": F.count_distinct("machine", "site"),
        "text_bytes": F.expr("sum(nvl(line_bytes + n_lines - 1, 0))"),
        "stored_bytes": F.sum("stored_bytes"),
    }
    level = len(rollup_columns) - F.bit_count(F.grouping_id())
    return (
        inputs.data_objects.join(
            line_totals(inputs.table("archive_lines")), "object_id", "left"
        )
        .rollup(*rollup_columns)
        .agg(
            level.alias("level"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .select("level", *rollup_columns, *aggregations)
        .withColumn("compression", F.try_divide("text_bytes", "stored_bytes"))
    )


def archive_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges for which a node uploaded no bundles of a datatype.

    ``n_other_objects`` counts other nodes' objects in the gap, so 0 indicates a fleet-wide gap.
    It is computed as the difference between the running totals at the gap's boundaries. Each
    window partition contains only one row per date.
    """
    table_key = ["bucket", *_DATATYPE_KEY]
    series_key = [*table_key, "machine", "site"]
    node_counts = materialize(
        InputTables(spark, data_dir)
        .data_objects.groupBy(*series_key, "file_date")
        .count()
    )
    running_total = F.sum("count").over(
        Window.partitionBy(*table_key).orderBy("file_date")
    )
    fleet_counts = (
        node_counts.groupBy(*table_key, "file_date")
        .agg(F.sum("count").alias("count"))
        .withColumn("through", running_total)
    )
    date_window = Window.partitionBy(*series_key).orderBy("file_date")
    previous_date = F.lag("file_date").over(date_window)
    gap_object_count = (
        F.col("through") - F.col("count") - F.lag("through").over(date_window)
    )
    return (
        node_counts.drop("count")
        .join(fleet_counts, [*table_key, "file_date"])
        .select(
            *series_key,
            F.date_add(previous_date, 1).alias("gap_start"),
            F.date_sub("file_date", 1).alias("gap_end"),
            (F.datediff("file_date", previous_date) - 1).alias("n_days"),
            gap_object_count.alias("n_other_objects"),
        )
        .where("n_days > 0")
    )


def archiver_version_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which uploader build each node ran and when. ``returned`` flags a rollback."""
    inputs = InputTables(spark, data_dir)
    sort_columns = ["opened_at", "object_id"]
    builds = (
        parse_data_lines(inputs.lines.rows)
        .where("readable")
        .groupBy("object_id")
        .agg(F.min_by(F.struct("version", "git_commit"), "line_no").alias("build"))
        .join(inputs.data_objects, "object_id")
        .select(*NODE_KEY, *sort_columns, "build")
    )
    build_changed = (~F.col("previous.build").eqNullSafe(F.col("build"))).cast("long")
    with_period_no = (
        build_sequences(materialize(builds), NODE_KEY, sort_columns)
        .running({"previous": ("max", F.struct(*sort_columns, "build"))}, own_row=False)
        .running({"period_no": ("sum", build_changed)})
    )
    periods = materialize(
        with_period_no.rows.groupBy(*NODE_KEY, "period_no", "build").agg(
            F.min("opened_at").alias("first_opened_at"),
            F.max("opened_at").alias("last_opened_at"),
            F.count("*").alias("n_objects"),
        )
    )
    first_periods = periods.groupBy(*NODE_KEY, "build").agg(
        F.min("period_no").alias("debut")
    )
    return lookup_join(periods, first_periods, [*NODE_KEY, "build"]).selectExpr(
        *NODE_KEY,
        "period_no",
        "build.*",
        "first_opened_at",
        "last_opened_at",
        "n_objects",
        "period_no > debut AS returned",
    )


def archive_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dates whose line count is an outlier relative to the previous seven days.

    An outlier differs from their median by more than three times their median absolute
    deviation (``spread``).
    """
    inputs = InputTables(spark, data_dir)
    readable_lines = parse_data_lines(inputs.lines.rows).where("readable")
    date_window = Window.partitionBy(*_DATATYPE_KEY).orderBy("file_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("file_date").over(date_window), 1), "file_date"
    )
    daily_counts = (
        readable_lines.groupBy("object_id")
        .count()
        .join(inputs.data_objects, "object_id")
        .groupBy(*_DATATYPE_KEY, "file_date")
        .agg(F.sum("count").alias("count"))
        .withColumn("dates", F.sequence("file_date", fill_end_date))
        .select(
            *_DATATYPE_KEY,
            "count",
            F.posexplode("dates").alias("quiet_for", "file_date"),
        )
        .selectExpr(
            *_DATATYPE_KEY, "file_date", "if(quiet_for = 0, count, 0) AS n_lines"
        )
    )

    def median(values: Column) -> Column:
        return F.when(
            F.size(values) == _BASELINE_DAYS, F.sort_array(values)[_BASELINE_DAYS // 2]
        )

    baseline = F.col("baseline")
    tolerance = _MAD_THRESHOLD * F.col("spread")
    signal_conditions = {
        "unknown": baseline.isNull(),
        "low": F.col("n_lines") < baseline - tolerance,
        "high": F.col("n_lines") > baseline + tolerance,
    }
    return (
        daily_counts.withColumn(
            "past",
            F.collect_list("n_lines").over(
                date_window.rowsBetween(-_BASELINE_DAYS, -1)
            ),
        )
        .withColumn("baseline", median(F.col("past")))
        .withColumn(
            "spread", median(F.transform("past", lambda count: F.abs(count - baseline)))
        )
        .withColumn("signal", first_matching_label(signal_conditions, "normal"))
        .drop("past")
    )
