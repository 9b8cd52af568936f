"""Typed views of archived measurements, and analyses on top of them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baleyard.operators.graph import find_nearest_sources
from baleyard.operators.joins import lookup_join
from baleyard.operators.lines import LINE_KEY
from baleyard.operators.measurements import MEASUREMENT_KEY, annotate_measurements
from baleyard.operators.sequences import exact_percentiles
from baleyard.operators.typed_views import route_links, with_rate, with_rtt
from baleyard.plans.inputs import InputTables
from baleyard.workspace import materialize

# Placeholder address for a hop that did not respond.
_UNRESPONSIVE_HOP = "*"


def typed_rtt_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per archived latency measurement, with its samples as structs."""
    lines = InputTables(spark, data_dir).readable_lines("rtt1")
    return with_rtt(lines.select(*LINE_KEY, "file_date", "payload")).drop("payload")


def typed_rate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per archived speed test, with nested structs flattened."""
    lines = InputTables(spark, data_dir).readable_lines("rate1")
    return with_rate(lines.select(*LINE_KEY, "payload")).drop("payload")


def typed_route_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per link observed in an archived route trace."""
    return route_links(InputTables(spark, data_dir).readable_lines("route1"))


def annotated_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join latency measurements to their annotations by file name."""
    return annotate_measurements(
        InputTables(spark, data_dir).readable_lines("rtt1", "annot1")
    )


def daily_rtt_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate latency by date and country, with exact percentiles of each measurement's minimum RTT."""
    keys = ["file_date", "country"]
    measurements = materialize(
        annotated_measurements(spark, data_dir).select(*keys, "client", "min_rtt")
    )
    totals = measurements.groupBy(*keys).agg(
        F.count("*").alias("n_measurements"),
        F.count_distinct("client").alias("n_clients"),
        F.count("min_rtt").alias("n_timed"),
        F.avg("min_rtt").alias("mean_rtt"),
    )
    return lookup_join(
        totals,
        exact_percentiles(
            measurements, keys, "min_rtt", {"p50_rtt": 50, "p95_rtt": 95}
        ),
        keys,
    )


def measurement_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measurements by their set of archived datatypes to detect missing sidecar files."""
    daily_key = ["experiment", "file_date"]
    return (
        InputTables(spark, data_dir)
        .readable_lines()
        .groupBy(*MEASUREMENT_KEY)
        .agg(
            F.array_join(F.sort_array(F.collect_set("datatype")), ",").alias(
                "datatypes"
            )
        )
        .groupBy(*daily_key, "datatypes")
        .agg(
            F.count("*").alias("n_measurements"),
            F.count_distinct("machine", "site").alias("n_nodes"),
        )
        .withColumn(
            "share",
            F.col("n_measurements")
            / F.sum("n_measurements").over(Window.partitionBy(*daily_key)),
        )
    )


def route_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a graph from all route traces and find each address's nearest measurement server."""
    # Encode each server as an edge with a null near end, so one scan yields both links and servers.
    edges = typed_route_links(spark, data_dir).selectExpr(
        "stack(2, false, near_addr, far_addr, true, NULL, source) AS (is_server, near, far)"
    )
    near, far = F.col("near"), F.col("far")
    is_responsive = (far != _UNRESPONSIVE_HOP) & (
        F.col("is_server") | (near != _UNRESPONSIVE_HOP)
    )
    graph = materialize(edges.where(is_responsive).distinct())
    servers = graph.where("is_server").select(far.alias("address"))
    distances = find_nearest_sources(graph.where("NOT is_server"), servers)
    return distances.withColumnRenamed("source", "nearest_server")
