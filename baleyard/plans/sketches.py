"""Approximate queries using mergeable sketches built per task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baleyard.functions.json_values import with_json_struct
from baleyard.operators.admission import apply_admission_rules
from baleyard.operators.bloom import build_bloom_filter, key_digest, might_contain
from baleyard.operators.catalog import NODE_KEY
from baleyard.plans.inputs import InputTables
from baleyard.sinks.tables import SnapshotTable
from baleyard.workspace import materialize, output_folder

# 2**14 registers give a standard error of about 0.8% in at most 16 KiB.
_HLL_BITS = 14

# Quantile rank error is at most 1/10,000 of the row count.
_QUANTILE_ACCURACY = 10_000

# With this many counters an estimate exceeds the true count by under 0.05% of all rows.
_TRACKED_CLIENTS = 6000
_FREQUENT_CLIENT_MIN_SHARE = 0.005
_MAX_FREQUENT_CLIENTS = 250
_MERGE_GROUPS = 256


def approx_distinct_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct file counts per datatype, daily and overall, to monitor duplicate uploads.

    Upserts one HyperLogLog sketch per datatype and date into the ``daily_sketches`` table, then
    merges the stored sketches for the overall counts.
    """
    daily_key = ["datatype", "file_date"]
    file_hash = F.xxhash64(*NODE_KEY, "filename")
    daily_sketches = (
        InputTables(spark, data_dir)
        .readable_lines()
        .groupBy(*daily_key)
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg(file_hash, _HLL_BITS).alias("files"),
        )
    )
    out_dir = output_folder(spark, out_dir, "approx_distinct_files")
    stored_sketches = SnapshotTable(spark, f"{out_dir}/daily_sketches").upsert(
        daily_sketches, daily_key
    )
    return stored_sketches.groupingSets([daily_key, ["datatype"]], *daily_key).agg(
        F.sum("n_lines").alias("n_lines"),
        F.hll_sketch_estimate(F.hll_union_agg("files")).alias("approx_files"),
    )


def approx_file_size_quantiles(
    spark: SparkSession, data_dir: str, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of file size per datatype, as a guide for bundle size limits."""
    sizes = F.percentile_approx(
        "size", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    size_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "sizes")
    return (
        InputTables(spark, data_dir)
        .table("spool_files")
        .where("kind = 'file' AND size IS NOT NULL")
        .select("file_id", "datatype", "size")
        .distinct()
        .groupBy("datatype")
        .agg(F.count("*").alias("n_files"), sizes.alias("sizes"))
        .select(
            "datatype",
            "n_files",
            F.explode(size_by_percentile).alias("percentile", "approx_size"),
        )
        .select("datatype", "percentile", "n_files", "approx_size")
    )


def approx_frequent_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients with more than 0.5% of all latency measurements, which distort statistics.

    Frequent-item sketches are merged in two levels, so clients are never shuffled. The last
    merge has a constant key, since Spark cannot combine the zero sketches of an empty input.
    """
    lines = InputTables(spark, data_dir).readable_lines("rtt1")
    return (
        with_json_struct(lines, "value", F.col("payload"), "struct<Client: string>")
        .select(F.col("value.Client").alias("client"))
        .where(F.col("client").isNotNull())
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"approx_top_k_accumulate(client, {_TRACKED_CLIENTS})").alias(
                "sketch"
            ),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.sum("n_rows").alias("n_total"),
            F.expr(f"approx_top_k_combine(sketch, {_TRACKED_CLIENTS})").alias("sketch"),
        )
        .selectExpr(
            "n_total", f"inline(approx_top_k_estimate(sketch, {_MAX_FREQUENT_CLIENTS}))"
        )
        .where(F.col("count") > _FREQUENT_CLIENT_MIN_SHARE * F.col("n_total"))
        .selectExpr("item AS client", "n_total", "count AS approx_count")
    )


def approx_archived_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check whether each admitted file's path may already have been uploaded.

    Uses a Bloom filter over all index entries, stored in the ``archived_filter`` table.
    There are no false negatives for indexed files.
    """
    inputs = InputTables(spark, data_dir)
    indexed_keys = (
        inputs.index_lines()
        .where("readable")
        .select(key_digest([*NODE_KEY, "filename"]))
    )
    out_dir = output_folder(spark, out_dir, "approx_archived_files")
    bloom = SnapshotTable(spark, f"{out_dir}/archived_filter").replace(
        build_bloom_filter(materialize(indexed_keys))
    )
    admitted = apply_admission_rules(inputs.entries, inputs.settings).where("admitted")
    files = admitted.select("file_id", key_digest([*NODE_KEY, "path"])).distinct()
    return might_contain(files, bloom, "maybe_archived").drop("digest")
