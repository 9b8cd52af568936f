"""Shortest-path distances in a directed graph."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from baleyard.operators.joins import HotKeySalter
from baleyard.session import io_task_count
from baleyard.workspace import scratch_folder


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from all ``sources`` (``address``) over materialized ``edges``.

    Edges point from ``near`` to ``far``. Returns each reachable ``address``, its distance in ``hops``
    and the smallest ``source`` at that distance. Each level is written to Parquet exactly once,
    so query plans stay short and a lost executor costs at most one level. The edges are shuffled once,
    with high-degree nodes salted to avoid skew, and each frontier is joined against them.
    """
    spark = edges.sparkSession
    salter = HotKeySalter(edges, ["near"])
    salted_edges = salter.deal(edges.select("near", "far"), ["far"]).repartition(
        io_task_count(spark), *salter.keys
    )
    scratch_dir = scratch_folder(spark)
    level_paths = []
    next_frontier = sources.select(
        "address", F.lit(0).alias("hops"), F.col("address").alias("source")
    )
    reader = spark.read.schema(next_frontier.schema).option("recursiveFileLookup", True)
    cached_edges = salted_edges.sortWithinPartitions(*salter.keys).persist()
    try:
        while True:
            observation = Observation()
            level_paths.append(f"{scratch_dir}/{len(level_paths)}")
            next_frontier.observe(
                observation, F.count("*").alias("rows")
            ).write.parquet(level_paths[-1])
            frontier, visited = reader.parquet(level_paths[-1]), reader.parquet(
                scratch_dir
            )
            if not observation.get["rows"]:
                return visited
            replicated_frontier = salter.copy(
                frontier.withColumnRenamed("address", "near")
            )
            next_frontier = (
                cached_edges.join(replicated_frontier, salter.keys)
                .groupBy(F.col("far").alias("address"))
                .agg((F.min("hops") + 1).alias("hops"), F.min("source").alias("source"))
                .join(visited, "address", "left_anti")
            )
    finally:
        cached_edges.unpersist()
