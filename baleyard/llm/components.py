"""Distributed connected components using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Minima are aggregated
map-side before each shuffle and joins are salted, so high-degree nodes don't cause task skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baleyard.llm.runtime import stored
from baleyard.operators.joins import salted_lookup_join


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in the graph to its ``component_id``, the smallest id in its component.

    ``pairs`` is an edge list with two id columns. The smallest id in each component has no output row.
    """
    edges = _normalize_edges(pairs)
    while True:
        parents = stored(
            edges.groupBy("high").agg(
                F.min("low").alias("parent"), F.count("*").alias("n_lows")
            )
        )
        if (parents.agg(F.max("n_lows")).first()[0] or 0) > 1:
            # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
            with_high_parent = salted_lookup_join(edges, parents, ["high"], ["low"])
            child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
                F.col("low")
            )
            edges = _normalize_edges(with_high_parent.select(child, "parent"))
            parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        elif (
            edges.select(F.col("low").alias("high"))
            .distinct()
            .join(parents, "high")
            .isEmpty()
        ):
            return edges.toDF("doc_id", "component_id")
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        with_low_parent = salted_lookup_join(
            edges,
            parents.select(F.col("high").alias("low"), "parent"),
            ["low"],
            ["high"],
        )
        edges = _normalize_edges(
            with_low_parent.select("high", F.coalesce("parent", "low"))
        )


def _normalize_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.toDF("a", "b").where(F.col("a") != F.col("b"))
    return stored(
        edges.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        ).distinct()
    )
