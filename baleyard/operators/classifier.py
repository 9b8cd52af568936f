"""Predict a payload's datatype from its top-level JSON keys.

The model is a table of example counts per key set and datatype. A known key set gets its most
frequent datatype. For an unseen set, each known key votes in proportion to its label distribution.
A set with no known keys falls back to the most frequent datatype overall.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baleyard.functions.arrow import apply_arrow_udf
from baleyard.functions.strict_json import loads, storable
from baleyard.operators.joins import lookup_join


def _member_names(payload: str) -> list[str]:
    return list(map(storable, loads(payload)))


def with_member_names(df: DataFrame) -> DataFrame:
    """Add ``members``, the set of top-level keys in each ``payload``, which must be a JSON object.

    Falls back to a Python UDF only for payloads that exceed the limits of Spark's parser.
    """
    fallback_keys = apply_arrow_udf(
        _member_names, F.expr("if(members IS NULL, payload, NULL)"), "array<string>"
    )
    parsed = df.withColumn("members", F.json_object_keys("payload"))
    return parsed.withColumn(
        "members", F.sort_array(F.array_distinct(F.coalesce("members", fallback_keys)))
    )


def train_classifier(examples: DataFrame) -> DataFrame:
    """Count training examples by ``members`` and ``datatype``."""
    label = F.col("datatype").alias("label")
    return examples.groupBy("members", label).agg(F.count("*").alias("weight"))


def _top_label_per_key(votes: DataFrame, keys: list[str], output_col: str) -> DataFrame:
    """Return the label with the highest total weight per key, breaking ties alphabetically."""
    totals = votes.groupBy(*keys, "label").agg(F.sum("weight").alias("weight"))
    return totals.groupBy(*keys).agg(
        F.min_by("label", F.struct(-F.col("weight"), "label")).alias(output_col)
    )


def predict_datatypes(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_datatype`` to materialized rows with ``members``, scoring each key set once."""
    # Scale votes to integer millionths so that totals don't depend on summation order.
    label_share = F.col("weight") / F.sum("weight").over(Window.partitionBy("member"))
    key_votes = (
        model.select(F.explode("members").alias("member"), "label", "weight")
        .groupBy("member", "label")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("weight", F.floor(label_share * 1_000_000))
    )
    known_sets = _top_label_per_key(model, ["members"], "by_set")
    key_sets = df.select("members").distinct().join(known_sets, "members", "left")
    unseen_sets = key_sets.where(F.col("by_set").isNull())
    votes = unseen_sets.withColumn("member", F.explode("members")).join(
        key_votes, "member"
    )
    default_label = _top_label_per_key(model, [], "overall").scalar()
    predictions = key_sets.join(
        _top_label_per_key(votes, ["members"], "by_name"), "members", "left"
    ).select(
        "members",
        F.coalesce("by_set", "by_name", default_label).alias("predicted_datatype"),
    )
    return lookup_join(df, predictions, ["members"])
