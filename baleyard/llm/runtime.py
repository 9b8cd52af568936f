"""Shared utilities for corpus operators: session settings, scratch tables and input columns."""

from collections.abc import Callable
from functools import wraps
from typing import Concatenate, NamedTuple, ParamSpec

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from baleyard.operators.bloom import split_by_prefilter
from baleyard.operators.joins import can_broadcast
from baleyard.session import session_settings, ship_library
from baleyard.workspace import materialize, scratch_folder, scratch_scope

P = ParamSpec("P")

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def prepare(spark: SparkSession) -> None:
    """Ship the library to executors, and cap Arrow batches at 4 MiB unless a limit is already set."""
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, "4m")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    prepare(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"))


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a scratch table and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def stores_result(
    operator: Callable[Concatenate[DataFrame, P], DataFrame],
) -> Callable[Concatenate[DataFrame, P], DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate scratch tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = df.sparkSession
        output_path = scratch_folder(spark)
        with scratch_scope(spark):
            result = operator(df, *args, **kwargs)
            with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
                result.write.parquet(output_path)
        return spark.read.schema(result.schema).parquet(output_path)

    return wrapper


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quoted(name: str) -> Column:
    """Return a quoted column reference, so that ``name`` may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


class PrefilteredDocs(NamedTuple):
    """Documents prefiltered for a join with an id table. Apply ``hint`` to the id side of the join."""

    likely: DataFrame
    unlisted: DataFrame | None
    hint: str

    def with_unlisted(self, df: DataFrame) -> DataFrame:
        return df if self.unlisted is None else df.union(self.unlisted)


def prefilter_docs(docs: DataFrame, ids: DataFrame) -> PrefilteredDocs:
    """Prefilter ``docs`` to minimize the text shuffled in a join with the materialized table ``ids``.

    A small id table is broadcast. For a large one, a Bloom filter is broadcast instead, and the rows it
    rejects bypass the join.
    """
    if can_broadcast(ids):
        return PrefilteredDocs(docs, None, "broadcast")
    join_key = unique_column_name(docs, "long_id")
    long_id = F.col("doc_id").cast("long").alias(join_key)
    candidates_df, unmatched_df = split_by_prefilter(
        docs.select("*", long_id), join_key, ids.select(long_id)
    )
    return PrefilteredDocs(
        candidates_df.drop(join_key), unmatched_df.drop(join_key), "merge"
    )


def _join_by_id(docs: PrefilteredDocs, ids: DataFrame, how: str) -> DataFrame:
    join_key = unique_column_name(docs.likely, "listed_id")
    keys_df = ids.select(F.col("doc_id").alias(join_key)).hint(docs.hint)
    return docs.likely.join(keys_df, F.col("doc_id") == F.col(join_key), how)


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in the materialized table ``ids``."""
    return _join_by_id(prefilter_docs(docs, ids), ids, "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or not in the materialized table ``ids``."""
    split = prefilter_docs(docs, ids)
    return split.with_unlisted(_join_by_id(split, ids, "left_anti"))
