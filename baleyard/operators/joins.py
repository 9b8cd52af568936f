"""Skew-resistant joins for data with hot keys."""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baleyard.session import io_task_count

_MOST_BROADCAST_ROWS = 100_000
_MAX_BROADCAST_BYTES = 32 * 2**20

# A key with fewer rows is not worth salting, regardless of the task count.
_MIN_HOT_KEY_ROWS = 500
_SAMPLED_ROWS_PER_TASK = 200
_SALT = "_salt"


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using null-safe equality.

    A plain join shares its partitioning with an aggregation on the same keys before or after
    it, which prevents adaptive query execution from splitting skewed partitions. The null-safe
    comparison gives the join its own shuffle, which can be split.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


class HotKeySalter:
    """Salts join keys that exceed one task's share of the rows in a materialized DataFrame.

    There are fewer hot keys than tasks, so they can be broadcast. Sampling is enough to detect them, since
    they only affect the query plan. The other side of the join must have the same key types.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._key, self._shares = F.xxhash64(*keys), {}
        n_rows = rows.count()
        rows_per_task = max(
            n_rows / io_task_count(rows.sparkSession), _MIN_HOT_KEY_ROWS
        )
        if n_rows > rows_per_task:
            key_counts = (
                rows.sample(_SAMPLED_ROWS_PER_TASK / rows_per_task, seed=0)
                .groupBy(self._key)
                .count()
            )
            hot_keys = key_counts.where(
                F.col("count") > _SAMPLED_ROWS_PER_TASK
            ).collect()
            self._shares = {
                key_hash: math.ceil(count / _SAMPLED_ROWS_PER_TASK)
                for key_hash, count in hot_keys
            }
        self.keys = [*keys, _SALT] if self._shares else list(keys)

    def deal(self, rows: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
        """Assign each row one of its key's salt values by hashing ``salt_columns``."""
        return self._salted(
            rows, lambda n_salts: F.pmod(F.hash(*salt_columns), n_salts)
        )

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return self._salted(
            lookup_df, lambda n_salts: F.explode(F.sequence(F.lit(0), n_salts - 1))
        )

    def _salted(self, df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        if not self._shares:
            return df
        salt_counts = F.from_json(
            F.lit(json.dumps(list(self._shares.items()))), "array<array<bigint>>"
        )
        hot_keys = df.sparkSession.range(1).select(F.explode(salt_counts).alias("_hot"))
        joined = df.join(F.broadcast(hot_keys), self._key == F.col("_hot")[0], "left")
        return joined.withColumn(
            _SALT, salt_fn(F.coalesce(F.col("_hot")[1], F.lit(1)))
        ).drop("_hot")


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run ``lookup_join`` on materialized ``rows``, salting hot keys by a hash of ``salt_columns``."""
    salter = HotKeySalter(rows, keys)
    return lookup_join(
        salter.deal(rows, salt_columns), salter.copy(lookup_df), salter.keys, how
    ).drop(_SALT)


def replicated_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``rows`` to a low-cardinality lookup table, such as a registry, without scanning ``rows`` first.

    The table is broadcast if its measured size is small enough. Otherwise it is replicated enough times that a
    key with a third of all rows does not overload any task, and each partition of ``rows`` joins one
    replica. Null keys never match.
    """
    if (
        _is_broadcast_enabled(lookup_df)
        and _estimate_uncompressed_bytes(lookup_df) <= _MAX_BROADCAST_BYTES
    ):
        return rows.join(F.broadcast(lookup_df), list(keys), "left")
    n_replicas = math.ceil(io_task_count(rows.sparkSession) / 3)
    replicated = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    salted = rows.withColumn(_SALT, F.spark_partition_id() % n_replicas)
    return salted.join(replicated.hint("merge"), [*keys, _SALT], "left").drop(_SALT)


def _is_broadcast_enabled(df: DataFrame) -> bool:
    return not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def _estimate_uncompressed_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def can_broadcast(df: DataFrame) -> bool:
    """Return whether broadcasts are enabled and the row count is within the limit. Assumes narrow rows."""
    return _is_broadcast_enabled(df) and df.count() <= _MOST_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a narrow DataFrame for a join with text data: broadcast if it has few rows, otherwise sort-merge.

    Without a hint, Spark relies on on-disk sizes, which are so low for compressed JSON that it may
    broadcast the text side instead.
    """
    return df.hint("broadcast" if can_broadcast(df) else "merge")


def with_agent(rows: DataFrame, agents: DataFrame) -> DataFrame:
    """Join each row to its agent, dropping rows with an unknown agent.

    Spark broadcasts the agents table once it detects that it is small.
    """
    return lookup_join(rows, agents, ["agent_id"], "inner")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, using map-side partial aggregation."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return rows.groupBy(*keys).agg(latest.alias("_last")).select(*keys, "_last.*")


def union_all(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, skipping ``None`` inputs and filling missing columns with null."""
    result, *rest = (df for df in dfs if df is not None)
    for df in rest:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
