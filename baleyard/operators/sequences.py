"""Order-dependent processing of groups that may be too large for one task.

A window function processes each group in a single task. To handle skew, when any group is too
large the rows are first range-partitioned into *slices*: contiguous, size-bounded ranges of a
group. Each slice is processed independently, and only a small summary is carried from one slice
to the next.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from baleyard.functions.arrow import find_equal_runs
from baleyard.operators.joins import lookup_join, union_all
from baleyard.workspace import materialize

SLICE = "slice_no"
TASK = "task_no"
POSITION = "position_in_task"
SLICE_ROWS_SETTING = "spark.baleyard.sliceRows"

Slices = list[tuple[slice, list[dict]]]
SliceStarts = list[tuple[int, dict]]

_MIN_SLICE_ROWS = 50_000
_MAX_SLICE_ROWS = 1_000_000

# Python workers cannot spill to disk, so use a lower slice limit and batch small slices to a target row count.
_MAX_IN_MEMORY_SLICE_ROWS = 250_000
_ROWS_PER_CALL = 25_000

# Running aggregate name -> (aggregate function, function that merges two partial results).
_AGGREGATES = {
    "sum": (F.sum, lambda left, right: F.coalesce(left + right, left, right)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by ``keys``, ordered by ``order`` and labelled with their slice."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    n_tasks: int
    is_cut: bool
    n_rows: int

    def running(
        self, aggregates: Mapping[str, tuple[str, Column]], own_row: bool = True
    ) -> "Sequences":
        """Add running aggregates over each group, across slice boundaries.

        ``aggregates`` maps each output column name to ``sum``, ``min`` or ``max`` and its argument.
        Set ``own_row=False`` to exclude the current row from the window frame.
        """
        slice_key = [*self.keys, SLICE]
        slice_window = Window.partitionBy(*slice_key).orderBy(*self.order)
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, 0 if own_row else -1
        )
        partial_aggs = {
            name: _AGGREGATES[agg_type][0](value)
            for name, (agg_type, value) in aggregates.items()
        }
        if not self.is_cut:
            columns = {
                name: agg.over(running_window) for name, agg in partial_aggs.items()
            }
            return replace(self, rows=self.rows.withColumns(columns))

        group_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        prior_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
        totals = self.rows.groupBy(*slice_key).agg(
            *(agg.alias(name) for name, agg in partial_aggs.items())
        )
        prefix_aggs, columns = {}, {}
        for name, (agg_type, _) in aggregates.items():
            agg_func, merge_func = _AGGREGATES[agg_type]
            prefix_aggs[f"_carried_{name}"] = agg_func(name).over(prior_slices)
            columns[name] = merge_func(
                F.col(f"_carried_{name}"), partial_aggs[name].over(running_window)
            )
        rows = lookup_join(
            self.rows,
            materialize(totals.withColumns(prefix_aggs).drop(*aggregates)),
            slice_key,
        )
        return replace(self, rows=rows.withColumns(columns).drop(*prefix_aggs))

    def map_slices(
        self,
        side_inputs: DataFrame,
        func: Callable[[pa.Table, Slices], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Apply ``func`` to batches of slices, along with each slice's rows from ``side_inputs``.

        ``func`` receives the sorted rows of complete slices and a list of each slice's row range and
        side inputs. Larger datasets increase the number of calls, not the batch size.
        """
        slice_key = [*self.keys, SLICE]
        sort_keys = [(name, "ascending") for name in (*self.keys, *self.order)]
        # Alias the side inputs, since columns shared by both sides of a cogroup are ambiguous to Spark.
        aliases = {name: f"given_{name}" for name in side_inputs.columns}

        def process_cogroup(rows: pa.Table, side_table: pa.Table) -> pa.Table:
            rows = rows.drop_columns("call").combine_chunks().sort_by(sort_keys)
            inputs_by_slice = defaultdict(list)
            for row in (
                side_table.drop_columns("own_call")
                .rename_columns(list(aliases))
                .to_pylist()
            ):
                inputs_by_slice[tuple(row[name] for name in slice_key)].append(row)
            key_columns = [rows[name].combine_chunks() for name in slice_key]
            slices = [
                (
                    run,
                    inputs_by_slice[
                        tuple(column[run.start].as_py() for column in key_columns)
                    ],
                )
                for run in find_equal_runs(key_columns)
            ]
            return func(rows, slices)

        calls_per_task = math.ceil(self.n_rows / self.n_tasks / _ROWS_PER_CALL) or 1
        call_id = self._task() + self.n_tasks * F.pmod(
            F.xxhash64(*self.keys), F.lit(calls_per_task)
        ).cast("int")
        left = self.rows.withColumn("call", call_id).repartitionById(
            self.n_tasks, "call"
        )
        right = side_inputs.withColumn("own_call", call_id).repartitionById(
            self.n_tasks, "own_call"
        )
        cogrouped = left.groupBy("call").cogroup(
            right.withColumnsRenamed(aliases).groupBy("own_call")
        )
        return cogrouped.applyInArrow(process_cogroup, schema)

    def stream_slices(
        self,
        side_inputs: DataFrame,
        columns: Sequence[str],
        func: Callable[
            [Iterator[tuple[pa.RecordBatch, SliceStarts]]], Iterator[pa.RecordBatch]
        ],
        schema: StructType,
    ) -> DataFrame:
        """Like ``map_slices``, but without loading whole slices. ``side_inputs`` has one row per slice.

        Spark sorts each partition, and ``func`` receives the selected ``columns`` batch by batch. Each batch
        comes with the offsets of the slices that start in it and their side inputs, with ``TASK`` added. A
        slice continues until the next one starts.
        """
        slice_key = [*self.keys, SLICE]

        def split_batch(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, SliceStarts]:
            headers = batch["given"]
            header_positions = pc.indices_nonzero(headers.is_valid()).to_pylist()
            start_offsets = [
                position - n_before
                for n_before, position in enumerate(header_positions)
            ]
            rows = batch.drop_columns("given").filter(headers.is_null())
            return rows, list(zip(start_offsets, headers.drop_null().to_pylist()))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return func(map(split_batch, batches))

        slice_header = F.struct(
            *side_inputs.drop(*slice_key).columns, self._task().alias(TASK)
        )
        return (
            union_all(
                self.rows, side_inputs.select(*slice_key, slice_header.alias("given"))
            )
            .repartitionById(self.n_tasks, self._task())
            .sortWithinPartitions(
                *slice_key, F.col("given").isNull(), *map(F.asc_nulls_last, self.order)
            )
            .select(*columns, "given")
            .mapInArrow(process_partition, schema.toNullable())
        )

    def with_marks(
        self, marks: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """As-of join the ``marks`` produced by ``stream_slices`` back onto the rows.

        Each mark has a unique ``TASK`` and ``POSITION``, the zero-based row index within that task. Every row
        gets both columns, the last ``mark`` at or before it, and the running ``aggregates`` over its task,
        including the row itself. Rows that tie in ``order`` may swap positions.
        """
        task_window = Window.partitionBy(TASK).rowsBetween(Window.unboundedPreceding, 0)
        is_data_row = F.col("mark").isNull()
        stream_window = task_window.orderBy(
            ~is_data_row, *self.keys, SLICE, *map(F.asc_nulls_last, self.order)
        )
        running_aggs = {
            name: agg.over(stream_window) for name, agg in aggregates.items()
        }
        position = F.coalesce(
            F.col("mark")[POSITION], F.count("*").over(stream_window) - 1
        )
        last_mark = F.last("mark", ignorenulls=True).over(
            task_window.orderBy(POSITION, "is_row")
        )
        rows = self.rows.withColumn(TASK, self._task())
        return (
            union_all(rows, marks.select(TASK, F.struct("*").alias("mark")))
            .repartitionById(self.n_tasks, TASK)
            .withColumns(running_aggs | {POSITION: position, "is_row": is_data_row})
            .withColumn("mark", last_mark)
            .where("is_row")
            .drop("is_row")
        )

    def _task(self) -> Column:
        return (
            F.col(SLICE)
            if self.is_cut
            else F.pmod(F.hash(*self.keys), F.lit(self.n_tasks))
        )


def slice_rows(spark: SparkSession, n_rows: int = 0, for_python: bool = False) -> int:
    """Return the configured slice size, or else rows per core, clamped to limit task overhead and memory."""
    configured = spark.conf.get(SLICE_ROWS_SETTING, None)
    if configured:
        return int(configured)
    rows_per_core = math.ceil(n_rows / spark.sparkContext.defaultParallelism)
    return min(
        max(rows_per_core, _MIN_SLICE_ROWS),
        _MAX_IN_MEMORY_SLICE_ROWS if for_python else _MAX_SLICE_ROWS,
    )


def build_sequences(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], for_python: bool = False
) -> Sequences:
    """Compute group sizes, and range-partition the rows into slices if any group is too large.

    ``df`` is read several times, so it should be materialized. ``order`` should have few ties,
    since tied rows stay in the same slice. Set ``for_python`` when using ``map_slices``.
    """
    spark = df.sparkSession
    n_rows, max_group_size = (
        df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    n_rows = n_rows or 0
    slice_size = slice_rows(spark, n_rows, for_python)
    n_tasks = max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / slice_size))
    if (max_group_size or 0) <= slice_size:
        return Sequences(
            df.withColumn(SLICE, F.lit(0)),
            keys,
            order,
            n_tasks,
            is_cut=False,
            n_rows=n_rows,
        )
    # Range boundaries are sampled, so materialize the slice numbers to keep them stable across reads.
    partitioned = df.repartitionByRange(n_tasks, *keys, *order)
    sliced = materialize(partitioned.withColumn(SLICE, F.spark_partition_id()))
    return Sequences(sliced, keys, order, n_tasks, is_cut=True, n_rows=n_rows)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's non-null value at rank ``ceil(p * n / 100)`` for each named percentile ``p``."""
    counts = materialize(
        df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    ranked = build_sequences(counts, keys, [value_col]).running(
        {"last_rank": ("sum", F.col("count"))}
    )
    totals = counts.groupBy(*keys).agg(F.sum("count").alias("total"))
    percentile_aggs = [
        F.min(
            F.when(F.col("last_rank") * 100 >= F.col("total") * p, F.col(value_col))
        ).alias(name)
        for name, p in percentiles.items()
    ]
    return lookup_join(ranked.rows, totals, keys).groupBy(*keys).agg(*percentile_aggs)
