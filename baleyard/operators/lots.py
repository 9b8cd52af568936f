"""Partition payloads by output bundle with a single shuffle.

A payload's bundle is known only after packing, and looking it up would need an extra shuffle. Instead,
payloads and packed files are co-partitioned by ``lot``, a key each side can compute independently: a date
folder or, within a large folder, an arrival range that starts at a bundle boundary. Only the range boundaries
are broadcast, and there is at most one per ``TARGET_PARTITION_BYTES`` of the archive.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baleyard.functions.paths import clean_path, directory_prefix
from baleyard.operators.admission import strip_trailing_newline
from baleyard.operators.sequences import build_sequences
from baleyard.session import io_task_count
from baleyard.workspace import materialize

TARGET_PARTITION_BYTES = 32 * 2**20

# Lets Spark join on lot and file without another shuffle. It does not affect the results.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_PARTITIONS_PER_TASK = 4
_RANGE_SEARCH_FANOUT = 32


def partition_by_bundle(
    assigned: DataFrame, named: DataFrame, entries: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Join ``raw`` payloads to the ``named`` files, keeping each bundle in a single partition.

    ``named`` is derived from the materialized ``assigned`` files. ``entries`` must have the same values
    as those files in ``order_by``, the sort columns used for packing.
    """
    copied_bytes = F.col("n_copies") * F.col("line_bytes")
    n_bytes, max_copied_bytes = (
        assigned.agg(F.sum("line_bytes"), F.max(copied_bytes)).fillna(0).first()
    )
    join_inputs = [
        df.withColumns({"folder": _folder(), "range_no": F.lit(0)})
        for df in (entries, named)
    ]
    if n_bytes > TARGET_PARTITION_BYTES:
        boundaries = _compute_range_boundaries(assigned, order_by)
        n_boundaries = boundaries.agg(F.max("start_no")).first()[0] or 0
        join_inputs = [
            _assign_ranges(df, boundaries, n_boundaries, order_by) for df in join_inputs
        ]
    payloads, files = (
        df.withColumn("lot", F.xxhash64("folder", "range_no")) for df in join_inputs
    )
    if max_copied_bytes > TARGET_PARTITION_BYTES:
        # Duplicates of one row could overload a task. At most one such row exists per TARGET_PARTITION_BYTES of input.
        hot_files = assigned.where(copied_bytes > TARGET_PARTITION_BYTES).selectExpr(
            "file_id AS flood_id", "copy_id AS chosen_id"
        )
        payloads = payloads.join(
            F.broadcast(hot_files),
            F.expr("file_id = flood_id AND copy_id != chosen_id"),
            "left_anti",
        )

    n_tasks = max(
        io_task_count(assigned.sparkSession),
        math.ceil(n_bytes / TARGET_PARTITION_BYTES / _PARTITIONS_PER_TASK),
    )
    join_keys = ["lot", "file_id", "copy_id"]
    payloads = payloads.select(
        *join_keys, strip_trailing_newline(F.col("content")).alias("raw")
    ).repartition(n_tasks, "lot")
    joined = payloads.join(
        files.repartition(n_tasks, "lot").hint("shuffle_hash"), join_keys, "right"
    )
    # Spark skips this shuffle when the join output is already partitioned by lot.
    return joined.repartition(n_tasks, "lot")


def _folder() -> Column:
    return F.xxhash64(
        "agent_id", "datatype", directory_prefix(clean_path(F.col("path")))
    )


def _compute_range_boundaries(
    assigned: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return each folder's range boundaries, numbered from 1.

    A boundary is the start of a bundle that takes the folder's cumulative size past a multiple of
    ``TARGET_PARTITION_BYTES``.
    """
    bundles = assigned.groupBy(_folder().alias("folder"), "bundle_no").agg(
        F.min(F.struct(*order_by)).alias("start"), F.sum("line_bytes").alias("n_bytes")
    )
    by_folder = build_sequences(materialize(bundles), ["folder"], ["bundle_no"])
    totals = by_folder.running({"total": ("sum", F.col("n_bytes"))})
    boundary_bundles = totals.rows.where(
        f"total div {TARGET_PARTITION_BYTES} > (total - n_bytes) div {TARGET_PARTITION_BYTES}"
    )
    boundaries = build_sequences(
        materialize(boundary_bundles.select("folder", "bundle_no", "start")),
        ["folder"],
        ["bundle_no"],
    )
    return materialize(boundaries.running({"start_no": ("sum", F.lit(1))}).rows)


def _assign_ranges(
    rows: DataFrame, boundaries: DataFrame, n_boundaries: int, order_by: Sequence[str]
) -> DataFrame:
    """Set ``range_no`` to the number of boundaries at or before each row, using a multiway tree search."""
    strides = [
        _RANGE_SEARCH_FANOUT**level for level in range(n_boundaries.bit_length())
    ]
    for stride in reversed([stride for stride in strides if stride <= n_boundaries]):
        offset_in_node = F.col("start_no") % (stride * _RANGE_SEARCH_FANOUT)
        nodes = (
            boundaries.where((F.col("start_no") % stride == 0) & (offset_in_node > 0))
            .groupBy("folder", (F.col("start_no") - offset_in_node).alias("range_no"))
            .agg(F.collect_list("start").alias("starts"))
        )
        child_index = F.array_size(
            F.filter("starts", lambda start: start <= F.struct(*order_by))
        )
        range_no = F.col("range_no") + stride * F.coalesce(child_index, F.lit(0))
        joined = rows.join(F.broadcast(nodes), ["folder", "range_no"], "left")
        rows = joined.withColumn("range_no", range_no).drop("starts")
    return rows
