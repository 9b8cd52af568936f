"""Find hashes that occur in more than one document, at a scale of roughly one hash per word.

One row per hash would make the shuffle several times larger than the corpus. Instead, each task
deduplicates map-side in buffers of about half a million hashes, then packs the remaining hashes into
one binary block per group, at about ten bytes per hash. Even a hot hash that occurs in a third of all
documents is therefore shuffled only once per buffer.

Each buffer is split into at most ``fan_out`` blocks, so blocks stay large regardless of the group count.
If there are more groups than that, each additional shuffle partitions by more bits of the hash and
deduplicates again. Every group receives about one buffer's worth of hashes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from baleyard.llm.words import splitmix64, run_starts, chunk_batches
from baleyard.session import io_task_count

_MAX_GROUPS_PER_TASK = 16
_PACKED_GROUP_SCHEMA = pa.schema(
    {"group": pa.int32(), "hashes": pa.binary(), "places": pa.binary()}
)


class Occurrences(NamedTuple):
    """Parallel arrays of hashes, their document ids and caller-defined tags such as positions."""

    hashes: np.ndarray
    doc_ids: np.ndarray
    tags: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Occurrences":
        return Occurrences(*(column[rows] for column in self))


def concat_occurrences(parts: Iterable[Occurrences]) -> Occurrences:
    empty = Occurrences(
        np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    )
    return Occurrences(*map(np.concatenate, zip(empty, *parts)))


def _pack(occurrences: Occurrences) -> tuple[bytes, bytes]:
    """Serialize occurrences. Id and tag deltas are small, so they compress well zigzag-encoded and byte-shuffled."""
    deltas = np.diff(np.concatenate([occurrences.doc_ids, occurrences.tags]), prepend=0)
    zigzag = (deltas << 1) ^ (deltas >> 63)
    places = pa.compress(
        zigzag.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )
    return occurrences.hashes.tobytes(), places


def _unpack_occurrences(hashes: bytes, places: bytes) -> Occurrences:
    byte_planes = np.frombuffer(
        pa.decompress(places, 2 * len(hashes), "zstd"), np.uint8
    ).reshape(8, -1)
    zigzag = byte_planes.T.copy().view(np.uint64).ravel()
    deltas = (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(
        np.int64
    )
    return Occurrences(
        np.frombuffer(hashes, np.uint64), *np.split(np.cumsum(deltas), 2)
    )


@dataclass(frozen=True)
class DuplicateHashSearch:
    """Reports a pair of occurrences for each hash that a document shares with one that has a lower id.

    ``occurrences`` extracts the hashes from a batch of documents. ``report`` converts the later and
    earlier occurrences of a batch of pairs into rows of ``schema``. Which earlier document is reported
    depends on the partitioning, but the lowest id for each duplicate hash is reported at least once.
    """

    occurrences: Callable[[pa.RecordBatch], Occurrences]
    report: Callable[[Occurrences, Occurrences], pa.Table]
    schema: pa.Schema
    group_size: int = 2**19
    fan_out: int = 2**12

    def run(self, texts: DataFrame, n_hashes: int) -> DataFrame:
        """Report duplicates in ``texts``, whose ids must be non-null. ``n_hashes`` estimates the hash count."""
        spark = texts.sparkSession
        min_groups = max(
            n_hashes / self.group_size, spark.sparkContext.defaultParallelism
        )
        n_groups = 2 ** math.ceil(math.log2(min_groups))
        n_tasks = min(
            n_groups, max(io_task_count(spark), n_groups // _MAX_GROUPS_PER_TASK)
        )
        shuffle_schema = from_arrow_schema(self._transit_schema())
        n_buckets = min(self.fan_out, n_groups)
        # Sort so that a retried task produces the same blocks regardless of input row order.
        sorted_df = texts.sortWithinPartitions("doc_id", "text")
        packed_df = sorted_df.mapInArrow(
            self._sender(n_buckets, n_groups), shuffle_schema
        )
        while True:
            groups = packed_df.repartitionById(n_tasks, "group").groupBy("group")
            if n_buckets == n_groups:
                return groups.applyInArrow(
                    lambda table: self._receive(table)[1],
                    from_arrow_schema(self.schema),
                )
            n_buckets = min(n_buckets * self.fan_out, n_groups)
            packed_df = groups.applyInArrow(self._forwarder(n_buckets), shuffle_schema)

    def _transit_schema(self) -> pa.Schema:
        return pa.unify_schemas([_PACKED_GROUP_SCHEMA, self.schema])

    def _loads(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Occurrences]:
        pending, n_pending = [], 0
        for batch in chunk_batches(batches):
            pending.append(self.occurrences(batch))
            n_pending += len(pending[-1].hashes)
            if n_pending >= self.group_size:
                buffer = concat_occurrences(pending)
                pending = []
                n_pending = 0
                yield buffer
        if n_pending:
            yield concat_occurrences(pending)

    def _sender(self, n_buckets: int, n_groups: int) -> Callable:
        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for buffer in self._loads(batches):
                source_group = (
                    int(splitmix64(buffer.doc_ids[:1].view(np.uint64))[0]) % n_groups
                )
                yield from self._address(
                    *self._settle(buffer), source_group, n_buckets
                ).to_batches()

        return map_partition

    def _forwarder(self, n_buckets: int) -> Callable:
        return lambda table: self._address(
            *self._receive(table), table["group"][0].as_py(), n_buckets
        )

    def _settle(self, occurrences: Occurrences) -> tuple[Occurrences, pa.Table]:
        """Return each hash's first occurrence and a report of cross-document duplicates, both in input order."""
        hash_order = np.argsort(occurrences.hashes)
        is_run_start = run_starts(occurrences.hashes[hash_order])
        duplicate_idx = hash_order[~(is_run_start & np.roll(is_run_start, -1))]
        duplicate_idx = duplicate_idx[np.lexsort(occurrences.take(duplicate_idx)[::-1])]
        is_first = run_starts(occurrences.hashes[duplicate_idx])
        first_idx = duplicate_idx[is_first][np.cumsum(is_first) - 1]
        cross_doc = np.flatnonzero(
            occurrences.doc_ids[duplicate_idx] != occurrences.doc_ids[first_idx]
        )
        cross_doc = cross_doc[np.argsort(duplicate_idx[cross_doc])]
        keep_mask = np.ones(len(hash_order), bool)
        keep_mask[duplicate_idx[~is_first]] = False
        report = self.report(
            occurrences.take(duplicate_idx[cross_doc]),
            occurrences.take(first_idx[cross_doc]),
        )
        return occurrences.take(keep_mask), report.cast(self.schema)

    def _receive(self, table: pa.Table) -> tuple[Occurrences, pa.Table]:
        packed_columns = (
            table[name].drop_null().to_pylist() for name in ("hashes", "places")
        )
        deduplicated, report = self._settle(
            concat_occurrences(map(_unpack_occurrences, *packed_columns))
        )
        upstream_report = table.select(self.schema.names).filter(
            pc.is_null(table["hashes"])
        )
        return deduplicated, pa.concat_tables(
            [report, upstream_report.cast(self.schema)]
        )

    def _address(
        self,
        occurrences: Occurrences,
        report: pa.Table,
        source_group: int,
        n_buckets: int,
    ) -> pa.Table:
        """Pack blocks for groups with the same high bits as ``source_group``, which receives the report rows."""
        buckets = (occurrences.hashes % np.uint64(n_buckets)).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        occurrences, buckets = occurrences.take(order), buckets[order]
        starts = np.flatnonzero(run_starts(buckets)).tolist()
        ends = [*starts[1:], len(buckets)]
        target_groups = buckets[starts].astype(np.int32) + (
            source_group - source_group % n_buckets
        )
        packed = [
            _pack(occurrences.take(slice(start, end)))
            for start, end in zip(starts, ends)
        ]
        blocks = pa.table(
            [target_groups, *([block[i] for block in packed] for i in range(2))],
            schema=_PACKED_GROUP_SCHEMA,
        )
        keyed_report = report.append_column(
            "group", pa.array(np.full(len(report), source_group, np.int32))
        )
        combined = pa.concat_tables([blocks, keyed_report], promote_options="default")
        return combined.cast(self._transit_schema()).combine_chunks()
