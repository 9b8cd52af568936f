"""Change the number or capacities of shards while minimizing data movement.

A shard is an ordered list of Parquet files, and a *manifest* lists the files of all shards. A row's
slot is its index within its file plus the number of rows in the shard's preceding files.

A minimum-cost flow determines how many bytes each source shard sends to each target shard. Each transfer
is one block of consecutive rows. A file contained in a single block only needs a new manifest entry; only
files that span a block boundary are rewritten. They are split map-side, so text is never shuffled.

Planning collects only per-shard and per-file metadata to the driver, as any scan does, never row data.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from baleyard.llm.flows import Transfer, plan_transfers
from baleyard.llm.runtime import stored, unique_column_name
from baleyard.operators.joins import broadcast_if_small, union_all
from baleyard.operators.sequences import build_sequences
from baleyard.workspace import new_folder, output_folder, scratch_scope

ROW_OVERHEAD_BYTES = 16

_MANIFEST_SCHEMA = "file string, shard int, first_slot long, n_rows long, n_bytes long"
_GLOB_CHAR_RE = re.compile(r"[\\*?\[\]{}]")


def row_size() -> Column:
    """Return a row's size in bytes: its text length (0 if null) plus a fixed overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )


def _to_escaped_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters so it matches only that file."""
    return _GLOB_CHAR_RE.sub(r"\\\g<0>", unquote(uri))


def _row_location(scan: DataFrame) -> Column:
    metadata = scan.metadataColumn("_metadata")
    return F.struct(
        metadata.file_path.alias("file"), metadata.row_index.alias("row_no")
    )


def _compute_row_sizes(scan: DataFrame) -> DataFrame:
    return scan.select(
        _row_location(scan).alias("place"), row_size().alias("size")
    ).select("place.*", "size")


def _aggregate_by_file(rows: DataFrame, *keys: str) -> DataFrame:
    aggs = (
        F.count("*").alias("n_rows"),
        F.sum("size").alias("n_bytes"),
        F.min("row_no").alias("first_row"),
    )
    return rows.groupBy("file", *keys).agg(*aggs)


@dataclass(frozen=True)
class Shards:
    """A sharded dataset with a ``text`` column. Resharding never modifies or deletes existing files.

    Rows are identified by file and row index, so nulls, ties and duplicates need no special handling:
    every row is in exactly one shard. Texts are never split. Empty input produces an empty manifest.
    """

    manifest: DataFrame
    schema: StructType

    @classmethod
    def of_table(cls, spark: SparkSession, location: str) -> "Shards":
        """Create one shard per file of an unpartitioned Parquet table, largest first."""
        scan = spark.read.parquet(location)
        files = sorted(
            _aggregate_by_file(_compute_row_sizes(scan)).collect(),
            key=lambda row: (-row.n_bytes, row.file),
        )
        entries = [
            row.asDict() | {"shard": shard, "first_slot": 0}
            for shard, row in enumerate(files)
        ]
        manifest = pa.Table.from_pylist(
            entries, to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))
        )
        return cls(spark.createDataFrame(manifest), scan.schema)

    @classmethod
    def of(cls, docs: DataFrame) -> "Shards":
        """Write ``docs`` to the shared directory and create one shard per partition file."""
        location = new_folder(docs.sparkSession, "unsharded")
        docs.write.parquet(location)
        return cls.of_table(docs.sparkSession, location)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Shards":
        """Load the shards that ``reshard`` wrote to ``location``."""
        manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{location}/manifest")
        return cls(manifest, spark.read.parquet(f"{location}/schema").schema)

    def read(self) -> DataFrame:
        """Read all rows and add ``shard`` and ``slot``, overwriting any columns with those names."""
        scan = self._scan(self.manifest)
        location_col = unique_column_name(scan, "place")
        entry_col = unique_column_name(scan, "listed")
        files = broadcast_if_small(self.manifest.select(F.struct("*").alias(entry_col)))
        rows = scan.withColumn(location_col, _row_location(scan)).join(
            files, F.col(location_col).file == F.col(entry_col).file
        )
        slot = F.col(entry_col).first_slot + F.col(location_col).row_no
        return rows.withColumns({"shard": F.col(entry_col).shard, "slot": slot}).drop(
            location_col, entry_col
        )

    def sizes(self) -> dict[int, int]:
        return dict(self.manifest.groupBy("shard").sum("n_bytes").collect())

    def plan(
        self, weights: Sequence[float], zones: Mapping[int, str] | None = None
    ) -> list[Transfer]:
        """Plan the transfers that make the byte size of shard ``i`` proportional to ``weights[i]``."""
        if not any(weights) or min(weights) < 0:
            raise ValueError(
                "some shard needs a positive weight, and none may be negative"
            )
        sizes = self.sizes()
        cum_weights = list(accumulate(map(Fraction, weights), initial=0))
        total = sum(sizes.values())
        capacities = [
            end - start
            for start, end in pairwise(
                total * w // cum_weights[-1] for w in cum_weights
            )
        ]
        return plan_transfers(sizes, capacities, zones)

    def reshard(
        self,
        weights: Sequence[float],
        out_dir: str | None = None,
        zones: Mapping[int, str] | None = None,
    ) -> "Shards":
        """Execute ``plan``, writing the split files to a new ``out_dir``. The manifest is written last.

        Each row is assigned by its middle byte, so a shard deviates from its target size by at most
        half a row per block boundary.
        """
        spark = self.manifest.sparkSession
        location = output_folder(spark, out_dir, "shards")
        with scratch_scope(spark):
            blocks = self._blocks(self.plan(weights, zones))
            is_split = F.col("n_blocks") > 1
            rewritten = self._rewrite(blocks.where(is_split), f"{location}/files")
            # Sort unmoved files first, in their original order, so most rows also keep their slots.
            is_unmoved = F.col("old_shard") == F.col("shard")
            shard_window = Window.partitionBy("shard").orderBy(
                is_unmoved.desc(), "old_shard", "old_slot", "file"
            )
            first_slot = F.sum("n_rows").over(shard_window) - F.col("n_rows")
            manifest = union_all(blocks.where(~is_split), rewritten).withColumn(
                "first_slot", first_slot
            )
            spark.read.schema(self.schema).parquet().write.parquet(f"{location}/schema")
            manifest.to(StructType.fromDDL(_MANIFEST_SCHEMA)).write.parquet(
                f"{location}/manifest"
            )
        return Shards.open(spark, location)

    def _scan(self, files: DataFrame) -> DataFrame:
        paths = [_to_escaped_path(row.file) for row in files.select("file").collect()]
        return files.sparkSession.read.schema(self.schema).parquet(*sorted(paths))

    def _blocks(self, transfers: Sequence[Transfer]) -> DataFrame:
        """Return the first row index, row count and byte count per file and target ``shard``.

        Rows get byte offsets in order of source shard and slot. Each shard's byte range is divided among
        its transfers, starting with the bytes that don't move.
        """
        transfers = sorted(
            transfers, key=lambda t: (t.source, t.source != t.target, t.target)
        )
        sources, targets, amounts = np.array(transfers, np.int64).reshape(-1, 3).T
        starts = np.cumsum(amounts) - amounts

        def find_target_shards(old_shards: pa.Array, offsets: pa.Array) -> pa.Array:
            global_offsets = (
                starts[np.searchsorted(sources, old_shards.to_numpy())]
                + offsets.to_numpy()
            )
            return pa.array(
                targets[np.searchsorted(starts, global_offsets, "right") - 1],
                pa.int32(),
            )

        files = self.manifest.selectExpr(
            "file", "shard AS old_shard", "first_slot AS old_slot"
        )
        rows = stored(
            _compute_row_sizes(self._scan(files)).join(
                broadcast_if_small(files), "file"
            )
        )
        old_shards = build_sequences(rows, ["old_shard"], ["old_slot", "row_no"])
        with_offsets = old_shards.running({"end": ("sum", F.col("size"))})
        midpoint = F.col("end") - F.shiftright("size", 1)
        assigned = with_offsets.rows.withColumn(
            "shard", F.arrow_udf(find_target_shards, "int")("old_shard", midpoint)
        )
        blocks = _aggregate_by_file(assigned, "old_shard", "old_slot", "shard")
        return stored(
            blocks.withColumn("n_blocks", F.count("*").over(Window.partitionBy("file")))
        )

    def _rewrite(self, blocks: DataFrame, location: str) -> DataFrame:
        """Split files at block boundaries and return the metadata of the new files."""
        split_points = stored(
            blocks.groupBy("file").agg(
                F.collect_list(F.struct("first_row", "shard")).alias("cuts")
            )
        )
        scan = self._scan(split_points)
        location_col, entry_col, shard_col = (
            unique_column_name(scan, name) for name in ("place", "listed", "shard")
        )
        files = broadcast_if_small(split_points.select(F.struct("*").alias(entry_col)))
        rows = scan.withColumn(location_col, _row_location(scan)).join(
            files, F.col(location_col).file == F.col(entry_col).file
        )
        prior_splits = F.filter(
            F.col(entry_col).cuts,
            lambda split: split.first_row <= F.col(location_col).row_no,
        )
        sorted_rows = rows.withColumn(
            shard_col, F.array_max(prior_splits).shard
        ).sortWithinPartitions(shard_col, location_col)
        sorted_rows.drop(location_col, entry_col).write.partitionBy(shard_col).parquet(
            location
        )
        output_scan = scan.sparkSession.read.schema(self.schema).parquet(
            location, recursiveFileLookup=True
        )
        shard_id = F.regexp_extract("file", r"=(\d+)/[^/]*$", 1).cast("int")
        return _aggregate_by_file(_compute_row_sizes(output_scan)).withColumn(
            "shard", shard_id
        )
