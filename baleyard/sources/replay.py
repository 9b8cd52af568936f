"""Replay historical data to a streaming job, one batch at a time."""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baleyard.storage import Folder

BATCHES_SETTING = "spark.baleyard.replayBatches"

_MIN_BATCHES = 3
_ROWS_PER_FILE = 250_000
_BATCH_COLUMN = "replay_batch"


def _count_and_checksum(rows: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum."""
    return tuple(
        rows.agg(
            F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38, 0)"))
        ).first()
    )


class ReplaySource:
    """A file stream source that replays a table's rows unchanged as the caller releases batches.

    The table is split into batches once: range-partitioned by ``order`` if given, otherwise
    arbitrarily. Each batch is released by moving its directory into the stream's input directory,
    so ``location`` must support atomic renames, like a checkpoint location. A replay at the same
    location resumes where the last one stopped, and raises ``ValueError`` if the rows have changed.
    """

    def __init__(self, rows: DataFrame, location: str, order: Sequence[str] = ()):
        spark = rows.sparkSession
        self._folder = Folder(location)
        self._folder.filesystem.create_dir(self._folder.path("inbox"))
        if not self._folder.exists("waiting"):
            self._cut(rows, order)
        elif _count_and_checksum(rows) != _count_and_checksum(self._read_back(rows)):
            raise ValueError(
                f"the table has changed since its replay in {location} began; use a new out_dir"
            )
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(f"{location}/inbox")

    def _read_back(self, rows: DataFrame) -> DataFrame:
        paths = (f"{self._folder.uri}/{name}" for name in ("inbox", "waiting"))
        return rows.sparkSession.read.schema(rows.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _cut(self, rows: DataFrame, order: Sequence[str]) -> None:
        """Split ``rows`` into batches of at most one bounded-size file per core, regardless of table size."""
        spark = rows.sparkSession
        n_rows = rows.count()
        n_cores = spark.sparkContext.defaultParallelism
        min_batches = int(spark.conf.get(BATCHES_SETTING, str(_MIN_BATCHES)))
        n_batches = max(min_batches, math.ceil(n_rows / (_ROWS_PER_FILE * n_cores)))
        n_files = n_batches * n_cores
        # Use the row position as a tiebreaker so that even heavily skewed keys can be split.
        indexed_df = rows.withColumn("_position", F.monotonically_increasing_id())
        if order:
            partitioned_df = indexed_df.repartitionByRange(n_files, *order, "_position")
        else:
            partitioned_df = indexed_df.repartition(n_files, "_position")
        staging_dir = f"cutting-{uuid.uuid4().hex}"
        batched_df = partitioned_df.drop("_position").withColumn(
            _BATCH_COLUMN, F.floor(F.spark_partition_id() / n_cores)
        )
        batched_df.write.partitionBy(_BATCH_COLUMN).parquet(
            f"{self._folder.uri}/{staging_dir}"
        )
        self._folder.publish(staging_dir, "waiting")

    def release(self) -> bool:
        """Make the next batch visible to the stream. Return False if none remain."""
        name_parts = (
            entry.base_name.partition("=") for entry in self._folder.entries("waiting")
        )
        batch_ids = [
            int(value) for column, _, value in name_parts if column == _BATCH_COLUMN
        ]
        if batch_ids:
            self._folder.publish(
                f"waiting/{_BATCH_COLUMN}={min(batch_ids)}", f"inbox/{min(batch_ids)}"
            )
        return bool(batch_ids)
