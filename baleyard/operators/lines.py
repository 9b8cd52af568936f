"""Parse the lines of catalogued bundles into columns."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baleyard.functions.envelope import with_envelope, with_index_entry
from baleyard.functions.paths import stem
from baleyard.functions.times import parse_date
from baleyard.operators.bloom import prefilter
from baleyard.operators.joins import can_broadcast
from baleyard.operators.sequences import slice_rows
from baleyard.sources.tables import spread
from baleyard.workspace import materialize

LINE_KEY = ["object_id", "line_no"]


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` and add ``readable``, ``line_bytes`` and the standard columns."""
    date = F.col("date")
    derived_columns = {
        "readable": F.col("filename").isNotNull(),
        "line_bytes": F.octet_length("line").cast("long"),
        "line_date": F.coalesce(parse_date(date, "-"), parse_date(date, "/")),
        "measurement_id": stem(F.col("filename")),
    }
    parsed = with_envelope(lines, F.col("line")).select(*lines.columns, "envelope.*")
    return parsed.withColumns(derived_columns).drop("date")


def parse_index_lines(lines: DataFrame) -> DataFrame:
    """Parse each index ``line`` and add ``readable`` and the entry's fields."""
    parsed = with_index_entry(lines, F.col("line")).select(*lines.columns, "entry.*")
    return parsed.withColumn("readable", F.col("filename").isNotNull())


class ArchiveLines:
    """A table of archived lines that can be joined with object metadata.

    A single object may account for much of the table. To avoid skew, the lines of large objects
    are joined in blocks, with the object's row replicated for each block.
    """

    def __init__(self, table: DataFrame):
        self.rows = spread(table, "object_id", F.expr("line_no div 64"))
        self._table = table
        self._block_lines = slice_rows(table.sparkSession)
        self._block = F.expr(f"line_no div {self._block_lines}")

    @cached_property
    def _last_blocks(self) -> DataFrame | None:
        """The last block of each multi-block object. Parquet statistics prune row groups with no such object."""
        overflow_lines = self._table.where(F.col("line_no") >= self._block_lines)
        if overflow_lines.isEmpty():
            return None
        return materialize(
            overflow_lines.groupBy("object_id").agg(
                F.max(self._block).alias("last_block")
            )
        )

    def of(
        self, objects: DataFrame, parse: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the lines of ``objects``, joined with their metadata. ``parse`` is applied before the join.

        If there are too many objects to broadcast, a Bloom filter on their IDs drops unrelated lines
        before the shuffle.
        """
        requested_objects = objects
        lines = self.rows
        join_keys = ["object_id"]
        if self._last_blocks is not None:
            blocks = objects.join(self._last_blocks, "object_id", "left").selectExpr(
                *objects.columns, "explode(sequence(0L, nvl(last_block, 0))) AS block"
            )
            objects = materialize(blocks)
            join_keys = ["object_id", "block"]
            lines = lines.withColumn("block", F.greatest(self._block, F.lit(0)))
        if can_broadcast(objects):
            objects = objects.hint("broadcast")
        else:
            objects = objects.hint("merge")
            lines = prefilter(lines, "object_id", requested_objects)
        return (parse(lines) if parse else lines).join(objects, join_keys).drop("block")

    def data(self, objects: DataFrame, datatypes: Sequence[str] = ()) -> DataFrame:
        """Return the parsed lines of a catalog's data objects, joined with their metadata.

        Lines are normally parsed before the join, so that only the columns a job uses are
        shuffled. With ``datatypes`` the join runs first, to avoid parsing other datatypes.
        """
        data_objects = objects.where("kind = 'data'")
        if datatypes:
            return parse_data_lines(
                self.of(data_objects.where(F.col("datatype").isin(*datatypes)))
            )
        return self.of(data_objects, parse_data_lines)

    def index(self, objects: DataFrame) -> DataFrame:
        """Return the parsed lines of a catalog's index objects, joined with their metadata."""
        return parse_index_lines(self.of(objects.where("kind = 'index'")))


def unreadable_lines(parsed: DataFrame) -> DataFrame:
    """Return quarantine records for the lines that could not be parsed."""
    return parsed.where("NOT readable").select(
        *LINE_KEY, "bucket", "name", "line", F.lit("unreadable").alias("reason")
    )


def line_totals(lines: DataFrame) -> DataFrame:
    """Compute ``n_lines`` and ``line_bytes`` per object, including unreadable lines."""
    return lines.groupBy("object_id").agg(
        F.count("*").alias("n_lines"), F.sum(F.octet_length("line")).alias("line_bytes")
    )
