"""Decompress stored gzip objects into numbered lines."""

import zlib
from collections.abc import Iterable, Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from baleyard.functions.arrow import extend_schema
from baleyard.functions.names import DATA_SUFFIX, INDEX_SUFFIX

_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Lines are copied several times in transfer to Spark, so chunks are much smaller than the buffer limit.
_CHUNK_BYTES = 2 * 2**20
_MAX_BUFFERED_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 256
_LINE_SCHEMA = "intact boolean, line_no int, line binary"


def filter_bundle_objects(objects_df: DataFrame) -> DataFrame:
    """Return the objects whose ``name`` has a data or index suffix."""
    name = F.col("name")
    return objects_df.where(name.endswith(DATA_SUFFIX) | name.endswith(INDEX_SUFFIX))


def _decompress_chunks(content: bytes) -> Iterator[bytes]:
    """Yield decompressed chunks of bounded size. Raise unless ``content`` holds only complete gzip members."""
    while True:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            chunk = decompressor.decompress(content, _CHUNK_BYTES)
            content = decompressor.unconsumed_tail
            if not (chunk or content or decompressor.eof):
                raise zlib.error("the content is cut short")
            yield chunk
        content = decompressor.unused_data
        if not content:
            return


def _decompress_if_valid(content: bytes) -> Iterable[bytes] | None:
    """Return decompressed chunks, or None if corrupt. Large objects are decompressed twice, not buffered."""
    chunks, n_bytes = [], 0
    try:
        for chunk in _decompress_chunks(content):
            n_bytes += len(chunk)
            if n_bytes <= _MAX_BUFFERED_BYTES:
                chunks.append(chunk)
    except zlib.error:
        return None
    return chunks if n_bytes <= _MAX_BUFFERED_BYTES else _decompress_chunks(content)


def _split_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = []
    for chunk in chunks:
        *lines, remainder = chunk.split(b"\n")
        if lines:
            lines[0], partial_line = b"".join([*partial_line, lines[0]]), []
            yield from lines
        partial_line.append(remainder)
    if last_line := b"".join(partial_line):
        yield last_line


def _line_rows(content: bytes | None) -> Iterator[tuple]:
    chunks = _decompress_if_valid(content or b"")
    line_no = None
    for line_no, line in enumerate(_split_lines(chunks or [])):
        yield True, line_no, line
    if line_no is None:
        yield chunks is not None, None, None


def have_same_lines(left: bytes, right: bytes) -> bool:
    return all(a == b for a, b in zip_longest(_line_rows(left), _line_rows(right)))


def decompress_to_lines(objects_df: DataFrame) -> DataFrame:
    """Explode gzip ``content`` into one row per line, with ``intact``, ``line_no`` and ``line``.

    Lines are split on line feeds only, and invalid UTF-8 bytes are preserved. An empty or corrupt
    object produces a single row with a null line; corrupt objects never produce partial output.
    """
    passthrough_schema = objects_df.drop("content").schema
    line_schema = StructType.fromDDL(_LINE_SCHEMA)
    line_type = pa.struct(to_arrow_schema(line_schema))
    output_names = passthrough_schema.names + line_schema.names

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], lines: list[tuple]
    ) -> pa.RecordBatch:
        columns = (
            batch.select(passthrough_schema.names)
            .take(pa.array(row_indices, pa.int32()))
            .columns
        )
        return pa.record_batch(
            columns + pa.array(lines, line_type).flatten(), names=output_names
        )

    def decompress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, lines, n_bytes = [], [], 0
            for row_index, content in enumerate(batch["content"]):
                for line in _line_rows(content.as_py()):
                    row_indices.append(row_index)
                    lines.append(line)
                    n_bytes += len(line[-1] or b"") + _ROW_OVERHEAD_BYTES
                    if n_bytes >= _CHUNK_BYTES:
                        yield build_batch(batch, row_indices, lines)
                        row_indices, lines, n_bytes = [], [], 0
            yield build_batch(batch, row_indices, lines)

    lines_df = objects_df.mapInArrow(
        decompress_partition, extend_schema(passthrough_schema, _LINE_SCHEMA)
    )
    return lines_df.withColumn("line", F.col("line").cast("string"))
