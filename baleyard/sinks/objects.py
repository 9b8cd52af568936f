"""Write lines to objects with exact names.

Rows are partitioned by target object and sorted within each partition. A task streams an object's
lines through gzip into a hidden temporary file and renames it on completion. The same lines always
produce the same bytes, so task retries are idempotent.
"""

import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from baleyard.functions.arrow import find_equal_runs, extend_schema
from baleyard.session import io_task_count
from baleyard.sources.blobs import have_same_lines
from baleyard.storage import Folder

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_RECEIPTS_PER_BATCH = 1000


class WriteError(RuntimeError):
    """Raised when some objects could not be written. All other writes succeeded."""


class _LineBuffer(NamedTuple):
    """A zero-copy view of consecutive lines in an Arrow batch, each prefixed with a line feed."""

    text: memoryview
    n_lines: int


class _Draft:
    """An object staged in a temporary file, gzip-compressed if its name ends in ``.gz``."""

    def __init__(self, store: Folder, name: str):
        self._store, self._name = store, name
        self._draft, self._stream = store.open_draft(name)
        self._gzip = (
            zlib.compressobj(wbits=_GZIP_WBITS) if name.endswith(".gz") else None
        )
        self._published = False
        self.digest = hashlib.sha256()
        self.n_lines = self.line_bytes = self.stored_bytes = 0

    def __enter__(self) -> "_Draft":
        return self

    def __exit__(self, *_) -> None:
        if not self._published:
            with suppress(OSError):
                self._stream.close()
                self._store.filesystem.delete_file(self._store.path(self._draft))

    def add(self, lines: _LineBuffer) -> None:
        """Append lines separated by line feeds. The object has no leading or trailing separator."""
        text = lines.text if self.n_lines else lines.text[1:]
        self.n_lines += lines.n_lines
        self.line_bytes += len(lines.text) - lines.n_lines
        self.digest.update(text)
        self.stored_bytes += self._stream.write(
            self._gzip.compress(text) if self._gzip else text
        )

    def publish(self, replace: bool) -> None:
        if self._gzip:
            self.stored_bytes += self._stream.write(self._gzip.flush())
        self._stream.close()
        if replace or not self._store.exists(self._name):
            self._store.publish(self._draft, self._name)
            self._published = True
        elif not self._equals_stored():
            raise FileExistsError(f"{self._name} exists with other content")

    def _equals_stored(self) -> bool:
        """Return whether the existing object has the same lines, ignoring compression differences."""
        existing, staged = (
            self._store.read(name) for name in (self._name, self._draft)
        )
        return existing == staged or (
            self._gzip is not None and have_same_lines(existing, staged)
        )


def _cut(column: pa.Array, bounds: list[int]) -> Iterator[_LineBuffer]:
    """Yield zero-copy slices between consecutive bounds. Empty values don't count as lines."""
    column = column.cast(pa.large_binary())
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, column.offset + len(column) + 1)[
        column.offset :
    ]
    line_counts = np.diff(np.append(0, (np.diff(offsets) > 0).cumsum())[bounds])
    text = memoryview(values or b"")
    for (start, end), n_lines in zip(
        pairwise(offsets[bounds].tolist()), line_counts.tolist()
    ):
        yield _LineBuffer(text[start:end], n_lines)


def _split_by_target(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, tuple[_LineBuffer, ...]]]:
    """Split the line columns of sorted batches wherever the leading ``target`` struct column changes."""
    for batch in batches:
        target_col, *line_cols = batch.columns
        starts = [run.start for run in find_equal_runs(target_col.flatten())]
        targets = target_col.take(pa.array(starts, pa.int64())).to_pylist()
        yield from zip(
            targets, zip(*(_cut(column, [*starts, len(batch)]) for column in line_cols))
        )


def _write_targets(
    df: DataFrame,
    key_cols: list[str],
    line_exprs: Mapping[str, Column],
    write_fn: Callable[[dict, Iterator[tuple[_LineBuffer, ...]]], dict],
    result_ddl: str,
    is_partitioned: bool = False,
) -> DataFrame:
    """Call ``write_fn`` with each target's lines in order. I/O errors are returned in ``error``, not raised."""
    schema = extend_schema(df.select(*key_cols).schema, f"{result_ddl}, error string")
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        receipts = []
        for target, runs in groupby(_split_by_target(batches), key=itemgetter(0)):
            try:
                receipts.append(target | write_fn(target, map(itemgetter(1), runs)))
            except OSError as error:
                receipts.append(target | {"error": str(error)})
            if len(receipts) == _RECEIPTS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(receipts, arrow_schema)
                receipts = []
        yield pa.RecordBatch.from_pylist(receipts, arrow_schema)

    partitioned_df = (
        df
        if is_partitioned
        else df.repartition(io_task_count(df.sparkSession), *key_cols)
    )
    prefixed_exprs = {
        name: F.concat(F.lit(b"\n"), expr.cast("binary"))
        for name, expr in line_exprs.items()
    }
    line_cols = [
        F.coalesce(expr, F.lit(b"")).alias(name)
        for name, expr in prefixed_exprs.items()
    ]
    # Object names share long prefixes, so sorting by their hash first avoids most string comparisons.
    return (
        partitioned_df.sortWithinPartitions(F.xxhash64(*key_cols), *key_cols, "ordinal")
        .select(F.struct(*key_cols).alias("target"), *line_cols)
        .mapInArrow(write_partition, schema)
    )


def _index_receipt(index: _Draft) -> dict:
    return {
        "index_sha256": index.digest.hexdigest(),
        "index_stored_bytes": index.stored_bytes,
    }


def write_bundles(
    df: DataFrame,
    store: Folder,
    line: Column,
    index_line: Column,
    replace: bool = True,
    is_partitioned: bool = False,
) -> DataFrame:
    """Write each bundle's gzip data object and then its index, under one directory per bucket.

    ``df`` must have ``bucket``, ``data_object``, ``index_object`` and ``ordinal``. ``line`` and
    ``index_line`` are evaluated after the shuffle to avoid shuffling redundant data. A row with a
    null ordinal adds no line but ensures that its bundle is created. If ``replace`` is false, an
    existing object with different content is left intact and reported as a failure. Set
    ``is_partitioned`` to skip the shuffle when each bundle is already in a single partition.

    Objects are written when the result is evaluated, so materialize it once. It has one receipt per
    bundle: the names, the data's ``n_lines`` and ``line_bytes``, both content digests, both stored
    sizes and ``error``. If only the index write failed, the data object's fields are still populated.
    """

    def write_bundle(target: dict, chunks: Iterator[tuple[_LineBuffer, ...]]) -> dict:
        with (
            _Draft(store, f"{target['bucket']}/{target['data_object']}") as data,
            _Draft(store, f"{target['bucket']}/{target['index_object']}") as index,
        ):
            for data_lines, index_lines in chunks:
                data.add(data_lines)
                index.add(index_lines)
            data.publish(replace)
            receipt = {
                "n_lines": data.n_lines,
                "line_bytes": data.line_bytes,
                "data_sha256": data.digest.hexdigest(),
                "data_stored_bytes": data.stored_bytes,
            }
            try:
                index.publish(replace)
            except OSError as error:
                return receipt | {"error": str(error)}
        return receipt | _index_receipt(index)

    key_cols = ["bucket", "data_object", "index_object"]
    result_ddl = (
        "n_lines bigint, line_bytes bigint, data_sha256 string, index_sha256 string,"
        " data_stored_bytes bigint, index_stored_bytes bigint"
    )
    has_line = F.col("ordinal").isNotNull()
    line_exprs = {
        "line": F.when(has_line, line),
        "index_line": F.when(has_line, index_line),
    }
    return _write_targets(
        df, key_cols, line_exprs, write_bundle, result_ddl, is_partitioned
    )


def write_indexes(
    df: DataFrame, store: Folder, index_line: Column, is_partitioned: bool = False
) -> DataFrame:
    """Write indexes as ``write_bundles`` does, for bundles whose data objects already exist.

    Each receipt has ``bucket``, ``index_object``, the index's digest and stored size, and ``error``.
    """

    def write_index(target: dict, chunks: Iterator[tuple[_LineBuffer, ...]]) -> dict:
        with _Draft(store, f"{target['bucket']}/{target['index_object']}") as index:
            for [chunk] in chunks:
                index.add(chunk)
            index.publish(replace=True)
        return _index_receipt(index)

    line_exprs = {"index_line": F.when(F.col("ordinal").isNotNull(), index_line)}
    result_ddl = "index_sha256 string, index_stored_bytes bigint"
    return _write_targets(
        df,
        ["bucket", "index_object"],
        line_exprs,
        write_index,
        result_ddl,
        is_partitioned,
    )


def try_write_objects(
    lines_df: DataFrame, store: Folder, replace: bool = True
) -> DataFrame:
    """Write one object per ``name``, containing its ``line`` values in ``ordinal`` order.

    Objects are written when the result is evaluated. It has ``stored_bytes`` or ``error`` for each name.
    """

    def write_object(target: dict, chunks: Iterator[tuple[_LineBuffer, ...]]) -> dict:
        with _Draft(store, target["name"]) as writer:
            for [chunk] in chunks:
                writer.add(chunk)
            writer.publish(replace)
        return {"stored_bytes": writer.stored_bytes}

    return _write_targets(
        lines_df, ["name"], {"line": F.col("line")}, write_object, "stored_bytes bigint"
    )


def write_objects(lines_df: DataFrame, store: Folder, replace: bool = True) -> None:
    """Run ``try_write_objects`` eagerly and raise ``WriteError`` if any write fails."""
    raise_on_write_failure(try_write_objects(lines_df, store, replace))


def write_documents(documents_df: DataFrame, store: Folder) -> None:
    """Write each row's ``body`` to the object given by its ``name``."""
    write_objects(
        documents_df.selectExpr("name", "0 AS ordinal", "body AS line"), store
    )


def get_write_error(receipts_df: DataFrame) -> WriteError | None:
    """Return a ``WriteError`` summarizing the failed writes, or None if all succeeded."""
    n_errors, sample_error = receipts_df.agg(F.count("error"), F.min("error")).first()
    return (
        WriteError(f"{n_errors} writes failed, for example: {sample_error}")
        if n_errors
        else None
    )


def raise_on_write_failure(receipts_df: DataFrame) -> None:
    if error := get_write_error(receipts_df):
        raise error
