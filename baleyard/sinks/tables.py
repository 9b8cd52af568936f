"""Parquet tables with atomic, idempotent commits.

Each write goes to its own directory, which is then recorded in a small numbered commit file.
Readers only see committed directories, so an interrupted write leaves the table unchanged. Streaming
jobs derive commit IDs from batch IDs, so a retried micro-batch finds its commit already present and
changes nothing. A table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from baleyard.operators.joins import lookup_join
from baleyard.storage import Folder

_COMMITS_DIR = "_commits"
_WRITE_ID_COLUMN = "write_id"
_WHOLE_TABLE = "whole"


class _CommitRecord(NamedTuple):
    schema: StructType | None
    folders: list[str]
    label: Any = None


class _Table:
    """Base table. Before the first commit, reads return None, or an empty DataFrame if ``schema`` is set."""

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType | str | None = None
    ):
        self._spark = spark
        self._folder = Folder(location)
        self._schema = schema
        self._written_here: dict[int, str] = {}

    def commits(self) -> list[int]:
        """Return the IDs of completed commits in ascending order."""
        names = (entry.base_name for entry in self._folder.entries(_COMMITS_DIR))
        return sorted(int(name) for name in names if name.isdigit())

    def has_commit(self, commit_id: int) -> bool:
        return self._folder.exists(_commit_file(commit_id))

    def next_commit(self) -> int:
        """Return the next commit ID, skipping the directory listing if this instance made the last commit."""
        last_id = next(reversed(self._written_here), None)
        return (
            last_id + 1
            if last_id is not None and not self.has_commit(last_id + 1)
            else max(self.commits(), default=-1) + 1
        )

    def read_commit(self, commit_id: int) -> DataFrame:
        """Read the rows referenced by a single commit."""
        return self._scan(*self._record(commit_id)[:2])

    def label(self, commit_id: int | None = None) -> Any:
        """Return a commit's label, a small JSON metadata value. Defaults to the latest commit."""
        return (self._latest() if commit_id is None else self._record(commit_id)).label

    def expire(self, before: int) -> None:
        """Delete this instance's commits older than ``before``. Commits from other runs are retained."""
        for commit_id in [
            commit_id for commit_id in self._written_here if commit_id < before
        ]:
            self._folder.filesystem.delete_file(
                self._folder.path(_commit_file(commit_id))
            )
            self._folder.filesystem.delete_dir(
                self._folder.path(self._written_here.pop(commit_id))
            )

    def _unwritten(self) -> DataFrame | None:
        return self._spark.createDataFrame([], self._schema) if self._schema else None

    def _write(self, rows: DataFrame, *partition_by: str) -> str:
        write_dir = f"{_WRITE_ID_COLUMN}={uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(f"{self._folder.uri}/{write_dir}")
        return write_dir

    def _add(
        self, rows: DataFrame, commit_id: int | None, label: Any = None
    ) -> DataFrame:
        commit_id = self.next_commit() if commit_id is None else commit_id
        write_dir = self._write(rows)
        self._commit(commit_id, _CommitRecord(rows.schema, [write_dir], label))
        self._written_here[commit_id] = write_dir
        return self._scan(rows.schema, [write_dir])

    def _commit(self, commit_id: int, record: _CommitRecord) -> None:
        record_json = json.dumps(
            record._asdict() | {"schema": record.schema.jsonValue()}
        )
        self._folder.write(_commit_file(commit_id), record_json.encode())

    def _record(self, commit_id: int) -> _CommitRecord:
        record = json.loads(self._folder.read(_commit_file(commit_id)))
        return _CommitRecord(
            **record | {"schema": StructType.fromJson(record["schema"])}
        )

    def _latest(self) -> _CommitRecord:
        commit_ids = self.commits()
        return self._record(commit_ids[-1]) if commit_ids else _CommitRecord(None, [])

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(
            StructType(schema.fields[:]).add(_WRITE_ID_COLUMN, "string")
        )
        paths = [f"{self._folder.uri}/{folder}" for folder in folders]
        return (
            reader.option("basePath", self._folder.uri)
            .parquet(*paths)
            .drop(_WRITE_ID_COLUMN)
        )


class LogTable(_Table):
    """A table that accumulates rows through appends."""

    def read(self, commit_ids: Iterable[int] | None = None) -> DataFrame | None:
        """Read all rows, or only those of ``commit_ids``, which avoids listing the commit log."""
        with ThreadPoolExecutor() as pool:
            records = list(
                pool.map(
                    self._record, self.commits() if commit_ids is None else commit_ids
                )
            )
        if not records:
            return self._unwritten()
        start = max(
            (i for i, record in enumerate(records) if record.label == _WHOLE_TABLE),
            default=0,
        )
        return self._scan(
            records[-1].schema,
            [name for record in records[start:] for name in record.folders],
        )

    def append(
        self, rows: DataFrame, commit_id: int | None = None, label: Any = None
    ) -> DataFrame:
        """Append ``rows`` unless the commit already exists, and return that commit's stored rows."""
        if commit_id is not None and self.has_commit(commit_id):
            _force_evaluation(rows)
            return self.read_commit(commit_id)
        return self._add(rows, commit_id, label)

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append only the rows whose keys are not yet in the table, so reruns add no duplicates."""
        if self.commits():
            rows = lookup_join(rows, self.read().select(*keys), keys, "left_anti")
        return self.append(rows)

    def rewrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``. Passing the table's own rows compacts it."""
        return self._add(rows, None, _WHOLE_TABLE)


class SnapshotTable(_Table):
    """A table that is fully overwritten by each commit, used for example for streaming state."""

    _SNAPSHOTS_KEPT = 10

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the latest snapshot, or the latest one older than commit ``before``."""
        commit_ids = [
            commit_id
            for commit_id in self.commits()
            if before is None or commit_id < before
        ]
        return self.read_commit(commit_ids[-1]) if commit_ids else self._unwritten()

    def replace(
        self, rows: DataFrame, commit_id: int | None = None, label: Any = None
    ) -> DataFrame:
        """Write ``rows`` as a snapshot unless the commit exists, and return that commit's stored rows."""
        if commit_id is not None and self.has_commit(commit_id):
            return self.read_commit(commit_id)
        snapshot_df = self._add(rows, commit_id, label)
        self.expire(before=list(self._written_here)[-self._SNAPSHOTS_KEPT :][0])
        return snapshot_df

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], commit_id: int | None = None
    ) -> DataFrame:
        """Upsert ``rows``, replacing existing rows that have the same keys."""
        existing_df = self.read(before=commit_id)
        if existing_df is not None:
            rows = rows.unionByName(
                lookup_join(existing_df, rows.select(*keys), keys, "left_anti")
            )
        return self.replace(rows, commit_id)


class DatedTable(_Table):
    """A date-partitioned table in which each commit overwrites some partitions and retains the rest."""

    def __init__(
        self, spark: SparkSession, location: str, date_column: str = "file_date"
    ):
        super().__init__(spark, location)
        self._date_column = date_column

    def dates_in(self, rows: DataFrame) -> list[str]:
        """Return the distinct dates in ``rows``. Their low cardinality makes them safe to collect."""
        dates_df = rows.select(F.col(self._date_column).cast("string")).distinct()
        return [row[0] for row in dates_df.collect()]

    def read(
        self, dates: Iterable[str] | None = None, schema: StructType | None = None
    ) -> DataFrame | None:
        """Read all partitions, or only ``dates``. Extra fields in a wider ``schema`` are read as null."""
        latest = self._latest()
        if latest.schema is None:
            return None
        partitions, schema = (
            _index_folders_by_date(latest.folders),
            schema or latest.schema,
        )
        df = self._scan(
            schema,
            [
                partitions[date]
                for date in (partitions if dates is None else partitions.keys() & dates)
            ],
        )
        return df.select(
            *(F.col(f.name).alias(f.name, metadata=f.metadata) for f in schema)
        )

    def replace_dates(
        self,
        rows: DataFrame,
        dates: Iterable[str] = (),
        skip_rebalance: bool = False,
        label: Any = None,
    ) -> None:
        """Overwrite the partition of every date that appears in ``rows`` or in ``dates``.

        Rows are rebalanced so that each small partition becomes one file and large ones are split
        across tasks. Callers that know the row count is small can set ``skip_rebalance``.
        """
        output_df = (
            rows if skip_rebalance else rows.hint("rebalance", self._date_column)
        )
        write_dir = self._write(output_df, self._date_column)
        entries = self._folder.entries(write_dir)
        written = [
            f"{write_dir}/{entry.base_name}"
            for entry in entries
            if "=" in entry.base_name
        ]
        retained = _index_folders_by_date(self._latest().folders)
        for date in dates:
            retained.pop(date, None)
        self._commit(
            self.next_commit(),
            _CommitRecord(
                rows.schema,
                list((retained | _index_folders_by_date(written)).values()),
                label,
            ),
        )

    @staticmethod
    def count_all(spark: SparkSession, tables: Mapping[int, "DatedTable"]) -> DataFrame:
        """Return the row ``count`` per ``table_id`` and ``date`` for all ``tables`` in a single scan."""
        partitions, locations = [], set()
        for table_id, table in tables.items():
            for date, folder in _index_folders_by_date(table._latest().folders).items():
                partitions.append(
                    {"folder": folder, "table_id": table_id, "date": date}
                )
                locations.add(f"{table._folder.uri}/{folder.partition('/')[0]}")
        df = spark.read.schema(StructType()).parquet(
            *locations, recursiveFileLookup=True
        )
        folder = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -3), "/", 2
        )
        return (
            df.groupBy(folder.alias("folder"))
            .count()
            .join(
                spark.createDataFrame(
                    partitions, "folder string, table_id bigint, date string"
                ),
                "folder",
            )
            .selectExpr("table_id", "date(date) AS date", "count")
        )


def _commit_file(commit_id: int) -> str:
    return f"{_COMMITS_DIR}/{commit_id:012d}"


def _force_evaluation(rows: DataFrame) -> None:
    """Evaluate ``rows`` with a no-op write. A retried stateful micro-batch must still run to save its state."""
    rows.write.format("noop").mode("append").save()


def _index_folders_by_date(folders: Iterable[str]) -> dict[str, str]:
    return {folder.rpartition("=")[2]: folder for folder in folders}
