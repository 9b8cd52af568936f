"""Tests for streaming job behavior across micro-batches."""

import json
from pathlib import Path

import pytest

from baleyard.cli import discover_jobs
from baleyard.sinks.tables import LogTable
from baleyard.sources.tables import SCHEMAS
from tests.support import (
    agent,
    make_archive_object,
    assert_same_rows,
    at,
    make_object_name,
    write_rows,
)


class InputStream:
    """A streaming file source for one input table that tests feed one micro-batch at a time."""

    def __init__(self, spark, folder, table):
        self._folder, self._table = folder / table, table
        self._folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self._folder))

    def send(self, query, *rows):
        staging_path = self._folder / ".next"
        write_rows(staging_path, self._table, list(rows))
        staging_path.rename(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )
        query.processAllAvailable()


def make_event(event_id, op, path="/a.json", offset_s=None):
    event_at = at(event_id if offset_s is None else offset_s)
    return {
        "event_id": event_id,
        "agent_id": 1,
        "op": op,
        "path": path,
        "event_at": event_at,
    }


def test_replay_fails_if_source_table_has_grown(spark, tables, out_dir):
    objects = [make_archive_object(n, make_object_name(at(n))) for n in range(6)]
    discover_jobs()["stream_size_histogram"](
        spark, tables(archive_objects=objects[:3]), out_dir
    )
    with pytest.raises(ValueError, match="has changed"):
        discover_jobs()["stream_size_histogram"](
            spark, tables(archive_objects=objects), out_dir
        )


def test_reject_monitor_quarantines_each_invalid_file_once(spark, odd, odd_run):
    quarantine_df = LogTable(
        spark, odd_run("stream_reject_rates").out_dir + "/quarantine"
    ).read()
    expected = [
        (f.file_id, f.reason or f.verdict)
        for f in odd.files()
        if f.fate in ("rejected", "bad")
    ]
    assert_same_rows(quarantine_df.select("file_id", "reason"), expected)


@pytest.mark.parametrize(
    "name",
    [
        "stream_backfill_merge",
        "stream_file_notifications",
        "stream_reject_rates",
        "stream_schema_drift",
        "stream_size_histogram",
        "stream_unpaired_alerts",
    ],
)
def test_micro_batch_reprocessing_is_idempotent(name, spark, odd, odd_run):
    run = odd_run(name)
    # Delete the checkpoint's last commit to simulate a crash just before the batch was committed.
    commits_dir = Path(run.out_dir, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").partition(".")[0] == str(last_batch_id):
            path.unlink()
    assert_same_rows(discover_jobs()[name](spark, odd.data_dir, run.out_dir), run.rows)
    assert (commits_dir / str(last_batch_id)).exists()
