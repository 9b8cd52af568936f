import tracemalloc
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from baleyard.sinks.objects import write_objects
from baleyard.sinks.tables import DatedTable, LogTable, SnapshotTable
from baleyard.storage import Folder
from baleyard.workspace import materialize, scratch_scope, shared_folder
from tests.support import assert_same_rows, read_files_recursively

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


def make_dated_df(spark, *rows):
    return spark.createDataFrame(list(rows), "file_date date, value int")


def test_dated_table_overwrites_only_specified_partitions(spark, out_dir):
    table = DatedTable(spark, out_dir)
    table.replace_dates(make_dated_df(spark, (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)))
    table.replace_dates(make_dated_df(spark, (TUESDAY, 4)), [str(WEDNESDAY)])
    assert_same_rows(table.read(), [(MONDAY, 1), (TUESDAY, 4)])


def test_failed_write_leaves_table_unchanged(spark, out_dir):
    table = DatedTable(spark, out_dir)
    table.replace_dates(make_dated_df(spark, (MONDAY, 1)))
    failing_df = make_dated_df(spark, (MONDAY, 2)).withColumn(
        "value", F.raise_error("lost").cast("int")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_dates(failing_df)
    assert_same_rows(table.read(), [(MONDAY, 1)])


def test_append_is_idempotent_per_commit_number(spark, out_dir):
    log = LogTable(spark, out_dir)
    for commit, value in [(0, 1), (0, 2), (1, 3)]:
        log.append(make_dated_df(spark, (MONDAY, value)), commit)
    assert_same_rows(log.read(), [(MONDAY, 1), (MONDAY, 3)])


def test_run_expires_only_its_own_snapshots(spark, out_dir):
    SnapshotTable(spark, out_dir).replace(spark.range(1, numPartitions=1))
    table = SnapshotTable(spark, out_dir)
    for n_rows in range(12):
        table.replace(spark.range(n_rows, numPartitions=1))
    assert table.commits() == [0, *range(3, 13)]
    assert (table.read().count(), table.read(before=12).count()) == (11, 10)


def test_write_objects_spans_batches_and_prevents_path_traversal(
    spark, tmp_path, out_dir
):
    name_expr = "if(id < 25000, 'a/long.gz', '../escape') AS name"
    lines_df = spark.range(25_001).selectExpr(
        name_expr, "-id AS ordinal", "string(id) AS line"
    )
    write_objects(lines_df, Folder(out_dir))
    expected_body = "\n".join(map(str, reversed(range(25_000)))).encode()
    assert read_files_recursively(tmp_path) == {
        "out/a/long.gz": expected_body,
        "out/%2E%2E/escape": b"25000",
    }


def test_write_objects_keeps_empty_lines_and_skips_nulls(spark, out_dir):
    lines_by_object = {
        "a": [None, "", "x", None, ""],
        "b.gz": [None],
        "c.gz": ["", ""],
        "d": ["\ny"],
    }
    rows = [
        (name, ordinal, line)
        for name, lines in lines_by_object.items()
        for ordinal, line in enumerate(lines)
    ]
    write_objects(
        spark.createDataFrame(rows, "name string, ordinal int, line string"),
        Folder(out_dir),
    )
    assert read_files_recursively(out_dir) == {
        "a": b"\nx\n",
        "b.gz": b"",
        "c.gz": b"\n",
        "d": b"\ny",
    }


def test_write_objects_does_not_copy_lines_in_memory(spark, out_dir):
    peak_bytes = spark.sparkContext.accumulator(0)

    class MemoryTrackingFolder(Folder):
        def open_draft(self, name):
            draft = super().open_draft(name)
            tracemalloc.start()
            return draft

        def publish(self, draft, name):
            peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
            super().publish(draft, name)

    lines_df = spark.range(100).selectExpr(
        "'long.gz' AS name", "id AS ordinal", "repeat('x', 100000) AS line"
    )
    write_objects(lines_df, MemoryTrackingFolder(out_dir))
    assert read_files_recursively(out_dir) == {
        "long.gz": b"\n".join([b"x" * 100_000] * 100)
    }
    assert 0 < peak_bytes.value < 2_000_000


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        scratch_file = Folder(materialize(spark.range(3)).inputFiles()[0])
        assert scratch_file.path().startswith(
            spark.conf.get("spark.checkpoint.dir")
        ) and scratch_file.exists("")
    assert not scratch_file.exists("")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
