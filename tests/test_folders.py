"""Test jobs against real directory trees."""

import gzip
import json
import os
import tracemalloc
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from baleyard.plans.archive import verify_folders
from baleyard.plans.importing import import_schema_files
from baleyard.plans.schemas import launch_checks
from baleyard.sources import blobs
from baleyard.sources.tables import SCHEMAS, write_table
from baleyard.storage import Folder
from tests.support import agent, assert_same_rows, make_launch

DATE_FOLDER = "1/var/spool/probe/rtt1/2024/03/10"


def make_disposer(failing_suffix=None):
    """Return a callback that deletes test files, raising for paths ending in ``failing_suffix``."""

    def delete(filesystem, path):
        if failing_suffix and path.endswith(failing_suffix):
            raise PermissionError("read-only")
        filesystem.delete_file(path)

    return delete


def make_schema_file(launch_id, **column_types):
    body = json.dumps(
        [
            {"name": name, "type": column_type}
            for name, column_type in column_types.items()
        ]
    )
    return {
        "launch_id": launch_id,
        "path": "/var/spool/datatypes/rtt1.json",
        "body": body,
    }


def test_verifies_multiple_folders_in_place(spark, odd, tmp_path):
    stores = [Folder(str(tmp_path / name)) for name in ("first", "second")]
    for i, blob in enumerate(odd.table("bundle_blobs")):
        stores[i % 2].write(f"{blob.bucket}/{blob.name}", blob.content)
    (tmp_path / "first/linked").symlink_to(tmp_path / "second/main")
    result_df = verify_folders(spark, stores[0].uri, (stores[1].uri, stores[0].uri))
    assert_same_rows(result_df, odd.located_verdicts())


def test_imports_schema_files_from_each_agent_directory(spark, tmp_path, out_dir):
    root = Folder(str(tmp_path / "nodes"))
    root.write("1/var/spool/datatypes/rtt1.json", b"[]")
    root.write("1/etc/own.json", b"{")
    launches = [
        make_launch(1, spool_root="/var/spool/"),
        make_launch(2, schema_flags=["rtt1:/../../etc/own.json"]),
        make_launch(3, agent_id=2),
        make_launch(4, schema_flags=["rtt1:/etc"]),
    ]
    write_table(
        spark.createDataFrame(launches, SCHEMAS["launches"]), out_dir, "launches"
    )
    import_schema_files(spark, out_dir, root.uri)
    expected_errors = [
        (1, None),
        (2, "schema_malformed"),
        (3, "schema_missing"),
        (4, "schema_missing"),
    ]
    assert_same_rows(launch_checks(spark, out_dir).drop("culprit"), expected_errors)


def test_decompresses_large_object_with_bounded_memory():
    lines = [b"x" * 5_000_000, b"", *[b"y" * 99] * 400_000, b"last"]
    content = gzip.compress(b"\n".join(lines), compresslevel=1)
    tracemalloc.start()
    try:
        rows = zip(blobs._line_rows(content), enumerate(lines), strict=True)
        assert all(row == (True, *line) for row, line in rows)
        assert tracemalloc.get_traced_memory()[1] < 60 * 2**20
    finally:
        tracemalloc.stop()
