"""Build small input tables, and compare results with expected rows."""

import gzip
import json
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from baleyard.sources.tables import SCHEMAS

# Daylight saving time starts on this day in the test session's time zone (02:00 skips to 03:00).
START_TIME = datetime(2024, 3, 10, 1, 30)


def at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def write_rows(path, table, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder, **tables):
    """Write all input tables as Parquet under ``folder``; omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_rows(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def agent(agent_id=1, **overrides):
    return {
        "agent_id": agent_id,
        "node_name": f"node{agent_id}.abc01.fleet.example",
        "experiment": "probe",
        "datatypes": ["rtt1"],
        "spool_root": "/var/spool",
        "extensions": [".json"],
        "bucket": "main",
        "home": "autoload/v1",
        "organization": None,
        "size_max": 2000,
        "age_max_s": 3600,
        "missed_age_s": 7200,
        "missed_interval_s": 1800,
        "version": "v1.0",
        "git_commit": "abc1234",
    } | overrides


def make_spool_file(file_id, content=b'{"n":1}\n', **overrides):
    datatype = overrides.get("datatype", "rtt1")
    return {
        "file_id": file_id,
        "agent_id": 1,
        "datatype": datatype,
        "path": f"/var/spool/probe/{datatype}/2024/03/10/m{file_id}.json",
        "kind": "file",
        "size": len(content or b" "),
        "modified_at": at(file_id),
        "arrived_at": at(file_id),
        "content": content,
    } | overrides


def make_launch(launch_id, **overrides):
    return {
        "launch_id": launch_id,
        "agent_id": 1,
        "started_at": at(launch_id),
        "node_name": "node1.abc01.fleet.example",
        "bucket": "main",
        "experiment": "probe",
        "datatypes": ["rtt1"],
    } | overrides


def make_object_name(
    opened_at,
    datatype="rtt1",
    kind="data",
    day=None,
    machine="node1",
    home="autoload/v1",
):
    folder, suffix = (datatype, "data") if kind == "data" else ("index1", "index1")
    timestamp = f"{opened_at:%Y%m%dT%H%M%S.%fZ}"
    tag = f"{datatype}-{machine}-abc01-probe"
    return f"{home}/probe/{folder}/{day or opened_at:%Y/%m/%d}/{timestamp}-{tag}-{suffix}.jsonl.gz"


def make_archive_object(object_id, name, **overrides):
    base_row = {"object_id": object_id, "bucket": "main", "name": name}
    return base_row | {"created_at": at(object_id), "stored_bytes": 100} | overrides


def make_data_line(
    filename, payload, url="gs://main/x", day=START_TIME, version="v1.0"
):
    archiver = {
        "Version": version,
        "GitCommit": "abc1234",
        "ArchiveURL": url,
        "Filename": filename,
    }
    return f'{{"Date":"{day:%Y-%m-%d}","Archiver":{to_compact_json(archiver)},"Raw":{payload}}}'


def index_line(filename, size=1, added_at=START_TIME):
    return to_compact_json(
        {
            "Filename": filename,
            "Size": size,
            "TimeAdded": f"{added_at:%Y/%m/%dT%H%M%S.%fZ}",
        }
    )


def make_line_rows(object_id, lines):
    return [
        {"object_id": object_id, "line_no": n, "line": line}
        for n, line in enumerate(lines)
    ]


def to_compact_json(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def read_files_recursively(folder):
    """Return the contents of all files under ``folder`` by relative path, decompressing ``.gz`` files."""
    paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {
        str(path.relative_to(folder)): (
            gzip.decompress if path.suffix == ".gz" else bytes
        )(path.read_bytes())
        for path in paths
    }


def expected_objects(bundles):
    """Return the expected ``read_files_recursively`` result for a store of these brute-force bundles."""
    return {
        f"{bundle.bucket}/{name}": body
        for bundle in bundles
        for name, body in (
            (bundle.data_object, bundle.data),
            (bundle.index_object, bundle.index),
        )
    }


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return bytes(value) if isinstance(value, bytearray) else value


def assert_same_rows(actual, expected):
    """Assert that a DataFrame or collection of rows matches the expected tuples, ignoring order."""
    rows = actual.collect() if hasattr(actual, "collect") else actual
    actual_counts = Counter(map(_normalize_value, rows))
    expected_counts = Counter(map(_normalize_value, expected))
    extra, missing = (
        sorted(diff, key=repr)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} surplus rows, such as {extra[:2]}\n"
            f"{len(missing)} missing rows, such as {missing[:2]}"
        )
