"""Tests for the output files written by schema jobs."""

import json

import pytest

from baleyard.sinks.tables import SnapshotTable
from tests.brute_force.schemas import parse_published_schema, read_schema_file
from tests.brute_force.tools import pick
from tests.support import assert_same_rows, read_files_recursively


def test_compiled_schema_files_match_reported_columns(odd_run):
    run = odd_run("compile_table_schemas")
    written_columns = [
        (
            int(name.partition("/")[0]),
            name.partition("/")[2].removesuffix("-table.json"),
            position,
            *column,
        )
        for name, body in read_files_recursively(run.out_dir).items()
        for position, column in enumerate(
            pick(read_schema_file(body.decode())[1], "path type mode description")
        )
    ]
    assert_same_rows(written_columns, run.rows)


@pytest.mark.parametrize("job", ["publish_table_schemas"])
def test_written_schemas_match_latest_published_revisions(job, odd, odd_run):
    written_schemas = {
        name: pick(parse_published_schema(body.decode())[1].values(), "path type mode")
        for name, body in read_files_recursively(
            f"{odd_run(job).out_dir}/store"
        ).items()
    }
    assert written_schemas == {
        "/".join(key).replace("/../", "/%2E%2E/"): pick(
            schema.fields.values(), "path type mode"
        )
        for key, schema in odd.replayed[1].items()
        if schema.revision
    }


def test_unpublished_schema_bodies_are_unchanged(spark, odd, odd_run):
    registry_df = SnapshotTable(
        spark, odd_run("publish_table_schemas").out_dir + "/registry"
    ).read()
    expected = [
        (*key, schema.body)
        for key, schema in odd.replayed[1].items()
        if not schema.revision
    ]
    assert_same_rows(
        registry_df.where("n_published = 0").select("bucket", "table_object", "body"),
        expected,
    )


def test_inferred_schema_files_are_valid(odd_run):
    run = odd_run("infer_datatype_schemas")
    files = {
        name: read_schema_file(body.decode())
        for name, body in read_files_recursively(run.out_dir).items()
    }
    assert set(files) == {f"{row.datatype}.json" for row in run.rows}
    assert {status for status, _, _ in files.values()} == {"ok"}
    inferred_types = {
        (f"{row.datatype}.json", row.field_path): row.type for row in run.rows
    }
    for name, (_, written_columns, _) in files.items():
        assert all(
            inferred_types[name, column.path] == column.type.replace("JSON", "RECORD")
            for column in written_columns
        )
    columns = pick(files["route1.json"][1], "path type mode")
    assert ("Trace.nodes.links.Links.Probes.Replies", "RECORD", "REPEATED") in columns
    assert (
        "Trace.nodes.links.Links.Probes.Replies.RTT",
        "FLOAT",
        "NULLABLE",
    ) in columns


def test_sample_files_contain_sampled_payloads_in_order(odd_run):
    run = odd_run("sample_payloads")
    files = {
        name: body.decode().split("\n")
        for name, body in read_files_recursively(run.out_dir).items()
    }
    assert sum(map(len, files.values())) == len(run.rows)
    for row in run.rows:
        line = files[f"{row.datatype}.jsonl"][row.sample_no - 1]
        assert row.raw.startswith(line) and isinstance(json.loads(line), dict)
