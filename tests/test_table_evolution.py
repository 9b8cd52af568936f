"""Tests for typed tables with edge-case payloads and schema evolution."""

import json

import pytest

from baleyard.plans.loading import (
    evolve_loaded_tables,
    load_bundles_to_tables,
    typed_table,
)
from baleyard.plans.payloads import infer_datatype_schemas, payload_violations
from baleyard.sinks.tables import LogTable, SnapshotTable
from tests.odd_fleet import build_columns, build_table_columns
from tests.support import (
    make_archive_object,
    assert_same_rows,
    at,
    make_data_line,
    read_files_recursively,
    make_launch,
    make_line_rows,
    make_object_name,
)


def make_schema_object_name(datatype):
    return f"autoload/v1/tables/probe/{datatype}.table.json"


def make_archive_tables(**payloads_by_datatype):
    """Build archive table rows with one object per payload, each on a different date."""
    entries = list(
        enumerate(
            (datatype, payload)
            for datatype, payloads in payloads_by_datatype.items()
            for payload in payloads
        )
    )
    return {
        "archive_objects": [
            make_archive_object(n, make_object_name(at(n * 86400), datatype))
            for n, (datatype, _) in entries
        ],
        "archive_lines": [
            make_line_rows(n, [make_data_line(f"/{n}", payload)])[0]
            for n, (_, payload) in entries
        ],
    }


def make_schema_registry(**columns_by_datatype):
    return [
        {
            "schema_id": n,
            "bucket": "main",
            "name": make_schema_object_name(datatype),
            "updated_at": at(0),
            "body": json.dumps(columns),
        }
        for n, (datatype, columns) in enumerate(columns_by_datatype.items())
    ]


def test_values_exceeding_parser_limits_load_without_truncation(spark, tables, out_dir):
    long_text = "x" * 21_000_000
    long_key = "k" * 12_000
    nested = "[" * 3000 + "1.10" + "]" * 3000
    payloads = [
        f'{{"text":"{long_text}"}}',
        f'{{"{long_key}":1,"text":"a","text":"b"}}',
        f'{{"any":{nested},"on":"2024-02-29"}}',
    ]
    schema = build_table_columns(
        {"text": "STRING", long_key: "INTEGER", "any": "JSON", "on": "DATE"}
    )
    load_bundles_to_tables(
        spark,
        tables(
            table_schemas=make_schema_registry(rtt1=schema),
            **make_archive_tables(rtt1=payloads),
        ),
        out_dir,
    )
    loaded_df = typed_table(
        spark, out_dir, "main", make_schema_object_name("rtt1")
    ).read()
    expected = [
        (long_text, None, None, None),
        ("b", 1, None, None),
        (None, None, nested, "2024-02-29"),
    ]
    assert_same_rows(
        loaded_df.selectExpr(
            "raw.text", f"raw.{long_key}", "raw.any", "string(raw.on)"
        ),
        expected,
    )


def test_inferred_schema_supports_field_names_with_dots(spark, tables, out_dir):
    archive = make_archive_tables(
        rtt1=['{"a.b":1,"c":{"d/~e":2,"f.g":[{"h":3}]}}', '{"c.i":true}']
    )
    infer_datatype_schemas(spark, tables(**archive), out_dir)
    raw_column = {
        "name": "raw",
        "type": "RECORD",
        "fields": json.loads(read_files_recursively(out_dir)["rtt1.json"]),
    }
    assert [field["name"] for field in raw_column["fields"]] == ["a.b", "c", "c.i"]
    assert payload_violations(
        spark, tables(table_schemas=make_schema_registry(rtt1=[raw_column]), **archive)
    ).isEmpty()


def test_interrupted_schema_evolution_resumes_and_releases_each_line_once(
    spark, tables, out_dir, monkeypatch
):
    old_schema = {"list": [{"a": "INTEGER"}]}
    new_schemas = {
        "rtt1": {"list": [{"a": "INTEGER", "b": "STRING"}]},
        "rate1": {"other": "STRING"},
        "annot1": old_schema,
    }
    payloads = ['{"list":[{"a":1}]}', '{"list":[{"a":2,"b":"x"}]}', '{"list":7}']
    data_dir = tables(
        table_schemas=make_schema_registry(
            rtt1=build_table_columns(old_schema)[-1:],
            rate1=build_table_columns(old_schema)[-1:],
        ),
        launches=[make_launch(1, datatypes=list(new_schemas))],
        schema_files=[
            {
                "launch_id": 1,
                "path": f"/var/spool/datatypes/{datatype}.json",
                "body": json.dumps(build_columns(schema)),
            }
            for datatype, schema in new_schemas.items()
        ],
        **make_archive_tables(**dict.fromkeys(new_schemas, payloads)),
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(LogTable, "rewrite", None)
        evolve_loaded_tables(spark, data_dir, out_dir)
    for n_released in (1, 0):
        report_df = evolve_loaded_tables(spark, data_dir, out_dir).drop(
            "bucket", "table_object"
        )
        assert_same_rows(
            report_df,
            [
                ("widened", 7, n_released, 2, 1),
                ("blocked", 0, 0, 1, 2),
                ("created", 9, n_released, 1, 2),
            ],
        )
    widened_df = typed_table(
        spark, out_dir, "main", make_schema_object_name("rtt1")
    ).read()
    assert_same_rows(widened_df.select("raw.list"), [([(1, None)],), ([(2, "x")],)])
    blocking_fields_df = SnapshotTable(spark, f"{out_dir}/blocking_fields").read()
    assert_same_rows(
        blocking_fields_df.select("field_path"), [("raw.list",), ("raw.list.a",)]
    )
