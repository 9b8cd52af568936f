"""Generate input tables for a small fleet, covering edge cases and malformed data.

All names, addresses and payloads are synthetic. The malformed JSON, invalid paths
and corrupt gzip content are intentional.
"""

import gzip
import json
from datetime import timedelta
from itertools import cycle
from random import Random

from tests.support import (
    START_TIME,
    agent,
    make_archive_object,
    at,
    to_compact_json,
    make_data_line,
    index_line,
    make_launch,
    make_line_rows,
    make_object_name,
    make_spool_file,
)

AGENTS = [
    agent(1),
    agent(
        2,
        spool_root="//var/./spool/",
        extensions=[],
        size_max=700,
        age_max_s=60,
        version="",
    ),
    agent(
        3,
        node_name="a-b-node3-abc01.test.fleet.example",
        home="autoload/v2",
        organization="org1",
        extensions=[".json", ".jsonl"],
        size_max=10**7,
        git_commit='é"\\\t',
        missed_age_s=30,
        missed_interval_s=7,
    ),
    agent(4, bucket="other", organization=""),
    agent(5),
]

EDGE_CASE_PATHS = [
    "",
    ".",
    "m.json",
    "../../m.json",
    "a/../../m.json",
    "/../m.json",
    "{dir}",
    "{dir}/",
    "{dir}old/2024/03/10/m.json",
    "{dir}/../m.json",
    "{dir}/m.json",
    "{dir}//2024/./03/10/m.json",
    '{dir}/2024/03/é "x"\\/../10/m.json',
    "{dir}/2024/03/10/m.json/",
    "{dir}/2024/03/10/m.json\n",
    "{dir}/2024/03/10/m,1.json",
    "{dir}/2024/03/10/mé.json",
    "{dir}/2024/03/10/m..json",
    "{dir}/2024/03/10/.m.json",
    "{dir}/2024/03/10/.json",
    "{dir}/2024/03/10/_m.json",
    "{dir}/2024/03/10/at-09:37:54.json",
    "{dir}/2024/03/10/m",
    "{dir}/2024/03/10/m.JSON",
    "{dir}/2024/03/10/m.jsonl",
    "{dir}/2024/03/10/m.json.gz",
    "{dir}/2024/03/10/sub/m.json",
    "{dir}/2024/03/1/m.json",
    "{dir}/1999/03/10/m.json",
    "{dir}/2024/13/45/m.json",
    "{dir}/2023/02/29/m.json",
    "{dir}/2024/02/29/m.json",
    "{dir}/2099/01/01/m.json",
]

EDGE_CASE_VALUES = [
    "null",
    "true",
    "7",
    "-0",
    "7.0",
    "1e2",
    "0.1234567890123456789",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "1" + "0" * 45,
    '"7"',
    '"true"',
    '""',
    '"*"',
    '" é\\u00e9\\ud83d\\ude00\\n"',
    '"2024-02-29"',
    '"2023-02-29"',
    '"2024-3-1"',
    '"2024-03-10T02:30:00Z"',
    '"2024-03-10t02:30:00.1234567891z"',
    '"2024-03-10T02:30:00.5-23:59"',
    '"0001-01-01T00:00:00Z"',
    '"2024-03-10T24:00:00Z"',
    '"2024-03-10 02:30:00Z"',
    '"2024-03-10T02:30:00"',
    "[]",
    "{}",
    "[null]",
    '[1,"a",null,2.5]',
    '[[1],[{"RTT":1}]]',
    '{"a.b":1,"a/b":{"c":[true]},"":2}',
    '{"RTT":"x","RTT":2,"rtt":3}',
    "[" * 70 + "]" * 70,
]

INVALID_JSON = [
    "\n",
    " ",
    '{"a":1',
    '{"a":1} x',
    '{"a":1}{"a":1}',
    '1,"x"]',
    '{"a":1,}',
    "[1,]",
    "{a:1}",
    "{'a':1}",
    '{"a":NaN}',
    "-Infinity",
    '{"a":01}',
    '{"a":1.}',
    '{"a":+1}',
    '{"a":"\\x"}',
    '{"a":"\\u12"}',
    '{"a":"\t"}',
    '{"a":1}\x00',
    '{"a":/* note */1}',
    '\ufeff{"a":1}',
    '{"a":1}\u00a0',
]

EDGE_CASE_CONTENTS = [
    None,
    b"",
    b'{"a":\n1}',
    b'{"a":1}\n\n',
    b' { "a" : 1 }\r\n',
    b'{"a":"\xff\xc3"}\n',
    b'{"a":"\xe2\x82","a":[1,"x"]}',
    b'{"a":\xff}',
    b'{"a":1e999,"b":' + b"9" * 5000 + b"}",
    *(text.encode() for text in EDGE_CASE_VALUES + INVALID_JSON),
]

_REPLY_SCHEMA = {"RTT": "FLOAT", "Rx": {"Sec": "INTEGER"}}
_LINK_SCHEMA = {
    "Addr": "STRING",
    "Probes": [{"TTL": "INTEGER", "Replies": [_REPLY_SCHEMA]}],
}
PAYLOAD_SCHEMAS = {
    "rtt1": {
        "UUID": "STRING",
        "Server": "STRING",
        "Client": "STRING",
        "StartTime": "TIMESTAMP",
        "Samples": [{"RTT": "FLOAT", "RTTVar": "FLOAT", "MinRTT": "FLOAT"}],
    },
    "annot1": {"ASN": "INTEGER", "Country": "STRING", "City": "STRING"},
    "rate1": {
        "measurementUUID": "STRING",
        "measurementTime": "TIMESTAMP",
        "date": "DATE",
        "clientASN": "INTEGER",
        "clientCity": "STRING",
        "latencyMs": ["FLOAT"],
        "download": {"bps": ["FLOAT"], "bytes": ["INTEGER"]},
        "packetLoss": {"lossRatio": "FLOAT"},
        "reachability": {"reachable": "BOOLEAN"},
    },
    "route1": {
        "Trace": {
            "src": "STRING",
            "nodes": [{"addr": "STRING", "links": [{"Links": [_LINK_SCHEMA]}]}],
        }
    },
    "rare1": {
        "id": "INTEGER",
        "ID": "STRING",
        "any thing": "JSON",
        "log": [{"when": ["TIMESTAMP"]}],
    },
}


def _generate_payload(rng, schema, anomaly_rate, name=""):
    if rng.random() < anomaly_rate:
        return rng.choice(EDGE_CASE_VALUES)
    if isinstance(schema, list):
        count = rng.choice([0, 1, 1, 2, 3])
        return (
            "["
            + ",".join(
                _generate_payload(rng, schema[0], anomaly_rate) for _ in range(count)
            )
            + "]"
        )
    if isinstance(schema, dict):
        names = [name for name in schema if rng.random() >= anomaly_rate]
        members = [
            f'"{name}":{_generate_payload(rng, schema[name], anomaly_rate, name)}'
            for name in names
        ]
        if rng.random() < anomaly_rate:
            extra = (
                f'"{rng.choice([*schema, "Extra"])}" : {rng.choice(EDGE_CASE_VALUES)}'
            )
            members.insert(rng.randint(0, len(members)), extra)
        return "{" + ",".join(members) + "}"
    values = {
        "STRING": f"192.0.2.{rng.randrange(3 if name in ('src', 'Country') else 40)}",
        "INTEGER": rng.randrange(1000),
        "FLOAT": rng.randrange(4000) / 8,
        "BOOLEAN": rng.random() < 0.5,
        "TIMESTAMP": f"{at(rng.randrange(9000)).isoformat()}.25+05:30",
        "DATE": "2024-03-10",
        "JSON": {"free": [1, "form"]},
    }
    return to_compact_json(values[schema])


def build_columns(schema):
    columns = []
    for name, field_type in schema.items():
        column = {"name": name, "description": f"about {name}"}
        if isinstance(field_type, list):
            column["mode"], field_type = "REPEATED", field_type[0]
        if isinstance(field_type, dict):
            column["fields"], field_type = build_columns(field_type), "RECORD"
        columns.append(column | {"type": field_type})
    return columns


def build_table_columns(payload_schema):
    archiver = dict.fromkeys(
        ["Version", "GitCommit", "ArchiveURL", "Filename"], "STRING"
    )
    return build_columns({"date": "DATE", "archiver": archiver, "raw": payload_schema})


def _to_legacy_schema_format(columns):
    return [
        {
            "Name": column["name"],
            "Description": column["description"],
            "Repeated": column.get("mode") == "REPEATED",
            "Required": column["name"] == "date",
            "Type": column["type"],
            "Schema": (
                _to_legacy_schema_format(column["fields"])
                if "fields" in column
                else None
            ),
        }
        for column in columns
    ]


def _build_table_schemas():
    tables = {
        datatype: build_table_columns(schema)
        for datatype, schema in PAYLOAD_SCHEMAS.items()
    }
    retyped_column = {
        "name": "raw",
        "type": "RECORD",
        "fields": [{"name": "ASN", "type": "FLOAT"}],
    }
    bodies = {
        ("main", "v1", "rtt1"): json.dumps(tables["rtt1"], indent=1),
        ("main", "v1", "rate1"): to_compact_json(
            _to_legacy_schema_format(tables["rate1"])
        ),
        ("main", "v1", "route1"): to_compact_json(tables["route1"]),
        ("main", "v1", "rare1"): to_compact_json(tables["rare1"]),
        ("main", "v2", "rtt1"): to_compact_json(tables["rtt1"]),
        ("main", "v2", "annot1"): to_compact_json([*tables["annot1"], retyped_column]),
        ("main", "v2", "rate1"): "[ ]",
        ("main", "v2", "route1"): to_compact_json(tables["route1"])[:-9],
        ("main", "v2", "rare1"): to_compact_json(tables["rare1"][:2]),
        ("other", "v1", "rtt1"): '[{"name":"raw","type":"RECORD"}]',
        ("other", "v1", "annot1"): '[{"name":"raw","type":"RECORD","fields":[]}]',
    }
    return [
        {
            "schema_id": schema_id,
            "bucket": bucket,
            "name": f"autoload/{layout}/tables/probe/{datatype}.table.json",
            "updated_at": at(-schema_id),
            "body": body,
        }
        for schema_id, ((bucket, layout, datatype), body) in enumerate(bodies.items())
    ]


def _generate_schema_body(rng, datatype):
    first, *rest = columns = build_columns(PAYLOAD_SCHEMAS[datatype])
    new_column = {
        "name": rng.choice(["x", "y", "é.z"]),
        "type": rng.choice(["INT64", "INTEGER", "BOOL"]),
    }
    valid = [
        columns,
        columns[::-1],
        [*columns, new_column],
        [*rest, new_column | {"mode": "REQUIRED", "policyTags": [], "description": 5}],
        rest or columns,
        [first | {"type": "BYTES"}, *rest],
        [first | {"mode": "REPEATED", "description": ""}, *rest],
        [
            *columns,
            {
                "name": "s",
                "type": "STRUCT",
                "mode": "repeated",
                "fields": [new_column, new_column],
            },
        ],
    ]
    invalid = [
        [],
        [1],
        [{"type": "DATE"}],
        [new_column | {"type": "string"}],
        [new_column | {"type": "RECORD"}],
    ]
    if rng.random() < 0.04:
        return rng.choice([None, "{}", "null", "[", "[] x"])
    schema = rng.choice(invalid if rng.random() < 0.06 else valid)
    return json.dumps(schema, indent=rng.choice([None, 1]))


def _generate_launches(rng):
    edge_case_flags = cycle(
        [
            *(
                {"node_name": name}
                for name in (None, "", "host", "Node1.abc01.a.b", "node1.abc01.a.b\n")
            ),
            *(
                {"node_name": name}
                for name in ("-node1-abc01.p.a.b", "--n1-abc01.p.a.b", "n1.abc01.a")
            ),
            {"bucket": None},
            {"bucket": "", "node_name": None, "local_mode": True},
            {"experiment": ""},
            {"experiment": "../fresh"},
            {"datatypes": None},
            {"datatypes": []},
            {
                "datatypes": ["rtt1", "rtt1"],
                "schema_flags": ["rtt1:/etc/a:b.json", "rtt1:/nowhere"],
            },
            {"datatypes": ["rtt1"], "schema_flags": ["rtt1:a", "rtt1:b"]},
            {"datatypes": ["rtt1", "rate1"], "schema_flags": ["rtt:a", "rate1"]},
            {"schema_flags": ["rtt1"]},
            {"spool_root": "/var/spool/"},
            {"home": "autoload/v2"},
            {"home": "autoload/v10", "organization": "org1"},
            {"home": "autoload/v2", "organization": "org1\n"},
        ]
    )
    launches, files = [], []
    for launch_id in range(200):
        flags = {
            "agent_id": rng.choice([1, 1, 2, 3, 4, 9]),
            "started_at": at(rng.randrange(60)),
            "local_mode": rng.choice([None, False, False, False, True]),
            "upload_schema": rng.choice([None, True, False]),
            "datatypes": rng.sample(list(PAYLOAD_SCHEMAS), rng.randint(1, 3)),
        }
        if launch_id % 4 == 0:
            flags |= next(edge_case_flags)
        elif launch_id % 5 == 0:
            flags |= {"home": "autoload/v2", "organization": "org1"}
        launches.append(make_launch(launch_id, **flags))
        paths = {
            f"/var/spool/datatypes/{datatype}.json": datatype
            for datatype in PAYLOAD_SCHEMAS
        }
        for path, datatype in (paths | {"/etc/a:b.json": "rtt1"}).items():
            files.append(
                {
                    "launch_id": launch_id,
                    "path": path,
                    "body": _generate_schema_body(rng, datatype),
                }
            )
    latest_flags_by_agent = {
        1: {"datatypes": ["annot1", "rtt1"]},
        2: {"datatypes": []},
        3: {"datatypes": ["annot1"]},
        4: {"datatypes": ["rate1", "rtt1", "route1"], "bucket": "other"},
    }
    for agent_id, flags in latest_flags_by_agent.items():
        launches.append(make_launch(200 + agent_id, agent_id=agent_id, **flags))
        for datatype in flags["datatypes"]:
            body = to_compact_json(
                build_columns(PAYLOAD_SCHEMAS[datatype] | {f"by{agent_id}": "DATE"})
            )
            path = f"/var/spool/datatypes/{datatype}.json"
            files.append({"launch_id": 200 + agent_id, "path": path, "body": body})
    return launches, files


def _generate_measurement_path(rng, datatype, day):
    return f"/var/spool/probe/{datatype}/{day:%Y/%m/%d}/m{rng.randrange(25)}.json"


def _generate_spool_files(rng):
    edge_cases = [
        *({"path": path} for path in EDGE_CASE_PATHS * 3),
        *({"content": content, "agent_id": 3} for content in EDGE_CASE_CONTENTS),
        *({"kind": kind} for kind in (None, "dir", "pipe")),
        *({"size": size, "agent_id": 1} for size in (None, -1, 0, 2000, 2001, 1500)),
        {"path": "{dir}/2024/02/30/m.json", "size": 5000},
        {"modified_at": None},
    ]
    files = []
    for file_id, overrides in enumerate(edge_cases + [{}] * 500):
        datatype = rng.choice(["rtt1", "rtt1", "annot1"])
        arrival_s = rng.randrange(300) * 60 if file_id % 4 else 3600
        day = START_TIME - timedelta(days=rng.choice([0, 0, 0, 1, 5]))
        payload = (
            _generate_payload(rng, PAYLOAD_SCHEMAS[datatype], 0.02)
            if file_id % 9
            else rng.choice(INVALID_JSON)
        )
        fields = {
            "agent_id": rng.choice([1, 1, 1, 2, 3, 4, 9]),
            "datatype": datatype,
            "path": _generate_measurement_path(rng, datatype, day),
            "arrived_at": at(arrival_s),
            "modified_at": at(
                arrival_s - rng.choice([0, 0.000001, 30, 7200, 90000, -500])
            ),
            "content": payload.encode() + b"\n",
        } | overrides
        fields["path"] = fields["path"].replace("{dir}", f"/var/spool/probe/{datatype}")
        files.append(make_spool_file(file_id, **fields))
    return _add_duplicates(rng, files)


def _generate_events(rng, files):
    ops = ["close_write"] * 6 + ["moved_to", "ack", "ack", "ack", "modify", "ACK"]
    events = []
    for file in files:
        for _ in range(rng.randrange(3)):
            op, path = rng.choice(ops), file["path"]
            if rng.random() < 0.04:
                op = rng.choice(["restart", "restart", op])
                path = None
            event_at = file["arrived_at"] + timedelta(
                seconds=rng.choice([0, 0, -60, 60, 1800, 9000])
            )
            event = {
                "agent_id": file["agent_id"],
                "op": op,
                "path": path,
                "event_at": event_at,
            }
            events.append(event | {"event_id": len(events)})
    return _add_duplicates(rng, events)


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, 40) + rows[-1:] * 30
    rng.shuffle(rows)
    return rows


_DATA_LINE_MUTATIONS = [
    lambda line: line[:-7],
    lambda line: "",
    lambda line: line + "\r",
    lambda line: line + "}",
    lambda line: f"[{line}]",
    lambda line: line.replace("Date", "date")
    .replace("Archiver", "archiver")
    .replace("Raw", "raw"),
    lambda line: line.replace("-", "/", 2),
    lambda line: line.replace("-", "/", 1),
    lambda line: line.replace('"Raw":', ' "Raw" :\t'),
    lambda line: line.replace('"Raw":', '"Raw":{"Raw":1},"R\\u0061w": '),
    lambda line: line.replace(
        '"Archiver"', '"Archiver":{"Filename":"first"},"Archiver"'
    ),
    lambda line: line.replace('"Archiver"', '"Ar\\u0063hiver"'),
    lambda line: line.replace('"GitCommit":"abc1234"', '"GitCommit":1234'),
    lambda line: line.replace('"Filename":"', '"Filename":"\\u00e9\\/\\"'),
    lambda line: line.replace('.json"}', '"}'),
    lambda line: line.replace('.json"}', '.json","Filename":""}'),
    lambda line: line.replace("gs://", "gs://old-"),
    lambda line: line[: line.index(',"Raw"')] + "}",
    lambda line: line[:-1] + ',"After":{"Raw":2}} ',
]

_INDEX_LINE_MUTATIONS = [
    lambda line: line[:-1],
    lambda line: "",
    lambda line: f" {line}\r",
    lambda line: line.replace("Filename", "filename"),
    lambda line: line.replace('"Size":', '"Size":1'),
    lambda line: line.replace(',"TimeAdded"', '.0,"TimeAdded"'),
    lambda line: line.replace('"Size":', '"Size":"x","Note":[1],"Size":'),
    lambda line: line.replace('Z"', '"'),
    lambda line: line.replace('"TimeAdded":"2024/03', '"TimeAdded":"2024/13'),
]

_OBJECT_NAME_MUTATIONS = [
    lambda name: name + ".tmp",
    lambda name: name + "\n",
    lambda name: name.replace("autoload", "Autoload"),
    lambda name: name.replace("-probe-", "-other-"),
    lambda name: name.replace("/2024/", "/x/2024/"),
    lambda name: name.replace("/2024/0", "/2024/2"),
    lambda name: name.replace("T0", "T3"),
    lambda name: name.replace("0Z", "Z"),
    lambda name: name.replace("/v1/", "/v10/"),
]

_COMPRESSION_VARIANTS = [
    lambda body: b"",
    lambda body: body,
    lambda body: gzip.compress(body)[:-3],
    lambda body: gzip.compress(body)[:-8] + bytes(range(8)),
    lambda body: gzip.compress(body) + bytes(4),
    lambda body: gzip.compress(body[:9]) + gzip.compress(b"") + gzip.compress(body[9:]),
    lambda body: gzip.compress(body + b"\n"),
    lambda body: gzip.compress(body + b"\n\n"),
    lambda body: gzip.compress(body.replace(b"192.", b"\xf0\x9f\xff")),
]


def _generate_bundles(rng):
    """Yield each object's bucket, name, creation time and lines."""
    data_mutations, index_mutations, name_mutations = map(
        cycle, (_DATA_LINE_MUTATIONS, _INDEX_LINE_MUTATIONS, _OBJECT_NAME_MUTATIONS)
    )
    for bundle_no in range(260):
        datatype = rng.choice([*PAYLOAD_SCHEMAS, "rtt1", "annot1"])
        day = START_TIME - timedelta(days=rng.choice([0, rng.randrange(25)]))
        opened_at = day + timedelta(
            days=rng.choice([0, 0, 0, 9]), seconds=bundle_no // 2 * 60
        )
        bucket = rng.choice(["main"] * 9 + ["other"])
        home = rng.choice(["autoload/v1"] * 3 + ["autoload/v2/org1"])
        machine = "node1" if bundle_no % 2 else rng.choice(["node2", "node3"])
        names = [
            make_object_name(opened_at, datatype, kind, day, machine, home)
            for kind in ("data", "index")
        ]
        version = rng.choice(["v1.0", "v1.0", "v1.1", None])
        data, index = [], []
        for _ in range(rng.choice([0, 1, 2, 3, 5, 9])):
            path = _generate_measurement_path(rng, datatype, day)
            payload = _generate_payload(
                rng, PAYLOAD_SCHEMAS[datatype], rng.choice([0, 0.03, 0.3])
            )
            line = make_data_line(
                path, payload, f"gs://{bucket}/{names[0]}", day, version
            )
            data.append(next(data_mutations)(line) if rng.random() < 0.08 else line)
            entry = index_line(path, len(data[-1].encode()), opened_at)
            index.append(next(index_mutations)(entry) if rng.random() < 0.04 else entry)
        index = rng.choice([index] * 12 + [index[1:], index[::-1], index * 2])
        delays = 0, rng.choice([1, 1, 1, -2, 3600, 3600.000001, -3600, 20000])
        for name, delay, lines in zip(names, delays, (data, index)):
            name = next(name_mutations)(name) if rng.random() < 0.04 else name
            if rng.random() > 0.06:
                yield bucket, name, opened_at + timedelta(seconds=3600 + delay), lines


def generate_edge_case_tables(seed=7):
    """Return all input tables as lists of rows, keyed by table name."""
    rng = Random(seed)
    compressors = cycle(_COMPRESSION_VARIANTS)
    objects, lines, blobs = [], [], []
    for object_id, (bucket, name, created_at, object_lines) in enumerate(
        _generate_bundles(rng)
    ):
        content = (next(compressors) if object_id % 7 == 0 else gzip.compress)(
            "\n".join(object_lines).encode()
        )
        size = rng.choice([len(content)] * 5 + [0, 100, 101, 10**8 + 1])
        objects.append(
            make_archive_object(
                object_id, name, bucket=bucket, created_at=created_at, stored_bytes=size
            )
        )
        blobs.append(objects[-1] | {"blob_id": object_id, "content": content})
        lines += make_line_rows(object_id, object_lines)
    lines += make_line_rows(10**6, [make_data_line("/no/such/object.json", "{}")])
    rng.shuffle(lines)
    files = _generate_spool_files(rng)
    launches, schema_files = _generate_launches(rng)
    return {
        "agents": AGENTS,
        "spool_files": files,
        "watch_events": _generate_events(rng, files),
        "launches": launches,
        "schema_files": schema_files,
        "table_schemas": _build_table_schemas(),
        "archive_objects": objects,
        "archive_lines": lines,
        "bundle_blobs": blobs,
    }
