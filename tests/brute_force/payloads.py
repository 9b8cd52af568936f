"""Brute-force reference implementations of payload type casting and schema validation jobs."""

from collections import Counter, defaultdict
from functools import cached_property
from statistics import fmean

from tests.brute_force.tools import (
    Record,
    digest,
    first_matching_label,
    group_records,
    member,
    sort_records,
    percentile,
    pick,
    typed,
)

KINDS = ["RECORD", "BOOLEAN", "INTEGER", "FLOAT", "TIMESTAMP", "DATE", "STRING"]


def _find_violations(path, value, fields):
    field = fields.get(path)
    if field is None:
        yield path, "undeclared"
    elif field.mode == "REPEATED" and value is not None and not isinstance(value, list):
        yield path, "wrong_type"
    else:
        for item in value or [] if field.mode == "REPEATED" else [value]:
            if item is not None and typed(item, field.type) is None:
                yield path, "wrong_type"
            elif item and field.type == "RECORD":
                for name, child in item.items():
                    yield from _find_violations(f"{path}.{name}", child, fields)


def _explode_violations(rows):
    return [
        row.plus(field_path=path, violation=kind)
        for row in rows
        for path, kind in row.violations
    ]


def _count_outcomes(checked_rows):
    for key, rows in group_records(
        checked_rows, "bucket table_object file_date"
    ).items():
        counts = Counter(row.fate for row in rows)
        yield *key, *(
            counts[outcome] for outcome in ("unreadable", "held", "rejected", "loaded")
        )


def _iter_field_values(record, prefix=""):
    for name, value in record.items():
        for item in value if isinstance(value, list) else [value]:
            if item is not None and not isinstance(item, list):
                yield prefix + name, item, isinstance(value, list)
            if isinstance(item, dict):
                yield from _iter_field_values(item, f"{prefix}{name}.")


def _is_populated(value, path_parts):
    if isinstance(value, list):
        return any(_is_populated(item, path_parts) for item in value)
    return (
        _is_populated(member(value, path_parts[0]), path_parts[1:])
        if path_parts
        else value is not None
    )


def _cast_array(value, element_type):
    return (
        [typed(item, element_type) for item in value]
        if isinstance(value, list)
        else None
    )


def _nested_objects(value, *path_parts):
    """Flatten the nested arrays along a field path and return the objects at its end."""
    if not path_parts:
        return [value] if isinstance(value, dict) else []
    items = member(value, path_parts[0])
    nested = (
        _nested_objects(item, *path_parts[1:])
        for item in (items if isinstance(items, list) else [])
    )
    return [item for items in nested for item in items]


def _min_non_null(values):
    return min((value for value in values if value is not None), default=None)


def _parse_rtt(line):
    samples = _cast_array(member(line.payload, "Samples"), "RECORD")
    rtt_fields = ("RTT", "RTTVar", "MinRTT")
    return (
        *(
            typed(member(line.payload, name), "STRING")
            for name in ("UUID", "Server", "Client")
        ),
        typed(member(line.payload, "StartTime"), "TIMESTAMP"),
        samples
        and [
            s if s is None else [typed(s.get(f), "FLOAT") for f in rtt_fields]
            for s in samples
        ],
    )


class PayloadJobs:
    @cached_property
    def checked_lines(self):
        lines = []
        for line in self.readable + [
            line for line in self.data_lines if not line.readable
        ]:
            table_object = (
                f"{line.home}/tables/{line.experiment}/{line.datatype}.table.json"
            )
            schema = self.registry.get((line.bucket, table_object))
            can_load = line.readable and schema and schema.fields
            can_validate = can_load and line.raw is not None
            violations = (
                set(_find_violations("raw", line.payload, schema.fields))
                if can_validate
                else set()
            )
            outcome = (
                "rejected"
                if violations
                else "loaded" if can_load else "held" if line.readable else "unreadable"
            )
            schema_id = schema.schema_id if can_load else None
            lines.append(
                line.plus(
                    table_object=table_object,
                    schema_id=schema_id,
                    violations=violations,
                    fate=outcome,
                )
            )
        return lines

    @cached_property
    def records(self):
        return [line for line in self.readable if isinstance(line.payload, dict)]

    def _of(self, datatype):
        return [line for line in self.readable if line.datatype == datatype]

    def payload_violations(self):
        return pick(
            _explode_violations(self.checked_lines),
            "object_id line_no field_path violation schema_id",
        )

    def stream_schema_drift(self):
        violations = _explode_violations(self.checked_lines)
        for key, lines in group_records(
            violations, "schema_id field_path violation"
        ).items():
            first, last = lines[0], lines[-1]
            yield *key, len(
                lines
            ), first.created_at, last.created_at, first.object_id, first.line_no

    def load_bundles_to_tables(self):
        return _count_outcomes(self.checked_lines)

    def evolve_loaded_tables(self):
        for key, lines in group_records(
            self.checked_lines, "bucket table_object"
        ).items():
            old_fields, new_fields = (
                key in registry and registry[key].fields or {}
                for registry in (self.registry, self.replayed[1])
            )
            action = first_matching_label(
                ("no_schema", not new_fields),
                ("created", not old_fields),
                (
                    "blocked",
                    set(pick(old_fields.values(), "path type mode"))
                    - set(pick(new_fields.values(), "path type mode")),
                ),
                ("widened", len(new_fields) > len(old_fields)),
                otherwise="unchanged",
            )
            evolves = action in ("created", "widened")
            retry_lines = [
                line for line in lines if evolves and line.fate in ("held", "rejected")
            ]
            n_released = sum(
                line.raw is None
                or not any(_find_violations("raw", line.payload, new_fields))
                for line in retry_lines
            )
            n_loaded = n_released + sum(line.fate == "loaded" for line in lines)
            yield *key, action, evolves * (
                len(new_fields) - len(old_fields)
            ), n_released, n_loaded, len(lines) - n_loaded

    @cached_property
    def _checked_files(self):
        files = []
        for file in sort_records(
            (f for f in self.files() if f.fate == "archived"), "arrived_at file_id"
        ):
            table_object = (
                f"{file.agent.home}/tables/{file.experiment}/{file.datatype}.table.json"
            )
            schema = self.registry.get((file.agent.bucket, table_object))
            can_load = schema and schema.fields
            violations = (
                set(_find_violations("raw", file.value, schema.fields))
                if can_load
                else set()
            )
            outcome = "rejected" if violations else "loaded" if can_load else "held"
            files.append(
                file.plus(
                    bucket=file.agent.bucket,
                    table_object=table_object,
                    violations=violations,
                    fate=outcome,
                )
            )
        return files

    def spool_to_tables(self):
        return _count_outcomes(self._checked_files)

    def spool_schema_preflight(self):
        violations = _explode_violations(self._checked_files)
        for key, files in group_records(
            violations, "agent_id datatype field_path violation"
        ).items():
            yield *key, len(files), files[0].arrived_at, files[-1].arrived_at, files[
                0
            ].path

    def field_fill_rates(self):
        lines_by_schema = group_records(self.checked_lines, "schema_id")
        for schema in self.registry.values():
            lines = lines_by_schema.get((schema.schema_id,), [])
            for field in (
                f for f in schema.fields.values() if f.path.startswith("raw.")
            ):
                n_populated = sum(
                    _is_populated(line.payload, field.names[1:]) for line in lines
                )
                fill_rate = n_populated / len(lines) if lines else None
                yield schema.schema_id, field.path, len(lines), n_populated, fill_rate

    def infer_datatype_schemas(self):
        observations_by_field = defaultdict(list)
        for line in self.records:
            for path, *observation in _iter_field_values(line.payload):
                observations_by_field[line.datatype, path].append(observation)
        for key, observations in observations_by_field.items():
            values, in_array = zip(*observations)
            type_counts = Counter(
                next(t for t in KINDS if typed(v, t) is not None) for v in values
            )
            inferred_type = max(KINDS, key=type_counts.__getitem__)
            inferred_type = (
                "FLOAT"
                if inferred_type == "INTEGER" and type_counts["FLOAT"]
                else inferred_type
            )
            mode = "REPEATED" if sum(in_array) > len(values) / 2 else "NULLABLE"
            yield *key, inferred_type, mode, len(values), sum(
                typed(value, inferred_type) is None for value in values
            )

    def sample_payloads(self, size=100):
        for key, lines in group_records(self.records, "datatype").items():
            lines.sort(
                key=lambda line: digest(f"{line.bucket}/{line.name}#{line.line_no}")
            )
            for rank, line in enumerate(lines[:size], 1):
                yield *key, rank, *line.pick("object_id line_no raw")

    def typed_rtt_rows(self):
        return [
            (*line.pick("object_id line_no file_date"), *_parse_rtt(line))
            for line in self._of("rtt1")
        ]

    def typed_rate_rows(self):
        columns = [
            (typed, "measurementUUID", "STRING"),
            (typed, "measurementTime", "TIMESTAMP"),
            (typed, "date", "DATE"),
            (typed, "clientASN", "INTEGER"),
            (typed, "clientCountry", "STRING"),
            (typed, "clientCity", "STRING"),
            (_cast_array, "latencyMs", "FLOAT"),
            (_cast_array, "download bps", "FLOAT"),
            (_cast_array, "download bytes", "INTEGER"),
            (_cast_array, "upload bps", "FLOAT"),
            (typed, "packetLoss lossRatio", "FLOAT"),
            (typed, "reachability reachable", "BOOLEAN"),
        ]
        for line in self._of("rate1"):
            values = (
                cast(member(line.payload, *path.split()), dtype)
                for cast, path, dtype in columns
            )
            yield line.object_id, line.line_no, *values

    def typed_route_links(self):
        for line in self._of("route1"):
            trace = member(line.payload, "Trace")
            hops = [
                (n, link)
                for n in _nested_objects(trace, "nodes")
                for link in _nested_objects(n, "links", "Links")
            ]
            for link_no, (node, link) in enumerate(hops):
                replies = _nested_objects(link, "Probes", "Replies")
                addresses = trace.get("src"), node.get("addr"), link.get("Addr")
                yield (
                    line.object_id,
                    line.line_no,
                    link_no,
                    *(typed(address, "STRING") for address in addresses),
                    len(replies),
                    _min_non_null(
                        typed(reply.get("RTT"), "FLOAT") for reply in replies
                    ),
                    _min_non_null(
                        typed(member(reply, "Rx", "Sec"), "INTEGER")
                        for reply in replies
                    ),
                )

    def route_hop_distance(self):
        links = {row[3:6] for row in self.typed_route_links()}
        shortest = {
            source: (0, source) for source, _, _ in links if source not in (None, "*")
        }
        edges = {(src, dst) for _, src, dst in links if not {src, dst} & {None, "*"}}
        previous = None
        while previous != shortest:
            previous = dict(shortest)
            for src, dst in (edge for edge in edges if edge[0] in shortest):
                candidate = shortest[src][0] + 1, shortest[src][1]
                shortest[dst] = min(shortest.get(dst, candidate), candidate)
        return [
            (address, *hops_and_source) for address, hops_and_source in shortest.items()
        ]

    @cached_property
    def _annotated(self):
        rows = []
        for key, (*_, line) in self.measurements.items():
            if line.datatype == "rtt1":
                annotation_lines = self.measurements.get((*key[:2], "annot1", *key[3:]))
                annotation = annotation_lines and annotation_lines[-1].payload
                _, _, client, _, samples = _parse_rtt(line)
                enrichment = Record(
                    client=client,
                    min_rtt=_min_non_null(
                        sample and sample[0] for sample in samples or []
                    ),
                    annotated=bool(annotation_lines),
                    asn=typed(member(annotation, "ASN"), "INTEGER"),
                    country=typed(member(annotation, "Country"), "STRING"),
                    city=typed(member(annotation, "City"), "STRING"),
                )
                rows.append(line.plus(**vars(enrichment)))
        return rows

    def annotated_measurements(self):
        line_columns = "object_id line_no file_date measurement_id"
        return pick(
            self._annotated, f"{line_columns} client min_rtt annotated asn country city"
        )

    def daily_rtt_by_country(self):
        for key, rows in group_records(self._annotated, "file_date country").items():
            rtts = [row.min_rtt for row in rows if row.min_rtt is not None]
            counts = len(rows), len({row.client for row in rows} - {None}), len(rtts)
            mean = fmean(rtts) if rtts else None
            yield *key, *counts, mean, percentile(rtts, 50), percentile(rtts, 95)
