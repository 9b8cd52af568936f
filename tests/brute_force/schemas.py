"""Brute-force reference implementations of launch validation and schema registry jobs."""

import re
from functools import cache, cached_property

from tests.brute_force.tools import (
    Record,
    digest,
    first_matching_label,
    group_records,
    latest_per_key,
    parse_node_name,
    sort_records,
    parse_json,
    pick,
)

TYPE_ALIASES = {
    "INT64": "INTEGER",
    "FLOAT64": "FLOAT",
    "BOOL": "BOOLEAN",
    "STRUCT": "RECORD",
}
KNOWN_TYPES = "STRING BYTES TIMESTAMP DATE TIME DATETIME NUMERIC BIGNUMERIC GEOGRAPHY JSON".split()
KNOWN_TYPES += [*TYPE_ALIASES, *TYPE_ALIASES.values()]


def _require(condition):
    if not condition:
        raise ValueError


def _file_columns(columns, prefix=""):
    _require(
        isinstance(columns, list)
        and columns
        and all(isinstance(c, dict) for c in columns)
    )
    for column in columns:
        name = column.get("name")
        description = column.get("description")
        _require(isinstance(name, str) and name and column.get("type") in KNOWN_TYPES)
        column_type = TYPE_ALIASES.get(column["type"], column["type"])
        yield Record(
            path=prefix + name,
            type=column_type,
            mode=(
                column["mode"]
                if column.get("mode") in ["REPEATED", "REQUIRED"]
                else "NULLABLE"
            ),
            description=(
                description if isinstance(description, str) and description else None
            ),
            unsupported=bool(
                set(column) - {"name", "type", "mode", "description", "fields"}
            ),
            repeated=[sibling.get("name") for sibling in columns].count(name) > 1,
        )
        if column_type == "RECORD":
            yield from _file_columns(column.get("fields"), f"{prefix}{name}.")


def _published_columns(columns, prefix="", depth=1):
    _require(
        isinstance(columns, list)
        and all(isinstance(column, dict) for column in columns)
    )
    for column in columns:
        name = column.get("name", column.get("Name"))
        column_type = column.get("type", column.get("Type"))
        _require(isinstance(name, str) and isinstance(column_type, str))
        mode = first_matching_label(
            (
                "REPEATED",
                column.get("mode") == "REPEATED" or column.get("Repeated") is True,
            ),
            (
                "REQUIRED",
                column.get("mode") == "REQUIRED" or column.get("Required") is True,
            ),
            otherwise="NULLABLE",
        )
        yield Record(
            path=prefix + name, names=[name], type=column_type, mode=mode, depth=depth
        )
        if column_type == "RECORD":
            children = column.get(
                "Schema" if isinstance(column.get("Schema"), list) else "fields"
            )
            for child in _published_columns(children, f"{prefix}{name}.", depth + 1):
                yield child.plus(names=[name, *child.names])


@cache
def read_schema_file(body):
    """Parse a schema file and return (status, datatype columns, compiled table columns)."""
    if body is None or not isinstance(parse_json(body), list):
        return "missing" if body is None else "malformed", None, None
    archiver_fields = [
        {"name": name, "type": "STRING", "mode": "REQUIRED"}
        for name in ("Version", "GitCommit", "ArchiveURL", "Filename")
    ]
    table_schema = [
        {"name": "date", "type": "DATE", "mode": "REQUIRED"},
        {
            "name": "archiver",
            "type": "RECORD",
            "mode": "REQUIRED",
            "fields": archiver_fields,
        },
        {"name": "raw", "type": "RECORD", "fields": parse_json(body)},
    ]
    try:
        return (
            "ok",
            list(_file_columns(parse_json(body))),
            list(_file_columns(table_schema)),
        )
    except ValueError:
        return "invalid", None, None


def parse_published_schema(body):
    """Parse a published schema and return (status, columns keyed by field path)."""
    try:
        fields = index_by_path(_published_columns(parse_json(body)))
    except ValueError:
        return "malformed", {}
    return "ok" if fields else "empty", fields


def index_by_path(columns):
    return {column.path: column for column in columns}


def _flag_error(launch):
    flag_errors = [
        ("flag_unmatched" if ":" in flag else "bad_flag_format", flag)
        for flag in launch.schema_flags
        if ":" not in flag or flag.split(":")[0] not in launch.datatypes
    ]
    file_errors = [
        (f"schema_{schema_file.status}", schema_file.datatype)
        for schema_file in launch.listed
        if schema_file.status in ("missing", "malformed")
    ]
    error = first_matching_label(
        ("no_node", not launch.local_mode and not launch.node_name),
        ("no_bucket", not launch.local_mode and not launch.bucket),
        ("no_experiment", not launch.experiment),
        (
            "bad_node_name",
            launch.node_name and parse_node_name(launch.node_name)[0] == "invalid",
        ),
        ("no_datatype", not launch.datatypes),
        ("too_many_schema_flags", len(launch.schema_flags) > len(launch.datatypes)),
        *((flag_error, True) for flag_error in flag_errors),
        (
            "organization_required",
            not launch.organization and "autoload/v1" not in launch.home,
        ),
        (
            "organization_forbidden",
            launch.organization and "autoload/v1" in launch.home,
        ),
        ("bad_organization", re.search("[^a-z0-9]", launch.organization or "")),
        *((file_error, True) for file_error in file_errors),
    )
    return error if isinstance(error, tuple) else (error, None)


def _first_last_seen(launches):
    start_times = [launch.started_at for launch in launches]
    return min(start_times), max(start_times)


class SchemaJobs:
    @cached_property
    def launches(self):
        schema_bodies = {
            (file.launch_id, file.path): file.body
            for file in self.table("schema_files")
        }
        launches = []
        for row in sort_records(self.table("launches"), "started_at launch_id"):
            defaults = {
                "home": "autoload/v1",
                "spool_root": "/var/spool",
                "upload_schema": True,
            }
            defaults |= {"datatypes": [], "schema_flags": []}
            fill_values = {
                name: value
                for name, value in defaults.items()
                if getattr(row, name) is None
            }
            launch = row.plus(listed=[], **fill_values)
            for datatype in dict.fromkeys(launch.datatypes):
                prefix = f"{datatype}:"
                paths = [
                    f.removeprefix(prefix)
                    for f in launch.schema_flags
                    if f.startswith(prefix)
                ]
                path = [*paths, f"{launch.spool_root}/datatypes/{datatype}.json"][0]
                status, columns, compiled = read_schema_file(
                    schema_bodies.get((launch.launch_id, path))
                )
                schema_file = launch.plus(
                    datatype=datatype, path=path, status=status, columns=columns
                )
                schema_file.compiled = compiled
                schema_file.table_object = (
                    f"{launch.home}/tables/{launch.experiment}/{datatype}.table.json"
                )
                launch.listed.append(schema_file)
            launch.error, launch.culprit = _flag_error(launch)
            launches.append(launch)
        return launches

    @cached_property
    def registry(self):
        return {
            (schema.bucket, schema.name): schema.plus(
                fields=parse_published_schema(schema.body)[1]
            )
            for schema in self.table("table_schemas")
        }

    @cached_property
    def _daemons(self):
        return [
            launch
            for launch in self.launches
            if not launch.error and not launch.local_mode
        ]

    @cached_property
    def _usable(self):
        return [
            file
            for launch in self.launches
            for file in launch.listed
            if file.status == "ok"
        ]

    @staticmethod
    def gate(launch, schema_file, registry):
        published = registry.get((launch.bucket, schema_file.table_object))
        diff_counts = None, None, None
        if schema_file.compiled and published and published.fields:
            new_fields = index_by_path(schema_file.compiled)
            old_fields = published.fields
            n_type_changes = sum(
                new_fields[path].type != old_fields[path].type
                for path in new_fields
                if path in old_fields
            )
            diff_counts = (
                n_type_changes,
                len(new_fields.keys() - old_fields.keys()),
                len(old_fields.keys() - new_fields.keys()),
            )
        verdict = first_matching_label(
            ("invalid", not schema_file.compiled),
            ("not_found", not published),
            ("compare_error", diff_counts[0] is None),
            *zip(("type_mismatch", "new_fields", "only_in_old"), diff_counts),
            otherwise="match",
        )
        decision = first_matching_label(
            (
                "publish",
                verdict in ("not_found", "new_fields") and launch.upload_schema,
            ),
            (
                "accept",
                verdict == "match"
                or (verdict == "only_in_old" and not launch.upload_schema),
            ),
            otherwise="refuse",
        )
        return *diff_counts, verdict, decision

    def node_name_parts(self):
        return [
            (launch.launch_id, *parse_node_name(launch.node_name))
            for launch in self.launches
        ]

    def launch_checks(self):
        return pick(self.launches, "launch_id error culprit")

    def datatype_schema_files(self):
        return [
            (
                *schema_file.pick("launch_id datatype path status"),
                schema_file.columns and len(schema_file.columns),
            )
            for launch in self.launches
            for schema_file in launch.listed
        ]

    def published_schema_fields(self):
        for schema in self.table("table_schemas"):
            status, fields = parse_published_schema(schema.body)
            for field in pick(fields.values(), "path type mode depth") or [(None,) * 4]:
                yield schema.schema_id, status, *field

    def compile_table_schemas(self):
        for launch in (
            launch for launch in self.launches if launch.local_mode and not launch.error
        ):
            for schema_file in launch.listed:
                if schema_file.status != "ok":
                    break
                for position, column in enumerate(
                    pick(schema_file.compiled, "path type mode description")
                ):
                    yield launch.launch_id, schema_file.datatype, position, *column

    def schema_gate(self):
        return [
            (
                *schema_file.pick("launch_id datatype table_object"),
                *self.gate(launch, schema_file, self.registry),
            )
            for launch in self._daemons
            for schema_file in launch.listed
        ]

    def schema_field_diff(self):
        missing_field = Record(type=None, mode=None)
        for schema_file in (
            schema_file for launch in self._daemons for schema_file in launch.listed
        ):
            if self.gate(schema_file, schema_file, self.registry)[0] is None:
                continue
            new_fields = index_by_path(schema_file.compiled)
            old_fields = self.registry[
                schema_file.bucket, schema_file.table_object
            ].fields
            report_no = 0
            for path in sorted(new_fields | old_fields):
                new = new_fields.get(path, missing_field)
                old = old_fields.get(path, missing_field)
                change = first_matching_label(
                    ("only_in_new", old is missing_field),
                    ("only_in_old", new is missing_field),
                    ("type_changed", old.type != new.type),
                    ("mode_changed", old.mode != new.mode),
                )
                if change:
                    report_no += 1
                    diff_values = old.type, new.type, old.mode, new.mode
                    yield schema_file.launch_id, schema_file.datatype, path, change, *diff_values, report_no

    @cached_property
    def replayed(self):
        registry = {
            key: s.plus(revision=0, launch_id=None) for key, s in self.registry.items()
        }
        rows, dropped_fields = [], []
        for launch in self._daemons:
            for schema_file in launch.listed:
                key = launch.bucket, schema_file.table_object
                *_, verdict, decision = self.gate(launch, schema_file, registry)
                revision = (registry[key].revision if key in registry else 0) + (
                    decision == "publish"
                )
                if decision == "publish":
                    new_fields = index_by_path(schema_file.compiled)
                    published_at = launch.started_at
                    old_fields = registry[key].fields if key in registry else {}
                    for path in old_fields.keys() - new_fields.keys():
                        dropped_fields.append(
                            (
                                launch.launch_id,
                                published_at,
                                *key,
                                revision,
                                path,
                                old_fields[path].type,
                            )
                        )
                    registry[key] = launch.plus(
                        fields=new_fields, revision=revision, updated_at=published_at
                    )
                rows.append(
                    (
                        launch.launch_id,
                        schema_file.datatype,
                        *key,
                        verdict,
                        decision,
                        revision,
                    )
                )
                if decision == "refuse":
                    break
        return rows, registry, dropped_fields

    def publish_table_schemas(self):
        return self.replayed[0]

    def dropped_published_fields(self):
        return self.replayed[2]

    def stream_schema_registry(self):
        return [
            (
                *key,
                *schema.pick("revision launch_id updated_at"),
                len(schema.fields) or None,
            )
            for key, schema in self.replayed[1].items()
        ]

    def schema_lint(self):
        findings = [
            schema_file.plus(field_path=column.path, finding=finding)
            for schema_file in self._usable
            for column in schema_file.columns
            for finding, applies in [
                ("required_mode", column.mode == "REQUIRED"),
                ("no_description", not column.description),
                ("unsupported_option", column.unsupported),
                ("repeated_name", column.repeated),
            ]
            if applies
        ]
        for key, group in group_records(
            findings, "datatype field_path finding"
        ).items():
            yield *key, len(group_records(group, "launch_id")), len(
                group_records(group, "agent_id")
            ), *_first_last_seen(group)

    def fleet_schema_variants(self):
        usages = []
        for schema_file in self._usable:
            signatures = sorted(
                f"{c.path}:{c.type}"
                for c in index_by_path(schema_file.columns).values()
            )
            usages.append(
                schema_file.plus(
                    fingerprint=digest("\n".join(signatures)), n_fields=len(signatures)
                )
            )
        variant_columns = "datatype fingerprint n_fields"
        current_variants = pick(
            latest_per_key(usages, "datatype agent_id", "started_at launch_id"),
            variant_columns,
        )
        for key, group in group_records(usages, variant_columns).items():
            yield *key, len(group), *_first_last_seen(group), current_variants.count(
                key
            )
