"""Brute-force reference for the uploader and watchers, processing one file or event at a time."""

import posixpath
import re
from collections import Counter
from datetime import datetime
from functools import cache, cached_property
from itertools import count, product

from tests.brute_force.tools import (
    INVALID,
    MICROSECOND,
    SECOND,
    TIMESTAMP_FORMAT,
    TIME_ADDED_FORMAT,
    Record,
    digest,
    parse_time_strict,
    first_matching_label,
    group_records,
    latest_per_key,
    parse_node_name,
    sort_records,
    parse_json,
    percentile,
    pick,
    quote,
)

ARRIVAL_ORDER = "arrived_at file_id"
BUNDLE_KEY = "agent_id datatype file_date bundle_no"
READY_OPS = ("close_write", "moved_to")
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def clean(path):
    return posixpath.normpath(re.sub("/+", "/", path))


def watched(path, agent):
    name = path.rpartition("/")[2]
    return not agent.extensions or (
        "." in name and name[name.rindex(".") :] in agent.extensions
    )


def with_verdict(entry):
    raw = (entry.content or b"").removesuffix(b"\n")
    value = parse_json(raw.decode(errors="replace"))
    verdict = first_matching_label(
        ("unreadable", entry.content is None),
        ("empty", entry.content == b""),
        ("invalid_json", value is INVALID),
        ("not_one_line", b"\n" in raw),
        otherwise="ok",
    )
    return entry.plus(raw=raw, value=value, verdict=verdict)


def admitted(entry, agent):
    path = clean(entry.path)
    data_dir = clean(f"{agent.spool_root}/{agent.experiment}/{entry.datatype}")
    date_dir, _, name = path[len(data_dir) :].rpartition("/")
    day = parse_time_strict(date_dir, "/%Y/%m/%d")
    reason = first_matching_label(
        ("not_in_data_dir", not path.startswith(data_dir)),
        ("too_short", path == data_dir),
        ("invalid_chars", re.search("[^a-zA-Z0-9/:._-]", path)),
        ("dot_dot", ".." in path),
        ("date_dir", not re.fullmatch(r"/20\d\d/\d\d/\d\d", date_dir)),
        ("dot_file", name.startswith(".")),
        ("vanished", entry.kind is None or entry.size is None),
        ("not_regular", entry.kind != "file"),
        ("empty", (entry.size or 0) < 1),
        ("too_big", (entry.size or 0) > agent.size_max),
        ("bad_date", day is None),
    )
    is_watched = watched(entry.path, agent)
    outcome = first_matching_label(
        ("unwatched", not is_watched),
        ("rejected", reason),
        ("bad", entry.verdict != "ok"),
        ("archived", 1),
    )
    return entry.plus(
        agent=agent,
        experiment=agent.experiment,
        clean_path=path,
        watched=is_watched,
        reason=reason,
        admitted=is_watched and not reason,
        file_date=day.date() if is_watched and not reason else None,
        fate=outcome,
    )


def _open_bundle(file, previous, delay_us=0):
    agent = file.agent
    timestamp = (
        max(file.arrived_at, previous.stamp + MICROSECOND)
        if previous
        else file.arrived_at
    )
    timestamp += delay_us * MICROSECOND
    prefix = "/".join(filter(None, [agent.home, agent.organization, agent.experiment]))
    tag = "-".join(
        [file.datatype, *parse_node_name(agent.node_name)[1:3], agent.experiment]
    )
    bundle_id = f"{file.file_date:%Y/%m/%d}/{timestamp:{TIMESTAMP_FORMAT}}"
    data_object = f"{prefix}/{file.datatype}/{bundle_id}-{tag}-data.jsonl.gz"
    return Record(
        agent_id=file.agent_id,
        datatype=file.datatype,
        file_date=file.file_date,
        bundle_no=previous.bundle_no + 1 if previous else 0,
        opened_at=file.arrived_at,
        opened_by=file.file_id,
        closed_at=file.arrived_at + agent.age_max_s * SECOND,
        close_reason="age",
        stamp=timestamp,
        bundle_id=bundle_id,
        bucket=agent.bucket,
        data_object=data_object,
        index_object=f"{prefix}/index1/{bundle_id}-{tag}-index1.jsonl.gz",
        archive_url=f"gs://{agent.bucket}/{data_object}",
        line_bytes=0,
        good=[],
        bad=[],
    )


def _add(bundle, file):
    file = file.plus(
        bundle=bundle, bundle_no=bundle.bundle_no, ordinal=None, line_bytes=None
    )
    if file.verdict == "ok":
        envelope_prefix = (
            f'{{"Date":"{file.file_date}","Archiver":{{"Version":{quote(file.agent.version)},'
            f'"GitCommit":{quote(file.agent.git_commit)},"ArchiveURL":{quote(bundle.archive_url)},'
            f'"Filename":{quote(file.path)}}},"Raw":'
        )
        file.line = envelope_prefix.encode() + file.raw + b"}"
        file.ordinal, file.line_bytes = len(bundle.good), len(file.line)
        file.index_line = (
            f'{{"Filename":{quote(file.path)},"Size":{file.line_bytes},'
            f'"TimeAdded":"{file.arrived_at:{TIME_ADDED_FORMAT}}"}}'
        )
        bundle.line_bytes += file.line_bytes
    file.running_bytes = bundle.line_bytes
    (bundle.good if file.verdict == "ok" else bundle.bad).append(file)


def pack_files(files, order_by=ARRIVAL_ORDER, delays=Counter()):
    bundles = []
    for group in group_records(
        [f for f in files if f.admitted], "agent_id datatype file_date"
    ).values():
        bundle = None
        for file in sort_records(group, order_by):
            is_open = bundle and file.arrived_at < bundle.closed_at
            is_full = is_open and bundle.line_bytes + file.size > file.agent.size_max
            if is_full:
                bundle.closed_at, bundle.close_reason = file.arrived_at, "size"
            if is_full or not is_open:
                bundle = _open_bundle(file, bundle, delays[file.file_id])
                bundles.append(bundle)
            _add(bundle, file)
    for bundle in bundles:
        bundle.n_lines, bundle.n_bad = len(bundle.good), len(bundle.bad)
        bundle.data = b"\n".join(file.line for file in bundle.good)
        bundle.index = "\n".join(file.index_line for file in bundle.good).encode()
        bundle.data_sha256, bundle.index_sha256 = digest(bundle.data), digest(
            bundle.index
        )
    return bundles


def _iter_arrays(value):
    if isinstance(value, list):
        yield value
    if isinstance(value, (list, dict)):
        for child in value.values() if isinstance(value, dict) else value:
            yield from _iter_arrays(child)


def _file_totals(files):
    return len(files), len({f.agent_id for f in files}), sum(f.size or 0 for f in files)


def _find_peak(intervals):
    """Return the peak total weight of overlapping intervals and the earliest time it occurs."""
    totals = {
        ts: sum(w for start, end, w in intervals if start <= ts < end)
        for ts, _, _ in intervals
    }
    peak = max(totals.values(), default=0)
    return peak, min(ts for ts in totals if totals[ts] == peak) if peak else None


class SpoolJobs:
    @cached_property
    def agents(self):
        return {agent.agent_id: agent for agent in self.table("agents")}

    @cached_property
    def entries(self):
        return [
            with_verdict(e)
            for e in latest_per_key(self.table("spool_files"), "file_id", "")
        ]

    @cache
    def files(self, **limits):
        matched = [entry for entry in self.entries if entry.agent_id in self.agents]
        return [
            admitted(entry, self.agents[entry.agent_id].plus(**limits))
            for entry in matched
        ]

    @cached_property
    def bundles(self):
        return pack_files(self.files())

    @cached_property
    def events(self):
        return sort_records(
            latest_per_key(self.table("watch_events"), "event_id", ""),
            "event_at event_id",
        )

    def file_admission(self):
        return pick(
            self.files(), "file_id clean_path watched reason admitted file_date"
        )

    def content_verdicts(self):
        return [
            (
                e.file_id,
                e.verdict,
                *((len(e.raw), digest(e.raw)) if e.verdict == "ok" else (None, None)),
            )
            for e in self.entries
            if e.kind == "file"
        ]

    def payload_format_faults(self):
        for entry in self.entries:
            if entry.kind == "file" and entry.verdict == "ok":
                root_type = JSON_TYPES.get(type(entry.value), "number")
                element_types = [
                    {JSON_TYPES.get(type(item), "number") for item in array} - {"null"}
                    for array in _iter_arrays(entry.value)
                ]
                counts = sum(len(t) > 1 for t in element_types), sum(
                    "array" in t for t in element_types
                )
                if root_type != "object" or any(counts):
                    yield entry.file_id, entry.datatype, root_type, *counts

    def bundle_assignment(self):
        files = [file for bundle in self.bundles for file in bundle.good + bundle.bad]
        return pick(files, f"file_id {BUNDLE_KEY} ordinal line_bytes running_bytes")

    def bundle_object_names(self):
        name_fields = "bundle_id data_object index_object archive_url"
        return pick(
            self.bundles, f"{BUNDLE_KEY} opened_at closed_at close_reason {name_fields}"
        )

    def envelope_lines(self):
        files = [file for bundle in self.bundles for file in bundle.good]
        return pick(files, "file_id line line_bytes index_line")

    def bundle_acknowledgements(self):
        for bundle in self.bundles:
            good_paths, bad_paths = (
                [file.path for file in files] for files in (bundle.good, bundle.bad)
            )
            paths = good_paths + bad_paths
            yield *bundle.pick(BUNDLE_KEY), good_paths, bad_paths, len(paths), len(
                paths
            ) - len(set(paths))

    def bundle_spool(self):
        sizes = "n_lines n_bad line_bytes"
        return pick(
            self.bundles,
            f"{BUNDLE_KEY} data_object index_object {sizes} data_sha256 index_sha256",
        )

    def stream_bundle_spool(self):
        return pick(
            self.bundles,
            f"{BUNDLE_KEY} data_object closed_at close_reason n_lines n_bad data_sha256",
        )

    def bundle_and_verify_folder(self):
        for b in self.bundles:
            verdict = (
                "ok"
                if len({file.path for file in b.good}) == b.n_lines
                else "order_mismatch"
            )
            yield b.bucket, b.data_object, verdict, b.n_lines, b.n_lines, b.line_bytes, b.line_bytes

    def stream_restart_once(self):
        archived = [file for file in self.files() if file.fate == "archived"]
        for key, files in group_records(archived, "agent_id path").items():
            yield *key, len(files), len(files), sum(len(file.raw) for file in files)

    @cached_property
    def real_files(self):
        """Entries that can be written to disk, with admission re-evaluated using actual content size."""
        writable_files = [
            file
            for file in self.files()
            if file.kind == "file"
            and file.content is not None
            and file.reason in (None, "dot_file", "empty", "too_big", "bad_date")
        ]
        return [
            admitted(
                file.plus(path=file.clean_path, size=len(file.content)), file.agent
            )
            for file in latest_per_key(
                writable_files, "agent_id clean_path", ARRIVAL_ORDER
            )
        ]

    def folder_report(self):
        for key, files in group_records(self.real_files, "agent_id datatype").items():
            raw_sizes = [len(file.raw) for file in files if file.fate == "archived"]
            n_bad = sum(file.fate == "bad" for file in files)
            yield *key, len(raw_sizes), sum(raw_sizes), n_bad, len(files) - len(
                raw_sizes
            ) - n_bad

    def resume_from_archive(self):
        paired_keys = {row[:2] for row in self.bundle_pairing() if row[4] == "paired"}
        entries = [
            entry
            for entry in self.index_lines
            if entry.time_added and entry.pick("bucket data_object") in paired_keys
        ]
        entries_by_file = group_records(
            entries, "bucket experiment machine site datatype filename"
        )
        remaining = []
        for file in (file for file in self.files() if file.admitted):
            key = (*self.node_of(file.agent), file.datatype, file.path)
            matching_objects = [
                entry.data_object
                for entry in entries_by_file.get(key, [])
                if file.modified_at and entry.time_added >= file.modified_at
            ]
            if matching_objects:
                yield file.file_id, "skipped", min(matching_objects)
            else:
                remaining.append(file)
        for bundle in self._pack_around_existing_objects(remaining):
            yield from (
                (f.file_id, f.fate, bundle.data_object)
                for f in bundle.good + bundle.bad
            )

    def _pack_around_existing_objects(self, files):
        bodies = {
            (o.bucket, o.name): "\n".join(line.line for line in o.lines).encode()
            for o in self.objects
        }
        delays = Counter()
        while True:
            bundles = pack_files(files, delays=delays)
            conflicts = [
                bundle
                for bundle in bundles
                for name, body in (
                    (bundle.data_object, bundle.data),
                    (bundle.index_object, bundle.index),
                )
                if bodies.get((bundle.bucket, name), body) != body
            ]
            if not conflicts:
                return bundles
            delays.update(
                group[0].opened_by
                for group in group_records(
                    conflicts, "agent_id datatype file_date"
                ).values()
            )

    def stream_upload_outage(self):
        buckets = sorted({agent.bucket for agent in self.agents.values()}, reverse=True)
        failures = dict(zip(buckets, [("data_failed", 0, 0), ("index_failed", 1, 0)]))
        for bundle in self.bundles:
            n_files = bundle.n_lines + bundle.n_bad
            outage_result = failures.get(bundle.bucket, ("uploaded", 2, n_files))
            yield (
                *bundle.pick(f"{BUNDLE_KEY} bucket data_object"),
                *outage_result,
                n_files,
                *bundle.pick("data_sha256 index_sha256"),
            )

    def deleted_file_audit(self):
        files = group_records(
            sort_records(self.files(), ARRIVAL_ORDER), "agent_id path"
        )
        archived = group_records(
            self.readable, "bucket experiment machine site filename"
        )
        for ack in (
            e for e in self.events if e.op == "ack" and e.agent_id in self.agents
        ):
            versions = [
                f
                for f in files.get((ack.agent_id, ack.path), [])
                if f.arrived_at <= ack.event_at
            ]
            if not versions:
                yield ack.event_id, ack.agent_id, ack.path, None, "unknown_file", None
                continue
            file, lines = versions[-1], archived.get(
                (*self.node_of(self.agents[ack.agent_id]), ack.path), []
            )
            matching_lines = [
                line
                for line in lines
                if line.raw is not None and line.raw.encode() == file.raw
            ]
            upload_times = [
                max(line.created_at, index.created_at)
                for line in matching_lines
                if (index := self.pairs[line.bucket, line.data_object][1])
                if file.fate == "archived"
                and ack.path in {entry.filename for entry in index.good}
            ]
            outcome = first_matching_label(
                ("not_admitted", not file.admitted),
                ("bad", file.verdict != "ok"),
                ("not_archived", not lines),
                ("other_content", not matching_lines),
                ("unindexed", not upload_times),
                ("deleted_early", all(ts > ack.event_at for ts in upload_times)),
                otherwise="safe",
            )
            yield ack.event_id, ack.agent_id, ack.path, file.file_id, outcome, min(
                upload_times, default=None
            )

    def live_fleet_report(self):
        latest_launches = {
            launch.agent_id: launch for launch in self.launches if not launch.local_mode
        }
        files_by_agent = group_records(self.real_files, "agent_id")
        for agent_id in self.agents:
            launch = latest_launches.get(agent_id, Record(launch_id=None, error=None))
            decisions = {
                row[1]: row[5] for row in self.replayed[0] if row[0] == launch.launch_id
            }
            refused_datatype = next(
                (datatype for datatype in decisions if decisions[datatype] == "refuse"),
                None,
            )
            status = first_matching_label(
                ("never_launched", launch.launch_id is None),
                ("bad_flags", launch.error),
                ("schema_refused", refused_datatype is not None),
                otherwise="running",
            )
            files = files_by_agent.get((agent_id,), [])
            processed = [
                f
                for f in files
                if status == "running" and f.datatype in decisions and f.admitted
            ]
            raw_sizes = [len(file.raw) for file in processed if file.fate == "archived"]
            totals = (
                len(raw_sizes),
                sum(raw_sizes),
                len(processed) - len(raw_sizes),
                len(files) - len(processed),
            )
            yield (
                agent_id,
                launch.launch_id,
                status,
                launch.error or refused_datatype,
                [*decisions.values()].count("publish"),
                *totals,
            )

    @staticmethod
    def node_of(agent):
        return agent.bucket, agent.experiment, *parse_node_name(agent.node_name)[1:3]

    def run_agents(self):
        daemon_launches = [launch for launch in self.launches if not launch.local_mode]
        latest_launches = {launch.agent_id: launch for launch in daemon_launches}
        files_by_agent = group_records(self.files(), "agent_id")
        for agent_id in self.agents:
            launch = latest_launches.get(agent_id)
            if not launch or launch.error:
                status = "bad_flags" if launch else "never_launched"
                yield agent_id, launch and launch.launch_id, status, launch and launch.error, 0, 0, 0, 0
                continue
            decisions = [
                self.gate(launch, entry, self.registry)[-1] for entry in launch.listed
            ]
            stop_index = [*decisions, "refuse"].index("refuse")
            refused_datatype = (
                launch.listed[stop_index].datatype
                if stop_index < len(decisions)
                else None
            )
            files = [
                file
                for file in files_by_agent.get((agent_id,), [])
                if file.datatype in launch.datatypes
            ]
            bundles = pack_files(files) if refused_datatype is None else []
            yield (
                agent_id,
                launch.launch_id,
                "running" if refused_datatype is None else "schema_refused",
                refused_datatype,
                decisions[:stop_index].count("publish"),
                len(bundles),
                sum(bundle.n_lines for bundle in bundles),
                sum(bundle.n_bad for bundle in bundles),
            )

    @cached_property
    def _watching(self):
        pending = {agent_id: {} for agent_id in self.agents}
        notifications = []
        for event in (event for event in self.events if event.agent_id in self.agents):
            paths = pending[event.agent_id]
            is_ready = event.op in READY_OPS and event.path is not None
            if event.op == "restart":
                paths.clear()
            elif event.op == "ack":
                paths.pop(event.path, None)
            elif is_ready and watched(event.path, self.agents[event.agent_id]):
                if event.path not in paths:
                    notifications.append(event)
                paths.setdefault(event.path, []).append(event.event_at)
        return pending, notifications

    def stream_file_notifications(self):
        return pick(self._watching[1], "event_id agent_id path event_at")

    def pending_notifications(self):
        for agent_id, paths in self._watching[0].items():
            timeout = (self.agents[agent_id].age_max_s + 3600) * SECOND
            for path, (notified_at, *duplicates) in paths.items():
                yield agent_id, path, notified_at, len(duplicates), self.events[
                    -1
                ].event_at - notified_at > timeout

    @cached_property
    def _missed(self):
        scan_at = max((entry.arrived_at for entry in self.entries), default=None)
        events = group_records(self.events, "agent_id path op")
        return [
            f.plus(arrived_at=scan_at, age_s=(scan_at - f.modified_at) // SECOND)
            for f in latest_per_key(self.files(), "agent_id path", ARRIVAL_ORDER)
            if f.watched
            and f.kind == "file"
            and f.modified_at
            and scan_at - f.modified_at > f.agent.missed_age_s * SECOND
            and all(
                e.event_at < f.arrived_at
                for e in events.get((f.agent_id, f.path, "ack"), [])
            )
            and f.path not in self._watching[0][f.agent_id]
        ]

    def missed_file_scan(self):
        return pick(self._missed, "file_id agent_id path arrived_at age_s")

    def backfill_missed_files(self):
        bundles = pack_files(self._missed, "path")
        return pick(
            bundles, f"{BUNDLE_KEY} data_object n_lines n_bad line_bytes data_sha256"
        )

    def stream_backfill_merge(self):
        ready_events = group_records(
            [event for event in self.events if event.op in READY_OPS], "agent_id path"
        )
        for f in (
            f for f in self.files() if f.watched and f.kind == "file" and f.modified_at
        ):
            interval = f.agent.missed_interval_s * SECOND
            scan_at = f.arrived_at - (f.arrived_at - datetime(1970, 1, 1)) % interval
            while (
                scan_at < f.arrived_at
                or scan_at - f.modified_at <= f.agent.missed_age_s * SECOND
            ):
                scan_at += interval
            event_times = [
                e.event_at for e in ready_events.get((f.agent_id, f.path), [])
            ]
            times_in_window = [
                ts for ts in event_times if f.arrived_at <= ts <= scan_at
            ]
            yield f.file_id, min(times_in_window, default=scan_at), not times_in_window

    def spool_tree_usage(self):
        rollup_rows = [
            file.plus(
                directory="/".join(file.clean_path.split("/")[: depth + 1]) or "/",
                depth=depth,
            )
            for file in latest_per_key(
                self.files(), "agent_id clean_path", ARRIVAL_ORDER
            )
            if file.kind == "file" and file.clean_path.startswith("/")
            for depth in range(file.clean_path.count("/"))
        ]
        for key, files in group_records(
            rollup_rows, "agent_id directory depth"
        ).items():
            oldest_mtime = min(
                (file.modified_at for file in files if file.modified_at), default=None
            )
            unadmitted_bytes = sum(
                file.size or 0 for file in files if not file.admitted
            )
            yield *key, len(files), _file_totals(files)[
                2
            ], oldest_mtime, unadmitted_bytes

    def spool_fate_report(self):
        detail_fields = {"rejected": "reason", "bad": "verdict"}
        files = [
            f.plus(outcome=":".join(f.pick(f"fate {detail_fields.get(f.fate, '')}")))
            for f in self.files()
        ]
        for level, keys in enumerate(["", "experiment", "experiment datatype"]):
            for key, group in group_records(files, keys).items():
                for (outcome,), subset in group_records(group, "outcome").items():
                    yield level, *(*key, None, None)[:2], outcome, *_file_totals(
                        subset
                    ), len(subset) / len(group)

    def stream_reject_rates(self):
        files = [
            f.plus(hour=f.arrived_at.replace(minute=0, second=0, microsecond=0))
            for f in self.files()
        ]
        for key, group in group_records(files, "experiment datatype hour").items():
            outcomes = [file.fate for file in group]
            counts = [
                outcomes.count(outcome)
                for outcome in ("unwatched", "rejected", "bad", "archived")
            ]
            yield *key, *counts, (
                sum(counts[1:3]) / sum(counts[1:]) if sum(counts[1:]) else None
            )

    def late_file_profile(self):
        files = [
            f.plus(late=(f.arrived_at.date() - f.file_date).days)
            for f in self.files()
            if f.admitted
        ]
        for key, group in group_records(files, "experiment datatype").items():
            for (days_late,), subset in group_records(group, "late").items():
                yield *key, days_late, *_file_totals(subset), sum(
                    f.late <= days_late for f in group
                ) / len(group)

    def archive_delay_percentiles(self):
        files = [
            file for bundle in self.bundles for file in bundle.good if file.modified_at
        ]
        for key, group in group_records(files, "experiment datatype").items():
            delays = [
                (file.bundle.closed_at - file.modified_at) // MICROSECOND
                for file in group
            ]
            n_overdue = sum(
                d > (f.agent.age_max_s + 3600) * 10**6 for d, f in zip(delays, group)
            )
            yield *key, len(group), *(
                percentile(delays, p) for p in (50, 95, 99, 100)
            ), n_overdue

    def open_bundle_peaks(self):
        for key, bundles in group_records(self.bundles, "agent_id").items():
            open_intervals = [
                (bundle.opened_at, bundle.closed_at, 1) for bundle in bundles
            ]
            buffered_intervals = [
                (f.arrived_at, b.closed_at, f.line_bytes)
                for b in bundles
                for f in b.good
            ]
            yield *key, len(bundles), *_find_peak(open_intervals), *_find_peak(
                buffered_intervals
            )

    def restart_exposure(self):
        for event in (
            e for e in self.events if e.op == "restart" and e.agent_id in self.agents
        ):
            restart_at, agent_bundles = event.event_at, (
                b for b in self.bundles if b.agent_id == event.agent_id
            )
            open_bundles = [
                b for b in agent_bundles if b.opened_at <= restart_at < b.closed_at
            ]
            buffered_bytes = sum(
                f.line_bytes
                for b in open_bundles
                for f in b.good
                if f.arrived_at <= restart_at
            )
            yield event.event_id, event.agent_id, restart_at, len(
                open_bundles
            ), buffered_bytes

    def bundle_limit_sweep(self):
        for size, age in product((1024, 20971520, 30000000), (10, 3600, 10800)):
            for key, files in group_records(
                self.files(size_max=size, age_max_s=age), "datatype"
            ).items():
                if bundles := pack_files(files):
                    yield (
                        size,
                        age,
                        *key,
                        sum(file.admitted for file in files),
                        sum(
                            file.watched and file.reason == "too_big" for file in files
                        ),
                        len(bundles),
                        sum(bundle.close_reason == "size" for bundle in bundles),
                        max(bundle.line_bytes for bundle in bundles),
                    )

    def smallest_size_limit(self):
        def count_bundles(files, limit):
            total, open_bundles = 0, {}
            for file in files:
                deadline, n_bytes = open_bundles.get(
                    file.file_date, (file.arrived_at, 0)
                )
                if file.arrived_at >= deadline or n_bytes + file.size > limit:
                    total = total + 1
                    deadline = file.arrived_at + file.agent.age_max_s * SECOND
                    n_bytes = 0
                open_bundles[file.file_date] = deadline, n_bytes + (
                    file.line_bytes or 0
                )
            return total

        bundled_files = sort_records(
            (f for b in self.bundles for f in b.good + b.bad), ARRIVAL_ORDER
        )
        for key, files in group_records(bundled_files, "agent_id datatype").items():
            age_only_count = count_bundles(files, float("inf"))
            limit = next(
                s
                for s in count(1024, 1024)
                if count_bundles(files, s) <= 2 * age_only_count
            )
            yield *key, age_only_count, limit, count_bundles(files, limit)
