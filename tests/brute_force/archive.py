"""Row-by-row reference implementations of the archive validation, maintenance and reporting jobs."""

import gzip
import re
import zlib
from collections import Counter
from functools import cached_property
from itertools import groupby, pairwise
from statistics import median

from tests.brute_force.tools import (
    DAY,
    DECODER,
    MICROSECOND,
    SECOND,
    TIMESTAMP_FORMAT,
    TIME_ADDED_FORMAT,
    digest,
    parse_time_strict,
    first_matching_label,
    group_records,
    member,
    sort_records,
    parse_json,
    pick,
    quote,
    typed,
)

NAME_PARTS = (
    "home organization experiment datatype file_date opened_at machine site data_object"
)
NODE_KEY = "bucket experiment machine site"
UPLOAD_ORDER = "created_at object_id line_no"
DATA_COLUMNS = "line_date version git_commit archive_url filename measurement_id raw"
OBJECT_NAME_PATTERN = re.compile(
    r"(autoload/v\d+)/(?:(W)/)?(W)/(W)/(\d+/\d+/\d+)/([^-/]+)-(W)-(W)-(W)-(W)-(W)\.jsonl\.gz".replace(
        "W", "[a-z0-9_]+"
    ),
    re.A,
)


def classify(item):
    unrecognized = item.plus(kind="other", **dict.fromkeys(NAME_PARTS.split()))
    if not (match := OBJECT_NAME_PATTERN.fullmatch(item.name)):
        return unrecognized
    home, organization, experiment, folder, date_path, *filename_parts = match.groups()
    timestamp, datatype, machine, site, filename_experiment, suffix = filename_parts
    file_date = parse_time_strict(date_path, "%Y/%m/%d")
    opened_at = parse_time_strict(timestamp, TIMESTAMP_FORMAT)
    kind = {(datatype, "data"): "data", ("index1", "index1"): "index"}.get(
        (folder, suffix)
    )
    if not (kind and file_date and opened_at and experiment == filename_experiment):
        return unrecognized
    prefix = item.name[: match.start(4)]
    infix = item.name[match.end(4) : match.start(11)]
    return item.plus(
        kind=kind,
        home=home,
        organization=organization,
        experiment=experiment,
        datatype=datatype,
        file_date=file_date.date(),
        opened_at=opened_at,
        machine=machine,
        site=site,
        data_object=f"{prefix}{datatype}{infix}data.jsonl.gz",
        index_object=f"{prefix}index1{infix}index1.jsonl.gz",
    )


def _extract_raw_text(line):
    depth, raw_text = 0, None
    for token in re.finditer(r'("(?:[^"\\]|\\.)*")(\s*:)?|[\[\]{}]', line):
        depth += (token[0] in ("[", "{")) - (token[0] in ("]", "}"))
        if depth == 1 and token[2] and parse_json(token[1]) in ("Raw", "raw"):
            raw_text = line[token.end() : line.rindex("}")]
    return raw_text


def read_data_line(row):
    envelope = parse_json(row.line)
    archiver = member(envelope, "Archiver") or member(envelope, "archiver")
    filename = typed(member(archiver, "Filename"), "STRING")
    row = row.plus(readable=bool(filename), n_bytes=len(row.line.encode()))
    if not filename:
        return row.plus(**dict.fromkeys(DATA_COLUMNS.split()))
    raw_date = member(envelope, "Date") or member(envelope, "date")
    parsed_date = parse_time_strict(raw_date, "%Y-%m-%d") or parse_time_strict(
        raw_date, "%Y/%m/%d"
    )
    raw = _extract_raw_text(row.line)
    return row.plus(
        line_date=parsed_date and parsed_date.date(),
        version=typed(archiver.get("Version"), "STRING"),
        git_commit=typed(archiver.get("GitCommit"), "STRING"),
        archive_url=typed(archiver.get("ArchiveURL"), "STRING"),
        filename=filename,
        measurement_id=filename.rpartition("/")[2].rsplit(".", 1)[0],
        raw=raw,
        payload=raw and DECODER.raw_decode(raw.lstrip())[0],
    )


def read_index_line(row):
    entry = parse_json(row.line)
    filename = typed(member(entry, "Filename"), "STRING") or None
    return row.plus(
        readable=bool(filename),
        filename=filename,
        size=filename and typed(entry.get("Size"), "INTEGER"),
        time_added=filename
        and parse_time_strict(entry.get("TimeAdded"), TIME_ADDED_FORMAT),
    )


def blob_lines(content):
    """Decompress a gzip blob into lines. Return None if ``content`` is empty or corrupt."""
    remaining = content
    try:
        while remaining:
            decompressor = zlib.decompressobj(31)
            decompressor.decompress(remaining)
            remaining = decompressor.unused_data
        body = gzip.decompress(content)
    except (OSError, EOFError, zlib.error):
        return None
    if not content:
        return None
    return body.removesuffix(b"\n").decode(errors="replace").split("\n") if body else []


def _histogram(objects, keys):
    labelled_objects = [
        item.plus(
            label="index1" if item.kind == "index" else item.datatype,
            day=item.created_at.date(),
        )
        for item in objects
        if item.kind != "other"
    ]
    for key, group in group_records(labelled_objects, keys).items():
        sizes = [item.stored_bytes for item in group]
        bucket_counts = (
            sum(size <= 10**power for size in sizes) for power in range(2, 9)
        )
        yield *key, *bucket_counts, len(sizes), sum(sizes)


class ArchiveJobs:
    @cached_property
    def objects(self):
        lines_by_object = group_records(
            sort_records(self.table("archive_lines"), "line_no"), "object_id"
        )
        objects = []
        for item in map(classify, self.table("archive_objects")):
            parse_line = read_data_line if item.kind == "data" else read_index_line
            lines = [
                parse_line(item.plus(**vars(line)))
                for line in lines_by_object.get((item.object_id,), [])
            ]
            objects.append(
                item.plus(lines=lines, good=[line for line in lines if line.readable])
            )
        return objects

    @cached_property
    def data_objects(self):
        return [item for item in self.objects if item.kind == "data"]

    @cached_property
    def data_lines(self):
        return [line for item in self.data_objects for line in item.lines]

    @cached_property
    def readable(self):
        return sort_records(
            (line for line in self.data_lines if line.readable), UPLOAD_ORDER
        )

    @cached_property
    def index_lines(self):
        return [
            line for item in self.objects if item.kind == "index" for line in item.lines
        ]

    @cached_property
    def pairs(self):
        bundles = group_records(
            [item for item in self.objects if item.kind != "other"],
            "bucket data_object",
        )
        bundle_objects = {
            key: {item.kind: item for item in group} for key, group in bundles.items()
        }
        return {
            key: (by_kind.get("data"), by_kind.get("index"))
            for key, by_kind in bundle_objects.items()
        }

    def archive_catalog(self):
        return pick(self.objects, f"object_id kind {NAME_PARTS}")

    def read_data_lines(self):
        return pick(self.data_lines, f"object_id line_no readable {DATA_COLUMNS}")

    def read_index_lines(self):
        return pick(
            self.index_lines,
            "object_id line_no data_object readable filename size time_added",
        )

    @cached_property
    def blobs(self):
        return [
            classify(blob.plus(lines=blob_lines(blob.content)))
            for blob in self.table("bundle_blobs")
            if blob.name.endswith(("-data.jsonl.gz", "-index1.jsonl.gz"))
        ]

    def unpack_bundle_blobs(self):
        return [
            (blob.blob_id, *line)
            for blob in self.blobs
            for line in enumerate(blob.lines or [])
        ]

    def verify_bundles(self):
        return [row[:5] for row in self.located_verdicts()]

    def located_verdicts(self):
        blobs = [
            blob.plus(data_object=blob.data_object or blob.name) for blob in self.blobs
        ]
        for key, group in group_records(blobs, "bucket data_object").items():
            filenames_by_kind = {}
            for blob in group:
                parse_line = read_data_line if blob.kind == "data" else read_index_line
                filenames_by_kind[blob.kind] = blob.lines and [
                    parse_line(blob.plus(line=x)).filename for x in blob.lines
                ]
            data, index = filenames_by_kind.get("data"), filenames_by_kind.get("index")
            verdict = first_matching_label(
                ("bad_name", "other" in filenames_by_kind),
                ("missing_data", "data" not in filenames_by_kind),
                ("missing_index", "index" not in filenames_by_kind),
                ("corrupt", data is None or index is None),
            ) or first_matching_label(
                ("unreadable_line", None in data + index),
                ("missing_file", set(data) != set(index)),
                ("order_mismatch", data != index or len(set(data)) < len(data)),
                otherwise="ok",
            )
            has_line_fault = verdict in (
                "unreadable_line",
                "missing_file",
                "order_mismatch",
            )
            faulty_line_nos = [
                line_no
                for side, other_side in (
                    ((data, index), (index, data)) if has_line_fault else ()
                )
                for line_no, name in enumerate(side)
                if name is None
                or name not in other_side
                or other_side.index(name) != line_no
            ]
            counts = (None if side is None else len(side) for side in (data, index))
            yield *key, verdict, *counts, sum(len(blob.content) for blob in group), min(
                faulty_line_nos, default=None
            )

    def bundle_pairing(self):
        for key, (data, index) in self.pairs.items():
            status = (
                "missing_data" if not data else "paired" if index else "missing_index"
            )
            delay = (
                data and index and (index.created_at - data.created_at) // MICROSECOND
            )
            yield *key, data and data.object_id, index and index.object_id, status, delay

    def stream_unpaired_alerts(self):
        timeout = 3600 * SECOND
        for data, index in self.pairs.values():
            if not (
                data and index and abs(data.created_at - index.created_at) <= timeout
            ):
                for item in filter(None, (data, index)):
                    yield *item.pick(
                        "object_id bucket kind data_object"
                    ), item.created_at + timeout

    def bundle_row_faults(self):
        for key, (data, index) in self.pairs.items():
            for side, other_side in (
                ((data, index), (index, data)) if data and index else ()
            ):
                first_line_nos = {
                    line.filename: line.line_no for line in reversed(other_side.good)
                }
                for line in side.lines:
                    other_line_no = first_line_nos.get(line.filename)
                    fault = first_matching_label(
                        ("unreadable", not line.readable),
                        ("not_in_other", other_line_no is None),
                        ("order_mismatch", other_line_no != line.line_no),
                    )
                    if fault:
                        yield *key, side.kind, line.line_no, line.filename, other_line_no, fault

    def envelope_audit(self):
        for item in self.data_objects:
            index = self.pairs[item.bucket, item.data_object][1]
            sizes = {
                entry.pick("line_no filename"): entry.size
                for entry in (index.good if index else [])
            }
            folder = f"/{item.experiment}/{item.datatype}/{item.file_date:%Y/%m/%d}"
            mismatch_counts = (
                sum(
                    line.archive_url != f"gs://{item.bucket}/{item.name}"
                    for line in item.good
                ),
                sum(line.line_date != item.file_date for line in item.good),
                sum(
                    not line.filename.rpartition("/")[0].endswith(folder)
                    for line in item.good
                ),
                sum(
                    sizes.get(x.pick("line_no filename"), x.n_bytes) != x.n_bytes
                    for x in item.good
                ),
            )
            yield item.object_id, len(item.good), *mismatch_counts, not any(
                mismatch_counts
            )

    def rebuild_missing_indexes(self):
        for data, index in self.pairs.values():
            if not index and len(data.good) == len(data.lines):
                for line in data.lines:
                    entry = (
                        f'{{"Filename":{quote(line.filename)},"Size":{line.n_bytes},'
                        f'"TimeAdded":"{data.opened_at:{TIME_ADDED_FORMAT}}"}}'
                    )
                    yield data.bucket, data.index_object, line.line_no, entry

    def duplicate_uploads(self):
        for key, copies in group_records(
            self.readable, f"{NODE_KEY} datatype filename"
        ).items():
            if len(copies) > 1:
                counts = (
                    len(copies),
                    len(group_records(copies, "object_id")),
                    len(group_records(copies, "raw")),
                )
                duplicate_bytes = sum(copy.n_bytes for copy in copies[:-1])
                yield *key, *counts, copies[0].object_id, copies[
                    -1
                ].object_id, duplicate_bytes

    def bundle_size_histogram(self):
        return _histogram(self.objects, "label")

    def stream_size_histogram(self):
        return _histogram(self.objects, "label day")

    def compact_archive(self, size_max=20971520):
        lines = [
            line.plus(folder=line.name.rpartition("/")[0]) for line in self.readable
        ]
        for key, group in group_records(
            sort_records(lines, "opened_at object_id line_no"), "bucket folder"
        ).items():
            bundles, bundle_bytes = [], 0
            for line in group:
                if not bundles or bundle_bytes + line.n_bytes > size_max:
                    bundles.append([])
                    bundle_bytes = 0
                bundles[-1].append(line)
                bundle_bytes += line.n_bytes
            for bundle_no, bundle in enumerate(bundles):
                sizes = (
                    len(bundle),
                    len(group_records(bundle, "object_id")),
                    sum(line.n_bytes for line in bundle),
                )
                yield *key, bundle_no, *sizes, digest(
                    "\n".join(line.line for line in bundle)
                )

    def migrate_archive_layout(self):
        faulty_keys = {row[:2] for row in self.bundle_row_faults()}
        for key, (data, index) in self.pairs.items():
            if data and index and data.home == "autoload/v1" and key not in faulty_keys:
                new_name = data.name.replace("autoload/v1/", "autoload/v2/core/", 1)
                lines = [
                    line.line.replace(data.name, new_name, 1).encode()
                    for line in data.lines
                ]
                yield *key, new_name, len(lines), sum(map(len, lines)), digest(
                    b"\n".join(lines)
                )

    @cached_property
    def measurements(self):
        return group_records(
            self.readable,
            "bucket experiment datatype machine site file_date measurement_id",
        )

    def upsert_measurements(self):
        for key, copies in self.measurements.items():
            latest = copies[-1]
            yield *key, *latest.pick("object_id line_no raw"), copies[
                0
            ].created_at, latest.created_at

    def reload_changed_dates(self):
        for key, group in group_records(
            self.data_objects, "bucket experiment datatype file_date"
        ).items():
            loaded_objects = [item for item in group if item.created_at < self._cutoff]
            if len(loaded_objects) < len(group):
                counts = (
                    sum(len(item.good) for item in items)
                    for items in (loaded_objects, group)
                )
                yield *key, len(group) - len(loaded_objects), *counts, key[
                    -1
                ] < self._cutoff.date()

    @cached_property
    def _cutoff(self):
        return max(item.created_at for item in self.objects) - 14 * DAY

    def measurement_completeness(self):
        measurements = [
            lines[0].plus(datatypes=",".join(sorted({line.datatype for line in lines})))
            for lines in group_records(
                self.readable, f"{NODE_KEY} file_date measurement_id"
            ).values()
        ]
        for day_key, day_group in group_records(
            measurements, "experiment file_date"
        ).items():
            for key, group in group_records(day_group, "datatypes").items():
                yield *day_key, *key, len(group), len(
                    group_records(group, "machine site")
                ), len(group) / len(day_group)

    def archive_volume_report(self):
        keys = ["experiment", "datatype", "file_date"]
        for level in range(4):
            for key, group in group_records(
                self.data_objects, " ".join(keys[:level])
            ).items():
                text_bytes = sum(
                    len("\n".join(x.line for x in item.lines).encode())
                    for item in group
                )
                stored_bytes = sum(item.stored_bytes for item in group)
                counts = (
                    len(group),
                    sum(len(i.lines) for i in group),
                    len(group_records(group, "machine site")),
                )
                compression_ratio = text_bytes / stored_bytes if stored_bytes else None
                yield level, *(*key, None, None, None)[
                    :3
                ], *counts, text_bytes, stored_bytes, compression_ratio

    def archive_date_gaps(self):
        for table_key, table_objects in group_records(
            self.data_objects, "bucket experiment datatype"
        ).items():
            for node_key, node_objects in group_records(
                table_objects, "machine site"
            ).items():
                for prev_date, next_date in pairwise(
                    sorted({item.file_date for item in node_objects})
                ):
                    if next_date - prev_date > DAY:
                        n_peer_objects = sum(
                            prev_date < item.file_date < next_date
                            for item in table_objects
                        )
                        yield *table_key, *node_key, prev_date + DAY, next_date - DAY, (
                            next_date - prev_date
                        ).days - 1, n_peer_objects

    def archiver_version_periods(self):
        first_lines = sort_records(
            (item.good[0] for item in self.data_objects if item.good),
            "opened_at object_id",
        )
        for node_key, lines in group_records(first_lines, NODE_KEY).items():
            prev_builds = []
            for build, run in groupby(
                lines, lambda line: line.pick("version git_commit")
            ):
                times = [line.opened_at for line in run]
                yield *node_key, len(prev_builds) + 1, *build, times[0], times[-1], len(
                    times
                ), build in prev_builds
                prev_builds.append(build)

    def archive_volume_anomalies(self):
        for key, lines in group_records(self.readable, "experiment datatype").items():
            counts = Counter(line.file_date for line in lines)
            for offset in range((max(counts) - min(counts)).days + 1):
                day = min(counts) + offset * DAY
                trailing_counts = [counts[day - lag * DAY] for lag in range(1, 8)]
                baseline = median(trailing_counts)
                median_abs_dev = median(
                    abs(count - baseline) for count in trailing_counts
                )
                signal = first_matching_label(
                    ("low", counts[day] < baseline - 3 * median_abs_dev),
                    ("high", counts[day] > baseline + 3 * median_abs_dev),
                    otherwise="normal",
                )
                anomaly_fields = (
                    (baseline, median_abs_dev, signal)
                    if offset >= 7
                    else (None, None, "unknown")
                )
                yield *key, day, counts[day], *anomaly_fields
