"""Test sketches against exact counts, and models against held-out data or known results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from baleyard.operators.bloom import build_bloom_filter, key_digest, might_contain
from baleyard.plans.models import (
    archive_growth_forecast,
    compressed_size_model,
    misfiled_payloads,
)
from baleyard.plans.sketches import (
    approx_distinct_files,
    approx_file_size_quantiles,
    approx_frequent_clients,
)
from baleyard.sinks.tables import SnapshotTable
from tests.brute_force.archive import classify
from tests.brute_force.tools import DAY, Record, group_records
from tests.support import (
    START_TIME,
    make_archive_object,
    assert_same_rows,
    at,
    to_compact_json,
    make_data_line,
    make_line_rows,
    make_object_name,
    make_spool_file,
)


def make_archive_tables(bundles):
    """Build the archive tables from (datatype, date, data lines) tuples."""
    objects, lines = [], []
    for object_id, (datatype, day, object_lines) in enumerate(bundles):
        objects.append(
            make_archive_object(
                object_id, make_object_name(at(object_id), datatype, day=day)
            )
        )
        lines += make_line_rows(object_id, object_lines)
    return {"archive_objects": objects, "archive_lines": lines}


def test_distinct_file_total_deduplicates_across_dates(spark, tables, out_dir):
    file_ids_by_day = {
        START_TIME: [*range(30_000), *range(5000)],
        START_TIME + DAY: range(25_000, 32_000),
    }
    bundles = [
        ("rtt1", day, [make_data_line(f"/{n}", "1") for n in ids])
        for day, ids in file_ids_by_day.items()
    ]
    rows = approx_distinct_files(
        spark, tables(**make_archive_tables(bundles)), out_dir
    ).collect()
    assert {row.file_date: (row.n_lines, row.approx_files) for row in rows} == {
        START_TIME.date(): (35_000, pytest.approx(30_000, rel=0.05)),
        START_TIME.date() + DAY: (7000, pytest.approx(7000, rel=0.05)),
        None: (42_000, pytest.approx(32_000, rel=0.05)),
    }
    sketches = SnapshotTable(spark, f"{out_dir}/daily_sketches").read().collect()
    assert [len(row.files) < 20_000 for row in sketches] == [True, True]


def test_size_quantiles_are_within_rank_error_bound(spark, tables):
    rng = Random(5)
    sizes = sorted(int(rng.paretovariate(1.2) * 1000) for _ in range(60_000))
    files = [make_spool_file(n, size=size) for n, size in enumerate(sizes)]
    ignored = [
        make_spool_file(-1, size=None),
        make_spool_file(-2, kind="dir"),
        *files[-5000:],
    ]
    rows = approx_file_size_quantiles(
        spark, tables(spool_files=files + ignored)
    ).collect()
    assert [(row.percentile, row.n_files) for row in rows] == [
        (50, 60_000),
        (90, 60_000),
        (99, 60_000),
    ]
    for row in rows:
        min_rank = bisect_left(sizes, row.approx_size) + 1
        max_rank = bisect_right(sizes, row.approx_size)
        assert (
            min_rank <= max_rank
            and min_rank - 121 <= row.percentile * 600 <= max_rank + 121
        )


def test_finds_frequent_clients_when_cardinality_exceeds_sketch_capacity(spark, tables):
    counts = Counter(
        {"hot": 20_000, "above": 301, "below": 239}
        | {f"c{n}": 1 for n in range(39_460)}
    )
    clients = list(counts.elements())
    Random(1).shuffle(clients)
    lines = [
        make_data_line("/a", to_compact_json({"Client": client}))
        for client in [*clients, None, 5]
    ]
    rows = approx_frequent_clients(
        spark, tables(**make_archive_tables([("rtt1", START_TIME, lines)]))
    ).collect()
    assert {(row.client, row.n_total) for row in rows} == {
        ("hot", 60_000),
        ("above", 60_000),
    }
    assert all(abs(row.approx_count - counts[row.client]) <= 60 for row in rows)


def test_frequent_clients_handles_edge_cases_and_empty_input(
    spark, odd, odd_run, tables
):
    counts = Counter(row[5] for row in odd.typed_rtt_rows() if row[5] is not None)
    expected = [
        (client, counts.total(), n)
        for client, n in counts.items()
        if n > 0.005 * counts.total()
    ]
    assert_same_rows(odd_run("approx_frequent_clients").rows, expected)
    assert approx_frequent_clients(spark, tables()).collect() == []


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    keys_df = spark.range(400_000).select("id", key_digest(["id"]))
    blocks_df = build_bloom_filter(keys_df.where("id < 200000"))
    assert blocks_df.selectExpr("sum(length(bits))").first()[0] < 3 * 200_000
    matched_df = might_contain(keys_df, blocks_df, "found").where("found")
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id < 200000)", "count_if(id >= 200000)"
    ).first()
    assert true_positives == 200_000 and false_positives < 0.005 * 200_000


def test_approx_archived_files_has_no_false_negatives(odd, odd_run):
    indexed_keys = {
        line.pick("bucket experiment machine site filename") for line in odd.index_lines
    }
    expected = {
        f.file_id: (*odd.node_of(f.agent), f.path) in indexed_keys
        for f in odd.files()
        if f.admitted
    }
    actual = dict(odd_run("approx_archived_files").rows)
    assert actual.keys() == expected.keys() and any(expected.values())
    assert all(actual[file_id] for file_id in expected if expected[file_id])
    assert sum(actual.values()) <= sum(expected.values()) + 5


def test_size_predictions_match_least_squares_fit(odd, odd_run):
    predicted = {
        row.object_id: row.predicted_bytes
        for row in odd_run("compressed_size_model").rows
    }
    expected = {}
    for group in group_records(
        [item for item in odd.data_objects if item.lines], "datatype"
    ).values():
        features = np.array(
            [
                [1, len(item.lines), sum(line.n_bytes for line in item.lines)]
                for item in group
            ]
        )
        fitted_values = (
            features
            @ np.linalg.lstsq(features, [item.stored_bytes for item in group])[0]
        )
        expected |= zip((item.object_id for item in group), fitted_values)
    assert predicted == pytest.approx(expected, rel=1e-7)


def test_size_model_fits_underdetermined_and_collinear_data(spark, tables):
    specs = [
        ("one", 2, 50),
        ("same", 1, 10),
        ("same", 1, 30),
        *(("line", n, 7 * n + 1) for n in (1, 2, 5)),
    ]
    archive = make_archive_tables(
        (datatype, START_TIME, ["x"] * n_lines) for datatype, n_lines, _ in specs
    )
    for object_row, (*_, stored_bytes) in zip(archive["archive_objects"], specs):
        object_row["stored_bytes"] = stored_bytes
    predictions_df = compressed_size_model(spark, tables(**archive)).select(
        "object_id", "predicted_bytes"
    )
    assert_same_rows(predictions_df, enumerate([50.0, 20.0, 20.0, 8.0, 15.0, 36.0]))


def test_detects_misfiled_payloads_in_held_out_spool_files(spark, sample):
    labels_by_fields = {}
    for line in sample.records:
        labels_by_fields.setdefault(frozenset(line.payload), Counter())[
            line.datatype
        ] += 1
    predicted = {
        row.file_id: row[2]
        for row in misfiled_payloads(spark, sample.data_dir).collect()
    }
    files = [
        e
        for e in sample.entries
        if (e.kind, e.verdict, type(e.value)) == ("file", "ok", dict)
    ]
    assert predicted.keys() == {file.file_id for file in files}
    n_misfiled = 0
    for file in files:
        label_counts = labels_by_fields.get(frozenset(file.value), Counter())
        for label, count in label_counts.items():
            if label_counts.total() >= 20 and count >= 0.95 * label_counts.total():
                assert predicted[file.file_id] == label
                n_misfiled += label != file.datatype
    assert n_misfiled
    assert sum(predicted[file.file_id] == file.datatype for file in files) > 0.9 * len(
        files
    )


def test_classifies_unseen_payloads_by_shared_field_names(spark, tables):
    examples = {
        "rtt1": ['{"id":1,"rtt":2}'] * 9,
        "annot1": ['{"id":1,"city":2,"asn":3}'],
    }
    archive = make_archive_tables(
        (name, START_TIME, [make_data_line("/a", p) for p in payloads])
        for name, payloads in examples.items()
    )
    files = [
        make_spool_file(1, b'{"id":1,"city":1,"new":1}'),
        make_spool_file(2, b"{}"),
        make_spool_file(3, b"[]"),
    ]
    trained_df = misfiled_payloads(spark, tables(spool_files=files, **archive))
    assert_same_rows(
        trained_df, [(1, "rtt1", "annot1", True), (2, "rtt1", "rtt1", False)]
    )
    untrained_df = misfiled_payloads(spark, tables(spool_files=files[:1]))
    assert_same_rows(untrained_df, [(1, "rtt1", None, True)])


def test_forecast_is_within_tolerance_on_held_out_weeks(spark, tables):
    rng = Random(2)
    rates = {
        "rising": lambda day: 20 + day,
        "steady": lambda day: 40,
        "ending": lambda day: 40 - day,
    }
    uploads = [
        (datatype, day)
        for datatype, rate in rates.items()
        for day in range(71)
        for _ in range(int(rate(day) * rng.uniform(0.85, 1.15)))
    ]
    training_objects = [
        make_archive_object(
            n,
            make_object_name(at(n), datatype),
            created_at=START_TIME + timedelta(days=day),
        )
        for n, (datatype, day) in enumerate([*uploads, ("new", 42)])
        if day <= 42
    ]
    held_out = Counter(
        (datatype, (day - 36) // 7) for datatype, day in uploads if day > 42
    )
    rows = archive_growth_forecast(
        spark, tables(archive_objects=training_objects)
    ).collect()
    assert len(rows) == 16
    for row in rows:
        actual = 7 if row.datatype == "new" else held_out[row.datatype, row.weeks_ahead]
        assert row.new_objects == pytest.approx(actual, rel=0.1, abs=1)
        assert row.new_bytes == pytest.approx(100 * row.new_objects)
        assert row.week_start == START_TIME.date() + (36 + 7 * row.weeks_ahead) * DAY
        assert row.total_objects > row.new_objects


def test_forecast_outperforms_naive_baseline_on_stored_uploads(
    spark, stored_tables, tables
):
    uploads = pq.read_table(
        f"{stored_tables}/sf0.1/archive_objects.parquet"
    ).to_pylist()
    bundles = [
        item
        for item in (classify(Record(**row)) for row in uploads)
        if item.kind != "other"
    ]
    first_day = min(item.created_at for item in bundles).date()
    errors = Counter()

    def count_weekly_uploads(start):
        return Counter(
            b.pick("experiment datatype")
            for b in bundles
            if 0 <= (b.created_at.date() - start).days < 7
        )

    for cutoff in (first_day + days * DAY for days in (13, 17, 20)):
        training_dir = tables(
            archive_objects=[
                row for row in uploads if row["created_at"].date() <= cutoff
            ]
        )
        forecast = Counter(
            {
                row[:2]: row.new_objects
                for row in archive_growth_forecast(spark, training_dir, 1).collect()
            }
        )
        actual = count_weekly_uploads(cutoff + DAY)
        for name, predicted in {
            "forecast": forecast,
            "last week": count_weekly_uploads(cutoff - 7 * DAY),
        }.items():
            errors[name] += sum(
                abs(predicted[series] - actual[series]) for series in actual | predicted
            )
    assert errors["forecast"] < 0.85 * errors["last week"]


def test_classifies_payloads_exceeding_parser_limits_by_field_names(spark, tables):
    examples = {"rtt1": ['{"rtt":2}'] * 9, "annot1": ['{"asn":3}']}
    archive = make_archive_tables(
        (name, START_TIME, [make_data_line("/a", p) for p in payloads])
        for name, payloads in examples.items()
    )
    files = [
        make_spool_file(n, b'{"asn":%b}' % value)
        for n, value in enumerate([b"9" * 1500, b"[" * 1500 + b"]" * 1500])
    ]
    result_df = misfiled_payloads(spark, tables(spool_files=files, **archive))
    assert_same_rows(result_df.select("predicted_datatype"), [("annot1",)] * 2)
