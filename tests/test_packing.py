from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from baleyard.operators.packing import pack_files
from baleyard.operators.packing_rules import (
    UNLIMITED,
    Crossing,
    FilePrefixSums,
    Limits,
    OpenBundle,
)
from baleyard.operators.sequences import (
    SLICE,
    SLICE_ROWS_SETTING,
    exact_percentiles,
    build_sequences,
)
from baleyard.session import session_settings
from baleyard.workspace import materialize
from tests.brute_force.tools import MICROSECOND, SECOND, percentile
from tests.support import assert_same_rows, at

FILES_SCHEMA = (
    "key int, file_id int, arrived_at timestamp_ntz, size bigint, line_bytes bigint,"
    " size_max bigint, age_max_s bigint"
)


def make_ordered_files(spark, rows, slice_rows=10**6):
    with session_settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        return build_sequences(
            materialize(spark.createDataFrame(rows, FILES_SCHEMA)),
            ["key"],
            ["arrived_at", "file_id"],
        )


def generate_file_group(rng, key):
    """Yield one group's files with random limits, timestamp ties, and ratios of invalid and oversized files."""
    limits = rng.choice([5, 40, 300, 10**9]), rng.choice([1, 20, 10**6])
    invalid_ratio = rng.choice([0, 0.2, 0.95])
    gaps = rng.choice([[0], [0, 0, 1], [0, 0.000001, 3, 20]])
    elapsed_s = 0
    for file_id in range(rng.choice([1, 30, 400])):
        elapsed_s += rng.choice(gaps)
        line_bytes = None if rng.random() < invalid_ratio else rng.randint(1, 12)
        yield key, file_id, at(elapsed_s), rng.choice(
            [1, 3, 8] * 9 + [50]
        ), line_bytes, *limits


def pack_sequentially(files):
    assignments, bundle = [], None
    for key, file_id, arrived_at, size, line_bytes, size_max, age_max_s in files:
        fits = bundle and bundle["bytes"] + size <= size_max
        opens_bundle = not (fits and arrived_at < bundle["opened"] + age_max_s * SECOND)
        if opens_bundle:
            bundle_no, timestamp = 0, arrived_at
            if bundle:
                bundle["next"] = arrived_at
                bundle_no = bundle["no"] + 1
                timestamp = max(timestamp, bundle["stamp"] + MICROSECOND)
            bundle = {
                "no": bundle_no,
                "opened": arrived_at,
                "stamp": timestamp,
                "lines": 0,
                "bytes": 0,
            }
        ordinal = line_bytes and bundle["lines"]
        bundle["lines"] += bool(line_bytes)
        bundle["bytes"] += line_bytes or 0
        assignments.append(
            (
                (key, file_id, bundle["no"], ordinal, bundle["bytes"], opens_bundle),
                bundle,
            )
        )
    return [
        (*row, row_bundle["opened"], row_bundle["stamp"], row_bundle.get("next"))
        for row, row_bundle in assignments
    ]


@pytest.mark.parametrize("slice_rows", [10**6, 150, 37])
def test_packing_matches_sequential_reference(spark, slice_rows):
    rng = Random(slice_rows)
    groups = [list(generate_file_group(rng, key)) for key in range(30)]
    files = make_ordered_files(
        spark, [row for group in groups for row in group], slice_rows
    )
    assert (files.is_cut, files.n_tasks > 64) == (slice_rows < 400, slice_rows < 100)
    packed_df = pack_files(files).drop(
        "arrived_at", "size", "line_bytes", "size_max", "age_max_s"
    )
    assert_same_rows(
        packed_df, [row for group in groups for row in pack_sequentially(group)]
    )


@pytest.mark.parametrize(
    ("slice_rows", "batch_rows"), [(10**6, 1), (10**6, 7), (150, 31)]
)
def test_packing_is_independent_of_arrow_batch_boundaries(
    spark, slice_rows, batch_rows
):
    rng = Random(batch_rows)
    groups = [list(generate_file_group(rng, key)) for key in (None, *range(30))]
    packed_df = pack_files(
        make_ordered_files(
            spark, [row for group in groups for row in group], slice_rows
        )
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        rows = packed_df.drop(
            "arrived_at", "size", "line_bytes", "size_max", "age_max_s"
        ).collect()
    assert_same_rows(
        rows, [row for group in groups for row in pack_sequentially(group)]
    )


def test_packing_large_group_uses_bounded_memory(spark, held_bytes):
    files_df = spark.range(200_000).selectExpr(
        "0 AS key",
        "id",
        "TIMESTAMP_NTZ '2024-03-10 00:00:00' AS arrived_at",
        "lpad(string(id), 500, 'x') AS path",
        *(
            f"{value}L AS {name}"
            for name, value in [("size", 1), ("line_bytes", 1), ("size_max", 100)]
        ),
        "60L AS age_max_s",
    )
    with session_settings(spark, {SLICE_ROWS_SETTING: "200000"}):
        packed_df = pack_files(
            build_sequences(materialize(files_df), ["key"], ["arrived_at", "id"])
        )
    assert (
        packed_df.where("bundle_no = id div 100 AND ordinal = id % 100").count()
        == 200_000
    )
    assert 0 < held_bytes.value < 200_000 * 500 / 3


def test_files_with_tied_sort_keys_get_distinct_positions(spark):
    rows = [(0, n % 2, at(0), 10 + n % 5, 20 + n % 3, 100, 60) for n in range(300)]
    files = make_ordered_files(spark, rows)
    packed_df = pack_files(files).drop(
        "arrived_at", "size", "line_bytes", "size_max", "age_max_s"
    )
    assert_same_rows(packed_df, pack_sequentially(sorted(rows)))


def test_approximate_crossings_bound_split_points_of_multi_slice_bundles():
    sizes = np.random.default_rng(1).integers(1, 9, 1_000_000)
    limits = Limits(size=400_000, age=UNLIMITED)
    crossings = [
        FilePrefixSums(0 * chunk, chunk, chunk).crossing(limits)
        for chunk in np.split(sizes, 100)
    ]

    def compute_entry_states(slice_crossings):
        initial_state = np.array([OpenBundle()]).T
        states = accumulate(
            slice_crossings,
            lambda state, crossing: crossing.exits(state)[0],
            initial=initial_state,
        )
        return [OpenBundle(*state[:, 0]) for state in states]

    early_bounds, late_bounds = (
        compute_entry_states(crossing.rough(is_late) for crossing in crossings)
        for is_late in (False, True)
    )
    pruned_crossings = list(map(Crossing.between, crossings, early_bounds, late_bounds))
    assert compute_entry_states(pruned_crossings) == compute_entry_states(crossings)
    assert (
        sum(crossing.table.shape[1] for crossing in pruned_crossings) < len(sizes) / 20
    )


def test_size_and_age_limit_boundaries(spark):
    arrivals = [(0, 10, 60), (1, 40, 70), (2, 1, None), (61.999999, 100, 5), (62, 1, 5)]
    rows = [
        (0, n, at(offset_s), size, line_bytes, 100, 60)
        for n, (offset_s, size, line_bytes) in enumerate(arrivals)
    ]
    packed_df = pack_files(make_ordered_files(spark, rows)).select(
        "file_id", "bundle_no", "ordinal", "running_bytes"
    )
    assert_same_rows(
        packed_df,
        [(0, 0, 0, 60), (1, 0, 1, 130), (2, 1, None, 0), (3, 1, 0, 5), (4, 2, 0, 5)],
    )


def test_bundle_numbers_and_timestamps_continue_from_previous_bundles(spark):
    rows = [(key, n, at(0), 60, 60, 100, 60) for key in (0, 1) for n in range(3)]
    previous_df = spark.createDataFrame(
        [(1, 4, at(9))], "key int, bundle_no bigint, stamp timestamp_ntz"
    )
    packed_df = pack_files(
        make_ordered_files(spark, rows, slice_rows=2), previous_df
    ).select("key", "bundle_no", "stamp")
    new_key_rows = [(0, n, at(0) + n * MICROSECOND) for n in range(3)]
    assert_same_rows(
        packed_df,
        new_key_rows + [(1, 4 + n, at(9) + n * MICROSECOND) for n in (1, 2, 3)],
    )


def test_skewed_key_with_identical_timestamps_is_sliced_evenly(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "0 AS instant", "id"
    )
    with session_settings(spark, {SLICE_ROWS_SETTING: "5000"}):
        sliced_df = build_sequences(df, ["key"], ["instant", "id"]).rows
    assert sliced_df.groupBy(SLICE).count().agg(F.max("count")).first()[0] < 10_000


def test_running_aggregates_span_slices_and_handle_null_keys(spark):
    rows = [
        (key, n, None if n % 7 < 3 else n * 37 % 11)
        for key in (None, "a")
        for n in range(60)
    ]
    with session_settings(spark, {SLICE_ROWS_SETTING: "9"}):
        sequences = build_sequences(
            spark.createDataFrame(rows, "key string, n int, value int"), ["key"], ["n"]
        )
    result = sequences.running(
        {agg_name: (agg_name, F.col("value")) for agg_name in ("sum", "min", "max")},
        own_row=False,
    )
    expected = []
    for key, n, _ in rows:
        preceding = [value for _, _, value in rows[:n] if value is not None]
        expected.append(
            (
                key,
                n,
                *(
                    agg_func(preceding) if preceding else None
                    for agg_func in (sum, min, max)
                ),
            )
        )
    assert_same_rows(result.rows.drop("value", SLICE), expected)


def test_percentiles_rank_duplicates_and_skip_nulls(spark):
    values = [n * n % 53 for n in range(200)]
    df = spark.createDataFrame(
        [(None, value) for value in [*values, None]], "key string, value int"
    )
    with session_settings(spark, {SLICE_ROWS_SETTING: "5"}):
        result_df = exact_percentiles(
            df, ["key"], "value", {f"p{p}": p for p in (1, 50, 99, 100)}
        )
    assert_same_rows(
        result_df, [(None, *(percentile(values, p) for p in (1, 50, 99, 100)))]
    )


def collect_call_sizes(sequences):
    """Return row and slice counts per ``map_slices`` callback, asserting that each slice gets its own side input."""

    def measure_call(rows, slices):
        assert all(
            [row["count"] for row in side_input] == [span.stop - span.start]
            for span, side_input in slices
        )
        return pa.table({"n_rows": [len(rows)], "n_slices": [len(slices)]})

    schema = StructType.fromDDL("n_rows bigint, n_slices bigint")
    return zip(
        *sequences.map_slices(
            sequences.rows.groupBy("key", SLICE).count(), measure_call, schema
        ).collect()
    )


def test_map_slices_limits_rows_per_call_for_many_small_groups(spark):
    df = spark.range(800_000).selectExpr("id % 8000 AS key", "id")
    n_rows, n_slices = collect_call_sizes(build_sequences(df, ["key"], ["id"]))
    assert (sum(n_rows), sum(n_slices)) == (800_000, 8000) and max(n_rows) < 40_000


def test_map_slices_splits_skewed_group_below_per_core_row_count(spark):
    df = spark.range(4_000_000).selectExpr("if(id % 10 = 0, id % 1000, 0) AS key", "id")
    with session_settings(
        spark, {"spark.sql.execution.rangeExchange.sampleSizePerPartition": "1000"}
    ):
        n_rows, _ = collect_call_sizes(
            build_sequences(df, ["key"], ["id"], for_python=True)
        )
    assert sum(n_rows) == 4_000_000 and max(n_rows) < 300_000
