"""Python workers cannot spill to disk, so per-task memory must not grow with the largest folder."""

import pytest

from baleyard.cli import discover_jobs
from baleyard.operators.sequences import SLICE_ROWS_SETTING
from baleyard.session import session_settings
from tests.brute_force import BruteForceReference
from tests.support import agent, assert_same_rows, at, make_spool_file, write_tables


@pytest.fixture(scope="module")
def busy(tmp_path_factory):
    """Build a skewed dataset with one agent whose files are all in one folder."""
    table_rows = {
        "agents": [agent(size_max=20_000)],
        "spool_files": [make_spool_file(n) for n in range(9000)],
    }
    return BruteForceReference(
        write_tables(tmp_path_factory.mktemp("busy"), **table_rows)
    )


@pytest.fixture(scope="module")
def long_bundle(tmp_path_factory):
    """Build a dataset with size and age limits high enough to fit the whole folder in one bundle."""
    table_rows = {
        "agents": [agent(size_max=2**30, age_max_s=86_400)],
        "spool_files": [make_spool_file(n) for n in range(9000)],
    }
    return BruteForceReference(
        write_tables(tmp_path_factory.mktemp("long_bundle"), **table_rows)
    )


@pytest.fixture
def run_in_little_memory(spark, busy, held_bytes):
    def run_job(job_name, dataset=busy):
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
        ):
            rows = discover_jobs()[job_name](spark, dataset.data_dir).collect()
        assert 0 < held_bytes.value < 200_000
        return rows

    return run_job


def test_envelope_lines_does_not_buffer_entire_folder(busy, run_in_little_memory):
    assert_same_rows(run_in_little_memory("envelope_lines"), busy.envelope_lines())


def test_delay_percentiles_does_not_buffer_entire_folder(busy, run_in_little_memory):
    assert_same_rows(
        run_in_little_memory("archive_delay_percentiles"),
        busy.archive_delay_percentiles(),
    )


def test_open_bundle_peaks_does_not_buffer_entire_folder(busy, run_in_little_memory):
    assert_same_rows(
        run_in_little_memory("open_bundle_peaks"), busy.open_bundle_peaks()
    )


def test_bundle_assignment_does_not_buffer_entire_folder(busy, run_in_little_memory):
    assert_same_rows(
        run_in_little_memory("bundle_assignment"), busy.bundle_assignment()
    )


def test_delay_percentiles_does_not_buffer_open_bundle(
    long_bundle, run_in_little_memory
):
    rows = run_in_little_memory("archive_delay_percentiles", long_bundle)
    assert_same_rows(rows, long_bundle.archive_delay_percentiles())


def test_open_bundle_peaks_does_not_buffer_open_bundle(
    long_bundle, run_in_little_memory
):
    assert_same_rows(
        run_in_little_memory("open_bundle_peaks", long_bundle),
        long_bundle.open_bundle_peaks(),
    )


def test_open_bundle_peaks_memory_is_bounded_by_slice_size(
    spark, busy, run_in_little_memory, held_bytes
):
    with session_settings(spark, {SLICE_ROWS_SETTING: "1000"}):
        assert_same_rows(
            run_in_little_memory("open_bundle_peaks"), busy.open_bundle_peaks()
        )
    assert held_bytes.value < 1000 * 50


def test_invalid_files_that_never_fill_a_bundle_are_not_buffered(
    tables, run_in_little_memory
):
    # The truncated JSON is intentional test data.
    files = [make_spool_file(n, b'{"n":', arrived_at=at(0)) for n in range(9000)]
    dataset = BruteForceReference(
        tables(
            agents=[agent()],
            spool_files=[*files, make_spool_file(9000, arrived_at=at(1))],
        )
    )
    assert_same_rows(
        run_in_little_memory("bundle_assignment", dataset), dataset.bundle_assignment()
    )
