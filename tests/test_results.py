"""Compare every job that has an exact result with an independent reference implementation."""

import duckdb
import pytest

from baleyard.cli import discover_jobs
from baleyard.operators.sequences import SLICE_ROWS_SETTING
from baleyard.session import session_settings
from baleyard.sources.tables import SCHEMAS
from baleyard.sql import load_statements
from tests.brute_force import BruteForceReference
from tests.support import assert_same_rows

EXACT_JOBS = sorted(
    name for name in discover_jobs() if hasattr(BruteForceReference, name)
)


def run_reference_sql(job_name, data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return connection.execute(load_statements()[job_name]).fetchall()


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_brute_force_on_edge_cases(name, odd, odd_run):
    expected = list(getattr(odd, name)())
    assert expected
    assert_same_rows(odd_run(name).rows, expected)


@pytest.mark.parametrize("name", load_statements())
def test_job_matches_reference_sql_on_edge_cases(name, odd, odd_run):
    assert_same_rows(odd_run(name).rows, run_reference_sql(name, odd.data_dir))


@pytest.mark.parametrize("name", load_statements())
def test_job_matches_reference_sql_on_sample_data(name, spark, sample):
    assert_same_rows(
        discover_jobs()[name](spark, sample.data_dir),
        run_reference_sql(name, sample.data_dir),
    )


@pytest.mark.parametrize(
    "name", ["bundle_row_faults", "envelope_audit", "typed_rtt_rows"]
)
def test_joining_large_objects_in_blocks_preserves_results(name, spark, odd):
    with session_settings(spark, {SLICE_ROWS_SETTING: "2"}):
        assert_same_rows(
            discover_jobs()[name](spark, odd.data_dir), getattr(odd, name)()
        )


@pytest.mark.parametrize(
    ("name", "position", "n_outcomes"),
    [
        ("file_admission", 3, 12),
        ("content_verdicts", 1, 5),
        ("launch_checks", 1, 14),
        ("schema_gate", 6, 7),
        ("publish_table_schemas", 4, 7),
        ("schema_field_diff", 3, 4),
        ("schema_lint", 2, 4),
        ("verify_bundles", 2, 8),
        ("bundle_row_faults", 6, 3),
    ],
)
def test_edge_cases_cover_every_outcome(name, position, n_outcomes, odd):
    assert len({row[position] for row in getattr(odd, name)()}) == n_outcomes
