import os
from functools import cache
from inspect import signature
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import PandasCogroupedOps

from baleyard.cli import discover_jobs
from baleyard.session import build_session
from tests.brute_force import BruteForceReference
from tests.odd_fleet import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Return reference results for the edge-case dataset; ``data_dir`` holds its input tables."""
    return BruteForceReference(
        write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())
    )


@pytest.fixture(scope="session")
def stored_tables():
    """Return the directory containing the test tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(stored_tables):
    return os.path.join(stored_tables, "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return reference results for the stored sample dataset."""
    return BruteForceReference(sample_dir)


@pytest.fixture(scope="session")
def odd_run(spark, odd, tmp_path_factory):
    """Provide a session-cached runner that returns a job's rows and output directory for the edge-case dataset."""

    @cache
    def run_job(name):
        job = discover_jobs()[name]
        output_dir = str(tmp_path_factory.mktemp(name))
        options = (
            {"out_dir": output_dir} if "out_dir" in signature(job).parameters else {}
        )
        return SimpleNamespace(
            rows=job(spark, odd.data_dir, **options).collect(), out_dir=output_dir
        )

    return run_job


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Provide a function that writes input tables to a new temporary directory and returns its path."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def plans_run(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written or collected during a test."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    monkeypatch.setattr(df_class, "collect", capture_plan(df_class.collect))
    return plans


@pytest.fixture
def held_bytes(spark, monkeypatch):
    """Return an accumulator whose ``value`` is the peak Arrow memory of any Python task, in bytes."""
    max_param = SimpleNamespace(zero=abs, addInPlace=max)
    peak_bytes = spark.sparkContext.accumulator(0, max_param)
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    apply_in_arrow = PandasCogroupedOps.applyInArrow

    def tracked_map_in_arrow(df, function, schema):
        def wrapper(batches):
            baseline_bytes = pa.total_allocated_bytes()

            def track_memory(batch_iter):
                for batch in batch_iter:
                    peak_bytes.add(pa.total_allocated_bytes() - baseline_bytes)
                    yield batch

            return track_memory(function(track_memory(batches)))

        return map_in_arrow(df, wrapper, schema)

    def tracked_apply_in_arrow(cogrouped, function, schema):
        def wrapper(left, right):
            peak_bytes.add(left.nbytes + right.nbytes)
            return function(left, right)

        return apply_in_arrow(cogrouped, wrapper, schema)

    monkeypatch.setattr(df_class, "mapInArrow", tracked_map_in_arrow)
    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", tracked_apply_in_arrow)
    return peak_bytes
