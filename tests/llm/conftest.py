import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_sql(sample_dir):
    """Return a DuckDB connection with the sample corpus tables registered as views."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    return connection
