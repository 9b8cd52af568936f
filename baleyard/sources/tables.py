"""Input tables, each stored as ``<data_dir>/<name>.parquet`` (a file or a directory)."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from baleyard.session import ship_library
from baleyard.storage import Folder

# Spark's default minimum input split size.
_MIN_SPLIT_BYTES = 4 * 2**20

SCHEMAS = {
    "agents": (
        "agent_id bigint, node_name string, experiment string, datatypes array<string>,"
        " spool_root string, extensions array<string>, bucket string, home string,"
        " organization string, size_max bigint, age_max_s bigint, missed_age_s bigint,"
        " missed_interval_s bigint, version string, git_commit string"
    ),
    "spool_files": (
        "file_id bigint, agent_id bigint, datatype string, path string, kind string,"
        " size bigint, modified_at timestamp_ntz, arrived_at timestamp_ntz, content binary"
    ),
    "watch_events": (
        "event_id bigint, agent_id bigint, op string, path string, event_at timestamp_ntz"
    ),
    "launches": (
        "launch_id bigint, agent_id bigint, started_at timestamp_ntz, local_mode boolean,"
        " node_name string, bucket string, home string, organization string,"
        " experiment string, spool_root string, datatypes array<string>,"
        " schema_flags array<string>, upload_schema boolean"
    ),
    "schema_files": "launch_id bigint, path string, body string",
    "table_schemas": (
        "schema_id bigint, bucket string, name string, updated_at timestamp_ntz, body string"
    ),
    "archive_objects": (
        "object_id bigint, bucket string, name string, created_at timestamp_ntz,"
        " stored_bytes bigint"
    ),
    "archive_lines": "object_id bigint, line_no int, line string",
    "bundle_blobs": (
        "blob_id bigint, bucket string, name string, created_at timestamp_ntz, content binary"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Every job starts here, so this also distributes the package to the executors, making its
    Python code available to tasks.
    """
    ship_library(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Conform ``df`` to the declared schema, write it as an input table and read it back."""
    schema = StructType.fromDDL(SCHEMAS[name])
    df.to(schema).write.parquet(f"{data_dir}/{name}.parquet")
    return read_table(df.sparkSession, data_dir, name)


def with_copy_id(scan_df: DataFrame) -> DataFrame:
    """Add ``copy_id``, a hash of file path and row index that distinguishes duplicates in a Parquet scan.

    This lets callers deduplicate on a narrow projection and join back to fetch the selected row,
    without aggregating file contents.
    """
    return scan_df.withColumn(
        "copy_id", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def spread(scan_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition a scan by ``keys`` if it is too small to give most cores an input split.

    Compressed JSON takes far longer to parse than to shuffle. Large tables are returned unchanged.
    """
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    files = scan_df.inputFiles()
    if not files or len(files) * 2 > n_cores:
        return scan_df
    n_bytes = sum(Folder(unquote(file)).info("").size for file in files)
    return (
        scan_df
        if n_bytes * 2 > n_cores * _MIN_SPLIT_BYTES
        else scan_df.repartition(n_cores, *keys)
    )
