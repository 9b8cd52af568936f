"""Ingest files from storage into the input tables, so that every job can run on real fleet data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baleyard.functions.names import TABLE_SUFFIX
from baleyard.functions.paths import clean_path
from baleyard.operators.launches import explode_launch_datatypes
from baleyard.session import run_concurrently, ship_library
from baleyard.sources.blobs import filter_bundle_objects, decompress_to_lines
from baleyard.sources.folders import list_store, read_objects, with_contents
from baleyard.sources.tables import read_table, write_table
from baleyard.storage import Folder
from baleyard.workspace import qualify_uri

_BODY_TEXT_EXPR = "make_valid_utf8(string(content)) AS body"


def import_store(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Import a directory of buckets into the archive and schema registry tables.

    Creates ``archive_objects``, ``bundle_blobs``, ``archive_lines`` and ``table_schemas`` in
    ``data_dir``. They must not already exist. Each object is read once. Returns the object listing.
    """
    ship_library(spark)
    store = Folder(qualify_uri(spark, store_dir))
    listing = list_store(spark, store).selectExpr(
        "*",
        "monotonically_increasing_id() AS object_id",
        "modified_at AS created_at",
        "size AS stored_bytes",
    )
    objects = write_table(listing, data_dir, "archive_objects")

    def import_bundles() -> None:
        contents = read_objects(filter_bundle_objects(objects), store)
        blobs = write_table(
            contents.withColumnRenamed("object_id", "blob_id").dropna(),
            data_dir,
            "bundle_blobs",
        )
        lines = decompress_to_lines(blobs.selectExpr("blob_id AS object_id", "content"))
        write_table(lines.dropna(), data_dir, "archive_lines")

    def import_schemas() -> None:
        contents = read_objects(
            objects.where(F.col("name").endswith(TABLE_SUFFIX)), store
        )
        schemas = contents.selectExpr(
            "*", "object_id AS schema_id", "created_at AS updated_at", _BODY_TEXT_EXPR
        )
        write_table(schemas.dropna(), data_dir, "table_schemas")

    run_concurrently(spark, [import_bundles, import_schemas])
    return objects


def import_schema_files(
    spark: SparkSession, data_dir: str, spool_dir: str
) -> DataFrame:
    """Create the ``schema_files`` table from the files referenced by the launches.

    A path on an agent's node resolves to ``<spool_dir>/<agent_id>/<path>``. Unreadable files
    get a null body.
    """
    launch_datatypes = explode_launch_datatypes(read_table(spark, data_dir, "launches"))
    schema_paths = launch_datatypes.selectExpr(
        "launch_id", "agent_id", "schema_path AS path"
    ).distinct()
    node_path = clean_path(F.concat(F.lit("/"), "path"))
    contents = with_contents(
        schema_paths,
        Folder(qualify_uri(spark, spool_dir)),
        F.concat("agent_id", node_path),
    )
    return write_table(
        contents.selectExpr("*", _BODY_TEXT_EXPR), data_dir, "schema_files"
    )
