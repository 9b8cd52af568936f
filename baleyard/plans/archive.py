"""Read archived bundles and validate their completeness and consistency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baleyard.functions.names import archive_url
from baleyard.functions.paths import directory_prefix
from baleyard.functions.times import format_date_path, micros_between
from baleyard.operators.catalog import (
    BUNDLE_KEY,
    OBJECT_NAME_COLUMNS,
    NODE_KEY,
    pair_objects,
)
from baleyard.operators.joins import lookup_join, union_all
from baleyard.operators.lines import LINE_KEY, unreadable_lines
from baleyard.operators.measurements import UPLOAD_ORDER
from baleyard.operators.reconcile import row_faults, verify, verify_and_locate
from baleyard.plans.inputs import InputTables
from baleyard.session import run_concurrently, ship_library
from baleyard.sinks.tables import DatedTable, LogTable
from baleyard.sources.blobs import filter_bundle_objects, decompress_to_lines
from baleyard.sources.folders import list_store, read_objects
from baleyard.storage import Folder
from baleyard.workspace import materialize, output_folder, qualify_uri


def archive_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog from a bucket listing by parsing object names in both layouts."""
    return InputTables(spark, data_dir).objects.select(
        "object_id", "kind", *OBJECT_NAME_COLUMNS
    )


def read_data_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse data bundles into their standard columns, preserving each payload's raw text.

    Unreadable lines produce nulls and are copied to the ``quarantine`` table.
    """
    archiver_columns = ["version", "git_commit", "archive_url", "filename"]
    columns = [
        *LINE_KEY,
        "readable",
        "line_date",
        *archiver_columns,
        "measurement_id",
        "raw",
    ]
    parsed = InputTables(spark, data_dir).data_lines()
    lines = materialize(
        parsed.selectExpr(
            *columns, "bucket", "name", "if(readable, NULL, line) AS line"
        )
    )
    quarantine = LogTable(
        spark, output_folder(spark, out_dir, "read_data_lines") + "/quarantine"
    )
    quarantine.append_new(unreadable_lines(lines), LINE_KEY)
    return lines.select(*columns)


def read_index_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load index bundles into the date-partitioned ``index`` table.

    Each entry records which bundle a file was added to and when. Unreadable lines produce nulls
    and are copied to the ``quarantine`` table.
    """
    out_dir = output_folder(spark, out_dir, "read_index_lines")
    columns = [*LINE_KEY, "data_object", "readable", "filename", "size", "time_added"]
    parsed = InputTables(spark, data_dir).index_lines()
    extra_columns = ["bucket", "name", "file_date", "if(readable, NULL, line) AS line"]
    lines = materialize(parsed.selectExpr(*columns, *extra_columns))
    index_entries = lines.where("readable").drop("readable", "name", "line")
    index_table = DatedTable(spark, f"{out_dir}/index")
    quarantine = LogTable(spark, f"{out_dir}/quarantine")
    run_concurrently(
        spark,
        [
            lambda: index_table.replace_dates(index_entries),
            lambda: quarantine.append_new(unreadable_lines(lines), LINE_KEY),
        ],
    )
    return lines.select(*columns)


def unpack_bundle_blobs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decompress stored gzip bundles into numbered lines, replacing invalid UTF-8 with U+FFFD.

    A corrupt blob produces no lines and is copied to the ``quarantine`` table.
    """
    blobs = filter_bundle_objects(InputTables(spark, data_dir).table("bundle_blobs"))
    quarantine = LogTable(
        spark, output_folder(spark, out_dir, "unpack_bundle_blobs") + "/quarantine"
    )
    lines = materialize(decompress_to_lines(blobs.select("blob_id", "content")))
    quarantine.append_new(
        blobs.join(lines.where("NOT intact"), "blob_id", "left_semi"), ["blob_id"]
    )
    return lines.dropna().selectExpr(
        "blob_id", "line_no", "make_valid_utf8(line) AS line"
    )


def verify_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each stored gzip bundle against its index and report the reason for any mismatch."""
    results = verify(InputTables(spark, data_dir).blobs)
    return results.select(*BUNDLE_KEY, "verdict", "n_data", "n_index")


def verify_folders(
    spark: SparkSession, data_dir: str, more_dirs: tuple[str, ...] = ()
) -> DataFrame:
    """Verify the gzip bundles under ``data_dir`` in place and report each invalid bundle's first bad line.

    Each top-level directory is a bucket, and ``more_dirs`` contain additional full or partial buckets.
    For duplicate object names, the first occurrence takes precedence. The job is read-only, requires
    no tables or saved state, and does not follow symlinks.
    """
    ship_library(spark)
    stores = [
        Folder(qualify_uri(spark, location)) for location in (data_dir, *more_dirs)
    ]
    seen_objects = blobs = None
    for store in stores:
        if not store.exists(""):
            raise FileNotFoundError(store.uri)
        new_objects = filter_bundle_objects(list_store(spark, store))
        if seen_objects is not None:
            new_objects = new_objects.join(
                seen_objects, ["bucket", "name"], "left_anti"
            )
        seen_objects = union_all(seen_objects, new_objects)
        blobs = union_all(blobs, read_objects(new_objects, store))
    metric_columns = ["n_data", "n_index", "stored_bytes"]
    return verify_and_locate(blobs).select(
        *BUNDLE_KEY, "verdict", *metric_columns, "first_fault_line"
    )


def bundle_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair data objects with their indexes and flag orphans on either side, using only the listing."""
    index_delay = micros_between(F.col("data_created_at"), F.col("index_created_at"))
    return pair_objects(InputTables(spark, data_dir).objects).select(
        *BUNDLE_KEY,
        "data_id",
        "index_id",
        "status",
        index_delay.alias("index_delay_us"),
    )


def bundle_row_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile paired bundles line by line and return every missing, misplaced or unreadable line."""
    inputs = InputTables(spark, data_dir)
    pairs = materialize(pair_objects(inputs.objects))
    faults = row_faults(inputs.lines, pairs).join(pairs, "data_id")
    return faults.select(
        *BUNDLE_KEY, "side", "line_no", "filename", "other_line_no", "fault"
    )


def envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each data object with an incorrect URL, date, source directory or indexed size."""
    inputs = InputTables(spark, data_dir)
    date_path = format_date_path(F.col("file_date"))
    expected_dir_suffix = F.concat_ws(
        "/", F.lit(""), "experiment", "datatype", date_path, F.lit("")
    )
    mismatch_conditions = {
        "n_wrong_url": ~F.col("archive_url").eqNullSafe(
            archive_url(F.col("bucket"), F.col("name"))
        ),
        "n_wrong_date": ~F.col("line_date").eqNullSafe(F.col("file_date")),
        "n_wrong_folder": ~directory_prefix(F.col("filename")).endswith(
            expected_dir_suffix
        ),
        "n_wrong_size": F.expr(
            "indexed_filename = filename AND size IS DISTINCT FROM line_bytes"
        ),
    }
    join_key = [*BUNDLE_KEY, "line_no"]
    index_entries = inputs.index_lines().selectExpr(
        *join_key, "filename AS indexed_filename", "size"
    )
    counts = (
        inputs.readable_lines()
        .join(index_entries, join_key, "left")
        .groupBy("object_id")
        .agg(
            F.count("*").alias("n_lines"),
            *(F.count_if(c).alias(name) for name, c in mismatch_conditions.items()),
        )
    )
    return (
        inputs.data_objects.select("object_id")
        .join(counts, "object_id", "left")
        .fillna(0)
        .withColumn("sound", F.greatest(*mismatch_conditions) == 0)
    )


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit at-most-once delivery by finding files that a node archived more than once.

    ``surplus_bytes`` is the total size of all copies except the latest. A cheap count first identifies
    the few duplicated files, so the more expensive distinct counts run only on their copies.
    """
    file_key = [*NODE_KEY, "datatype", "filename"]
    content_hash = F.coalesce(F.sha2("raw", 256), F.lit("")).alias("content")
    lines = InputTables(spark, data_dir).readable_lines()
    uploads = materialize(
        lines.select(*file_key, *UPLOAD_ORDER, "line_bytes", content_hash)
    )
    duplicate_keys = uploads.groupBy(*file_key).count().where("count > 1")
    upload_struct = F.struct(*UPLOAD_ORDER, "line_bytes")
    return (
        lookup_join(uploads, duplicate_keys, file_key, "left_semi")
        .groupBy(*file_key)
        .agg(
            F.count("*").alias("n_copies"),
            F.count_distinct("object_id").alias("n_objects"),
            F.count_distinct("content").alias("n_contents"),
            F.min(upload_struct)["object_id"].alias("first_object_id"),
            F.max(upload_struct)["object_id"].alias("last_object_id"),
            (F.sum("line_bytes") - F.max(upload_struct)["line_bytes"]).alias(
                "surplus_bytes"
            ),
        )
    )
