"""Deduplicate repeated uploads to one row per measurement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baleyard.operators.catalog import NODE_KEY
from baleyard.operators.joins import union_all
from baleyard.operators.lines import LINE_KEY
from baleyard.operators.typed_views import with_annotation, with_rtt
from baleyard.sinks.tables import DatedTable

# The files of one measurement share this key across datatypes.
MEASUREMENT_KEY = [*NODE_KEY, "file_date", "measurement_id"]
MEASUREMENT_FILE_KEY = [
    "bucket",
    "experiment",
    "datatype",
    "machine",
    "site",
    "file_date",
    "measurement_id",
]
UPLOAD_ORDER = ["created_at", *LINE_KEY]


def merge_measurements(table: DatedTable, lines: DataFrame) -> None:
    """Upsert readable lines into a table that keeps the latest record for each measurement.

    Only the affected date partitions are rewritten. The merge uses min and max aggregates, so
    it is idempotent and increments can be applied in any order.
    """
    incoming = lines.select(
        *MEASUREMENT_FILE_KEY,
        *LINE_KEY,
        "raw",
        F.col("created_at").alias("first_uploaded_at"),
        F.col("created_at").alias("last_uploaded_at"),
    )
    existing = table.read(table.dates_in(incoming)) if table.commits() else None
    latest_record = F.max_by(
        F.struct(*LINE_KEY, "raw"), F.struct("last_uploaded_at", *LINE_KEY)
    )
    merged = (
        union_all(incoming, existing)
        .groupBy(*MEASUREMENT_FILE_KEY)
        .agg(
            latest_record.alias("copy"),
            F.min("first_uploaded_at").alias("first_uploaded_at"),
            F.max("last_uploaded_at").alias("last_uploaded_at"),
        )
        .select(
            *MEASUREMENT_FILE_KEY, "copy.*", "first_uploaded_at", "last_uploaded_at"
        )
    )
    table.replace_dates(merged)


def annotate_measurements(lines: DataFrame) -> DataFrame:
    """Return the latest record for each ``rtt1`` measurement, with its latest ``annot1`` annotation.

    Payloads are first projected to the required fields. A single aggregation then both deduplicates
    the records and combines the two datatypes.
    """

    def get_latest_record(datatype: str, *columns: str) -> Column:
        sort_key = F.when(F.col("datatype") == datatype, F.struct(*UPLOAD_ORDER))
        return F.max_by(F.struct(*columns), sort_key)

    return (
        with_annotation(with_rtt(lines))
        .withColumn("min_rtt", F.array_min("samples.rtt"))
        .groupBy(*MEASUREMENT_KEY)
        .agg(
            get_latest_record("rtt1", *LINE_KEY, "client", "min_rtt").alias("latency"),
            get_latest_record("annot1", "asn", "country", "city").alias("annotation"),
        )
        .where(F.col("latency").isNotNull())
        .select(
            "latency.object_id",
            "latency.line_no",
            "file_date",
            "measurement_id",
            "latency.client",
            "latency.min_rtt",
            F.col("annotation").isNotNull().alias("annotated"),
            "annotation.*",
        )
    )
