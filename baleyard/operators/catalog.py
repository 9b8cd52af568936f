"""Parse a bucket listing into a catalog of bundles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baleyard.functions.common import compute_once, first_matching_label
from baleyard.functions.names import DATA_SUFFIX, INDEX_DATATYPE, INDEX_SUFFIX
from baleyard.functions.times import parse_date, parse_compact_timestamp

BUNDLE_KEY = ["bucket", "data_object"]
NODE_KEY = ["bucket", "experiment", "machine", "site"]
OBJECT_NAME_COLUMNS = [
    "home",
    "organization",
    "experiment",
    "datatype",
    "file_date",
    "opened_at",
    "machine",
    "site",
    "data_object",
]

# Upper bounds of the size histogram buckets in bytes, as powers of ten.
_HISTOGRAM_POWERS = range(2, 9)

_NAME_PART_PATTERN = "[a-z0-9_]++"
_BUNDLE_NAME_PATTERN = (
    rf"\Aautoload/v[0-9]++/(?:{_NAME_PART_PATTERN}/)?({_NAME_PART_PATTERN})/{_NAME_PART_PATTERN}/[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/"
    rf"[0-9T.Z]++-{_NAME_PART_PATTERN}-{_NAME_PART_PATTERN}-{_NAME_PART_PATTERN}-\1-(?:data|index1)\.jsonl\.gz\z"
)


def build_catalog(objects: DataFrame) -> DataFrame:
    """Add ``kind`` (``data``, ``index`` or ``other``) and the fields parsed from bundle object names.

    ``data_object`` is the data object's name, so it is the same for both objects of a bundle.
    """
    name = F.col("name")
    segments = F.col("_segments")
    tags = F.col("_tags")
    datatype_dir = F.try_element_at(segments, F.lit(-5))
    datatype = tags[1]
    base_path = F.array_join(F.slice(segments, 1, F.size(segments) - 5), "/")
    date_path = F.array_join(F.slice(segments, -4, 3), "/")
    file_name = F.concat(F.array_join(F.slice(tags, 1, 5), "-"), F.lit(DATA_SUFFIX))
    parsed_cols = {
        "home": F.substring_index(name, "/", 2),
        "organization": F.when(F.size(segments) == 9, segments[2]),
        "experiment": tags[4],
        "datatype": datatype,
        "file_date": parse_date(date_path, "/"),
        "opened_at": parse_compact_timestamp(tags[0]),
        "machine": tags[2],
        "site": tags[3],
        "data_object": F.concat_ws("/", base_path, datatype, date_path, file_name),
    }
    kind_rules = {
        "other": parsed_cols["file_date"].isNull() | parsed_cols["opened_at"].isNull(),
        "data": name.endswith(DATA_SUFFIX) & (datatype_dir == datatype),
        "index": name.endswith(INDEX_SUFFIX) & (datatype_dir == INDEX_DATATYPE),
    }
    is_bundle = F.col("kind") != "other"
    return (
        objects.withColumn(
            "_segments", F.when(name.rlike(_BUNDLE_NAME_PATTERN), F.split(name, "/"))
        )
        .withColumn("_tags", F.split(F.element_at(segments, -1), "-"))
        .select("*", compute_once({"kind": first_matching_label(kind_rules, "other")}))
        .withColumns(
            {column: F.when(is_bundle, value) for column, value in parsed_cols.items()}
        )
        .drop("_segments", "_tags")
    )


def pair_aggregates() -> list[Column]:
    """Return per-bundle aggregates for ``data_id``, ``index_id`` and both ``*_created_at`` columns."""
    return [
        F.max(F.when(F.col("kind") == kind, F.col(column))).alias(f"{kind}_{suffix}")
        for suffix, column in (("id", "object_id"), ("created_at", "created_at"))
        for kind in ("data", "index")
    ]


def pair_objects(objects: DataFrame) -> DataFrame:
    """Pair a catalog's data and index objects into one row per bundle, flagging missing objects."""
    status_rules = {
        "missing_data": F.col("data_id").isNull(),
        "missing_index": F.col("index_id").isNull(),
    }
    return (
        objects.where("kind != 'other'")
        .groupBy(*BUNDLE_KEY, "opened_at")
        .agg(*pair_aggregates())
        .withColumn("status", first_matching_label(status_rules, "paired"))
    )


def size_histogram(objects: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute a cumulative histogram of stored sizes per datatype, for a batch or streaming catalog."""
    size = F.col("stored_bytes")
    datatype = F.when(F.col("kind") == "index", INDEX_DATATYPE).otherwise(
        F.col("datatype")
    )
    buckets = [
        F.count_if(size <= 10**power).alias(f"le_1e{power}")
        for power in _HISTOGRAM_POWERS
    ]
    return (
        objects.where("kind != 'other'")
        .groupBy(datatype.alias("datatype"), *extra_keys)
        .agg(*buckets, F.count("*").alias("n_objects"), F.sum(size).alias("sum_bytes"))
    )
