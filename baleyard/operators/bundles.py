"""Build named bundles of envelope lines from spool entries.

Contents are validated in the tasks that read them. Only narrow metadata rows are deduplicated and
packed; payloads are joined back when the output lines are built.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baleyard.functions.envelope import (
    build_data_line,
    build_envelope_prefix,
    escaped_length,
    index_line,
)
from baleyard.functions.names import archive_url, bundle_id, build_bundle_names
from baleyard.functions.times import epoch, format_time_added, seconds
from baleyard.operators.admission import (
    apply_admission_rules,
    validate_contents,
    strip_trailing_newline,
)
from baleyard.operators.joins import with_agent
from baleyard.operators.packing import LIMITS, pack_files
from baleyard.operators.sequences import build_sequences

GROUP_KEY = ["agent_id", "datatype", "file_date"]
BUNDLE_GROUP_KEY = [*GROUP_KEY, "bundle_no"]
ARRIVAL_ORDER = ("arrived_at", "file_id")

_SIZE_COLUMNS = ["size", "raw_bytes", "line_bytes"]
_METADATA_COLUMNS = [
    "file_id",
    *GROUP_KEY,
    "path",
    "modified_at",
    "arrived_at",
    *_SIZE_COLUMNS,
    *LIMITS,
]
_VALIDATION_COLUMNS = ["watched", "reason", "admitted", "verdict"]
FILE_COLUMNS = [*_METADATA_COLUMNS, *_VALIDATION_COLUMNS]


def validate_entries(entries: DataFrame, settings: DataFrame) -> DataFrame:
    """Apply admission rules, validate contents, and compute each valid entry's line size.

    Dates and timestamps are fixed-width, so ``line_bytes`` is known before bundle assignment.
    Apart from the payload, only the path and the datatype (twice, in the URL) differ between an
    agent's lines. The fixed overhead is computed once per agent.
    """
    placeholders = {
        "datatype": F.lit(""),
        "path": F.lit(""),
        "file_date": epoch().cast("date"),
    }
    template_url = build_bundle_names(bundle_id(F.col("file_date"), epoch()))[
        "archive_url"
    ]
    template_line = build_data_line(build_envelope_prefix(template_url), F.lit(b""))
    agents = settings.withColumns(placeholders).withColumn(
        "blank_bytes", F.octet_length(template_line)
    )
    variable_bytes = escaped_length(F.concat("datatype", "datatype", "path")) + F.col(
        "raw_bytes"
    )
    line_bytes = F.when(F.col("admitted"), F.col("blank_bytes") + variable_bytes)
    return apply_admission_rules(
        validate_contents(entries), agents.drop(*placeholders)
    ).withColumn("line_bytes", line_bytes)


def deduplicate_files(validated_entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one metadata row per file, with the ``copy_id`` of the entry that supplies its payload."""
    return validated_entries.groupBy(*FILE_COLUMNS, *extra_cols).agg(
        F.min("copy_id").alias("copy_id"), F.count("*").alias("n_copies")
    )


def assign_to_bundles(
    files: DataFrame,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    last_bundles: DataFrame | None = None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Pack admitted files from materialized ``deduplicate_files`` output by agent, datatype and date.

    Adds the ``pack_files`` columns, plus the bundle's ``closed_at`` and ``close_reason``:
    ``size`` if the next bundle opened before this one reached its age limit, otherwise ``age``.
    """
    admitted = files.where("admitted").select(
        *_METADATA_COLUMNS, "copy_id", "n_copies", *extra_cols
    )
    deadline = F.col("opened_at") + seconds(F.col("age_max_s"))
    close_cols = {
        "closed_at": F.least("next_opened_at", deadline),
        "close_reason": F.when(F.col("next_opened_at") < deadline, "size").otherwise(
            "age"
        ),
    }
    return pack_files(
        build_sequences(admitted, GROUP_KEY, order_by, for_python=True), last_bundles
    ).withColumns(close_cols)


def summarize_bundles(assigned_files: DataFrame) -> DataFrame:
    """Return one row per bundle with its timestamps and invalid file count."""
    return assigned_files.groupBy(
        *BUNDLE_GROUP_KEY, "opened_at", "stamp", "closed_at", "close_reason"
    ).agg(F.count_if(F.col("ordinal").isNull()).alias("n_bad"))


def with_bundle_names(df: DataFrame, settings: DataFrame) -> DataFrame:
    """Add the agent's settings, and the id, object names and URL of each row's bundle."""
    return (
        with_agent(df, settings.drop(*LIMITS))
        .withColumn("bundle_id", bundle_id(F.col("file_date"), F.col("stamp")))
        .withColumns(build_bundle_names(F.col("bundle_id")))
    )


def with_payloads(assigned_files: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the valid files joined with their ``raw`` payloads from ``entries``."""
    payloads = entries.select(
        "file_id", "copy_id", strip_trailing_newline(F.col("content")).alias("raw")
    )
    valid_files = assigned_files.where(F.col("ordinal").isNotNull())
    # Force a sort-merge join: on-disk sizes are too unreliable to broadcast payloads safely.
    return payloads.hint("merge").join(valid_files, ["file_id", "copy_id"])


def build_bundle_lines() -> dict[str, Column]:
    """Build ``line`` and ``index_line`` for a file row that has bundle names and a payload."""
    time_added = format_time_added(F.col("arrived_at"))
    prefix = build_envelope_prefix(archive_url(F.col("bucket"), F.col("data_object")))
    return {
        "line": build_data_line(prefix, F.col("raw")),
        "index_line": index_line(F.col("path"), F.col("line_bytes"), time_added),
    }
