"""Validate the flags and schema files used to launch agents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baleyard.functions.common import compute_once, first_matching_label
from baleyard.functions.names import (
    AUTOLOAD_V1_PREFIX,
    ORGANIZATION_PATTERN,
    detect_naming_scheme,
    table_object,
)
from baleyard.functions.schema_documents import read_datatype_schema
from baleyard.operators.joins import can_broadcast, salted_lookup_join
from baleyard.workspace import materialize

# Default values for unset flags.
_DEFAULTS = {
    "home": AUTOLOAD_V1_PREFIX,
    "spool_root": "/var/spool",
    "local_mode": False,
    "upload_schema": True,
    "node_name": "",
    "bucket": "",
    "organization": "",
    "experiment": "",
    "datatypes": [],
    "schema_flags": [],
}

LAUNCH_ORDER = ["started_at", "launch_id"]


def _body_id() -> Column:
    return F.sha2("body", 256).alias("body_id")


def with_body_id(schema_files: DataFrame) -> DataFrame:
    """Replace each schema file's text with its content hash, ``body_id``."""
    return schema_files.select("launch_id", "path", _body_id())


def parse_datatype_schemas(schema_files: DataFrame) -> DataFrame:
    """Parse each distinct schema file once and materialize its ``body_id``, ``status`` and ``columns``."""
    bodies = schema_files.where(F.col("body").isNotNull()).select("body").distinct()
    parsed = bodies.select(
        _body_id(), read_datatype_schema(F.col("body")).alias("schema")
    )
    return materialize(parsed.select("body_id", "schema.*"))


def _flag_errors() -> dict[str, Column]:
    """Build columns for the first flag validation ``error`` and the first invalid schema flag, ``faulty_flag``."""

    def is_invalid(flag: Column) -> Column:
        return ~flag.contains(":") | ~F.array_contains(
            "datatypes", F.substring_index(flag, ":", 1)
        )

    is_daemon = ~F.col("local_mode")
    node_name = F.col("node_name")
    organization = F.col("organization")
    faulty_flag = F.get(F.filter("schema_flags", is_invalid), 0)
    is_v1_layout = F.col("home").contains(AUTOLOAD_V1_PREFIX)
    rules = {
        "no_node": is_daemon & (node_name == ""),
        "no_bucket": is_daemon & (F.col("bucket") == ""),
        "no_experiment": F.col("experiment") == "",
        "bad_node_name": (node_name != "")
        & (detect_naming_scheme(node_name) == "invalid"),
        "no_datatype": F.size("datatypes") == 0,
        "too_many_schema_flags": F.size("schema_flags") > F.size("datatypes"),
        "bad_flag_format": ~faulty_flag.contains(":"),
        "flag_unmatched": faulty_flag.isNotNull(),
        "organization_required": (organization == "") & ~is_v1_layout,
        "organization_forbidden": (organization != "") & is_v1_layout,
        "bad_organization": ~organization.rlike(rf"\A(?:{ORGANIZATION_PATTERN})?\z"),
    }
    return {"error": first_matching_label(rules), "faulty_flag": faulty_flag}


def _schema_path() -> Column:
    """Return the path from the first schema flag for the row's datatype, falling back to the default path."""
    prefix = F.concat("datatype", F.lit(":"))
    flag = F.get(F.filter("schema_flags", lambda entry: entry.startswith(prefix)), 0)
    default_path = F.expr("concat(spool_root, '/datatypes/', datatype, '.json')")
    return F.coalesce(F.substr(flag, F.length(prefix) + 1), default_path)


def explode_launch_datatypes(launches: DataFrame) -> DataFrame:
    """Return one row per launch and distinct datatype; a launch with no datatypes keeps one row.

    Each row has the flags with defaults applied, the first flag ``error``, and the datatype's
    list ``position`` and ``schema_path``.
    """
    flags = {
        name: F.coalesce(name, F.lit(default)) for name, default in _DEFAULTS.items()
    }
    return (
        launches.withColumns(flags)
        .select("*", compute_once(_flag_errors()))
        .select(
            "*",
            F.posexplode_outer(F.array_distinct("datatypes")).alias(
                "position", "datatype"
            ),
        )
        .withColumn("schema_path", _schema_path())
    )


def _with_schema_status(files: DataFrame, schemas: DataFrame) -> DataFrame:
    """Add the schema ``status``. Most launches share a few bodies, so salt the join if it cannot be broadcast."""
    statuses = schemas.select("body_id", "status")
    if can_broadcast(statuses):
        return files.join(F.broadcast(statuses), "body_id", "left")
    return salted_lookup_join(files, statuses, ["body_id"], ["launch_id"])


def validate_launches(
    launches: DataFrame, schema_files: DataFrame, schemas: DataFrame
) -> DataFrame:
    """Return ``explode_launch_datatypes`` rows with their ``table_object`` and schema validation results.

    Adds the ``body_id`` and ``status`` of each file. ``error`` becomes the first flag or schema
    error that would stop the launch, and ``culprit`` names the offending flag or datatype.
    ``schema_files`` may already have been passed through ``with_body_id``.
    """
    files = (
        schema_files
        if "body_id" in schema_files.columns
        else with_body_id(schema_files)
    )
    schema_error = F.when(
        F.col("status").isin("missing", "malformed"),
        F.struct("position", "status", "datatype"),
    )
    first_schema_error = F.min(schema_error).over(Window.partitionBy("launch_id"))
    error = F.col("error")
    result_columns = {
        "error": F.coalesce(error, F.concat(F.lit("schema_"), "unusable.status")),
        "culprit": F.when(error.isNull(), F.col("unusable.datatype")).when(
            error.isin("bad_flag_format", "flag_unmatched"), F.col("faulty_flag")
        ),
        "table_object": table_object(),
    }
    file_statuses = _with_schema_status(files, schemas).withColumnRenamed(
        "path", "schema_path"
    )
    return (
        explode_launch_datatypes(launches)
        .join(file_statuses, ["launch_id", "schema_path"], "left")
        .fillna({"status": "missing"})
        .withColumn("unusable", first_schema_error)
        .withColumns(result_columns)
        .drop("unusable", "faulty_flag", "datatypes", "schema_flags")
    )


def is_before_first_match(condition: Column, inclusive: bool = False) -> Column:
    """Return whether a datatype is listed before the launch's first datatype matching ``condition``."""
    first_match_position = F.min(F.when(condition, F.col("position"))).over(
        Window.partitionBy("launch_id")
    )
    return F.coalesce(
        F.col("position") < first_match_position + int(inclusive), F.lit(True)
    )
