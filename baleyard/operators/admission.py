"""Admission rules and content validation for spool entries before bundling."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baleyard.functions.common import compute_once, first_matching_label
from baleyard.functions.json_values import is_invalid_json
from baleyard.functions.names import parse_node_name
from baleyard.functions.paths import clean_path, is_watched
from baleyard.functions.times import parse_date
from baleyard.operators.joins import with_agent

# Characters allowed in an admitted path.
_PATH_CHARACTERS = string.ascii_letters + string.digits + "/:._-"


def derive_agent_settings(agents: DataFrame) -> DataFrame:
    """Add the machine, site and experiment directory derived from each agent's settings."""
    parts = parse_node_name(F.col("node_name"))
    derived_cols = {
        "machine": parts["machine"],
        "site": parts["site"],
        "experiment_dir": clean_path(F.concat_ws("/", "spool_root", "experiment")),
    }
    return agents.withColumns(derived_cols)


def apply_admission_rules(entries: DataFrame, settings: DataFrame) -> DataFrame:
    """Validate entries by path, kind and size. Entries from unknown agents are dropped.

    Adds the agent's settings and:

    * ``watched``: the path has one of the agent's extensions;
    * ``clean_path`` and ``reason``, the first rule that the entry violates, if any;
    * ``admitted``: watched with no violations; ``file_date`` is null otherwise.
    """
    path = F.col("clean_path")
    data_dir = F.col("data_dir")
    size = F.col("size")
    relative_path = F.col("below_data_dir")
    rules = {
        "not_in_data_dir": ~path.startswith(data_dir),
        "too_short": path == data_dir,
        "invalid_chars": ~path.rlike(rf"\A[{_PATH_CHARACTERS}]*\z"),
        "dot_dot": path.contains(".."),
        "date_dir": ~relative_path.rlike(r"\A/20[0-9]{2}/[0-9]{2}/[0-9]{2}/[^/]*\z"),
        "dot_file": relative_path.contains("/."),
        "vanished": F.col("kind").isNull() | size.isNull(),
        "not_regular": F.col("kind") != "file",
        "empty": size < 1,
        "too_big": size > F.col("size_max"),
        "bad_date": F.col("file_date").isNull(),
    }
    path_cols = {
        "clean_path": clean_path(F.col("path")),
        "data_dir": clean_path(F.concat_ws("/", "experiment_dir", "datatype")),
        "watched": is_watched(F.col("path"), F.col("extensions")),
    }
    return (
        with_agent(entries, settings)
        .select("*", compute_once(path_cols))
        .withColumn("below_data_dir", F.substr(path, F.length(data_dir) + 1))
        .withColumn("file_date", parse_date(F.substring(relative_path, 2, 10), "/"))
        .withColumn("reason", first_matching_label(rules))
        .withColumn("admitted", F.expr("watched AND reason IS NULL"))
        .withColumn("file_date", F.expr("if(admitted, file_date, NULL)"))
        .drop("data_dir", "below_data_dir")
    )


def strip_trailing_newline(content: Column) -> Column:
    """Remove one trailing line feed from a file's bytes, if present."""
    stripped = F.substring(content, 1, F.octet_length(content) - 1)
    return F.when(F.endswith(content, F.lit(b"\n")), stripped).otherwise(content)


def validate_contents(entries: DataFrame) -> DataFrame:
    """Add ``payload``, ``verdict`` (``ok`` for strict single-line JSON) and, if valid, ``raw_bytes``."""
    content = F.col("content")
    payload = F.col("payload")
    rules = {
        "unreadable": payload.isNull(),
        "empty": F.octet_length(content) == 0,
        "invalid_json": is_invalid_json(payload),
        "not_one_line": F.contains(payload.cast("binary"), F.lit(b"\n")),
    }
    return (
        entries.withColumn("payload", strip_trailing_newline(content).cast("string"))
        .withColumn("verdict", first_matching_label(rules, "ok"))
        .withColumn(
            "raw_bytes",
            F.expr("if(verdict = 'ok', bigint(octet_length(payload)), NULL)"),
        )
    )


def fate() -> Column:
    """Classify a fully validated entry as ``unwatched``, ``rejected``, ``bad`` or ``archived``."""
    rules = {
        "unwatched": ~F.col("watched"),
        "rejected": F.col("reason").isNotNull(),
        "bad": F.col("verdict") != "ok",
    }
    return first_matching_label(rules, "archived")


def build_quarantine_rows(files: DataFrame) -> DataFrame:
    """Build quarantine rows for files that failed admission or content validation."""
    return files.select(
        "file_id",
        "agent_id",
        "datatype",
        "path",
        "arrived_at",
        fate().alias("fate"),
        F.coalesce("reason", "verdict").alias("reason"),
    ).where("fate IN ('rejected', 'bad')")
