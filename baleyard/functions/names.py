"""Naming conventions for nodes, bundles and table schemas.

Data object names have the format::

    <home>/[<organization>/]<experiment>/<datatype>/<yyyy>/<mm>/<dd>/
        <timestamp>-<datatype>-<machine>-<site>-<experiment>-data.jsonl.gz

The matching index uses ``index1`` in place of both the datatype directory and the ``data`` suffix.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from baleyard.functions.common import first_matching_label
from baleyard.functions.times import format_date_path, format_compact_timestamp

# The two directory layouts. Only v2 includes an organization in object names.
AUTOLOAD_V1_PREFIX = "autoload/v1"
AUTOLOAD_V2_PREFIX = "autoload/v2"
ORGANIZATION_PATTERN = "[a-z0-9]+"

# Indexes are stored as a separate datatype.
INDEX_DATATYPE = "index1"
DATA_SUFFIX = "-data.jsonl.gz"
INDEX_SUFFIX = "-index1.jsonl.gz"
TABLE_SUFFIX = ".table.json"

_LABEL_PATTERN = "[a-z0-9-]+"
_MACHINE_PATTERN = "[a-z]+[0-9]"
_SITE_PATTERN = "[a-z]{3}[0-9]{2}"
_DOMAIN_PATTERN = rf"\.{_LABEL_PATTERN}\.{_LABEL_PATTERN}\z"
_V1_NODE_PATTERN = rf"\A({_MACHINE_PATTERN})\.({_SITE_PATTERN}){_DOMAIN_PATTERN}"
_V2_NODE_PATTERN = rf"\A(?:({_LABEL_PATTERN})-)?({_MACHINE_PATTERN})-({_SITE_PATTERN})\.({_LABEL_PATTERN}){_DOMAIN_PATTERN}"


def detect_naming_scheme(name: Column) -> Column:
    """Return ``v1`` for ``machine.site.*``, ``v2`` for ``[prefix-]machine-site.project.*``, or ``invalid``."""
    rules = {"v1": name.rlike(_V1_NODE_PATTERN), "v2": name.rlike(_V2_NODE_PATTERN)}
    return first_matching_label(rules, "invalid")


def parse_node_name(name: Column) -> dict[str, Column]:
    """Parse a node name into its components. Each is null if absent or if the name is invalid."""

    def extract_group(pattern: str, group: int) -> Column:
        return F.nullif(F.regexp_extract(name, pattern, group), F.lit(""))

    return {
        "machine": F.coalesce(
            extract_group(_V1_NODE_PATTERN, 1), extract_group(_V2_NODE_PATTERN, 2)
        ),
        "site": F.coalesce(
            extract_group(_V1_NODE_PATTERN, 2), extract_group(_V2_NODE_PATTERN, 3)
        ),
        "prefix": extract_group(_V2_NODE_PATTERN, 1),
        "project": extract_group(_V2_NODE_PATTERN, 4),
    }


def bundle_id(file_date: Column, timestamp: Column) -> Column:
    """Build an ID from the file date and bundle timestamp to distinguish bundles opened at the same time."""
    return F.concat_ws(
        "/", format_date_path(file_date), format_compact_timestamp(timestamp)
    )


def build_bundle_names(bundle_id_col: Column) -> dict[str, Column]:
    """Build the ``data_object``, ``index_object`` and ``archive_url`` columns for a bundle ID.

    Reads the row's ``datatype`` and agent configuration columns.
    """
    base_path = F.expr("concat_ws('/', home, nullif(organization, ''), experiment)")
    bundle_path = F.concat_ws(
        "-", bundle_id_col, "datatype", "machine", "site", "experiment"
    )
    data_object = F.concat(
        F.concat_ws("/", base_path, "datatype", bundle_path), F.lit(DATA_SUFFIX)
    )
    index_object = F.concat(
        F.concat_ws("/", base_path, F.lit(INDEX_DATATYPE), bundle_path),
        F.lit(INDEX_SUFFIX),
    )
    url = archive_url(F.col("bucket"), data_object)
    return {
        "data_object": data_object,
        "index_object": index_object,
        "archive_url": url,
    }


def get_index_object_name(data_object: Column) -> Column:
    """Derive the index object name from a data object name."""
    data_path_pattern = r"/[^/]+((?:/[^/]+){4})-data\.jsonl\.gz\z"
    return F.regexp_replace(
        data_object, data_path_pattern, f"/{INDEX_DATATYPE}$1{INDEX_SUFFIX}"
    )


def archive_url(bucket: Column, object_name: Column) -> Column:
    return F.concat(F.lit("gs://"), bucket, F.lit("/"), object_name)


def table_object() -> Column:
    """Build the table schema's object name from the row's ``home``, ``experiment`` and ``datatype``."""
    return F.expr(
        f"concat(home, '/tables/', experiment, '/', datatype, '{TABLE_SUFFIX}')"
    )
