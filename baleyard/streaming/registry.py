"""Update the schema registry from a stream of launches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from baleyard.functions.schema_documents import deduplicate_columns
from baleyard.operators.gate import (
    TABLE_KEY,
    filter_gate_candidates,
    parse_published_schemas,
)
from baleyard.operators.launches import (
    LAUNCH_ORDER,
    validate_launches,
    parse_datatype_schemas,
    with_body_id,
)
from baleyard.operators.registry import (
    initial_registry,
    latest_publications,
    replay_launches,
    upsert_publications,
    write_table_schemas,
)
from baleyard.session import run_concurrently
from baleyard.sinks.tables import LogTable, SnapshotTable
from baleyard.sources.tables import read_table
from baleyard.storage import Folder
from baleyard.workspace import materialize, output_folder
