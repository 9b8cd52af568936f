"""Input tables and the derived DataFrames shared by jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from baleyard.operators.admission import derive_agent_settings
from baleyard.operators.bundles import deduplicate_files, validate_entries
from baleyard.operators.catalog import build_catalog
from baleyard.operators.gate import parse_published_schemas
from baleyard.operators.launches import validate_launches, parse_datatype_schemas
from baleyard.operators.lines import ArchiveLines
from baleyard.sources.tables import read_table, spread, with_copy_id
from baleyard.workspace import materialize


class InputTables:
    """The input tables in a data directory. Derived tables are built on first access and reused."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def settings(self) -> DataFrame:
        return derive_agent_settings(self.table("agents"))

    @cached_property
    def entries(self) -> DataFrame:
        """Spool entries with their contents, including duplicates."""
        return spread(with_copy_id(self.table("spool_files")), "file_id", "copy_id")

    @cached_property
    def files(self) -> DataFrame:
        """Validated, deduplicated spool entries, materialized as one narrow row per file."""
        return materialize(
            deduplicate_files(validate_entries(self.entries, self.settings))
        )

    @cached_property
    def objects(self) -> DataFrame:
        return build_catalog(self.table("archive_objects"))

    @cached_property
    def data_objects(self) -> DataFrame:
        return self.objects.where("kind = 'data'")

    @cached_property
    def lines(self) -> ArchiveLines:
        return ArchiveLines(self.table("archive_lines"))

    def data_lines(self, *datatypes: str) -> DataFrame:
        """Return the lines of all data objects, optionally filtered by datatype."""
        return self.lines.data(self.objects, datatypes)

    def readable_lines(self, *datatypes: str) -> DataFrame:
        return self.data_lines(*datatypes).where("readable")

    def index_lines(self) -> DataFrame:
        return self.lines.index(self.objects)

    @cached_property
    def blobs(self) -> DataFrame:
        return spread(self.table("bundle_blobs"), "blob_id")

    @cached_property
    def published(self) -> DataFrame:
        """The parsed schema registry, materialized so that join planning has accurate size statistics."""
        return materialize(
            parse_published_schemas(self.table("table_schemas")).drop("body")
        )

    @cached_property
    def schemas(self) -> DataFrame:
        return parse_datatype_schemas(self.table("schema_files"))

    @cached_property
    def launches(self) -> DataFrame:
        """Validated launches, with one row per listed datatype."""
        return validate_launches(
            self.table("launches"), self.table("schema_files"), self.schemas
        )
