"""End-to-end jobs that process measurements from the spool through to typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baleyard.operators.admission import apply_admission_rules, validate_contents
from baleyard.operators.delivery import Archive, upload
from baleyard.operators.payloads import violations, with_schema_id
from baleyard.plans.importing import import_store
from baleyard.plans.inputs import InputTables
from baleyard.plans.loading import load_lines
from baleyard.workspace import output_folder, scratch_folder


def spool_to_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the spool and load the resulting gzip bundles into typed tables.

    The loader reads only the written objects, as it would on a separate cluster. Returns the
    loaded and quarantined line counts per table and date.
    """
    inputs = InputTables(spark, data_dir)
    out_dir = output_folder(spark, out_dir, "spool_to_tables")
    archive = Archive(spark, f"{out_dir}/archive")
    upload(inputs.files, inputs.entries, inputs.settings, archive)
    archive_inputs = InputTables(spark, scratch_folder(spark))
    import_store(spark, archive_inputs.data_dir, archive.store.uri)
    return load_lines(
        archive_inputs.data_lines(), inputs.published, f"{out_dir}/warehouse"
    )


def spool_schema_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the spool before upload to find nodes producing payloads that the loader will reject.

    Uploaders check only syntax, so schema violations would otherwise surface downstream hours
    later. Returns one row per agent, datatype, field and violation, with the earliest example.
    """
    inputs = InputTables(spark, data_dir)
    valid_files = apply_admission_rules(
        validate_contents(inputs.entries), inputs.settings
    ).where("admitted AND verdict = 'ok'")
    metadata_columns = ["agent_id", "datatype", "path", "arrived_at"]
    return (
        violations(
            with_schema_id(valid_files, inputs.published),
            inputs.published,
            "file_id",
            *metadata_columns,
        )
        .distinct()
        .groupBy("agent_id", "datatype", "field_path", "violation")
        .agg(
            F.count("*").alias("n_files"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
            F.min_by("path", F.struct("arrived_at", "file_id")).alias("example_path"),
        )
    )
