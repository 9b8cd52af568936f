"""Schema validation, profiling, schema inference and sampling for archived payloads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baleyard.functions.json_shapes import is_json_object
from baleyard.operators.lines import LINE_KEY
from baleyard.operators.payloads import (
    fill_rates,
    infer_fields,
    schema_file_lines,
    violations,
    with_schema_id,
)
from baleyard.plans.inputs import InputTables
from baleyard.sinks.objects import write_objects
from baleyard.storage import Folder
from baleyard.workspace import materialize, output_folder


def payload_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report undeclared fields and type mismatches in every archived payload."""
    inputs = InputTables(spark, data_dir)
    lines = with_schema_id(inputs.readable_lines(), inputs.published)
    schema_violations = violations(lines, inputs.published, *LINE_KEY)
    return schema_violations.select(*LINE_KEY, "field_path", "violation", "schema_id")


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each declared field to find unused and newly adopted fields."""
    inputs = InputTables(spark, data_dir)
    return fill_rates(
        with_schema_id(inputs.readable_lines(), inputs.published), inputs.published
    )


def infer_datatype_schemas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer a schema from all payloads of each datatype and write it to ``<datatype>.json``.

    Returns the fields, with ``n_misfit`` counting the values that the inferred schema would reject.
    """
    fields = materialize(infer_fields(InputTables(spark, data_dir).readable_lines()))
    lines = schema_file_lines(fields).withColumn(
        "name", F.expr("concat(datatype, '.json')")
    )
    write_objects(
        lines, Folder(output_folder(spark, out_dir, "infer_datatype_schemas"))
    )
    return fields.drop("routes")


def sample_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 100
) -> DataFrame:
    """Take a deterministic sample of each datatype's payloads and write it to ``<datatype>.jsonl``.

    Keeps the lines with the smallest hashes of bucket, object name and line number, so the sample
    changes little as the archive grows. Spark applies the limit in each task before the shuffle.
    """
    sample_hash = F.expr("sha2(concat(bucket, '/', name, '#', line_no), 256)")
    sample_window = Window.partitionBy("datatype").orderBy("draw", *LINE_KEY)
    sample = materialize(
        InputTables(spark, data_dir)
        .readable_lines()
        .where(is_json_object(F.col("payload")))
        .select("datatype", *LINE_KEY, "raw", "payload", sample_hash.alias("draw"))
        .withColumn("sample_no", F.row_number().over(sample_window))
        .where(F.col("sample_no") <= size)
    )
    lines = sample.selectExpr(
        "concat(datatype, '.jsonl') AS name", "sample_no AS ordinal", "payload AS line"
    )
    write_objects(lines, Folder(output_folder(spark, out_dir, "sample_payloads")))
    return sample.select("datatype", "sample_no", *LINE_KEY, "raw")
