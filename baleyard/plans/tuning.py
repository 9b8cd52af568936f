"""Simulate alternative bundle limits on real spool data, without writing any objects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baleyard.operators.bundles import (
    ARRIVAL_ORDER,
    GROUP_KEY,
    deduplicate_files,
    validate_entries,
)
from baleyard.operators.joins import union_all
from baleyard.operators.packing import LIMITS, evaluate_limits
from baleyard.operators.packing_rules import UNLIMITED
from baleyard.operators.sequences import SLICE, Sequences, build_sequences
from baleyard.plans.inputs import InputTables
from baleyard.workspace import materialize

_UPLOADER_KEY = ["agent_id", "datatype"]
_SIZE_STEP = 1024
_TRIALS_PER_PASS = 16


def _admitted_file_sequences(files: DataFrame) -> Sequences:
    admitted = files.where("admitted").select(
        *GROUP_KEY, *ARRIVAL_ORDER, "size", "line_bytes", "age_max_s"
    )
    return build_sequences(admitted, GROUP_KEY, ARRIVAL_ORDER, for_python=True)


def bundle_limit_sweep(
    spark: SparkSession,
    data_dir: str,
    sizes: tuple[int, ...] = (1024, 20 * 2**20, 30_000_000),
    ages_s: tuple[int, ...] = (10, 3600, 10800),
) -> DataFrame:
    """Simulate fleet-wide bundling for each combination of size and age limits."""
    inputs = InputTables(spark, data_dir)
    unlimited_settings = inputs.settings.withColumn("size_max", F.lit(UNLIMITED))
    files = materialize(
        deduplicate_files(validate_entries(inputs.entries, unlimited_settings))
    )
    size_limit, age_limit = (
        F.explode(F.lit(list(v)).cast("array<bigint>")) for v in (sizes, ages_s)
    )

    sequences = _admitted_file_sequences(files)
    slices = sequences.rows.select(*GROUP_KEY, SLICE).distinct()
    trials = slices.withColumn("size_max", size_limit).withColumn(
        "age_max_s", age_limit
    )
    count_columns = ["n_files", "n_bundles", "n_size_closed"]
    bundle_stats = (
        evaluate_limits(sequences, trials, skip_oversize=True)
        .groupBy(*LIMITS, "datatype")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.max("max_bytes").alias("max_bytes"),
        )
        .where("n_files > 0")
    )
    # Size is validated before the date, so a file with an invalid date can also count as oversized.
    oversized_counts = (
        files.where("watched AND (reason IS NULL OR reason IN ('too_big', 'bad_date'))")
        .withColumn("size_max", size_limit)
        .where("size > size_max")
        .groupBy("size_max", "datatype")
        .agg(F.count("*").alias("n_too_big"))
    )
    return (
        bundle_stats.join(oversized_counts, ["size_max", "datatype"], "left")
        .fillna({"n_too_big": 0})
        .select(
            *LIMITS,
            "datatype",
            "n_files",
            "n_too_big",
            "n_bundles",
            "n_size_closed",
            "max_bytes",
        )
    )


def _narrow_search(
    bounds: DataFrame, sequences: Sequences, slices: DataFrame
) -> DataFrame:
    """Evaluate evenly spaced limits between ``failing`` and ``passing``, and return the tightest bounds."""
    lower_bound = F.col("failing")
    upper_bound = F.col("passing")
    candidates = F.transform(
        F.sequence(F.lit(1), F.lit(_TRIALS_PER_PASS)),
        lambda trial: lower_bound
        + F.ceil((upper_bound - lower_bound) * trial / _TRIALS_PER_PASS),
    )
    steps = F.explode(F.array_distinct(candidates)).alias("steps")
    limits = bounds.select(*_UPLOADER_KEY, "n_age_only", "failing", steps)
    trials = slices.join(limits, _UPLOADER_KEY).withColumn(
        "size_max", F.col("steps") * _SIZE_STEP
    )
    return (
        evaluate_limits(sequences, trials)
        .groupBy(*limits.columns)
        .agg(F.sum("n_bundles").alias("n_bundles"))
        .withColumn("enough", F.col("n_bundles") <= 2 * F.col("n_age_only"))
        .groupBy(*_UPLOADER_KEY, "n_age_only")
        .agg(
            F.expr("max(if(enough, failing, steps))").alias("failing"),
            F.expr("min(if(enough, steps, NULL))").alias("passing"),
            F.expr("max(if(enough, n_bundles, NULL))").alias("n_bundles"),
        )
    )


def smallest_size_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest size limit, in 1 KiB steps, that at most doubles an uploader's age-only bundle count.

    The bundle count never increases as the limit grows. All uploaders are searched together, and
    each pass over the files narrows every remaining search interval by a factor of 16.
    """
    sequences = _admitted_file_sequences(InputTables(spark, data_dir).files)
    slices = materialize(
        sequences.rows.groupBy(*GROUP_KEY, SLICE, "age_max_s").agg(
            F.max("size").alias("largest_file")
        )
    )
    upper_bound = F.ceil((F.max("max_bytes") + F.max("largest_file")) / _SIZE_STEP)
    bounds = (
        evaluate_limits(sequences, slices.withColumn("size_max", F.lit(UNLIMITED)))
        .groupBy(*_UPLOADER_KEY)
        .agg(F.sum("n_bundles").alias("n_age_only"), upper_bound.alias("passing"))
        .withColumn("failing", F.lit(0).cast("long"))
    )
    pass_results = []
    while not pass_results or not bounds.isEmpty():
        pass_results.append(materialize(_narrow_search(bounds, sequences, slices)))
        bounds = pass_results[-1].where("passing - failing > 1")
    converged = union_all(*pass_results).where("passing - failing = 1")
    size_limit = (F.col("passing") * _SIZE_STEP).alias("size_limit")
    return converged.select(*_UPLOADER_KEY, "n_age_only", size_limit, "n_bundles")
