"""Lightweight statistical models of the archive, fitted with aggregations and scored with joins."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baleyard.functions.arrow import apply_arrow_udf
from baleyard.functions.json_shapes import is_json_object
from baleyard.operators.admission import validate_contents
from baleyard.operators.classifier import (
    predict_datatypes,
    train_classifier,
    with_member_names,
)
from baleyard.operators.lines import line_totals
from baleyard.plans.inputs import InputTables
from baleyard.session import run_concurrently
from baleyard.sinks.tables import SnapshotTable
from baleyard.workspace import materialize, output_folder

_DATATYPE_KEY = ["experiment", "datatype"]
_REGRESSION_TERMS = {
    "base_bytes": "1",
    "bytes_per_line": "n_lines",
    "bytes_per_text_byte": "line_bytes",
}
_TREND_SIGMAS = 3


def _solve_normal_equations(equations: list[list]) -> tuple[float, ...]:
    """Solve by Gauss-Jordan elimination with exact fractions. Terms collinear with earlier ones get coefficient 0."""
    matrix = [[Fraction(value) for value in equation] for equation in equations]
    for pivot in range(len(matrix)):
        if matrix[pivot][pivot]:
            pivot_row = [value / matrix[pivot][pivot] for value in matrix[pivot]]
            matrix = [
                [value - row[pivot] * p for value, p in zip(row, pivot_row)]
                for row in matrix
            ]
            matrix[pivot] = pivot_row
    return tuple(
        float(row[-1]) if row[pivot] else 0.0 for pivot, row in enumerate(matrix)
    )


def compressed_size_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a linear regression of stored bundle size on line count and text bytes for each datatype.

    The sums of products are exact decimals, so the fit is numerically stable even for datatypes with
    few or identical bundles. Writes the model to the ``coefficients`` table and returns every bundle's
    ``predicted_bytes``.
    """
    inputs = InputTables(spark, data_dir)
    bundles = materialize(
        inputs.data_objects.join(
            line_totals(inputs.table("archive_lines")), "object_id"
        ).select("object_id", "datatype", "n_lines", "line_bytes", "stored_bytes")
    )
    *features, target = (
        F.expr(e).cast("decimal(19, 0)")
        for e in (*_REGRESSION_TERMS.values(), "stored_bytes")
    )
    equations = F.array(
        *(F.array(*(F.sum(x * y) for y in (*features, target))) for x in features)
    )
    return_schema = ", ".join(f"{name} double" for name in _REGRESSION_TERMS)
    coefficients = (
        bundles.groupBy("datatype")
        .agg(equations.alias("equations"))
        .withColumn(
            "fit",
            apply_arrow_udf(_solve_normal_equations, F.col("equations"), return_schema),
        )
        .select("datatype", "fit.*")
    )
    out_dir = output_folder(spark, out_dir, "compressed_size_model")
    model = SnapshotTable(spark, f"{out_dir}/coefficients").replace(coefficients)
    predicted = F.expr(
        " + ".join(f"{name} * {term}" for name, term in _REGRESSION_TERMS.items())
    )
    return bundles.join(model, "datatype").select(
        *bundles.columns, predicted.alias("predicted_bytes")
    )


def misfiled_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag spool files whose predicted datatype differs from their declared datatype.

    Trains a classifier on the JSON member names of archived payloads and writes it to the ``model``
    table. Predictions use the persisted model, with features taken only from the file's payload.
    """
    inputs = InputTables(spark, data_dir)
    model_table = SnapshotTable(
        spark, output_folder(spark, out_dir, "misfiled_payloads") + "/model"
    )
    payload = F.col("payload")
    training_data = with_member_names(
        inputs.readable_lines().where(is_json_object(payload))
    )
    spool_files = validate_contents(inputs.entries.where("kind = 'file'"))
    spool_files = spool_files.where(
        (F.col("verdict") == "ok") & is_json_object(payload)
    )
    features = with_member_names(spool_files).select("file_id", "datatype", "members")
    model, files = run_concurrently(
        spark,
        [
            lambda: model_table.replace(train_classifier(training_data)),
            lambda: materialize(features.distinct()),
        ],
    )
    return predict_datatypes(files, model).selectExpr(
        "file_id",
        "datatype",
        "predicted_datatype",
        "predicted_datatype IS DISTINCT FROM datatype AS suspect",
    )


def _fit_daily_trends(
    daily_totals: DataFrame, keys: list[str], half_life_days: int
) -> DataFrame:
    """Fit each series' daily object count by weighted least squares: ``mean`` at day ``middle``, and ``slope``.

    The slope is shrunk towards zero based on its signal-to-noise ratio. The mean is shrunk towards the
    datatype's mean across experiments, more strongly when noisy, so sparse series benefit from partial pooling.
    """
    weight = F.pow(0.5, -F.col("day") / half_life_days)

    def weighted_mean(expr: str) -> Column:
        return F.sum(weight * F.expr(expr)) / F.sum(weight)

    def weighted_cov(x: str, y: str) -> Column:
        return weighted_mean(f"double({x}) * {y}") - weighted_mean(x) * weighted_mean(y)

    day_variance = weighted_cov("day", "day")
    slope = F.coalesce(
        F.try_divide(weighted_cov("day", "objects"), day_variance), F.lit(0.0)
    )
    residual_dof = F.greatest(F.sum(weight) ** 2 / F.sum(weight**2) - 2, F.lit(1.0))
    noise = (
        F.greatest(
            weighted_cov("objects", "objects") - slope**2 * day_variance, F.lit(0.0)
        )
        / residual_dof
    )
    slope_scale = F.greatest(
        1 - F.try_divide(_TREND_SIGMAS**2 * noise, slope**2 * day_variance), F.lit(0.0)
    )
    fitted = daily_totals.groupBy(*keys).agg(
        weighted_mean("objects").alias("own_mean"),
        weighted_mean("day").alias("middle"),
        (slope * slope_scale).alias("slope"),
        noise.alias("noise"),
        F.coalesce(
            F.try_divide(weighted_mean("bytes"), weighted_mean("objects")), F.lit(0.0)
        ).alias("mean_bytes"),
    )
    datatype_window = Window.partitionBy("datatype")
    deviation = F.col("excess")
    between_variance = F.greatest(
        F.avg(deviation**2 - F.col("noise")).over(datatype_window), F.lit(0.0)
    )
    shrinkage = F.coalesce(
        F.try_divide("noise", F.col("noise") + between_variance), F.lit(0.0)
    )
    centered = fitted.withColumn(
        "excess", F.col("own_mean") - F.avg("own_mean").over(datatype_window)
    )
    return centered.withColumn("mean", F.col("own_mean") - shrinkage * deviation)


def archive_growth_forecast(
    spark: SparkSession, data_dir: str, weeks: int = 4, half_life_days: int = 28
) -> DataFrame:
    """Forecast weekly growth in object count and stored bytes for capacity planning.

    A bundle's data and index objects both count towards its datatype, by upload date. A linear trend in
    daily object count is fitted to the full history, with missing days zero-filled and weights halving every
    ``half_life_days``. Mean object size is assumed constant. The listing's last day is probably incomplete,
    so it is used only for series with no earlier data. ``total_*`` columns include what is already stored.
    """
    objects = InputTables(spark, data_dir).objects.where("kind != 'other'")
    daily = materialize(
        objects.groupBy(
            *_DATATYPE_KEY, F.col("created_at").cast("date").alias("date")
        ).agg(F.count("*").alias("objects"), F.sum("stored_bytes").alias("bytes"))
    )
    latest_date = daily.agg(F.max("date")).scalar()
    daily = daily.withColumn("today", latest_date).withColumn(
        "day", F.datediff("date", "today")
    )
    series = daily.groupBy(*_DATATYPE_KEY, "today").agg(
        F.min("day").alias("first_day"),
        F.sum("objects").alias("stored_objects"),
        F.sum("bytes").alias("stored_bytes"),
    )
    gap_filled = (
        series.withColumn(
            "day", F.expr("explode(sequence(first_day, greatest(first_day, -1)))")
        )
        .join(daily.drop("today"), [*_DATATYPE_KEY, "day"], "left")
        .fillna(0, ["objects", "bytes"])
    )
    cumulative_objects = F.sum("new_objects").over(
        Window.partitionBy(*_DATATYPE_KEY).orderBy("weeks_ahead")
    )
    return (
        _fit_daily_trends(gap_filled, series.columns, half_life_days)
        .withColumn("weeks_ahead", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
        .withColumn(
            "new_objects",
            F.expr("7 * greatest(mean + slope * (7 * weeks_ahead - 3 - middle), 0)"),
        )
        .select(
            *_DATATYPE_KEY,
            "weeks_ahead",
            F.expr("date_add(today, 7 * weeks_ahead - 6)").alias("week_start"),
            "new_objects",
            (F.col("new_objects") * F.col("mean_bytes")).alias("new_bytes"),
            (F.col("stored_objects") + cumulative_objects).alias("total_objects"),
            (F.col("stored_bytes") + cumulative_objects * F.col("mean_bytes")).alias(
                "total_bytes"
            ),
        )
    )
