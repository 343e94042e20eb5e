"""Reports on the stored forecast runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lit, max_by, row_number

from metropanel.functions.dates import shift_month_end
from metropanel.functions.finance import relative_change
from metropanel.operators.merge import get_latest_per_key
from metropanel.operators.ordering import with_ranks
from metropanel.scratch import materialize
from metropanel.sources.tables import read_table
from metropanel.warehouse.schema import all_homes

# Model versions are not chronological; they are only used as a tiebreaker.
RUN_ORDER = ("created_at", "model_version")


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MAPE and bias per run and horizon against the available positive actuals."""
    horizon = row_number().over(
        Window.partitionBy("metro_id", "model_version").orderBy("forecast_date")
    )
    actuals = _read_comparable_actuals(spark, data_dir).withColumnRenamed(
        "date", "forecast_date"
    )
    error = col("predicted_zhvi") - col("actual")
    return (
        read_table(spark, data_dir, "fact_forecast")
        .withColumn("horizon", horizon)
        .join(actuals, ["metro_id", "forecast_date"], "left")
        .groupBy("model_version", "horizon")
        .agg(
            count("*").alias("forecasts"),
            count(error).alias("scored"),
            avg(F.abs(error)).alias("mae"),
            avg(F.abs(error) / col("actual")).alias("mape"),
            avg(error / col("actual")).alias("bias"),
        )
    )


def actual_forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metro's actuals, followed by the latest prediction for each subsequent month."""
    actuals = _read_actuals(spark, data_dir).where(col("actual").isNotNull())
    last_actual_dates = actuals.groupBy("metro_id").agg(
        F.max("date").alias("last_actual")
    )
    future_predictions = (
        _read_predictions(spark, data_dir)
        .join(last_actual_dates, "metro_id", "left")
        .where(
            col("last_actual").isNull() | (col("forecast_date") > col("last_actual"))
        )
        .drop("last_actual")
    )
    forecasts = get_latest_per_key(
        future_predictions, ["metro_id", "forecast_date"], RUN_ORDER
    ).select(
        "metro_id",
        col("forecast_date").alias("date"),
        col("predicted_zhvi").alias("value"),
        lit("forecast").alias("kind"),
        "model_version",
    )
    history = actuals.select(
        "metro_id", "date", col("actual").alias("value"), lit("actual").alias("kind")
    )
    return history.unionByName(forecasts, allowMissingColumns=True)


def forecast_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank metros per run by predicted growth from the month before the first forecast to the last forecast."""
    forecast_ranges = (
        read_table(spark, data_dir, "fact_forecast")
        .groupBy("model_version", "metro_id")
        .agg(
            shift_month_end(F.min("forecast_date"), -1).alias("base_date"),
            F.max("forecast_date").alias("end_date"),
            max_by("predicted_zhvi", "forecast_date").alias("end_value"),
        )
    )
    base_actuals = _read_comparable_actuals(spark, data_dir).withColumnRenamed(
        "date", "base_date"
    )
    predicted_growth = (
        forecast_ranges.dropna(subset="end_value")
        .join(base_actuals, ["metro_id", "base_date"])
        .join(read_table(spark, data_dir, "dim_metro"), "metro_id", "left")
        .withColumn("growth", relative_change("end_value", "actual"))
        .select(
            "model_version",
            "metro_id",
            "region_name",
            "base_date",
            "end_date",
            "growth",
        )
    )
    return with_ranks(
        materialize(predicted_growth), "growth", {"growth_rank": ["model_version"]}
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative change in the prediction between consecutive runs, per metro and month."""
    # The table key allows one row per metro, month and run, so window size does not grow with the metro count.
    run_window = Window.partitionBy("metro_id", "forecast_date").orderBy(*RUN_ORDER)
    lagged = _read_predictions(spark, data_dir).select(
        "metro_id",
        "forecast_date",
        "model_version",
        "predicted_zhvi",
        lag("model_version").over(run_window).alias("previous_version"),
        lag("predicted_zhvi").over(run_window).alias("previous_zhvi"),
    )
    revised = lagged.dropna(subset="previous_version")
    return revised.withColumn(
        "revision", relative_change("predicted_zhvi", "previous_zhvi")
    )


def _read_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_homes(read_table(spark, data_dir, "fact_home_values")).withColumnRenamed(
        "zhvi_value", "actual"
    )


def _read_comparable_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read positive actuals starting one month before the first forecast, keeping most history out of joins."""
    start_date = read_table(spark, data_dir, "fact_forecast").agg(
        shift_month_end(F.min("forecast_date"), -1)
    )
    return _read_actuals(spark, data_dir).where(
        (col("actual") > 0) & (col("date") >= start_date.scalar())
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_forecast").where(
        col("predicted_zhvi").isNotNull()
    )
