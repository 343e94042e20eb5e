"""Forecasting queries that need no training: features, train/test split, baselines, and scoring with a given model."""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, size, year

from metropanel.forecasting import DEFAULTS, LinearScorer
from metropanel.forecasting.backtests import rolling_origin_backtest
from metropanel.forecasting.drift import measure_drift
from metropanel.forecasting.evaluation import errors
from metropanel.forecasting.features import Panel, held_out, with_train_test_split
from metropanel.forecasting.model import predict
from metropanel.forecasting.recursion import forecast
from metropanel.functions.dates import next_month_end
from metropanel.sources.tables import read_table


def load_home_value_panel(spark: SparkSession, data_dir: str) -> Panel:
    """Load the panel of all-homes value series from a data directory."""
    return Panel.of_all_homes(read_table(spark, data_dir, "fact_home_values"))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: each monthly change with its four lags and the calendar month."""
    return load_home_value_panel(spark, data_dir).features()


def series_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metro's initial forecast state and whether it has enough history to forecast."""
    state = load_home_value_panel(spark, data_dir).state()
    return state.withColumns(
        {
            "next_date": next_month_end("last_date"),
            "can_forecast": size("changes") == DEFAULTS.memory,
        }
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each feature row as train or test using a shared cutoff date."""
    return with_train_test_split(prepare_features(spark, data_dir)).select(
        "metro_id", "date", "pct_change", "cutoff", "split"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in price levels, price changes and each lag between the training and holdout periods."""
    return measure_drift(
        prepare_features(spark, data_dir),
        ["zhvi_value", "pct_change", *DEFAULTS.lag_columns],
    )


def baseline_errors_by_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors per metro for the zero-change and naive (repeat last month's change) baselines."""
    test_df = held_out(prepare_features(spark, data_dir))
    return test_df.groupBy("metro_id").agg(
        *errors("test_rows", "zero_mae", "naive_mae")
    )


def holdout_metrics_fixed_scorer(
    spark: SparkSession, data_dir: str, scorer: Transformer | None = None
) -> DataFrame:
    """Compute errors per holdout month for a fitted scorer (weighted lags by default) and the baselines."""
    test_df = held_out(prepare_features(spark, data_dir))
    return predict(scorer or LinearScorer(), test_df).groupBy("date").agg(*errors())


def recursive_forecast_fixed_scorer(
    spark: SparkSession, data_dir: str, scorer: Transformer | None = None
) -> DataFrame:
    """Recursively forecast each metro twelve months ahead with a fitted scorer (weighted lags by default)."""
    forecasts = forecast(
        load_home_value_panel(spark, data_dir), scorer or LinearScorer()
    )
    predicted = col("predicted_value").alias("predicted_zhvi")
    return forecasts.select(
        "metro_id", "step", "forecast_date", "predicted_change", predicted
    )


def backtest_fixed_scorer(
    spark: SparkSession, data_dir: str, scorer: Transformer | None = None
) -> DataFrame:
    """Compute backtest MAPE by origin year and horizon for a fitted scorer and a flat (last value) baseline."""
    forecasts = rolling_origin_backtest(
        load_home_value_panel(spark, data_dir), scorer or LinearScorer()
    )
    actual = col("actual_value")
    return (
        forecasts.where(actual > 0)
        .groupBy(year("last_date").alias("origin_year"), col("step").alias("horizon"))
        .agg(
            count("*").alias("pairs"),
            avg(F.abs(col("predicted_value") - actual) / actual).alias("mape"),
            avg(F.abs(col("last_value") - actual) / actual).alias("flat_mape"),
        )
    )
