"""Training and forecasting in one call."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from metropanel.forecasting.features import Panel
from metropanel.forecasting.model import (
    NullModel,
    fit_if_possible,
    fit_model,
    get_fit_parallelism,
)
from metropanel.forecasting.recursion import roll_forward
from metropanel.forecasting.settings import DEFAULTS, ForecastSettings
from metropanel.scratch import new_scratch_path
from metropanel.session import run_concurrently


def fit_and_forecast(panel: Panel, settings: ForecastSettings = DEFAULTS) -> DataFrame:
    """Fit one model on the panel's full history and use it to forecast every series recursively."""
    with panel.prepared(settings) as (features, state):
        return roll_forward(state, fit_if_possible(features, settings), settings)


def forecast_by_segment(
    panel: Panel, segment_column: str, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Forecast with a separate model per value of ``segment_column``, a low-cardinality key such as the home type.

    Each fit is distributed across the whole cluster, so skew between segments is not a problem. Each forecast is
    written as soon as its fit completes, so only the models in progress are held in memory.
    """
    spark = panel.rows.sparkSession
    output_dir = new_scratch_path(spark, "forecasts")
    with panel.prepared(settings) as (features, state):

        def forecast_segment(index: int, segment: str | None) -> str:
            in_segment = col(segment_column).eqNullSafe(segment)
            path = f"{output_dir}/{index}"
            roll_forward(
                state.where(in_segment),
                fit_model(features.where(in_segment), settings),
                settings,
            ).write.parquet(path)
            return path

        segments = (
            row[segment_column]
            for row in features.select(segment_column).distinct().toLocalIterator()
        )
        forecast_jobs = (
            partial(forecast_segment, *indexed_segment)
            for indexed_segment in enumerate(segments)
        )
        paths = run_concurrently(
            spark, forecast_jobs, at_once=get_fit_parallelism(features)
        )
    return (
        spark.read.parquet(*paths)
        if paths
        else roll_forward(state, NullModel(), settings)
    )


def fit_and_save(
    features: DataFrame, model_dir: str, settings: ForecastSettings = DEFAULTS
) -> PipelineModel:
    """Fit a model on all feature rows, save it to a new directory, and return the reloaded model."""
    fit_model(features, settings).save(model_dir)
    return PipelineModel.load(model_dir)
