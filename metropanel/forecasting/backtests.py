"""Backtests that measure multi-month forecast error by horizon, and prediction intervals derived from them."""

import datetime as dt

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    col,
    count,
    element_at,
    last_day,
    least,
    lit,
    months_between,
    percentile_approx,
)

from metropanel.forecasting.features import Panel, find_cutoff, is_training_row
from metropanel.forecasting.model import fit_if_possible, get_fit_parallelism
from metropanel.forecasting.recursion import forecast, roll_forward
from metropanel.forecasting.settings import DEFAULTS, ForecastSettings
from metropanel.functions.metrics import QUANTILE_ACCURACY
from metropanel.operators.series import (
    series_window,
    value_at_month_offset,
    with_pct_change,
)
from metropanel.operators.sizing import spread_by
from metropanel.scratch import materialize
from metropanel.session import run_concurrently

# Number of most recent months held out to calibrate prediction intervals, capped at half of the history.
CALIBRATION_MONTHS = 72


def rolling_origin_backtest(
    panel: Panel,
    scorer: Transformer,
    settings: ForecastSettings = DEFAULTS,
    start_date: dt.date | None = None,
) -> DataFrame:
    """Forecast from every row on or after ``start_date``, pairing each step with its ``actual_value`` or null.

    Each origin gets its history and future actuals from window functions over its own series, so the much larger
    result never needs a join or shuffle.
    """
    key, window = panel.key, series_window(panel.key)
    future_values = array(
        *(
            value_at_month_offset(panel.value, key, offset + 1)
            for offset in range(settings.horizon)
        )
    )
    series_df = spread_by(panel.rows, key)
    changes_df = (
        with_pct_change(series_df, key, panel.value)
        .withColumn("_later", future_values)
        .dropna(subset="pct_change")
    )
    recent_changes = array(
        *(
            F.lag("pct_change", lag).over(window)
            for lag in reversed(range(settings.memory))
        )
    )
    origin_cols = col("date").alias("last_date"), col(panel.value).alias("last_value")
    origins_df = changes_df.select(
        *key, recent_changes.alias("changes"), *origin_cols, "_later"
    )
    if start_date:
        origins_df = origins_df.where(col("last_date") >= start_date)
    forecast_df = roll_forward(
        origins_df.where(col("changes")[0].isNotNull()), scorer, settings
    )
    return forecast_df.withColumn(
        "actual_value", element_at("_later", col("step"))
    ).drop("_later")


def backtest_model(
    panel: Panel, features_df: DataFrame, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Fit and forecast using only data up to the holdout ``cutoff``, joining each step to its ``actual_value``."""
    cutoff = find_cutoff(features_df, settings.holdout_months)
    model = fit_if_possible(features_df.where(is_training_row(cutoff)), settings)
    train_tail = panel.where(is_training_row(cutoff)).ends(settings)
    forecast_df = forecast(train_tail, model, settings)
    # A series whose last change is well before the cutoff can have actuals both before and after the cutoff.
    actuals_df = train_tail.rows.unionByName(
        panel.rows.where(~is_training_row(cutoff))
    ).select(
        *panel.key,
        col("date").alias("forecast_date"),
        col(panel.value).alias("actual_value")
    )
    join_keys = [*panel.key, "forecast_date"]
    return forecast_df.join(
        spread_by(actuals_df, join_keys), join_keys, "left"
    ).withColumn("cutoff", lit(cutoff))


def compute_calibration_forecasts(
    panel: Panel, features_df: DataFrame, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Forecast from each of the last ``CALIBRATION_MONTHS`` months, using a model fitted on the earlier months."""
    half_span_months = (months_between(F.max("date"), F.min("date")) / 2).cast("int")
    cutoff = features_df.agg(
        last_day(
            add_months(F.max("date"), -least(half_span_months, lit(CALIBRATION_MONTHS)))
        )
    ).first()[0]
    return rolling_origin_backtest(
        panel,
        fit_if_possible(features_df.where(is_training_row(cutoff)), settings),
        settings,
        cutoff,
    )


def compute_error_margins(backtest_df: DataFrame, coverage: float) -> DataFrame:
    """Compute the ``margin`` per ``step``: the ``coverage`` quantile of absolute relative error on positive values."""
    actual = col("actual_value")
    predicted = col("predicted_value")
    valid_df = backtest_df.where((actual > 0) & (predicted > 0))
    return valid_df.groupBy("step").agg(
        percentile_approx(
            F.abs(actual / predicted - 1), coverage, QUANTILE_ACCURACY
        ).alias("margin"),
        count("*").alias("calibration_errors"),
    )


def forecast_with_intervals(
    panel: Panel, coverage: float = 0.9, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Forecast from the full history, adding ``lower_value`` and ``upper_value`` bounds for the target ``coverage``.

    The prediction intervals are split-conformal: each step's margin comes from out-of-sample errors at that step.
    Shocks in a given year affect all metros, so errors are pooled over several years of monthly origins, and coverage
    holds on average across years rather than within each year. Steps without calibration errors have null bounds.
    """
    if not 0 < coverage < 1:
        raise ValueError("Coverage is a fraction between 0 and 1.")
    with panel.prepared(settings) as (features_df, state_df):
        margins_df, model = run_concurrently(
            features_df.sparkSession,
            [
                lambda: materialize(
                    compute_error_margins(
                        compute_calibration_forecasts(panel, features_df, settings),
                        coverage,
                    )
                ),
                lambda: fit_if_possible(features_df, settings),
            ],
            at_once=get_fit_parallelism(features_df),
        )
    # Broadcast the margins, which have only one row per forecast step.
    forecast_df = roll_forward(state_df, model, settings).join(
        broadcast(margins_df), "step", "left"
    )
    predicted = col("predicted_value")
    half_width = F.abs(predicted) * col("margin")
    return forecast_df.withColumns(
        {"lower_value": predicted - half_width, "upper_value": predicted + half_width}
    )
