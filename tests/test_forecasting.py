"""Tests for feature engineering, recursive forecasting and model training on synthetic panels."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, when, xxhash64

from metropanel.forecasting import (
    DEFAULTS,
    ForecastSettings,
    LinearScorer,
    backtests,
    runs,
)
from metropanel.forecasting.features import Panel, with_train_test_split
from metropanel.forecasting.model import fit_model, predict
from metropanel.scratch import materialize
from tests.builders import day, make_df, month, make_price_series, collect_sorted

# A few trees are enough to test pipeline behavior. Accuracy is covered in test_models.
FEW_TREES = ForecastSettings(trees=3)
ORIGIN_SCHEMA = (
    "metro_id bigint, changes array<double>, last_date date, last_value double"
)


def make_price_panel(paths, first_month=0):
    rows = [
        (metro_id, month(first_month + i), price)
        for metro_id, prices in paths.items()
        for i, price in enumerate(prices)
    ]
    return Panel(make_df("metro_id bigint, date date, price double", rows), "price")


@pytest.fixture(scope="module")
def paths():
    return {metro_id: make_price_series(metro_id, 60) for metro_id in range(40)}


@pytest.fixture(scope="module")
def features(paths):
    return materialize(make_price_panel(paths).features())


@pytest.fixture(scope="module")
def model(features):
    return fit_model(features, FEW_TREES)


def test_series_state_ends_at_last_non_null_change():
    assert collect_sorted(
        make_price_panel({1: [25.0, 50.0, 75.0, None, 105.0]}).state()
    ) == [(1, [1.0, 0.5], month(2), 75.0)]


def test_cutoff_is_not_rounded_to_month_end():
    split_df = with_train_test_split(
        make_price_panel({1: make_price_series(1, 27)}, first_month=-13).features()
    )
    assert collect_sorted(split_df, "date", "cutoff", "split")[:2] == [
        (day("2024-01-31"), day("2024-02-28"), "train"),
        (day("2024-02-29"), day("2024-02-28"), "test"),
    ]


def test_held_out_months_do_not_leak_into_training(paths, features):
    perturbed_panel = make_price_panel(
        {
            metro_id: prices[:-12] + [price * 3 for price in prices[-12:]]
            for metro_id, prices in paths.items()
        }
    )
    baseline_predictions, perturbed_predictions = (
        collect_sorted(
            backtests.backtest_model(panel, features_df, FEW_TREES),
            "metro_id",
            "step",
            "predicted_value",
        )
        for panel, features_df in (
            (make_price_panel(paths), features),
            (perturbed_panel, materialize(perturbed_panel.features())),
        )
    )
    assert len(baseline_predictions) == 40 * 12
    assert perturbed_predictions == baseline_predictions


def test_saved_model_predictions_are_independent_of_partitioning(
    features, model, tmp_path
):
    loaded_model = runs.fit_and_save(
        features.repartition(5), str(tmp_path / "model"), FEW_TREES
    )
    assert collect_sorted(predict(loaded_model, features)) == collect_sorted(
        predict(model, features)
    )


def test_large_fit_learns_rare_sharp_declines_regardless_of_parallelism(
    spark, monkeypatch
):
    lags = {
        name: pmod(xxhash64("id", lit(name)), lit(1000)) / 1e5
        for name in DEFAULTS.lag_columns
    }
    features_df = spark.range(120_000).withColumns(
        {"metro_id": col("id") % 900, "month": col("id") % 12 + 1, **lags}
    )
    is_decline = col("lag_6") < 0.0002
    train_df = materialize(
        features_df.withColumn(
            "pct_change", when(is_decline, -0.05).otherwise(col("lag_1"))
        )
    )

    def fit_with_parallelism(num_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        return fit_model(train_df.repartition(min(num_cores, 11)), FEW_TREES)

    low_parallelism_model = fit_with_parallelism(2)
    high_parallelism_model = fit_with_parallelism(2000)
    predictions_df = predict(
        high_parallelism_model, predict(low_parallelism_model, train_df, "few"), "many"
    )
    max_difference, mean_predicted_decline = predictions_df.agg(
        F.max(F.abs(col("few") - col("many"))), avg(when(is_decline, col("few")))
    ).first()
    assert max_difference < 1e-12 and mean_predicted_decline < -0.04


def test_error_margins_use_only_positive_actuals_per_step():
    rows = [(1, 100.0, actual) for actual in (101.0, 98.0, 103.0, 96.0, None, 0.0)] + [
        (2, 100.0, 150.0)
    ]
    margins_df = backtests.compute_error_margins(
        make_df("step int, predicted_value double, actual_value double", rows), 0.75
    )
    assert collect_sorted(margins_df) == [(1, pytest.approx(0.03), 4), (2, 0.5, 1)]


def test_prediction_intervals_are_calibrated_on_multiple_out_of_sample_origins():
    # Prices rise by 1% per month in the first half of the feature rows and by 3% in the second half.
    panel = make_price_panel(
        {1: [100 * 1.01 ** min(i, 33) * 1.03 ** max(i - 33, 0) for i in range(54)]}
    )
    first_step_df = backtests.compute_calibration_forecasts(
        panel, panel.features(), FEW_TREES
    ).where("step = 1")
    assert collect_sorted(first_step_df, "last_date", "predicted_change") == [
        (month(i), pytest.approx(0.01)) for i in range(33, 54)
    ]


def test_prediction_intervals_approximate_nominal_coverage_on_held_out_year():
    prices_by_metro = {
        metro_id: make_price_series(metro_id, 60) for metro_id in range(300)
    }
    train_panel = make_price_panel(
        {metro_id: prices[:-12] for metro_id, prices in prices_by_metro.items()}
    )
    intervals = backtests.forecast_with_intervals(train_panel, 0.8, FEW_TREES).collect()
    is_covered = [
        row.lower_value
        <= prices_by_metro[row.metro_id][row.step - 13]
        <= row.upper_value
        for row in intervals
    ]
    assert len(is_covered) == 300 * 12
    assert sum(is_covered) / len(is_covered) == pytest.approx(0.8, abs=0.07)


def test_fits_separate_model_per_segment():
    growth_by_segment = {"house": (1.02, 20), "flat": (0.99, 20), "barn": (1.5, 13)}
    rows = [
        (1, segment, month(i), 100 * rate**i)
        for segment, (rate, num_months) in growth_by_segment.items()
        for i in range(num_months)
    ]
    panel = Panel(
        make_df("metro_id bigint, kind string, date date, price double", rows),
        "price",
        ("metro_id", "kind"),
    )
    forecast_df = runs.forecast_by_segment(panel, "kind", replace(FEW_TREES, horizon=1))
    assert collect_sorted(forecast_df, "kind", "predicted_change") == [
        ("flat", pytest.approx(-0.01)),
        ("house", pytest.approx(0.02)),
    ]


@pytest.mark.parametrize(
    "choice",
    [{"lags": ()}, {"lags": (3, 6)}, {"lags": (0, 1)}, {"horizon": 0}, {"max_bins": 1}],
)
def test_rejects_invalid_settings(choice):
    with pytest.raises(ValueError):
        ForecastSettings(**choice)
