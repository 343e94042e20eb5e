"""Tests for column expressions on literal inputs. All test data, including the malformed strings, is synthetic."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from metropanel.functions.dates import epoch_seconds, next_month_end, shift_month_end
from metropanel.functions.finance import mortgage_payment
from metropanel.functions.metrics import (
    correlation,
    mean_absolute_error,
    mean_relative_error,
    slope,
)
from metropanel.functions.parsing import strict_date, strict_number
from tests.builders import day, make_df


def evaluate_column_function(function, data_type, inputs):
    return dict(
        make_df(f"x {data_type}", [(x,) for x in inputs])
        .select("x", function(col("x")))
        .collect()
    )


def test_strict_date_parses_only_valid_dates_in_exact_format():
    invalid_inputs = [
        None,
        "",
        "2024-06",
        "2024-1-4",
        " 2024-01-04",
        "2024-01-04\n",
        "2024-01-04T00",
    ]
    invalid_inputs += ["2023-02-29", "2022-13-01", "0000-01-01"]
    expected = {
        "2024-02-29": day("2024-02-29"),
        "1998-12-31": day("1998-12-31"),
    } | dict.fromkeys(invalid_inputs)
    assert evaluate_column_function(strict_date, "string", expected) == expected


def test_strict_number_parses_only_finite_decimals():
    invalid_inputs = [
        None,
        "",
        ".",
        "1d",
        "1f",
        "1,204.5",
        "0x10",
        "6.1%",
        "\t3",
        "1 2",
        "-",
        "1e",
    ]
    invalid_inputs += ["NaN", "Infinity", "1e999"]
    expected = {
        "6.25": 6.25,
        " -8 ": -8.0,
        "1.5E0": 1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "2e-2": 0.02,
    } | dict.fromkeys(invalid_inputs)
    assert evaluate_column_function(strict_number, "string", expected) == expected


def test_next_month_end_is_strictly_later():
    pairs = [
        ("2024-01-15", "2024-01-31"),
        ("2024-01-31", "2024-02-29"),
        ("2024-02-29", "2024-03-31"),
    ]
    expected = {day(start): day(end) for start, end in pairs}
    assert evaluate_column_function(next_month_end, "date", expected) == expected


def test_shift_month_end_handles_leap_years():
    expected = {
        day("2025-02-28"): day("2024-02-29"),
        day("2024-02-29"): day("2023-02-28"),
    }
    assert (
        evaluate_column_function(lambda x: shift_month_end(x, -12), "date", expected)
        == expected
    )


def test_epoch_seconds_ignores_session_time_zone(configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    expected = {dt.datetime(2025, 3, 9, 2, 30, 0, 1): Decimal("1741487400.000001")}
    assert (
        evaluate_column_function(
            lambda _: epoch_seconds("x"), "timestamp_ntz", expected
        )
        == expected
    )


def test_mortgage_payment_requires_positive_rate():
    payments = evaluate_column_function(
        lambda rate: mortgage_payment(lit(100_000.0), rate),
        "double",
        [6.0, 0.0, -1.0, None],
    )
    assert payments == {
        6.0: pytest.approx(599.55, abs=0.005),
        0.0: None,
        -1.0: None,
        None: None,
    }


def test_mean_absolute_and_relative_error():
    actual = col("actual")
    predicted = col("predicted")
    metrics = mean_absolute_error(actual, predicted), mean_relative_error(
        actual, predicted
    )
    schema = "actual double, predicted double"
    predictions_df = make_df(schema, [(0.01, 0.02), (-0.02, -0.01), (0.04, 0.02)])
    assert predictions_df.agg(*metrics).first() == pytest.approx((0.04 / 3, 2 / 3))
    assert make_df(schema, [(0.0, 1.0)]).agg(*metrics).first() == (1.0, 2.0**52)


def test_correlation_and_slope_require_three_rows_and_variance_in_both_columns():
    groups = {
        "line": [(1.0, 5.0), (2.0, 3.0), (3.0, 1.0)],
        "short": [(1.0, 2.0), (2.0, 4.0)],
        "flat x": [(0.1, 1.0), (0.1, 2.0), (0.1, 3.0)],
        "flat y": [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)],
    }
    points_df = make_df(
        "name string, x double, y double",
        [(name, *point) for name in groups for point in groups[name]],
    )
    results = (
        points_df.groupBy("name").agg(correlation("x", "y"), slope("x", "y")).collect()
    )
    assert {name: metrics for name, *metrics in results} == {
        "line": pytest.approx([-1.0, -2.0]),
        **dict.fromkeys(["short", "flat x", "flat y"], [None, None]),
    }
