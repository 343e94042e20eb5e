"""Tests for syncing a full refresh to a published database."""

import pytest

from metropanel.cli import main
from metropanel.sources.database import get_sandbox_database
from metropanel.warehouse.schema import FORECAST, MACRO, RENT, ROSTER
from tests.builders import make_df, month, collect_sorted
from tests.deliveries import MONTHS, write_delivery

RENAMES = {"town": "region_name", "national": "home_price_index"}


@pytest.fixture
def inputs(tmp_path):
    delivery = write_delivery(tmp_path / "files")
    return (
        delivery.home_values,
        delivery.rent,
        delivery.population,
        delivery.observations,
    )


@pytest.fixture
def populated(rostered):
    """Seed a forecast and three rent rows: one missing from the input files, one unchanged and one revised."""
    rents = [
        (1, month(0), 800.0),
        (1, month(MONTHS - 2), 900.0),
        (1, month(MONTHS - 1), None),
    ]
    rostered.append(RENT, make_df(RENT.ddl, rents))
    rostered.append(
        FORECAST, make_df(FORECAST.ddl, [(1, month(1), 5.0, "older", None)])
    )
    return rostered


def test_sync_database_writes_only_changes_using_target_column_names(
    spark, populated, inputs, tmp_path
):
    url = get_sandbox_database(spark).url
    report_path = str(tmp_path / "report")
    options = dict(
        zip(
            ("--home-values", "--rent", "--population", "--observations"),
            inputs,
            strict=True,
        )
    )
    options |= {
        "--warehouse": populated.location,
        "--url": url,
        "--output": report_path,
    }
    argv = [
        "sync-database",
        *map("=".join, options.items()),
        "--rename",
        *map("=".join, RENAMES.items()),
    ]
    assert main(argv, spark) == 0
    assert collect_sorted(spark.read.parquet(report_path).drop("total")) == [
        ("dim_metro", 0, 2, 3, 2, None),
        ("fact_forecast", 36, 0, 37, 37, 36),
        ("fact_home_values", 3 * MONTHS, 0, 3 * MONTHS, 3 * MONTHS, None),
        ("fact_macro", 2, 0, 2, 2, None),
        ("fact_population", 4, 0, 4, 3, None),
        ("fact_rent", 2, 1, 5, 4, None),
    ]
    assert "town" in spark.read.jdbc(url, f'"{ROSTER.name}"').columns
    assert "national" in spark.read.jdbc(url, f'"{MACRO.name}"').columns
