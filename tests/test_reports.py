"""Tests for report queries on small synthetic datasets with hand-calculated expected results."""

import pyarrow.parquet as pq
import pytest
from pytest import approx

from metropanel.plans import forecasts, markets, quality, releases
from metropanel.sources.feeds import UPDATES
from metropanel.sources.population import COUNTY, METRO_AREA
from metropanel.warehouse.schema import STAR_SCHEMA
from tests.builders import METROS, arrow_table, day, hour, month, collect_sorted

RELEASE_SCHEMA = (
    "region_id bigint, size_rank int, region_name string, region_type string, state_name string, "
    "m_2024_01_31 double, m_2024_02_29 double"
)
TABLE_SCHEMAS = {
    **{table.name: table.ddl for table in (*STAR_SCHEMA, UPDATES)},
    "home_value_release": RELEASE_SCHEMA,
    "rent_release": RELEASE_SCHEMA,
    "population_release": "cbsa string, name string, lsad string, popestimate2020 bigint, popestimate2021 bigint",
}


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on the given tables. The roster defaults to three metros, others to empty."""

    def run_query(query, **tables):
        for name, ddl in TABLE_SCHEMAS.items():
            rows = {"dim_metro": METROS, **tables}.get(name, [])
            pq.write_table(arrow_table(ddl, rows), tmp_path / f"{name}.parquet")
        return collect_sorted(query(spark, str(tmp_path)))

    return run_query


def values(metro_id, prices, home_type="all_homes"):
    """Build home value rows from prices keyed by month offset from January 2024."""
    return [
        (metro_id, month(month_idx), home_type, price)
        for month_idx, price in prices.items()
    ]


def make_region_row(region_id, size_rank, name, january=None, february=None):
    return region_id, size_rank, name, "msa", None, january, february


def test_state_values_are_weighted_by_latest_positive_population(report):
    roster = [
        (1, "A", None, "AA"),
        (2, "B", None, "AA"),
        (3, "C", None, None),
        (4, "D", None, "AA"),
    ]
    population = [
        (1, 2022, 10, 0),
        (1, 2024, 0, 0),
        (2, 2024, 30, 0),
        (3, 2020, 60, 0),
        (4, 2025, 99, 0),
    ]
    prices = [
        row
        for metro_id in (1, 2, 3, 4)
        for row in values(metro_id, {0: 100.0 * metro_id})
    ]
    assert report(
        markets.state_weighted_values,
        dim_metro=roster,
        fact_population=population,
        fact_home_values=prices,
    ) == [
        ("nation", None, "all_homes", month(0), 3, 100, 250.0),
        ("state", None, "all_homes", month(0), 1, 60, 300.0),
        ("state", "AA", "all_homes", month(0), 2, 40, 175.0),
    ]


def test_panel_does_not_forward_fill(report):
    assert report(
        markets.metro_month_panel,
        fact_home_values=values(1, {11: 100.0, 12: None}) + values(1, {11: 5.0}, "sfr"),
        fact_rent=[(1, month(11), 9.0), (2, month(12), 8.0)],
        fact_population=[(1, 2024, 50, -2)],
        fact_macro=[(month(11), 6.5, 310.0)],
    ) == [
        (1, month(11), "Alder, AA", "AA", 100.0, 9.0, 50, -2, 6.5, 310.0),
        (1, month(12), "Alder, AA", "AA", None, None, None, None, None, None),
    ]


def test_migration_is_correlated_with_next_year_growth(report):
    # In 2023, migration of 1%, 2% and 3% is followed by growth of 10%, 30% and 20%.
    population = [
        (1, 2023, 100, 1),
        (2, 2023, 100, 2),
        (5, 2023, 200, 6),
        (1, 2024, 100, 1),
        (2, 2024, 0, 1),
    ]
    prices = values(1, {-1: 100.0, 11: 110.0, 23: 121.0}) + values(
        2, {-1: 100.0, 11: 130.0, 23: 1.0}
    )
    prices += values(5, {-1: 50.0, 11: 60.0})
    assert report(
        markets.migration_lead_correlation,
        fact_population=population,
        fact_home_values=prices,
    ) == [
        (2023, 3, approx(0.5), approx(5.0)),
        (2024, 1, None, None),
    ]


def test_beta_is_two_when_metro_moves_twice_as_much_as_index(report):
    # The index moves by 10%, 0% and -10%.
    index_rows = [
        (month(month_idx), None, level)
        for month_idx, level in enumerate([100.0, 110.0, 110.0, 99.0])
    ]
    prices = values(1, {0: 100.0, 1: 120.0, 2: 120.0, 3: 96.0}) + values(
        2, {0: 100.0, 2: 105.0, 3: 110.0}
    )
    assert report(
        markets.national_index_sensitivity,
        fact_macro=index_rows,
        fact_home_values=prices,
    ) == [
        (1, 3, approx(2.0), approx(1.0)),
        (2, 1, None, None),
    ]


def test_premiums_compare_only_overlapping_months(report):
    prices = values(1, {0: 100.0, 1: 200.0, 2: 0.0, 12: 100.0})
    prices += values(1, {0: 110.0, 1: 260.0, 2: 500.0, 3: 500.0, 12: 75.0}, "sfr")
    assert report(markets.home_type_premiums, fact_home_values=prices) == [
        (1, "sfr", 2024, 2, approx(0.2)),
        (1, "sfr", 2025, 1, -0.25),
    ]


def test_forecast_accuracy_uses_per_metro_horizon(report):
    predictions = [(1, 0, 110.0), (1, 1, None), (2, 1, 140.0), (2, 2, 50.0)]
    assert report(
        forecasts.forecast_accuracy,
        fact_forecast=[
            (metro_id, month(month_idx), price, "v1", None)
            for metro_id, month_idx, price in predictions
        ],
        fact_home_values=values(1, {0: 100.0, 1: 100.0})
        + values(2, {1: 200.0, 2: 0.0}),
    ) == [
        ("v1", 1, 2, 2, 35.0, approx(0.2), approx(-0.1)),
        ("v1", 2, 2, 0, None, None, None),
    ]


def test_forecast_revisions_are_ordered_by_creation_time(report):
    runs = [
        (0.0, "z", None),
        (100.0, "y", hour(1)),
        (None, "x", hour(2)),
        (150.0, "a", hour(3)),
        (75.0, "b", hour(3)),
    ]
    assert report(
        forecasts.forecast_revisions,
        fact_forecast=[(1, month(0), *run) for run in runs],
    ) == [
        (1, month(0), "a", 150.0, "y", 100.0, 0.5),
        (1, month(0), "b", 75.0, "a", 150.0, -0.5),
        (1, month(0), "y", 100.0, "z", 0.0, None),
    ]


def test_timeline_uses_latest_forecast_after_last_actual(report):
    old_run = [
        (1, month(month_idx), 50.0, "old", hour(1)) for month_idx in (1, 3, 4)
    ] + [(2, month(0), 70.0, "old", hour(1))]
    new_run = [(1, month(3), 60.0, "new", hour(2)), (1, month(4), None, "new", hour(2))]
    actuals = values(1, {0: 10.0, 1: None, 2: 12.0, 3: None})
    assert report(
        forecasts.actual_forecast_timeline,
        fact_forecast=old_run + new_run,
        fact_home_values=actuals,
    ) == [
        (1, month(0), 10.0, "actual", None),
        (1, month(2), 12.0, "actual", None),
        (1, month(3), 60.0, "forecast", "new"),
        (1, month(4), 50.0, "forecast", "old"),
        (2, month(0), 70.0, "forecast", "old"),
    ]


def test_roster_drift_matches_sources_by_exact_name(report):
    alder_row = make_region_row(1, 7, "Alder, AA")
    assert report(
        releases.roster_drift,
        home_value_release=[
            alder_row,
            alder_row,
            make_region_row(2, 3, "Alder, AA"),
            make_region_row(3, 1, "DUNMORE, CC"),
            make_region_row(4, 2, None),
        ],
        rent_release=[
            make_region_row(1, None, "Alder, AA"),
            make_region_row(3, 5, "Dunmore, CC"),
        ],
    ) == [
        ("Alder, AA", 1, 2, 1, 3, None, "both"),
        ("DUNMORE, CC", None, 1, 0, 1, None, "not_on_roster"),
        ("Dunmore, CC", 2, 0, 1, None, 5, "rent_only"),
        ("Peñasco, EE", 5, 0, 0, None, None, "gone"),
    ]


def test_release_is_compared_with_stored_history_by_month(report):
    release_rows = [
        make_region_row(1, 1, "Alder, AA", 110.0, 100.0),
        make_region_row(2, 2, "Dunmore, CC", 140.0),
    ]
    release_rows.append(make_region_row(5, 3, "Peñasco, EE", 1.0, 2.0))
    existing_rows = (
        values(1, {0: 100.0, 1: 100.0})
        + values(2, {0: 200.0, 1: 200.0})
        + values(5, {0: 0.0})
    )
    assert report(
        releases.release_revisions,
        home_value_release=release_rows,
        fact_home_values=existing_rows,
    ) == [
        (month(0), 0, 0, 3, 0, approx(0.2), approx(0.3)),
        (month(1), 1, 1, 0, 1, None, None),
    ]


def test_county_totals_are_reconciled_with_metro_area(report):
    metro_row = ("01", "Alder, AA", METRO_AREA, 100, 110)
    county_row = ("01", "Ash County, AA", COUNTY, 60, 65)
    rows = [
        metro_row,
        county_row,
        county_row,
        ("01", "Elm County, AA", COUNTY, 40, None),
        ("1", "Oak, BB", METRO_AREA, 7, None),
    ]
    rows.append(("02", "Fir County, CC", COUNTY, 1, 1))
    assert report(releases.county_reconciliation, population_release=rows) == [
        ("01", 2020, 1, 2, 0, 100, 100, 0),
        ("01", 2021, 1, 2, 1, 110, 65, 45),
        ("1", 2020, 1, 0, 0, 7, None, None),
        ("1", 2021, 1, 0, 0, None, None, None),
    ]


def test_coverage_counts_all_rows_but_ignores_nulls_for_latest_dates(report):
    assert report(
        quality.warehouse_coverage,
        fact_home_values=values(1, {0: 1.0, 9: None})
        + values(1, {2: 1.0}, "sfr")
        + values(2, {13: 1.0}),
        fact_rent=[(1, month(4), 1.0), (1, month(5), None)],
        fact_population=[(2, 2020, 5, None), (2, 2021, None, 1)],
        fact_forecast=[(5, month(0), None, "v1", None)],
    ) == [
        (1, 3, 2, 0, 0, month(2), month(4), None, 11),
        (2, 1, 0, 2, 0, month(13), None, 2020, 0),
        (5, 0, 0, 0, 1, None, None, None, None),
    ]


def test_suspicious_updates_reports_first_failed_check_for_latest_update_per_key(
    report,
):
    candidates = [
        (1, day("2024-02-15"), "all_homes", -1.0),
        (2, month(1), "loft", 100.0),
        (3, month(1), "all_homes", 0.0),
        (4, month(2), "all_homes", 115.0),
        (5, month(3), "all_homes", 900.0),
        (6, month(3), "all_homes", 105.0),
    ]
    updates = [
        (update_id, 1, *fields, hour(update_id), hour(update_id))
        for update_id, *fields in candidates
    ]
    existing_rows = values(1, {0: 100.0, 1: 0.0})
    flagged_rows = report(
        quality.suspicious_updates,
        home_value_updates=updates,
        fact_home_values=existing_rows,
    )
    assert [(row[0], *row[-2:]) for row in flagged_rows] == [
        (1, 100.0, "mid_month"),
        (2, None, "new_series"),
        (3, 100.0, "not_positive"),
        (4, 100.0, "jump"),
    ]
