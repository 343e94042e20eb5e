"""End-to-end tests for the batch jobs, from source files to tables, including reruns and crash recovery."""

import pytest

from metropanel.forecasting import ForecastSettings
from metropanel.jobs import cycles, home_values, updates
from metropanel.sources.feeds import UPDATES
from metropanel.sources.tables import create_sandbox_warehouse
from metropanel.warehouse import ConstraintViolation, Warehouse
from metropanel.warehouse.schema import (
    HOME_VALUES,
    MACRO,
    POPULATION,
    RENT,
    ROSTER,
    STAR_SCHEMA,
)
from tests.builders import (
    METROS,
    make_df,
    hour,
    month,
    make_price_series,
    collect_sorted,
    retry_until_done,
)
from tests.deliveries import MONTHS, write_delivery

# These tests check what is written and when, so a small model is sufficient.
SMALL_MODEL_SETTINGS = ForecastSettings(trees=2)


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    return write_delivery(tmp_path_factory.mktemp("delivery"))


@pytest.fixture(scope="module")
def built(spark, delivery, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    build_test_warehouse(warehouse, delivery)
    return warehouse


@pytest.fixture
def populated(spark, built):
    return create_sandbox_warehouse(spark, built.location, STAR_SCHEMA)


def build_test_warehouse(warehouse, delivery):
    return cycles.build_warehouse(
        warehouse, *delivery[:4], roster_size=3, settings=SMALL_MODEL_SETTINGS
    )


def collect_warehouse_rows(warehouse):
    return {
        spec.name: collect_sorted(warehouse.read(spec).drop("created_at"))
        for spec in STAR_SCHEMA
    }


def make_market_updates(*rows):
    """Build ``all_homes`` updates from ``(update_id, metro_id, month, value, publication hour)`` tuples."""
    full_rows = [
        (*ids, month(month_idx), "all_homes", value, hour(hour_idx), hour(hour_idx))
        for *ids, month_idx, value, hour_idx in rows
    ]
    return make_df(UPDATES.ddl, full_rows)


def test_roster_contains_largest_regions_in_size_order(built):
    assert collect_sorted(built.read(ROSTER)) == [
        (1, "Alder, AA", "01001", "AA"),
        (2, "Dunmore, CC", None, "CC"),
        (3, "Peñasco, EE", None, "EE"),
    ]


def test_build_loads_all_values_for_roster_metros(built):
    expected = [
        (metro_id, month(month_idx), "all_homes", price)
        for metro_id in (1, 2, 3)
        for month_idx, price in enumerate(make_price_series(900 + metro_id, MONTHS))
    ]
    assert collect_sorted(built.read(HOME_VALUES)) == expected
    assert collect_sorted(built.read(RENT), "metro_id", "zori_value") == [
        (1, 900.0),
        (1, 910.0),
        (3, None),
        (3, 700.0),
    ]
    assert collect_sorted(built.read(POPULATION)) == [
        (1, 2020, 9000, 40),
        (1, 2021, 9100, None),
        (3, 2020, 2000, -3),
        (3, 2021, None, None),
    ]
    assert collect_sorted(built.read(MACRO)) == [
        (month(0), 6.5, 310.0),
        (month(1), None, 311.0),
        (month(2), 5.0, None),
    ]


def test_build_quarantines_invalid_records(built):
    assert collect_sorted(built.quarantined("home_value_release"), "region_id") == [
        (906,),
        (907,),
    ]
    assert collect_sorted(built.quarantined("rent_release"), "region_id", "reason") == [
        (9, "no_name")
    ]
    assert collect_sorted(
        built.quarantined("population_release"), "cbsa", "metro_id"
    ) == [("10002", 2), ("10009", 2)]
    assert collect_sorted(built.quarantined("series_responses"), "body", "reason") == [
        ("{", "unreadable")
    ]
    assert collect_sorted(built.quarantined("response_observations"), "date") == [
        ("soon",)
    ]


def test_build_recovers_from_crash_after_each_write(
    built, warehouse, delivery, stop_after_each_write
):
    crashes = stop_after_each_write()
    summary_df = retry_until_done(lambda: build_test_warehouse(warehouse, delivery))
    assert len(crashes) == 12
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(built)
    assert warehouse.quarantined("home_value_release").count() == 2
    assert collect_sorted(build_test_warehouse(warehouse, delivery)) == collect_sorted(
        summary_df
    )


def test_existing_roster_keeps_ids_and_loads_only_current_largest_regions(
    rostered, delivery
):
    rostered.table(ROSTER.name).replace(
        make_df(ROSTER.ddl, [(7, "Dunmore, CC", None, None), METROS[2]])
    )
    reports = home_values.load_home_values(
        rostered, delivery.home_values, roster_size=2
    )
    assert [report[1:] for report in reports] == [
        ("skipped", 2, 2),
        ("written", 0, MONTHS),
    ]
    assert collect_sorted(rostered.read(HOME_VALUES).select("metro_id").distinct()) == [
        (7,)
    ]


def test_largest_regions_fallback_matches_top_k(monkeypatch):
    regions_df = make_df(
        "region_id int, size_rank int", [(i, i * 7 % 10) for i in range(40)]
    )
    top_k_rows = collect_sorted(home_values.get_largest_regions(regions_df, 15))
    monkeypatch.setattr(home_values, "LARGEST_TOP_K", 5)
    assert collect_sorted(home_values.get_largest_regions(regions_df, 15)) == top_k_rows
    assert (
        collect_sorted(home_values.get_largest_regions(regions_df, None))[:15]
        == top_k_rows
    )


def test_monthly_refresh_recovers_from_crash_after_each_write(
    populated, tmp_path, stop_after_each_write
):
    next_delivery = write_delivery(tmp_path, MONTHS + 1)
    crashes = stop_after_each_write()
    inputs = next_delivery.home_values, next_delivery.rent, next_delivery.observations
    summary_df = retry_until_done(
        lambda: cycles.run_monthly_refresh(
            populated, *inputs, "second", SMALL_MODEL_SETTINGS
        )
    )
    assert len(crashes) == 6
    assert collect_sorted(
        summary_df, "table_name", "rows_before", "rows_after", "last_date"
    ) == [
        ("fact_forecast", 36, 72, month(MONTHS + 12)),
        ("fact_home_values", 3 * MONTHS, 3 * MONTHS + 3, month(MONTHS)),
        ("fact_macro", 3, 4, month(3)),
        ("fact_rent", 4, 6, month(MONTHS)),
    ]
    assert collect_sorted(populated.read(MACRO))[2:] == [
        (month(2), 5.5, None),
        (month(3), 4.0, 313.0),
    ]


def test_late_arriving_update_does_not_overwrite_newer_update(rostered):
    first_batch_df = make_market_updates(
        (1, 1, 0, None, 5), (2, 1, 1, 20.0, 5), (3, 404, 0, 1.0, 5)
    )
    updates.merge_updates(rostered, first_batch_df)
    updates.merge_updates(
        rostered,
        make_market_updates(
            (4, 1, 0, 11.0, 4), (5, 1, 1, 21.0, 5), (6, None, 0, 1.0, 5)
        ),
    )
    version = rostered.table(HOME_VALUES.name).version()
    updates.merge_updates(rostered, first_batch_df)
    assert rostered.table(HOME_VALUES.name).version() == version
    assert collect_sorted(
        updates.get_applied_updates(rostered), "update_id", "zhvi_value"
    ) == [(1, None), (5, 21.0)]
    rejected_df = rostered.quarantined(UPDATES.name)
    assert collect_sorted(rejected_df, "update_id", "reason") == [
        (3, "unknown_metro"),
        (6, "missing_key"),
    ]


def test_append_reports_outcome_per_update_and_is_idempotent(rostered):
    rostered.append(HOME_VALUES, make_market_updates((0, 1, 0, None, 0)))
    new_row = (4, 1, 1, 40.0, 0)
    batch_df = make_market_updates(
        (1, None, 0, 1.0, 0),
        (2, 404, 0, 2.0, 0),
        (3, 1, 0, 3.0, 0),
        new_row,
        new_row,
        (5, 1, 1, 50.0, 9),
    )
    outcomes = [
        outcome
        for _, outcome in collect_sorted(
            updates.append_new_values(rostered, batch_df), "update_id", "outcome"
        )
    ]
    assert outcomes == [
        "missing_key",
        "unknown_metro",
        "already_stored",
        "appended",
        "duplicate_key",
    ]
    assert collect_sorted(rostered.quarantined(UPDATES.name), "update_id") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]
    updates.append_new_values(rostered, batch_df)
    assert collect_sorted(rostered.read(HOME_VALUES), "date", "zhvi_value") == [
        (month(0), None),
        (month(1), 40.0),
    ]


def test_failed_audit_rejects_entire_batch(rostered):
    valid_row = (1, 1, 0, 10.0, 0)
    invalid_row_by_audit = {
        updates.clashing_keys: valid_row,
        updates.incomplete_updates: (2, None, 0, 1.0, 0),
        updates.unknown_metros: (2, 404, 0, 1.0, 0),
    }
    for audit, invalid_row in invalid_row_by_audit.items():
        assert (
            updates.audit_and_append(
                rostered, make_market_updates(valid_row, invalid_row), audit
            ).count()
            == 1
        )
    with pytest.raises(ConstraintViolation):
        updates.audit_and_append(
            rostered, make_market_updates(valid_row, valid_row), updates.unknown_metros
        )
    assert rostered.read(HOME_VALUES).count() == 0
    assert (
        updates.audit_and_append(
            rostered, make_market_updates(valid_row), updates.clashing_keys
        ).count()
        == 0
    )
    assert rostered.read(HOME_VALUES).count() == 1
