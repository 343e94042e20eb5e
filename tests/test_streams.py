"""Streaming tests that ingest one file at a time and crash after each table's first write to force batch replay."""

import itertools
import os

import pyarrow.parquet as pq
import pytest

from metropanel.forecasting import LinearScorer
from metropanel.jobs.home_values import refresh_home_values
from metropanel.jobs.updates import get_applied_updates, merge_updates
from metropanel.sources.feeds import OBSERVATIONS, RESPONSES, UPDATES
from metropanel.sources.observations import INDEX_SERIES, RATE_SERIES
from metropanel.sources.releases import stream_release
from metropanel.sources.tables import create_sandbox_warehouse
from metropanel.streaming import releases, series, updates
from metropanel.streaming.runner import await_queries
from metropanel.warehouse import table as table_module
from metropanel.warehouse.schema import FORECAST, HOME_VALUES, MACRO, ROSTER
from metropanel.warehouse.table import Table
from tests.builders import (
    arrow_table,
    day,
    make_df,
    hour,
    month,
    response_body,
    collect_sorted,
    retry_until_done,
    write_release,
)


@pytest.fixture
def catch_up(configure, stop_after_each_write):
    """Run a streaming job until all available input is processed, restarting after each simulated crash."""
    configure("spark.sql.shuffle.partitions", "2")

    def run(start_queries):
        crashes = stop_after_each_write()
        retry_until_done(lambda: await_queries(start_queries()))
        assert crashes

    return run


@pytest.fixture
def deliver(spark, rostered, tmp_path, catch_up):
    """Write rows to a new feed file and run a job on it. Each file's mtime is a month before the previous one's."""
    landing_dir = tmp_path / "landing"
    file_counter = itertools.count()
    landing_dir.mkdir()

    def ingest(job, feed, rows, *args):
        file_index = next(file_counter)
        pq.write_table(
            arrow_table(feed.ddl, rows), landing_dir / f"{file_index}.parquet"
        )
        os.utime(
            landing_dir / f"{file_index}.parquet",
            (0, hour(-720 * file_index).timestamp()),
        )
        catch_up(
            lambda: job(
                rostered, feed.stream(spark, str(landing_dir), 1, "parquet"), *args
            )
        )

    return ingest


def update(update_id, metro_id, month_offset, value, published_hour, delay=0):
    return (
        update_id,
        metro_id,
        month(month_offset),
        "all_homes",
        value,
        hour(published_hour),
        hour(published_hour + delay),
    )


def test_name_collision_in_later_file_retracts_metro(
    spark, rostered, tmp_path, catch_up
):
    def ingest(file_name, regions):
        write_release(tmp_path / "landing" / file_name, regions)
        catch_up(
            lambda: releases.start_release_upserts(
                rostered, stream_release(spark, str(tmp_path / "landing"))
            )
        )
        return collect_sorted(rostered.read(HOME_VALUES), "metro_id", "zhvi_value")

    alder = (1, 1, "Alder, AA", [10])
    dunmore = (2, 2, "Dunmore, CC", [20])
    assert ingest("a.csv", [alder, dunmore, (8, 8, None, [0])]) == [
        (1, 10.0),
        (2, 20.0),
    ]
    assert ingest(
        "b.csv", [alder, (3, 3, "Dunmore, CC", [30]), (5, 5, "Peñasco, EE", [None])]
    ) == [(1, 10.0), (5, None)]
    assert ingest("c.csv", [dunmore]) == [(1, 10.0), (5, None)]
    assert collect_sorted(rostered.quarantined("home_value_release"), "region_id") == [
        (2,),
        (3,),
        (8,),
    ]


def test_name_collision_restores_previously_loaded_values(
    spark, rostered, tmp_path, catch_up
):
    def ingest(file_name, regions):
        write_release(tmp_path / "landing" / file_name, regions, first_month=1)
        catch_up(
            lambda: releases.start_release_upserts(
                rostered, stream_release(spark, str(tmp_path / "landing")), "july"
            )
        )

    existing_rows = [
        (metro_id, month(offset), "all_homes", value)
        for metro_id in (1, 2)
        for offset, value in enumerate([1.0, None, 3.0])
    ]
    rostered.append(
        HOME_VALUES,
        make_df(HOME_VALUES.ddl, [*existing_rows, (2, month(1), "sfr", 9.0)]),
    )
    batch_warehouse = create_sandbox_warehouse(
        spark, rostered.location, [ROSTER, HOME_VALUES]
    )
    dunmore = (2, 2, "Dunmore, CC", [20, 21, 22, 23])
    correction_df = make_df(UPDATES.ddl, [update(1, 2, 4, 23.0, 5)])

    ingest("a.csv", [(1, 1, "Alder, AA", [10, 11, 12, None]), dunmore])
    merge_updates(rostered, correction_df)
    ingest("b.csv", [dunmore, (3, 3, "Dunmore, CC", [30, 31, 32, 33])])

    retry_until_done(
        lambda: refresh_home_values(batch_warehouse, str(tmp_path / "landing"))
    )
    merge_updates(batch_warehouse, correction_df)
    assert collect_sorted(rostered.read(HOME_VALUES)) == collect_sorted(
        batch_warehouse.read(HOME_VALUES)
    )
    assert [
        row[-1]
        for row in collect_sorted(rostered.read(HOME_VALUES).where("metro_id = 2"))
    ] == [1.0, None, 9.0, 3.0, 23.0]


def test_newer_valid_response_replaces_entire_series(rostered, deliver):
    two_day_body = response_body(
        ("2024-01-01", "1"), ("2024-01-01", "2"), ("2024-01-02", ".")
    )
    one_day_body = response_body(("2024-01-03", "9"))
    deliver(
        series.follow_responses,
        RESPONSES,
        [
            (response_id, series_id, hour(5), two_day_body)
            for response_id, series_id in enumerate("ABC")
        ],
    )
    # The HTML error page is synthetic.
    second_batch = [
        (3, "A", 6, one_day_body),
        (4, "B", 6, response_body()),
        (5, "C", 4, one_day_body),
        (6, "C", 9, "<html>"),
    ]
    deliver(
        series.follow_responses,
        RESPONSES,
        [
            (response_id, series_id, hour(offset), body)
            for response_id, series_id, offset, body in second_batch
        ],
    )
    assert collect_sorted(rostered.table(series.CURRENT_TABLE).read()) == [
        ("A", day("2024-01-03"), 9.0, 3),
        ("C", day("2024-01-01"), 1.5, 2),
        ("C", day("2024-01-02"), None, 2),
    ]
    assert collect_sorted(rostered.quarantined(RESPONSES.name), "response_id") == [(6,)]


def test_revision_replaces_daily_value_in_monthly_mean(rostered, deliver):
    def ingest(*rows):
        deliver(
            series.track_monthly_means,
            OBSERVATIONS,
            [("S", hour(offset), date, value) for offset, date, value in rows],
        )
        return collect_sorted(
            rostered.table(series.MEANS_TABLE).read().drop("series_id")
        )

    assert ingest(
        (5, "2024-01-01", "2"), (5, "2024-01-30", "4"), (5, "2024-01-31", "9")
    ) == [(month(0), 3, 5.0, hour(5))]
    assert ingest(
        (4, "2024-01-01", "100"), (6, "2024-01-31", "."), (1, "2024-03-01", ".")
    ) == [
        (month(0), 2, 3.0, hour(6)),
        (month(2), 0, None, hour(1)),
    ]


def test_month_is_published_once_both_series_cover_it(rostered, deliver):
    def ingest(series_id, *rows):
        deliver(
            series.track_macro,
            OBSERVATIONS,
            [(series_id, hour(0), date, value) for date, value in rows],
        )
        return collect_sorted(rostered.read(MACRO))

    assert ingest(INDEX_SERIES, ("2024-01-01", "310"), ("2024-02-01", "311")) == []
    assert ingest(RATE_SERIES, ("2024-01-04", "6")) == [(month(0), 6.0, 310.0)]
    assert ingest(RATE_SERIES, ("2024-03-07", "5")) == [
        (month(0), 6.0, 310.0),
        (month(1), None, 311.0),
    ]


def test_out_of_order_update_does_not_overwrite_newer_value(rostered, deliver):
    rostered.append(
        HOME_VALUES,
        make_df(
            HOME_VALUES.ddl, [(1, month(offset), "all_homes", 1.0) for offset in (0, 1)]
        ),
    )
    unknown_metro_update = update(3, 404, 0, 1.0, 5)
    deliver(
        updates.apply_updates,
        UPDATES,
        [update(1, 1, 1, 10.0, 5), update(2, 1, 2, 20.0, 5), unknown_metro_update],
    )
    deliver(
        updates.apply_updates,
        UPDATES,
        [update(4, 1, 1, 11.0, 4), update(5, 1, 2, None, 5), unknown_metro_update],
    )
    assert [row[-1] for row in collect_sorted(rostered.read(HOME_VALUES))] == [
        1.0,
        10.0,
        None,
    ]
    assert collect_sorted(get_applied_updates(rostered), "update_id") == [(1,), (5,)]
    assert collect_sorted(
        rostered.quarantined(UPDATES.name), "update_id", "reason"
    ) == [(3, "unknown_metro")]


def test_update_older_than_merged_update_is_ignored_even_after_refresh(
    rostered, deliver, tmp_path
):
    merge_updates(
        rostered,
        make_df(UPDATES.ddl, [update(9, 1, 0, 900.0, 9), update(8, 2, 0, 800.0, 9)]),
    )
    refresh_home_values(
        rostered, write_release(tmp_path / "values.csv", [(2, 2, "Dunmore, CC", [850])])
    )
    older_updates = [
        update(1, 1, 0, 100.0, 1),
        update(2, 2, 0, 200.0, 1),
        update(3, 5, 0, 300.0, 1),
    ]
    deliver(updates.apply_updates, UPDATES, older_updates)
    merge_updates(rostered, make_df(UPDATES.ddl, older_updates))
    assert collect_sorted(
        get_applied_updates(rostered), "metro_id", "zhvi_value", "update_id"
    ) == [
        (1, 900.0, 9),
        (2, 850.0, 8),
        (5, 300.0, 3),
    ]


@pytest.mark.parametrize(
    ("job", "arguments", "spec"),
    [
        (updates.apply_updates, [], HOME_VALUES),
        (updates.forecast_next_month, [LinearScorer()], HOME_VALUES),
        (updates.track_forecast_errors, [], FORECAST),
    ],
)
def test_single_update_batch_scans_only_matching_bucket(
    rostered, deliver, monkeypatch, job, arguments, spec
):
    monkeypatch.setattr(table_module, "BUCKET_BYTES", 4000)
    monthly_values = [
        (metro_id, month(offset), 100 + metro_id / 7 + offset / 11)
        for metro_id in range(150)
        for offset in range(20)
    ]
    rows = [
        (metro_id, date, "all_homes", value, "v1", date, value)
        for metro_id, date, value in monthly_values
    ]
    ddl = f"{HOME_VALUES.ddl}, model_version string, forecast_date date, predicted_zhvi double"
    rostered.table(spec.name).replace(spec.conform(make_df(ddl, rows).coalesce(1)))
    deliver(job, UPDATES, [update(1, 1, 3, 10.0, 5)], *arguments)

    original_scan = Table._scan
    scanned_part_counts = []

    def record_scan(table, version):
        if table.location.endswith(spec.name):
            scanned_part_counts.append(len(version.parts))
        return original_scan(table, version)

    monkeypatch.setattr(Table, "_scan", record_scan)
    deliver(job, UPDATES, [update(2, 2, 4, 20.0, 5)], *arguments)
    assert (
        set(scanned_part_counts) == {1} and len(rostered.table(spec.name).parts()) >= 4
    )


def test_duplicate_update_is_counted_once_regardless_of_lateness(rostered, deliver):
    first_update = update(1, 1, 0, None, 1, delay=24)
    deliver(
        updates.track_activity,
        UPDATES,
        [first_update, first_update, update(2, 5, 0, 1.0, 2)],
    )
    deliver(
        updates.track_activity,
        UPDATES,
        [first_update, update(3, 1, 0, 1.0, 3, delay=25), update(4, 404, 0, 1.0, 4)],
    )
    assert collect_sorted(updates.read_update_activity(rostered)) == [
        (day("2025-03-01"), None, 2, 0, 0, hour(4)),
        (day("2025-03-01"), "AA", 2, 1, 1, hour(28)),
    ]


def test_updates_are_deduplicated_before_shuffle(rostered, deliver, capsys):
    def track_and_explain(*args):
        queries = updates.track_activity(*args)
        await_queries(queries)
        queries[0].explain()
        return queries

    hot_key_update = update(1, 1, 0, 1.0, 1)
    deliver(track_and_explain, UPDATES, [hot_key_update] * 3000)
    deliver(
        track_and_explain, UPDATES, [*[hot_key_update] * 3000, update(2, 1, 0, 1.0, 2)]
    )
    assert collect_sorted(updates.read_update_activity(rostered), "updates") == [(2,)]
    pre_shuffle_plan = capsys.readouterr().out.rpartition(
        "Exchange hashpartitioning(update_id"
    )[2]
    assert "HashAggregate(keys=[update_id" in pre_shuffle_plan


def test_next_month_forecasts_reflect_new_and_retracted_values(rostered, deliver):
    constant_history = [
        (metro_id, month(offset), "all_homes", 100.0)
        for metro_id in (1, 2, 5)
        for offset in range(13)
    ]
    rostered.append(HOME_VALUES, make_df(HOME_VALUES.ddl, constant_history))
    deliver(
        updates.forecast_next_month,
        UPDATES,
        [update(1, 1, 13, 150.0, 5)],
        LinearScorer(),
    )
    deliver(
        updates.forecast_next_month,
        UPDATES,
        [update(2, 1, 13, 1.0, 4), update(3, 2, 0, None, 4)],
        LinearScorer(),
    )
    assert collect_sorted(rostered.table(updates.NEXT_MONTH_TABLE).read()) == [
        (1, month(13), 150.0, month(14), pytest.approx(180.0)),
        (5, month(12), 100.0, month(13), 100.0),
    ]


def test_retracted_actual_is_removed_from_forecast_errors(rostered, deliver):
    predictions = [
        (metro_id, month(offset), 110.0, "v1", None)
        for metro_id in (1, 2)
        for offset in (0, 1)
    ]
    rostered.append(FORECAST, make_df(FORECAST.ddl, predictions))
    actuals = [
        update(1, 1, 0, 100.0, 1),
        update(2, 2, 0, 100.0, 1),
        update(3, 1, 1, 100.0, 1),
    ]
    deliver(updates.track_forecast_errors, UPDATES, actuals)
    assert rostered.table(updates.ERRORS_TABLE).count() == 2
    deliver(
        updates.track_forecast_errors,
        UPDATES,
        [update(4, 2, 0, 110.0, 2), update(5, 1, 1, 0.0, 2)],
    )
    assert collect_sorted(rostered.table(updates.ERRORS_TABLE).read()) == [
        ("v1", month(0), 2, 5.0, 0.05)
    ]


def test_monthly_means_use_no_state_store_even_with_skewed_dates(
    spark, warehouse, tmp_path
):
    rows = [
        ("S", hour(offset), "2024-01-01", str(offset)) for offset in range(1500)
    ] + [("T", hour(0), "2024-01-02", "4")]
    landing_dir = str(tmp_path / "landing")
    make_df(OBSERVATIONS.ddl, rows).coalesce(1).write.parquet(landing_dir)
    (query,) = series.track_monthly_means(
        warehouse, OBSERVATIONS.stream(spark, landing_dir, 1, "parquet")
    )
    await_queries([query])
    assert query.recentProgress and not any(
        progress.stateOperators for progress in query.recentProgress
    )
    assert collect_sorted(warehouse.table(series.MEANS_TABLE).read()) == [
        ("S", month(0), 1, 1499.0, hour(1499)),
        ("T", month(0), 1, 4.0, hour(0)),
    ]
