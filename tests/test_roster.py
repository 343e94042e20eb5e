"""Tests for extending the roster of a populated warehouse, including reruns and crash recovery."""

import pytest

from metropanel.jobs.roster import extend_roster
from metropanel.sources.population import METRO_AREA
from metropanel.warehouse.log import RecordLog
from metropanel.warehouse.schema import HOME_VALUES, STAR_SCHEMA
from tests.builders import (
    Stopped,
    make_df,
    month,
    collect_sorted,
    retry_until_done,
    write_csv,
    write_release,
)

EXTENDED_ROSTER_ROWS = [
    (1, "Alder, AA", None, "AA", False, 1, 0, 0, 7.0, None, None),
    (2, "Dunmore, CC", "99999", "CC", False, 0, 0, 0, None, None, None),
    (5, "Peñasco, EE", "00005", None, False, 0, 0, 0, None, None, None),
    (6, "Fir, FF", None, "FF", True, 2, 0, 0, None, None, None),
    (7, "Elm, BB", "02002", "BB", True, 2, 2, 2, 30.0, 3.0, 101),
    (8, "ELM, BB", None, "BB", True, 2, 0, 0, 2.0, None, None),
]


@pytest.fixture
def releases(tmp_path):
    home_value_rows = [
        (900, 0, "Whole Country", [1, 1]),
        (901, 1, "Alder, AA", [1, 1]),
        (912, 2, "Elm, BB", [10, 20]),
        (912, 2, "Elm, BB", [10, 20]),
        (911, 2, "Fir, FF", [None, None]),
        (910, 9, "ELM, BB", [1, 1]),
        (913, 3, " PEÑASCO, EE", [1, 1]),
        (914, None, "Unranked, FF", [1, 1]),
        (915, 4, "Twin, GG", [1, 1]),
        (916, 5, "Twin, GG", [1, 1]),
    ]
    areas = [
        ("01001", "Alder, AA"),
        ("02002", "Elm-Oak, BB"),
        ("03003", "Fir, FF"),
        ("03004", "Fir-Ash, FF"),
    ]
    header = [
        "CBSA",
        "NAME",
        "LSAD",
        "POPESTIMATE2020",
        "POPESTIMATE2021",
        "NETMIG2020",
    ]
    return (
        write_release(tmp_path / "values.csv", home_value_rows),
        write_release(
            tmp_path / "rents.csv",
            [(901, 1, "Alder, AA", [1, 1]), (912, None, "Elm, BB", [3, None])],
        ),
        write_csv(
            tmp_path / "areas.csv",
            header,
            [(*area, METRO_AREA, 50, 51, 1) for area in areas],
            "latin-1",
        ),
    )


@pytest.fixture
def populated(rostered):
    rostered.append(
        HOME_VALUES, make_df(HOME_VALUES.ddl, [(1, month(0), "condo", 7.0)])
    )
    return rostered


def get_table_versions(warehouse):
    return [warehouse.table(spec.name).version().number for spec in STAR_SCHEMA]


def test_extend_roster_loads_only_new_metros_and_is_idempotent(populated, releases):
    assert collect_sorted(extend_roster(populated, *releases)) == EXTENDED_ROSTER_ROWS
    first_run_versions = get_table_versions(populated)
    assert collect_sorted(extend_roster(populated, *releases)) == [
        (*row[:4], False, *row[5:]) for row in EXTENDED_ROSTER_ROWS
    ]
    assert get_table_versions(populated) == first_run_versions
    rejected_rows = collect_sorted(
        populated.quarantined("home_value_release"), "region_id", "reason"
    )
    assert rejected_rows == [
        (913, "similar_name"),
        (915, "shared_name"),
        (916, "shared_name"),
    ]
    assert collect_sorted(
        populated.quarantined("population_release"), "cbsa", "metro_id"
    ) == [("03003", 6), ("03004", 6)]


def test_extend_roster_recovers_from_crash_after_each_write(
    populated, releases, stop_after_each_write, monkeypatch
):
    original_append = RecordLog.append

    def append_and_crash_once(log, record):
        original_append(log, record)
        monkeypatch.setattr(RecordLog, "append", original_append)
        raise Stopped

    monkeypatch.setattr(RecordLog, "append", append_and_crash_once)
    crashes = stop_after_each_write()
    assert (
        collect_sorted(retry_until_done(lambda: extend_roster(populated, *releases)))
        == EXTENDED_ROSTER_ROWS
    )
    assert len(crashes) == 6
    assert populated.quarantined("home_value_release").count() == 3


def test_metro_ids_start_at_one_for_empty_roster(warehouse, releases):
    names = ["Alder, AA", "Fir, FF", "Elm, BB", " PEÑASCO, EE", "ELM, BB"]
    assert collect_sorted(
        extend_roster(warehouse, *releases), "metro_id", "region_name"
    ) == list(enumerate(names, 1))
