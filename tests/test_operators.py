"""Tests for the reshape, resample, merge and time series operators on small inline datasets."""

import pytest

from metropanel.operators import series
from metropanel.operators.merge import get_latest_per_key, merge_rows, update_matched
from metropanel.operators.reshape import (
    YearlyMeasure,
    parse_header_date,
    pack_months,
    unpivot_months,
    unpivot_years,
)
from tests.builders import make_df, month, collect_sorted

ABSENT = object()


def make_panel_df(**series_by_key):
    rows = [
        (key, month(i), value)
        for key, values in series_by_key.items()
        for i, value in enumerate(values)
    ]
    return make_df(
        "key string, date date, value double",
        [row for row in reversed(rows) if row[-1] is not ABSENT],
    )


def test_unpivot_preserves_nulls_and_duplicates():
    wide_df = make_df(
        "id int, `2024-02-29` double, m_2024_01_31 double",
        [(1, None, 5.0), (1, None, 5.0)],
    )
    long_df = unpivot_months(pack_months(wide_df, ["id"]), ["id"], "value")
    assert (
        collect_sorted(long_df) == [(1, month(0), 5.0)] * 2 + [(1, month(1), None)] * 2
    )


def test_unpivot_without_period_columns_returns_no_rows():
    wide_df = make_df("id int", [(1,)])
    assert unpivot_months(pack_months(wide_df, ["id"]), ["id"], "value").count() == 0
    assert (
        unpivot_years(wide_df, ["id"], [YearlyMeasure("a", "first", "int")]).count()
        == 0
    )


@pytest.mark.parametrize(
    "header", ["2023-02-30", "2024-01", "January", "2024-01-31 ", "m_2024-01-31"]
)
def test_parse_header_date_rejects_invalid_dates(header):
    with pytest.raises(ValueError, match="not a date"):
        parse_header_date(header)


def test_unpivot_years_fills_missing_measure_with_null():
    wide_df = make_df(
        "id int, a2020 int, a2021 int, b2021 int, abase2019 int", [(1, 10, None, 7, 99)]
    )
    measures = [
        YearlyMeasure("a", "first", "bigint"),
        YearlyMeasure("b", "second", "int"),
    ]
    assert collect_sorted(unpivot_years(wide_df, ["id"], measures)) == [
        (1, 2020, 10, None),
        (1, 2021, None, 7),
    ]


def test_pct_change_is_null_for_null_operand_or_zero_denominator():
    changes_df = series.with_pct_change(
        make_panel_df(a=[100, 150, None, 120, ABSENT, 60], b=[0, 10, 0]),
        ["key"],
        "value",
    )
    assert [row[-1] for row in collect_sorted(changes_df)] == [
        None,
        0.5,
        None,
        None,
        -0.5,
        None,
        None,
        -1.0,
    ]


def test_lags_use_row_offsets_within_each_series():
    changes_df = series.get_non_null_changes(
        make_panel_df(a=[1, 2, None, 4, 12], b=[1, 5]), ["key"], "value"
    )
    lagged_df = series.with_lags(changes_df, ["key"], [1])
    assert collect_sorted(lagged_df, "key", "pct_change", "lag_1") == [
        ("a", 1.0, None),
        ("a", 2.0, 1.0),
        ("b", 4.0, None),
    ]


def test_month_offset_returns_null_for_missing_month():
    offset_df = make_panel_df(a=[1, 2, ABSENT, 4]).select(
        "value", series.value_at_month_offset("value", ["key"], -1)
    )
    assert collect_sorted(offset_df) == [(1, None), (2, 1), (4, None)]


def test_growth_index_skips_nulls_and_preserves_signs_and_zeros():
    index_df = series.growth_index(
        make_panel_df(a=[10, 20, None, 50, -25, 0, 7, 14]), ["key"], "value"
    )
    assert collect_sorted(index_df, "steps", "growth_index") == [
        (1, 200.0),
        (2, -100.0),
        (3, 0.0),
        (4, 0.0),
    ]


def test_find_gaps_ignores_leading_and_trailing_nulls():
    gaps_df = series.find_gaps(
        make_panel_df(a=[None, 1, None, ABSENT, ABSENT, 0, 2, None], b=[None, None]),
        ["key"],
        "value",
    )
    assert collect_sorted(gaps_df) == [("a", month(2), month(4), 3, 2)]


def test_max_drawdown_uses_earliest_peak_and_trough():
    panel_df = make_panel_df(
        recovers=[8, 8, 4, 8, 4, 9], rises=[1, 2], sinks=[2, 4, 0, 3], void=[None, -1]
    )
    assert collect_sorted(series.compute_max_drawdowns(panel_df, ["key"], "value")) == [
        ("recovers", 0.5, month(0), month(2), month(3)),
        ("rises", 0.0, None, None, None),
        ("sinks", 0.25, month(1), month(3), None),
    ]


def test_latest_per_key_keeps_null_values_and_breaks_ties_by_max_value():
    df = make_df(
        "key int, at int, value double",
        [(1, 1, 9.0), (1, 2, None), (2, 1, None), (2, 1, -3.0), (2, 1, -4.0)],
    )
    assert collect_sorted(get_latest_per_key(df, ["key"], ["at", "value"])) == [
        (1, 2, None),
        (2, 1, -3.0),
    ]


def test_merge_labels_row_actions_and_preserves_target_only_columns():
    target_df = make_df(
        "key int, value int, note string",
        [(1, 1, "a"), (2, 2, "b"), (3, None, "c"), (4, 4, "d")],
    )
    source_df = make_df("key int, value int", [(2, None), (3, None), (4, 4), (5, None)])
    assert collect_sorted(merge_rows(target_df, source_df, ["key"])) == [
        (1, 1, "a", "kept"),
        (2, None, "b", "updated"),
        (3, None, "c", "unchanged"),
        (4, 4, "d", "unchanged"),
        (5, None, None, "inserted"),
    ]


def test_update_overwrites_even_with_null_and_never_inserts():
    target_df = make_df("key int, code string", [(1, "a"), (2, "b")])
    updates_df = make_df("key int, code string", [(2, None), (3, "c")])
    assert collect_sorted(update_matched(target_df, updates_df, ["key"])) == [
        (1, "a"),
        (2, None),
    ]
