"""Tests for reading source files. All malformed files and response bodies are synthetic."""

import os

import pytest
from pyspark.sql import DataFrameReader

from metropanel.sources import population, releases, responses
from metropanel.sources.csv_files import LINE_BREAKS_SETTING
from metropanel.sources.feeds import OBSERVATIONS, RESPONSES
from metropanel.sources.observations import (
    get_latest_observations,
    find_malformed_dates,
)
from tests.builders import (
    RELEASE_HEADER,
    day,
    make_df,
    hour,
    month,
    response_body,
    collect_sorted,
    write_csv,
    write_release,
)


@pytest.mark.parametrize(
    "odd_name", [' Fort "Old" Elm, AA ', "Two\nLines, AA", "Back\\slash Kāʻo, AA"]
)
def test_read_release_preserves_special_characters(spark, tmp_path, odd_name):
    path = write_release(
        tmp_path / "values.csv",
        [(1, 4, odd_name, [1.5, None, "NaN"]), (2, None, None, [0, 2, 3])],
    )
    assert collect_sorted(
        releases.read_release(spark, path),
        "region_id",
        "size_rank",
        "region_name",
        "months",
        "cells",
    ) == [
        (1, 4, odd_name, [month(0), month(1), month(2)], [1.5, None, None]),
        (2, None, None, [month(0), month(1), month(2)], [0.0, 2.0, 3.0]),
    ]


@pytest.mark.parametrize("name", ["Alder, AA", "Two\nLines, AA"])
def test_read_release_handles_byte_order_mark(spark, tmp_path, name):
    lines = [
        ",".join([*RELEASE_HEADER, "2024-01-31"]),
        f'1,1,"{name}",msa,AA,5',
        '2,2,"Elm, BB",msa,BB,',
    ]
    (tmp_path / "values.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    release_df = releases.read_release(spark, str(tmp_path))
    assert collect_sorted(release_df, "region_id", "region_name", "cells") == [
        (1, name, [5.0]),
        (2, "Elm, BB", [None]),
    ]


def test_large_release_file_is_split_into_partitions(spark, tmp_path, configure):
    path = write_release(
        tmp_path / "values.csv", [(i, i, f"Town{i}, AA", [i]) for i in range(400)]
    )
    configure("spark.sql.files.maxPartitionBytes", "2000")
    release_df = releases.read_release(spark, path)
    assert release_df.rdd.getNumPartitions() > 4
    assert collect_sorted(release_df, "region_id") == [(i,) for i in range(400)]


def test_multiline_file_does_not_prevent_splitting_other_files(
    spark, tmp_path, configure
):
    write_release(
        tmp_path / "large.csv", [(i, i, f"Town{i}, AA", [i]) for i in range(400)]
    )
    write_release(tmp_path / "odd 100%.csv", [(400, 400, "Two\nLines, AA", [1])])
    configure("spark.sql.files.maxPartitionBytes", "2000")
    release_df = releases.read_release(spark, str(tmp_path))
    assert release_df.rdd.getNumPartitions() > 5
    assert collect_sorted(release_df, "region_id", "region_name")[399:] == [
        (399, "Town399, AA"),
        (400, "Two\nLines, AA"),
    ]


def test_multiline_detection_is_skipped_when_line_breaks_are_disabled(
    spark, tmp_path, configure, monkeypatch
):
    configure(LINE_BREAKS_SETTING, "false")
    monkeypatch.delattr(DataFrameReader, "text")
    path = write_release(tmp_path / "values.csv", [(1, 1, "Alder, AA", [5])])
    assert collect_sorted(releases.read_release(spark, path), "region_name") == [
        ("Alder, AA",)
    ]


@pytest.mark.parametrize(
    "trailer", ['],"x":[1', '],"documents":[{},{}', ',{"seal":"0"}]}', "]}"]
)
def test_valid_body_with_injected_trailing_text_is_unreadable(trailer):
    responses_df = make_df(
        RESPONSES.ddl, [(1, "S", hour(0), response_body(("2024-01-01", "1")) + trailer)]
    )
    assert collect_sorted(responses.parse_responses(responses_df), "status") == [
        ("unreadable",)
    ]


def test_read_release_fails_on_non_date_month_header(spark, tmp_path):
    path = write_csv(
        tmp_path / "values.csv", [*RELEASE_HEADER, "2024-01-31", "Total"], []
    )
    with pytest.raises(ValueError, match="'Total' is not a date"):
        releases.read_release(spark, path)


def test_read_release_fails_on_mismatched_month_headers(spark, tmp_path):
    write_release(tmp_path / "a.csv", [(1, 1, "Alder, AA", [1, 2])])
    write_release(tmp_path / "b.csv", [(2, 2, "Dunmore, CC", [1, 2])], first_month=1)
    with pytest.raises(Exception, match="header does not conform"):
        releases.read_release(spark, str(tmp_path)).collect()


def test_read_release_fails_on_non_numeric_cell(spark, tmp_path):
    path = write_release(tmp_path / "values.csv", [(1, 1, "Alder, AA", ["many"])])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        releases.read_release(spark, path).collect()


def test_regions_with_shared_or_missing_names_are_rejected(spark, tmp_path):
    names = [
        (1, "Alder, AA"),
        (1, "Alder, AA"),
        (2, "ALDER, AA"),
        (3, "Twin, BB"),
        (4, "Twin, BB"),
        (5, None),
    ]
    path = write_release(
        tmp_path / "a.csv",
        [(region_id, region_id, name, [region_id]) for region_id, name in names],
    )
    release_df = releases.read_release(spark, path)
    assert collect_sorted(
        releases.get_accepted_regions(release_df), "region_id", "cells"
    ) == [(1, [1.0]), (2, [2.0])]
    assert collect_sorted(
        releases.get_rejected_regions(release_df), "region_id", "reason"
    ) == [
        (3, "shared_name"),
        (4, "shared_name"),
        (5, "no_name"),
    ]


def test_profile_counts_zero_as_filled(spark, tmp_path):
    regions = [(1, 1, "Alder, AA", [None, 5, 0, None])] * 2 + [
        (2, 2, "Blank, AA", [None] * 4)
    ]
    profile_df = releases.profile_release(
        releases.read_release(spark, write_release(tmp_path / "a.csv", regions))
    )
    assert collect_sorted(profile_df.drop(*releases.REGION_COLUMNS[1:])) == [
        (1, 2, 4, 2, month(1), month(2), 0.0),
        (2, 1, 4, 0, None, None, None),
    ]


def test_population_preserves_accents_and_leading_zeros(spark, tmp_path):
    header = [
        "CBSA",
        "MDIV",
        "STCOU",
        "NAME",
        "LSAD",
        "POPESTIMATEBASE2020",
        "POPESTIMATE2020",
        "NETMIG2021",
    ]
    area = ("00123", None, "007", "Peñasco, EE", "x", 1, 2000, -3)
    path = write_csv(tmp_path / "areas.csv", header, [area], "latin-1")
    assert collect_sorted(
        population.unpivot_yearly_measures(population.read_population(spark, path))
    ) == [
        ("00123", None, "007", "Peñasco, EE", "x", 2020, 2000, None),
        ("00123", None, "007", "Peñasco, EE", "x", 2021, None, -3),
    ]


def test_response_status():
    valid_body = response_body(("2024-01-04", "6.0"))
    expected = {
        valid_body: "ok",
        f"\n {valid_body}\r\n": "ok",
        '{"observations": [7]}': "ok",
        '{"observations": []}': "empty",
        '{"error_code": 429}': "no_observations",
        '{"observations": {}}': "no_observations",
        **dict.fromkeys(
            [
                None,
                "",
                "null",
                "<html>",
                valid_body[:-1],
                valid_body + "x",
                valid_body + valid_body,
                f"[{valid_body}]",
            ],
            "unreadable",
        ),
    }
    parsed_df = responses.parse_responses(
        make_df("body string", [(body,) for body in expected])
    )
    assert dict(parsed_df.select("body", "status").collect()) == expected


def test_keeps_latest_valid_response():
    successes = [(1, 5, "1"), (3, 4, "3"), (2, 5, "2")]
    rows = [
        (response_id, "S", hour(offset), response_body(("2024-01-04", value)))
        for response_id, offset, value in successes
    ]
    failures = [(4, "S", hour(9), "{}"), (5, "S", hour(1), None)]
    retained_df = responses.drop_superseded_responses(
        responses.parse_responses(make_df(RESPONSES.ddl, rows + failures * 2))
    )
    assert collect_sorted(
        responses.flatten(responses.get_valid_responses(retained_df)),
        "response_id",
        "ordinal",
        "value",
    ) == [(2, 1, "2")]
    assert (
        collect_sorted(responses.get_rejected_responses(retained_df).drop("reason"))
        == failures
    )


def test_read_responses_uses_file_name_and_modification_time(
    spark, tmp_path, configure
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    (tmp_path / "RATE.march.json").write_text('{"observations":\n[]}')
    os.utime(tmp_path / "RATE.march.json", (0, 1740787200))
    responses_df = responses.read_responses(spark, str(tmp_path), "documents")
    assert collect_sorted(responses_df.drop("response_id")) == [
        ("RATE", hour(0), '{"observations":\n[]}')
    ]


def test_early_dates_are_filtered_and_only_malformed_dates_are_rejected():
    rows = [(1, "2000-01-01", "5"), (2, "2000-01-01", "."), (1, "1999-12-31", "4")]
    rows += [(1, "2024-06", "3"), (1, None, "2")]
    observations_df = make_df(
        OBSERVATIONS.ddl,
        [("S", hour(offset), date, value) for offset, date, value in rows],
    )
    assert collect_sorted(get_latest_observations(observations_df)) == [
        ("S", day("2000-01-01"), None, hour(2), 2)
    ]
    assert collect_sorted(find_malformed_dates(observations_df), "value") == [
        ("2",),
        ("3",),
    ]
