"""A small edge-case dataset: gaps, zeros, ties, duplicates, malformed strings and skewed keys.

All data is synthetic, including the deliberately malformed dates, numbers and JSON.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from metropanel.sources.feeds import OBSERVATIONS, RESPONSES, UPDATES
from metropanel.sources.observations import INDEX_SERIES, RATE_SERIES
from metropanel.sources.population import COUNTY, METRO_AREA
from metropanel.warehouse.schema import (
    FORECAST,
    HOME_VALUES,
    MACRO,
    POPULATION,
    RENT,
    ROSTER,
)
from tests.builders import (
    arrow_table,
    day,
    hour,
    month,
    make_price_series,
    response_body,
)

# Enough rows for a single key to cause data skew.
HOT_KEY_ROWS = 1500
FIRST_MONTH, MONTHS = -24, 38

METRO_NAMES = {
    1: "Alder, AA",
    2: "Dunmore, CC",
    3: "Peñasco, EE",
    5: 'Fort "Old" Elm, AA',
    6: "Trailing, CC ",
    7: "Fair-Haven, FF",
    8: "Two\nLines, AA",
    9: "Crowded, GG",
    11: "Back\\slash, GG",
    12: "Gone, HH",
    13: "Trailing, CC",
    2**40: "Far, HH",
}
DATE_TEXTS = [
    None,
    "",
    "2024-06",
    "2023-02-30",
    " 2024-01-04",
    "2024-01-04\n",
    "04/01/2024",
    "1999-12-31",
    "2024-1-4",
]
NUMBER_TEXTS = ["1", "2.5", "7"] * 5 + [" 4.5 ", "-1.5E0", "+.5", "5."]
INVALID_NUMBER_TEXTS = [
    None,
    "",
    ".",
    "NaN",
    "1d",
    "1,204.5",
    "1e999",
    "\t3",
    "Infinity",
    "0x1p3",
]
RESPONSE_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>busy</html>",
    '{"error_code": 429}',
    '{"observations": null}',
    '{"observations": "none"}',
    '{"observations": {"date": "2024-01-04", "value": "1"}}',
    '{"observations": []}',
    '[{"observations": [{"date": "2024-01-04", "value": "1"}]}]',
    '{"observations": [{"date": "2024-01-04", "value": "1"}]',
    '{"observations": [{"date": "2024-01-04", "value": "1"}]} trailing',
    "{'observations': [{'date': '2024-01-04', 'value': '1'}]}",
    '{"observations":\n [null, 7, {}, {"date": "2024-01-04", "value": 2.5}, {"date": 20240104, "value": [1]}]}',
]


def write_tables(data_dir: Path) -> str:
    """Write all twelve tables as Parquet files and return the directory path."""
    rng = random.Random(7)
    tables = {
        ROSTER.name: (ROSTER.ddl, _roster()),
        HOME_VALUES.name: (HOME_VALUES.ddl, _home_values()),
        RENT.name: (
            RENT.ddl,
            [
                (metro_id, date, value and value / 150)
                for metro_id, date, value in _series(100)
            ],
        ),
        POPULATION.name: (POPULATION.ddl, _population(rng)),
        MACRO.name: (MACRO.ddl, _macro(rng)),
        FORECAST.name: (FORECAST.ddl, _forecasts(rng)),
        "home_value_release": _release(rng, 1, range(-10, 17)),
        "rent_release": _release(rng, 2, range(11, 17)),
        "population_release": _population_release(rng),
        RESPONSES.name: (RESPONSES.ddl, _responses(rng)),
        OBSERVATIONS.name: (OBSERVATIONS.ddl, _observations(rng)),
        UPDATES.name: (UPDATES.ddl, _updates(rng)),
    }
    for name, (ddl, rows) in tables.items():
        pq.write_table(
            arrow_table(ddl, rng.sample(rows, len(rows))), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _roster() -> list[tuple]:
    return [
        (
            metro_id,
            name,
            "0777" if metro_id % 2 else None,
            name[-2:] if metro_id % 3 else None,
        )
        for metro_id, name in METRO_NAMES.items()
    ]


def _series(seed: int) -> list[tuple]:
    """Generate price series: normal, duplicated, constant, too short, and with gaps, zeros or negative values."""
    prices_by_metro = {
        metro_id: dict(enumerate(make_price_series(seed + metro_id, MONTHS)))
        for metro_id in METRO_NAMES
    }
    prices_by_metro[2] = prices_by_metro[1]
    prices_by_metro[3] = {
        i: price for i, price in prices_by_metro[3].items() if i not in (9, 10, 20)
    } | {0: None, 11: None, 36: None}
    prices_by_metro[5] |= {4: 0.0, 5: 0.0, 30: -5.0}
    prices_by_metro[6] = dict.fromkeys(prices_by_metro[6], 1000.0)
    for metro_id, length in ((7, 12), (8, 13), (9, 14)):
        prices_by_metro[metro_id] = {
            i: price for i, price in prices_by_metro[metro_id].items() if i < length
        }
    prices_by_metro[11] = dict.fromkeys(prices_by_metro[11])
    del prices_by_metro[12]
    return [
        (metro_id, month(FIRST_MONTH + i), price)
        for metro_id, prices in prices_by_metro.items()
        for i, price in prices.items()
    ]


def _home_values() -> list[tuple]:
    rows = [
        (metro_id, date, "all_homes", value) for metro_id, date, value in _series(0)
    ]
    rows += [
        (metro_id, date, "sfr", value)
        for metro_id, date, value in _series(50)
        if metro_id < 4
    ]
    return rows + [
        (1, month(i), home_type, 90.0 + i)
        for home_type in ("", " ", "sfr ", "All_Homes")
        for i in range(13)
    ]


def _population(rng: random.Random) -> list[tuple]:
    return [
        (
            metro_id,
            year,
            rng.choice([None, 0, *range(900, 910)]),
            rng.choice([None, *range(-5, 9)]),
        )
        for metro_id in METRO_NAMES
        for year in (2021, 2022, 2023, 2025)
        if rng.random() < 0.9
    ]


def _macro(rng: random.Random) -> list[tuple]:
    rates = [None, 0.0, -1.0, 3.5, 6.25, 7.0]
    index_values = make_price_series(3, 34)
    rows = [
        (month(i - 24), rng.choice(rates), index_values[i])
        for i in range(3, 34)
        if i != 9
    ]
    return [
        (month(-24), 3.0, 0.0),
        (month(-23), 3.0, 5.0),
        (month(-22), 3.0, None),
        *rows,
    ]


def _forecasts(rng: random.Random) -> list[tuple]:
    runs = [
        ("v10", 2, hour(1)),
        ("v9", 8, hour(2)),
        ("V9", 9, hour(2)),
        ("é", 10, None),
        ("", 11, hour(0)),
    ]
    return [
        (
            metro_id,
            month(start + step),
            rng.choice([None, 0.0, *[210_000.0] * 3, 250_000.5]),
            version,
            created_at,
        )
        for version, start, created_at in runs
        for metro_id in METRO_NAMES
        for step in range(8)
        if rng.random() < 0.9
    ]


def _release(rng: random.Random, seed: int, months: range) -> tuple[str, list[tuple]]:
    def make_region_row(region_id: int, rank: int | None, name: str | None) -> tuple:
        values = [
            None if rng.random() < 0.1 else price
            for price in make_price_series(seed + region_id, len(months))
        ]
        return (region_id, rank, name, "msa", rng.choice([None, "AA", "BB"]), *values)

    names = [name for name in METRO_NAMES.values() if name != METRO_NAMES[12]] + [
        "ALDER, AA",
        "Newtown, ZZ",
        None,
        None,
        "",
    ]
    rows = [
        make_region_row(900 - i, rng.choice([None, -1, 3, 3, 3, 8, 20, 21]), name)
        for i, name in enumerate(names)
    ]
    rows += [
        make_region_row(1, 0, "Whole Country"),
        (2, 4, "Blank, ZZ", "msa", "ZZ", *[None] * len(months)),
    ]
    rows += rows[:4] + [
        make_region_row(1000 + i, 2, METRO_NAMES[9]) for i in range(HOT_KEY_ROWS)
    ]
    region_ddl = "region_id bigint, size_rank int, region_name string, region_type string, state_name string"
    return (
        ", ".join([region_ddl, *(f"m_{month(i):%Y_%m_%d} double" for i in months)]),
        rows,
    )


def _population_release(rng: random.Random) -> tuple[str, list[tuple]]:
    areas = [
        ("01001", "Alder-Birch, AA-BB", METRO_AREA),
        ("01001", "Alder, AA", COUNTY),
        ("01001", "Birch, BB", COUNTY),
        ("1001", "Alder, AA", METRO_AREA.lower()),
        (None, "Peñasco/Elm County, EE, Extra", METRO_AREA),
        ("2", "Dunmore, CC", METRO_AREA),
        ("3", "Dunmore-Other, CC", METRO_AREA),
        ("4", METRO_NAMES[5], METRO_AREA),
        ("5", METRO_NAMES[6], METRO_AREA),
        ("6", METRO_NAMES[7], METRO_AREA),
        ("7", METRO_NAMES[8], METRO_AREA),
        ("8", "Nowhere", METRO_AREA),
        ("8", None, METRO_AREA),
        ("9", "Orphan, ZZ", COUNTY),
        ("9", "Orphan, ZZ", None),
    ]
    rows = [
        (
            cbsa,
            None,
            None,
            name,
            area_type,
            *(rng.choice([None, 0, 40, 500, 7000]) for _ in range(4)),
            1,
            1,
        )
        for cbsa, name, area_type in areas
    ]
    rows += rows[:3] + [
        ("10", None, None, f"Crowded-{i}, GG", METRO_AREA, i, 1, 2, 3, 4, 5)
        for i in range(HOT_KEY_ROWS)
    ]
    ddl = (
        "cbsa string, mdiv string, stcou string, name string, lsad string, popestimate2023 bigint, "
        "popestimate2024 bigint, netmig2022 int, netmig2023 int, popestimatebase2020 bigint, births2023 int"
    )
    return ddl, rows


def _texts(rng: random.Random, count: int) -> list[tuple]:
    dates = [
        f"2024-{month_of_year:02}-{day_of_month:02}"
        for month_of_year in (1, 2, 5, 6, 9)
        for day_of_month in (1, 11, 28)
    ]
    return [
        (
            rng.choice(dates * 2 + DATE_TEXTS),
            rng.choice(NUMBER_TEXTS + INVALID_NUMBER_TEXTS),
        )
        for _ in range(count)
    ]


def _responses(rng: random.Random) -> list[tuple]:
    bodies = [(f"S{i % 4}", body) for i, body in enumerate(RESPONSE_BODIES)] + [
        (RATE_SERIES, RESPONSE_BODIES[5])
    ]
    bodies += [
        (series_id, response_body(*_texts(rng, 40)))
        for series_id in (RATE_SERIES, INDEX_SERIES, "S0") * 3
    ]
    rows = [
        (i, series_id, hour(rng.randrange(3)), body)
        for i, (series_id, body) in enumerate(bodies)
    ]
    return rows + rows[::3]


def _observations(rng: random.Random) -> list[tuple]:
    rows = [
        (series_id, hour(rng.randrange(5, 40, 5)), *raw_fields)
        for series_id in (RATE_SERIES, INDEX_SERIES, RATE_SERIES.lower(), "")
        for raw_fields in _texts(rng, 90)
    ]
    rows += [
        (INDEX_SERIES, hour(1), raw_date, "300")
        for raw_date in ("2000-01-01", "2024-03-01", "2024-12-01")
    ]
    rows.append(("UNDATED", hour(1), None, None))
    hot_key_rows = [
        (
            RATE_SERIES,
            hour(rng.randrange(900) / 20 + 2),
            "2024-01-11",
            rng.choice("12."),
        )
        for _ in range(HOT_KEY_ROWS)
    ]
    return rows + rows[::7] + hot_key_rows


def _updates(rng: random.Random) -> list[tuple]:
    def make_update_row(
        update_id: int, metro_id: int | None, date, home_type: str | None
    ) -> tuple:
        published_hour = rng.choice([0, 5, 5, 5, rng.randrange(60)])
        value = rng.choice([None, 0.0, -1.0, 201_000.0, 202_000.0 + update_id])
        return (
            update_id,
            metro_id,
            date,
            home_type,
            value,
            hour(published_hour),
            hour(published_hour + rng.choice([0, 24, 24.001, 99])),
        )

    dates = [None, day("2025-01-15"), *map(month, range(10, 16))]
    home_types = [None, "", "sfr ", "sfr", *["all_homes"] * 6]
    rows = [
        make_update_row(
            i,
            rng.choice([None, 404, *METRO_NAMES]),
            rng.choice(dates),
            rng.choice(home_types),
        )
        for i in range(200)
    ]
    return (
        rows
        + rows[::5]
        + [
            make_update_row(1000 + i, 1, month(14), "all_homes")
            for i in range(HOT_KEY_ROWS)
        ]
    )
