"""A complete set of small synthetic input files, with deliberate data quality issues, for end-to-end job tests."""

import json
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq

from metropanel.sources.feeds import OBSERVATIONS
from metropanel.sources.observations import INDEX_SERIES, RATE_SERIES
from metropanel.sources.population import COUNTY, METRO_AREA
from tests.builders import (
    arrow_table,
    hour,
    make_price_series,
    response_body,
    write_csv,
    write_release,
)

MONTHS = 30


class Delivery(NamedTuple):
    home_values: str
    rent: str
    population: str
    responses: str
    observations: str


def write_delivery(data_dir: Path, n_months: int = MONTHS) -> Delivery:
    """Write the five input files. Home values cover ``n_months`` months and rents cover the last two."""
    regions = [
        (900, 0, "Whole Country"),
        (903, 5, "Peñasco, EE"),
        (901, 1, "Alder, AA"),
        (901, 1, "Alder, AA"),
        (904, 5, "Fair-Haven, FF"),
        (902, 3, "Dunmore, CC"),
        (905, None, "Unranked, FF"),
        (906, 2, "Twin, GG"),
        (907, 9, "Twin, GG"),
    ]
    rents = [
        (903, 1, "Peñasco, EE", [700, None]),
        (901, None, "Alder, AA", [900, 910]),
        (9, 2, None, [1, 1]),
    ]
    areas = [
        ("01001", "Alder-Birch-Cedar, AA-BB", METRO_AREA, 9000, 9100, 40),
        ("01001", "Alder, AA", COUNTY, 4000, 4050, 10),
        ("10002", "Dunmore/Elm County, CC-DD", METRO_AREA, 5000, 5020, 1),
        ("10009", "Dunmore, CC", METRO_AREA, 50, 52, 1),
        (None, "Peñasco, EE", METRO_AREA, 2000, None, -3),
    ]
    weekly_rates = [
        ("2024-01-04", "6.0"),
        ("2024-01-11", "."),
        ("2024-01-18", "7.0"),
        ("2024-03-07", "5.0"),
        ("soon", "1"),
    ]
    monthly_index = [
        ("2024-01-01", "310"),
        ("2024-02-01", "311"),
        ("2024-03-01", "."),
        ("2024-04-01", "313"),
    ]
    bodies = [
        (RATE_SERIES, response_body(*weekly_rates)),
        (INDEX_SERIES, response_body(*monthly_index)),
        (RATE_SERIES, "{"),
    ]
    raw_observations = [
        (RATE_SERIES, "2024-03-07", "5.5"),
        (RATE_SERIES, "2024-04-04", "4.0"),
    ]
    raw_observations += [(INDEX_SERIES, date, value) for date, value in monthly_index]

    header = [
        "CBSA",
        "NAME",
        "LSAD",
        "POPESTIMATE2020",
        "POPESTIMATE2021",
        "NETMIG2020",
    ]
    delivery = Delivery(
        write_release(
            data_dir / "values.csv",
            [(*region, make_price_series(region[0], n_months)) for region in regions],
        ),
        write_release(data_dir / "rents.csv", rents, first_month=n_months - 2),
        write_csv(data_dir / "population.csv", header, areas, "latin-1"),
        str(data_dir / "responses.json"),
        str(data_dir / "observations.parquet"),
    )
    json_lines = (
        json.dumps(
            {
                "response_id": i,
                "series_id": series_id,
                "fetched_at": hour(i).isoformat(),
                "body": body,
            }
        )
        for i, (series_id, body) in enumerate(bodies)
    )
    Path(delivery.responses).write_text("\n".join(json_lines))
    observations = [
        (series_id, hour(0), date, value) for series_id, date, value in raw_observations
    ]
    pq.write_table(arrow_table(OBSERVATIONS.ddl, observations), delivery.observations)
    return delivery
