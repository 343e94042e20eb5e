"""Helpers for building small test DataFrames and files. All place names, values and malformed strings are synthetic."""

import calendar
import csv
import datetime as dt
import json
import math
import random
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

METROS = [
    (1, "Alder, AA", None, "AA"),
    (2, "Dunmore, CC", "99999", "CC"),
    (5, "Peñasco, EE", "00005", None),
]
RELEASE_HEADER = ["RegionID", "SizeRank", "RegionName", "RegionType", "StateName"]


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def day(iso_date: str) -> dt.date:
    return dt.date.fromisoformat(iso_date)


def hour(offset: float) -> dt.datetime:
    """Return the timestamp ``offset`` hours after 2025-03-01 00:00."""
    return dt.datetime(2025, 3, 1) + dt.timedelta(hours=offset)


def month(offset: int) -> dt.date:
    """Return the month-end date ``offset`` months after January 2024."""
    year, month_index = divmod(2024 * 12 + offset, 12)
    return dt.date(year, month_index + 1, calendar.monthrange(year, month_index + 1)[1])


def arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    return SparkSession.active().createDataFrame(arrow_table(ddl, rows), ddl)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the DataFrame's largest partition."""
    tagged_df = df.select(spark_partition_id().alias("task"), struct("*"))
    partition_ids = tagged_df.toArrow()["task"].to_pylist()
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def write_csv(
    path: Path, header: Sequence, rows: Iterable[Sequence], encoding: str = "utf-8"
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])
    return str(path)


def write_release(path: Path, regions: Sequence[tuple], first_month: int = 0) -> str:
    """Write a wide-format release CSV from ``(id, rank, name, values)`` tuples, using the name's suffix as the state."""
    months = [month(first_month + offset) for offset in range(len(regions[0][3]))]
    rows = [
        (region_id, rank, name, "msa", name and name[-2:], *values)
        for region_id, rank, name, values in regions
    ]
    return write_csv(path, [*RELEASE_HEADER, *months], rows)


def response_body(*observations: tuple) -> str:
    return json.dumps(
        {
            "units": "lin",
            "observations": [
                {"date": date, "value": value} for date, value in observations
            ],
        }
    )


def make_price_series(seed: int, n_months: int) -> list[float]:
    """Generate monthly prices with autocorrelated, seasonal returns, starting in January."""
    rng = random.Random(seed)
    price = 200_000.0
    monthly_return = 0.0
    prices = []
    for offset in range(n_months):
        monthly_return = (
            0.85 * monthly_return
            + 0.001 * math.sin(offset * math.pi / 6)
            + rng.gauss(0.0004, 0.001)
        )
        price *= 1 + monthly_return
        prices.append(round(price, 2))
    return prices


def retry_until_done(job: Callable):
    """Retry a job after each simulated crash and return its result."""
    for _ in range(20):
        try:
            return job()
        except Stopped:
            continue
        except StreamingQueryException as exc:
            if Stopped.__name__ not in str(exc):
                raise
    raise AssertionError("The job never got through.")
