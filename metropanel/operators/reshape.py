"""Unpivoting of wide tables with one column per period into long format."""

import datetime as dt
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, col, expr, inline, lit, struct

# Month columns are named like 2024-01-31 in CSV files and m_2024_01_31 in Parquet.
MONTH_HEADER_PATTERNS = (r"(\d{4})-(\d\d)-(\d\d)", r"m_(\d{4})_(\d\d)_(\d\d)")


class YearlyMeasure(NamedTuple):
    """A measure stored as one column per year, named ``prefix`` followed by the year."""

    prefix: str
    name: str
    data_type: str


def parse_header_date(header: str) -> dt.date:
    """Parse the date from a month column name. Raises ``ValueError`` for any other name."""
    for pattern in MONTH_HEADER_PATTERNS:
        if match := re.fullmatch(pattern, header, re.ASCII):
            try:
                return dt.date(*map(int, match.groups()))
            except ValueError:
                break
    raise ValueError(f"The month header {header!r} is not a date.")


def pack_months(wide_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Pack all columns except ``id_columns`` into two arrays sorted by date: ``months`` and ``cells``.

    The output schema does not depend on the number of months, so downstream plans stay small. Rows can be
    filtered and joined in this form, once per region instead of once per cell.
    """
    month_columns = sorted(
        (parse_header_date(name), name)
        for name in wide_df.columns
        if name not in id_columns
    )
    months_sql = ", ".join(f"DATE'{date}'" for date, _ in month_columns)
    cells_sql = ", ".join(f"`{name}`" for _, name in month_columns)
    return wide_df.select(
        *id_columns,
        expr(f"array({months_sql})").cast("array<date>").alias("months"),
        expr(f"array({cells_sql})").cast("array<double>").alias("cells"),
    )


def unpivot_months(
    packed_df: DataFrame, id_columns: Sequence[str], value: str
) -> DataFrame:
    """Explode each packed row by month into ``id_columns``, ``date`` and the cell as ``value``, preserving nulls."""
    return packed_df.select(
        *id_columns, inline(arrays_zip("months", "cells")).alias("date", value)
    )


def find_year_columns(columns: Sequence[str], prefix: str) -> Mapping[int, str]:
    """Map years to column names that consist of exactly ``prefix`` followed by digits."""
    matches = (
        re.fullmatch(rf"{re.escape(prefix)}(\d+)", name, re.ASCII) for name in columns
    )
    return {int(match[1]): match[0] for match in matches if match}


def unpivot_years(
    wide_df: DataFrame, id_columns: Sequence[str], measures: Sequence[YearlyMeasure]
) -> DataFrame:
    """Unpivot to one row per input row and year found in any measure. Measures with no column for a year are null."""
    year_columns = {
        measure: find_year_columns(wide_df.columns, measure.prefix)
        for measure in measures
    }

    def build_year_fields(year: int | None) -> list:
        measure_values = (
            (col(columns[year]) if year in columns else lit(None))
            .cast(measure.data_type)
            .alias(measure.name)
            for measure, columns in year_columns.items()
        )
        return [lit(year).cast("int").alias("year"), *measure_values]

    years = sorted(set().union(*year_columns.values()))
    if not years:
        return wide_df.select(*id_columns, *build_year_fields(None)).where(lit(False))
    return wide_df.select(
        *id_columns,
        inline(array(*(struct(*build_year_fields(year)) for year in years))),
    )
