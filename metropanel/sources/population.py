"""Read the yearly population release: one row per area, division or county, and one column per measure and year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from metropanel.operators.reshape import YearlyMeasure, unpivot_years, find_year_columns
from metropanel.sources.csv_files import read_csv

ENCODING = "ISO-8859-1"
AREA_COLUMNS = ("cbsa", "mdiv", "stcou", "name", "lsad")

# The lsad values that identify a metropolitan area and a county.
METRO_AREA = "Metropolitan Statistical Area"
COUNTY = "County or equivalent"

POPULATION_MEASURE = YearlyMeasure("popestimate", "population", "bigint")
MIGRATION_MEASURE = YearlyMeasure("netmig", "net_migration", "int")
MEASURES = (POPULATION_MEASURE, MIGRATION_MEASURE)


def read_population(spark: SparkSession, path: str) -> DataFrame:
    """Read the release from Latin-1 CSV files and lowercase the column names.

    Only the loaded measures are parsed as numbers. Codes remain strings to preserve leading zeros.
    """
    wide_df = read_csv(spark, path, ENCODING, _column_types)
    return wide_df.toDF(*(name.lower() for name in wide_df.columns))


def filter_metro_areas(release_df: DataFrame) -> DataFrame:
    """Filter to metropolitan area rows, excluding the division and county rows that share their CBSA code."""
    return release_df.where(col("lsad") == METRO_AREA)


def unpivot_yearly_measures(
    release_df: DataFrame, id_columns: Sequence[str] = AREA_COLUMNS
) -> DataFrame:
    """Unpivot to one row per input row and year, with ``population`` and ``net_migration``."""
    return unpivot_years(release_df, id_columns, MEASURES)


def select_load_columns(release_df: DataFrame) -> DataFrame:
    """Select the area columns and loaded measures, dropping unused measures such as births and deaths."""
    return release_df.select(*AREA_COLUMNS, *_measure_types(release_df.columns))


def _measure_types(columns: Sequence[str]) -> dict[str, str]:
    return {
        name: measure.data_type
        for measure in MEASURES
        for name in find_year_columns(columns, measure.prefix).values()
    }


def _column_types(header: Sequence[str]) -> list[str]:
    names = [name.lower() for name in header]
    numeric_types = _measure_types(names)
    return [numeric_types.get(name, "string") for name in names]
