"""Parse and deduplicate economic series observations, which arrive as strings and recur in later fetches."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from metropanel.functions.parsing import strict_date, strict_number
from metropanel.operators.merge import get_latest_per_key

# The service's series IDs for the weekly 30-year mortgage rate and the monthly national home price index,
# and the earliest date to retain.
RATE_SERIES = "MORTGAGE30US"
INDEX_SERIES = "CSUSHPISA"
HISTORY_START = dt.date(2000, 1, 1)


def filter_macro_series(df: DataFrame) -> DataFrame:
    """Filter observations or responses to the two series in the macro table."""
    return df.where(col("series_id").isin(RATE_SERIES, INDEX_SERIES))


def parse_observations(
    raw_df: DataFrame, start_date: dt.date = HISTORY_START
) -> DataFrame:
    """Parse ``date`` and ``value``, keeping valid dates on or after ``start_date``. Malformed values become null."""
    # ISO dates sort lexicographically, and a string predicate can be pushed down to the file scan.
    recent_df = raw_df.where(col("date") >= start_date.isoformat())
    parsed_df = recent_df.withColumns(
        {"date": strict_date(col("date")), "value": strict_number(col("value"))}
    )
    return parsed_df.where(col("date").isNotNull())


def find_malformed_dates(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows whose date cannot be parsed, with a quarantine ``reason``."""
    return raw_df.where(strict_date(col("date")).isNull()).withColumn(
        "reason", lit("malformed_date")
    )


def get_latest_observations(raw_df: DataFrame) -> DataFrame:
    """Return the most recently fetched value per series and date, with a ``deliveries`` count.

    A later null overrides an earlier value. Ties within a fetch are broken by the highest value.
    """
    parsed_df = parse_observations(raw_df).select(
        "series_id", "date", "value", "fetched_at"
    )
    return get_latest_per_key(
        parsed_df,
        ["series_id", "date"],
        ["fetched_at", "value"],
        count("*").alias("deliveries"),
    )
