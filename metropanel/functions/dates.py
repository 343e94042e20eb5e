"""Date arithmetic, independent of the session time zone. Months are identified by their last day."""

from pyspark.sql import Column
from pyspark.sql.functions import add_months, col, date_add, last_day, lit, month, year


def next_month_end(day: Column | str) -> Column:
    """Return the first month end strictly after ``day``. A mid-month date maps to the end of the same month."""
    return last_day(date_add(day, 1))


def shift_month_end(day: Column | str, months: Column | int) -> Column:
    """Add ``months`` to ``day`` and return the last day of the resulting month."""
    return last_day(add_months(day, months))


def month_number(day: Column | str) -> Column:
    """Return a sequential month index in which consecutive calendar months differ by one."""
    return year(day) * 12 + month(day)


def epoch_seconds(timestamp_column: str) -> Column:
    """Convert a ``timestamp_ntz`` column to seconds since the Unix epoch, with microsecond precision."""
    return (col(timestamp_column) - lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(18,6)"
    )
