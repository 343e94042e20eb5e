"""Time series calculations on monthly panel data.

A panel has ``key`` columns, a month-end ``date`` that is unique within a key, and a ``value``. Each series
therefore has at most twelve rows per year regardless of panel size, so window partitions stay small.
All windows here partition by the key alone, so chaining them requires only one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    lit,
    product,
    row_number,
    struct,
    try_divide,
    when,
)

from metropanel.functions.dates import month_number, shift_month_end
from metropanel.functions.finance import relative_change


def series_window(key: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by ascending date."""
    return Window.partitionBy(*key).orderBy("date")


def lag_column_name(lag: int) -> str:
    """Return the name of the column holding the change from ``lag`` rows earlier."""
    return f"lag_{lag}"


def with_pct_change(panel: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Add ``pct_change``, the fractional change from the previous row in the series.

    Values are not imputed: the change is null if the current value is null or the previous value is null or zero.
    """
    return panel.withColumn(
        "pct_change", relative_change(value, F.lag(value).over(series_window(key)))
    )


def get_non_null_changes(panel: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Add ``pct_change`` and drop the rows where it is null."""
    return with_pct_change(panel, key, value).where(col("pct_change").isNotNull())


def with_lags(changes: DataFrame, key: Sequence[str], lags: Sequence[int]) -> DataFrame:
    """Add lagged changes as ``lag_n``. Lags are row-based, so across a gap they span more than n months."""
    window = series_window(key)
    return changes.withColumns(
        {lag_column_name(lag): F.lag("pct_change", lag).over(window) for lag in lags}
    )


def value_at_month_offset(value: str, key: Sequence[str], months: int) -> Column:
    """Return the series value exactly ``months`` calendar months later (earlier if negative), or null if missing."""
    return F.max(value).over(
        Window.partitionBy(*key)
        .orderBy(month_number("date"))
        .rangeBetween(months, months)
    )


def is_in_last_rows(key: Sequence[str], num_rows: int) -> Column:
    """Return whether a row is in the last ``num_rows`` of its series. ``lead`` reuses the other windows' sort order."""
    return lead("date", num_rows).over(series_window(key)).isNull()


def tail(panel: DataFrame, key: Sequence[str], num_rows: int) -> DataFrame:
    """Return the last ``num_rows`` rows of each series."""
    return (
        panel.withColumn("_recent", is_in_last_rows(key, num_rows))
        .where("_recent")
        .drop("_recent")
    )


def growth_index(
    panel: DataFrame, key: Sequence[str], value: str, base: float = 100.0
) -> DataFrame:
    """Multiply ``base`` by the cumulative product of each series' row-to-row growth factors, skipping null factors."""
    window = series_window(key)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factors = panel.withColumn("factor", try_divide(value, F.lag(value).over(window)))
    return factors.where(col("factor").isNotNull()).select(
        *key,
        "date",
        row_number().over(window).alias("steps"),
        (base * product("factor").over(cumulative_window)).alias("growth_index"),
    )


def find_gaps(panel: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Find each run of consecutive months with missing values between two non-null observations.

    ``absent_rows`` counts the months in the gap that have no row at all, as opposed to a row with a null value.
    """
    window = series_window(key)
    non_null = panel.withColumn("place", row_number().over(window)).where(
        col(value).isNotNull()
    )
    intervals = non_null.select(
        *key,
        "date",
        F.lag("date").over(window).alias("previous_date"),
        (col("place") - F.lag("place").over(window) - 1).alias("null_rows"),
    ).withColumn("months", month_number("date") - month_number("previous_date") - 1)
    return intervals.where(col("months") > 0).select(
        *key,
        shift_month_end("previous_date", 1).alias("gap_start"),
        shift_month_end("date", -1).alias("gap_end"),
        "months",
        (col("months") - col("null_rows")).alias("absent_rows"),
    )


def compute_max_drawdowns(
    panel: DataFrame, key: Sequence[str], value: str
) -> DataFrame:
    """Compute each series' maximum drawdown and its peak, trough and recovery dates, using only positive values.

    Tied peaks or troughs resolve to the earliest date. The dates are null for a series that never declines.
    """
    window = series_window(key)
    price, date = col(value), col("date")
    with_peak = panel.where(price > 0).withColumn(
        "peak",
        F.max(price).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    drawdown = struct((price / col("peak") - 1).alias("change"), "date", "peak")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_trough = with_peak.withColumn(
        "trough", F.min(when(price < col("peak"), drawdown)).over(full_window)
    )
    trough_date = col("trough.date")
    peak = col("trough.peak")
    return with_trough.groupBy(*key).agg(
        coalesce(-F.min("trough.change"), lit(0.0)).alias("max_drawdown"),
        F.min(when(price == peak, date)).alias("peak_date"),
        F.min(trough_date).alias("trough_date"),
        F.min(when((date > trough_date) & (price >= peak), date)).alias(
            "recovery_date"
        ),
    )
