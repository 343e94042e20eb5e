"""Data quality checks for warehouse tables and pending updates."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    every,
    hll_sketch_estimate,
    hll_union_agg,
    last,
    last_day,
    lit,
    when,
)

from metropanel.functions.dates import month_number
from metropanel.functions.finance import relative_change
from metropanel.functions.metrics import distinct_sketch
from metropanel.jobs import home_values, population, rent, updates
from metropanel.operators.series import find_gaps, series_window
from metropanel.sources import responses
from metropanel.sources.feeds import OBSERVATIONS, RESPONSES, UPDATES
from metropanel.sources.observations import find_malformed_dates
from metropanel.sources.releases import get_rejected_regions, read_release_table
from metropanel.sources.tables import read_table, create_sandbox_warehouse
from metropanel.warehouse import ConstraintViolation
from metropanel.warehouse.schema import (
    FORECAST,
    HOME_VALUES,
    POPULATION,
    RENT,
    ROSTER,
    TableSpec,
)

log = logging.getLogger(__name__)


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that appending the raw updates would duplicate. Any violation rejects the append."""
    return _try_append_updates(spark, data_dir, updates.clashing_keys)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates with a null in a required column. Any violation rejects the append."""
    return _try_append_updates(spark, data_dir, updates.incomplete_updates)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metros referenced by updates but missing from ``dim_metro``. Any violation rejects the append."""
    return _try_append_updates(spark, data_dir, updates.unknown_metros)


def suspicious_updates(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Return anomalous updates that pass all constraints and would be merged.

    ``concern`` is the first matching rule: ``mid_month`` (the date is not a month end), ``new_series``
    (the metro has no rows of that exact home type), ``not_positive``, or ``jump`` (the relative change from
    ``stored_value``, the series' latest positive value as of that date, exceeds ``tolerance`` in magnitude).
    """
    read = partial(read_table, spark, data_dir)
    value = col("zhvi_value")
    stored = read(HOME_VALUES.name).select(
        *HOME_VALUES.key, when(value > 0, value).alias("stored_value")
    )
    latest_updates = updates.get_latest_valid_updates(
        read(UPDATES.name), read(ROSTER.name)
    )
    # Updates are deduplicated before the union with stored rows, so a series has at most two rows per date.
    running_window = series_window(["metro_id", "home_type"])
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    timeline = latest_updates.unionByName(stored, allowMissingColumns=True).select(
        "update_id",
        *HOME_VALUES.columns,
        last("stored_value", ignorenulls=True)
        .over(running_window)
        .alias("stored_value"),
        every(col("update_id").isNotNull()).over(unbounded_window).alias("is_new"),
    )
    concern = (
        when(col("date") != last_day("date"), "mid_month")
        .when(col("is_new"), "new_series")
        .when(value <= 0, "not_positive")
        .when(F.abs(relative_change(value, "stored_value")) > tolerance, "jump")
    )
    return (
        timeline.withColumn("concern", concern)
        .dropna(subset=["update_id", "concern"])
        .drop("is_new")
    )


def rejections_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct rows a load would quarantine, by source and reason, without loading any data."""
    read = partial(read_table, spark, data_dir)
    areas = population.link_areas(read(population.SOURCE), read(ROSTER.name))
    rejected = {
        home_values.SOURCE: get_rejected_regions(
            read_release_table(spark, data_dir, home_values.SOURCE)
        ),
        rent.SOURCE: get_rejected_regions(
            read_release_table(spark, data_dir, rent.SOURCE)
        ),
        population.SOURCE: population.clashing_only(areas),
        RESPONSES.name: responses.get_rejected_responses(
            responses.parse_responses(read(RESPONSES.name))
        ),
        OBSERVATIONS.name: find_malformed_dates(read(OBSERVATIONS.name)),
        UPDATES.name: updates.get_rejected_updates(
            read(UPDATES.name), read(ROSTER.name)
        ),
    }
    reason_dfs = (
        df.distinct().select(lit(source).alias("source"), "reason")
        for source, df in rejected.items()
    )
    return (
        reduce(DataFrame.union, reason_dfs)
        .groupBy("source", "reason")
        .agg(count("*").alias("row_count"))
    )


def warehouse_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact table row counts, latest non-null periods and home value staleness per metro in ``dim_metro``."""

    def compute_coverage(spec: TableSpec, prefix: str, period_col: str) -> DataFrame:
        last_period = F.max(when(col(spec.measure).isNotNull(), col(period_col)))
        by_metro = read_table(spark, data_dir, spec.name).groupBy("metro_id")
        return by_metro.agg(
            count("*").alias(f"{prefix}_rows"),
            last_period.alias(f"last_{prefix}_{period_col}"),
        )

    max_date = (
        read_table(spark, data_dir, HOME_VALUES.name)
        .where(col("zhvi_value").isNotNull())
        .agg(F.max("date"))
    )
    count_cols = ["value_rows", "rent_rows", "population_rows", "forecast_rows"]
    return (
        read_table(spark, data_dir, ROSTER.name)
        .join(compute_coverage(HOME_VALUES, "value", "date"), "metro_id", "left")
        .join(compute_coverage(RENT, "rent", "date"), "metro_id", "left")
        .join(compute_coverage(POPULATION, "population", "year"), "metro_id", "left")
        .join(
            compute_coverage(FORECAST, "forecast", "forecast_date"), "metro_id", "left"
        )
        .fillna(0, count_cols)
        .select(
            "metro_id",
            *count_cols,
            "last_value_date",
            "last_rent_date",
            "last_population_year",
        )
        .withColumn(
            "months_behind",
            month_number(max_date.scalar()) - month_number("last_value_date"),
        )
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each home value series, where a lag of n rows spans more than n months."""
    return find_gaps(
        read_table(spark, data_dir, HOME_VALUES.name),
        ["metro_id", "home_type"],
        "zhvi_value",
    )


def approx_update_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of updated home value keys, by received date."""
    complete_updates = read_table(spark, data_dir, UPDATES.name).dropna(
        subset=HOME_VALUES.key
    )
    daily_sketches = complete_updates.groupBy(
        col("received_at").cast("date").alias("received_date")
    ).agg(
        count("*").alias("row_count"), distinct_sketch(*HOME_VALUES.key).alias("cells")
    )
    # The unpartitioned window runs over one small HLL sketch per day, not over individual updates.
    cumulative_sketch = hll_union_agg("cells").over(Window.orderBy("received_date"))
    return daily_sketches.select(
        "received_date",
        "row_count",
        hll_sketch_estimate("cells").alias("approx_cells"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_cells_to_date"),
    )


def _try_append_updates(
    spark: SparkSession, data_dir: str, audit: updates.Audit
) -> DataFrame:
    warehouse = create_sandbox_warehouse(spark, data_dir, [ROSTER, HOME_VALUES])
    incoming = read_table(spark, data_dir, UPDATES.name)
    try:
        return updates.audit_and_append(warehouse, incoming, audit)
    except ConstraintViolation as exc:
        log.warning(
            "%s has no findings, but another constraint does: %s", audit.__name__, exc
        )
        return audit(warehouse, incoming)
