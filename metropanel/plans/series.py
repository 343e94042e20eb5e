"""Queries over the economic series: their responses, observations, revisions and monthly means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    count,
    count_if,
    hll_sketch_estimate,
    lit,
)

from metropanel.functions.metrics import distinct_sketch
from metropanel.functions.parsing import strict_date, strict_number
from metropanel.jobs.series import (
    store_latest_observations,
    store_response_observations,
)
from metropanel.operators.resample import align_with, monthly_means, with_empty_months
from metropanel.operators.temporal import as_of_join_max, build_scd2_history
from metropanel.sources.observations import (
    RATE_SERIES,
    get_latest_observations,
    parse_observations,
)
from metropanel.sources.responses import parse_responses
from metropanel.sources.tables import read_table, create_sandbox_warehouse

MISSING_MARKER = "."


def scan_json_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid responses into typed observation rows and quarantine the other responses."""
    responses_df = read_table(spark, data_dir, "series_responses")
    stored_df = store_response_observations(
        create_sandbox_warehouse(spark, data_dir), responses_df
    )
    return stored_df.select(
        "response_id", "ordinal", "series_id", "fetched_at", "date", "value"
    )


def check_series_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable dates and values per response, with a status that flags responses that would load no rows."""
    parsed_df = parse_responses(read_table(spark, data_dir, "series_responses"))
    arrays = {
        "observations": F.col("observations"),
        "bad_dates": F.filter(
            "observations.date", lambda text: strict_date(text).isNull()
        ),
        "missing_values": F.filter(
            "observations.value", lambda text: strict_number(text).isNull()
        ),
    }
    count_cols = (
        coalesce(array_size(col), lit(0)).cast("bigint").alias(name)
        for name, col in arrays.items()
    )
    return parsed_df.select(
        "response_id", "series_id", "status", *count_cols
    ).distinct()


def latest_series_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the most recently fetched value per series and date, and return the resulting table."""
    raw_df = read_table(spark, data_dir, "series_observations")
    return store_latest_observations(create_sandbox_warehouse(spark, data_dir), raw_df)


def resample_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to month-end means, filling gaps with a null value and 0 observations."""
    latest_df = get_latest_observations(
        read_table(spark, data_dir, "series_observations")
    )
    # Each series now has at most one row per day, so one shuffle by series covers both aggregation and gap filling.
    return with_empty_months(monthly_means(latest_df.repartition("series_id")))


def align_series_with_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the monthly mean mortgage rate to the other series' monthly means, within the rate's date range."""
    means_df = monthly_means(
        get_latest_observations(read_table(spark, data_dir, "series_observations"))
    )
    return align_with(means_df, RATE_SERIES, "mortgage_rate_30y")


def series_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each observation, with validity intervals based on fetch time."""
    parsed_df = parse_observations(read_table(spark, data_dir, "series_observations"))
    return build_scd2_history(parsed_df, ["series_id", "date"], "fetched_at", "value")


def rate_known_at_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each home value update to the latest mortgage rate fetched by its publication time.

    Joining on the observation's date instead would leak later publications and revisions into a model.
    """
    raw_df = read_table(spark, data_dir, "series_observations").where(
        F.col("series_id") == RATE_SERIES
    )
    rates_df = (
        parse_observations(raw_df)
        .dropna(subset="value")
        .select(
            F.col("date").alias("rate_date"),
            F.col("fetched_at").alias("rate_fetched_at"),
            F.col("value").alias("mortgage_rate_30y"),
        )
    )
    updates_df = read_table(spark, data_dir, "home_value_updates").select(
        "update_id", "metro_id", "published_at"
    )
    return as_of_join_max(
        updates_df.distinct(), "published_at", rates_df, "rate_fetched_at"
    )


def approx_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw series in one pass. Distinct date and fetch counts are approximate; other metrics are exact."""
    return (
        read_table(spark, data_dir, "series_observations")
        .groupBy("series_id")
        .agg(
            count("*").alias("row_count"),
            count_if(F.col("value") == MISSING_MARKER).alias("missing_markers"),
            F.max("fetched_at").alias("last_fetched_at"),
            hll_sketch_estimate(distinct_sketch("date")).alias("approx_dates"),
            hll_sketch_estimate(distinct_sketch("fetched_at")).alias("approx_fetches"),
        )
    )
