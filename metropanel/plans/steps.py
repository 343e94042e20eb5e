"""Individual steps of the five load jobs, for tracing where a row was dropped or changed.

Each step calls the same functions as the jobs, on the full tables in a data directory.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, count, last_day, size

from metropanel.forecasting import DEFAULTS, LinearScorer
from metropanel.forecasting.evaluation import errors
from metropanel.forecasting.features import held_out
from metropanel.forecasting.model import predict
from metropanel.forecasting.recursion import forecast
from metropanel.functions.dates import next_month_end
from metropanel.functions.names import principal_place_name
from metropanel.functions.parsing import strict_date, strict_number
from metropanel.jobs import home_values, population, rent
from metropanel.jobs.forecast import forecast_facts
from metropanel.jobs.macro import macro_months
from metropanel.operators import series
from metropanel.operators.resample import monthly_means
from metropanel.plans.features import load_home_value_panel
from metropanel.sources import observations
from metropanel.sources.population import (
    AREA_COLUMNS,
    select_load_columns,
    filter_metro_areas,
    unpivot_yearly_measures,
)
from metropanel.sources.releases import (
    REGION_COLUMNS,
    get_accepted_regions,
    read_release_table,
)
from metropanel.sources.tables import read_table, create_sandbox_warehouse
from metropanel.warehouse.schema import (
    FORECAST,
    HOME_VALUES,
    MACRO,
    RENT,
    ROSTER,
    STAR_SCHEMA,
)
from metropanel.warehouse.summary import summarize

BENCHMARK_VERSION = "weighted_lags"


# Home values and rents


def ranked_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster candidates: accepted regions with a size rank, excluding the national aggregate."""
    return home_values.get_ranked_regions(
        _read_accepted_regions(spark, data_dir, home_values.SOURCE)
    ).select(*REGION_COLUMNS)


def largest_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 regions that an initial load would select, numbered in size order."""
    return home_values.get_largest_regions(ranked_regions(spark, data_dir))


def initial_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 largest regions in the roster schema, as an initial load would store them."""
    return home_values.build_roster(largest_regions(spark, data_dir))


def metro_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ranked region's source ID to the metro ID it would get with no roster size limit."""
    numbered_df = home_values.get_largest_regions(ranked_regions(spark, data_dir), None)
    return numbered_df.select(
        col("place").alias("metro_id"), "region_id", "size_rank", "region_name"
    )


def released_region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct region name and state pairs in the home value release, before validation."""
    return (
        read_release_table(spark, data_dir, home_values.SOURCE)
        .select("region_name", "state_name")
        .distinct()
    )


def released_home_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home value release's fact rows for metros on the stored roster, tagged with their home type."""
    return home_values.home_value_facts(
        _read_accepted_regions(spark, data_dir, home_values.SOURCE),
        _read_roster(spark, data_dir),
    )


def rent_regions_on_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rent release's accepted regions whose name is on the roster, regardless of rank."""
    regions_df = _read_accepted_regions(spark, data_dir, rent.SOURCE)
    return regions_df.join(
        _read_roster(spark, data_dir), "region_name", "left_semi"
    ).select(*REGION_COLUMNS)


def released_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rent release's fact rows, with metro IDs looked up in the roster by region name."""
    return rent.rent_facts(
        _read_accepted_regions(spark, data_dir, rent.SOURCE),
        _read_roster(spark, data_dir),
    )


def rents_with_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sandbox rent table after appending release rows with new keys, leaving existing rows unchanged."""
    warehouse = create_sandbox_warehouse(spark, data_dir, [ROSTER, RENT])
    warehouse.append(
        RENT,
        released_rents(spark, data_dir).join(
            warehouse.read(RENT), list(RENT.key), "left_anti"
        ),
    )
    return warehouse.read(RENT)


# Population


def loaded_population_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the population release columns that the load reads, for any number of years."""
    return select_load_columns(read_table(spark, data_dir, population.SOURCE))


def metropolitan_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release's distinct metropolitan area rows, excluding counties, divisions and smaller areas."""
    return (
        filter_metro_areas(read_table(spark, data_dir, population.SOURCE))
        .distinct()
        .select(*AREA_COLUMNS)
    )


def derived_metro_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct name in the population release with the short name used as its join key."""
    names_df = read_table(spark, data_dir, population.SOURCE).select("name").distinct()
    return names_df.withColumn("derived_name", principal_place_name("name"))


def matched_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load's metro-to-area crosswalk, limited to metros that match exactly one area."""
    return _read_matched_areas(spark, data_dir).select(
        "metro_id", "derived_name", "cbsa", "name"
    )


def matched_yearly_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the matched areas' population and migration to one row per metro and year."""
    return unpivot_yearly_measures(_read_matched_areas(spark, data_dir), ["metro_id"])


def area_code_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each metro's stored CBSA code with the code it would have after a backfill."""
    roster_df = _read_roster(spark, data_dir).withColumn(
        "stored_code", col("census_cbsa_code")
    )
    updated_df = population.with_area_codes(
        roster_df, _read_matched_areas(spark, data_dir)
    )
    is_changed = ~col("stored_code").eqNullSafe(col("census_cbsa_code"))
    return updated_df.select(
        "metro_id", "stored_code", "census_cbsa_code", is_changed.alias("changed")
    )


# National series


def parsed_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date string with its row count and parsed date."""
    return _count_raw_values(spark, data_dir, "date").withColumn(
        "date", strict_date(col("text"))
    )


def parsed_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw value string with its row count and parsed number."""
    return _count_raw_values(spark, data_dir, "value").withColumn(
        "value", strict_number(col("text"))
    )


def mortgage_rate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fetched mortgage rate observations within the retained history as typed rows."""
    return observations.parse_observations(
        _read_raw_observations(spark, data_dir, observations.RATE_SERIES)
    )


def index_by_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each national index observation with its month-end date."""
    latest_df = observations.get_latest_observations(
        _read_raw_observations(spark, data_dir, observations.INDEX_SERIES)
    )
    return latest_df.select(
        col("date").alias("observed_on"), last_day("date").alias("date"), "value"
    )


def monthly_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the mortgage rate and price index by month to produce the input rows for a macro table refresh."""
    raw_df = _read_raw_observations(
        spark, data_dir, observations.RATE_SERIES, observations.INDEX_SERIES
    )
    return macro_months(monthly_means(observations.get_latest_observations(raw_df)))


# Stored tables


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored table's row count, which determines whether an initial load writes or skips it."""
    tables = {spec: read_table(spark, data_dir, spec.name) for spec in STAR_SCHEMA}
    return summarize(tables).select("table_name", "row_count")


def table_last_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month in each monthly table."""
    tables = {
        spec: read_table(spark, data_dir, spec.name)
        for spec in (HOME_VALUES, RENT, MACRO, FORECAST)
    }
    return summarize(tables).select("table_name", "last_date")


# Forecast


def model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows and columns used as model input."""
    return load_home_value_panel(spark, data_dir).rows


def ordered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the model input by metro and date, adding the row number within each series as ``place``."""
    row_number = F.row_number().over(series.series_window(["metro_id"]))
    return (
        model_history(spark, data_dir)
        .withColumn("place", row_number)
        .orderBy("metro_id", "date")
    )


def non_null_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input rows with a non-null monthly change."""
    return load_home_value_panel(spark, data_dir).changes()


def lagged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lag features to each change, keeping the early rows that the model excludes for incomplete lags."""
    return series.with_lags(
        non_null_changes(spark, data_dir), ["metro_id"], DEFAULTS.lags
    )


def recent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metro's most recent changes, which seed its forecast."""
    return series.tail(non_null_changes(spark, data_dir), ["metro_id"], DEFAULTS.memory)


def training_stats_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the model's month feature with the feature row count and mean change per calendar month."""
    df = load_home_value_panel(spark, data_dir).features()
    return df.groupBy("month").agg(
        count("*").alias("feature_rows"), avg("pct_change").alias("mean_change")
    )


def cutoffs_by_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metro's last feature date and the holdout cutoff one year earlier.

    The latest cutoff defines the train/test split for all metros.
    """
    df = (
        load_home_value_panel(spark, data_dir)
        .features()
        .groupBy("metro_id")
        .agg(F.max("date").alias("last_date"))
    )
    return df.withColumn("cutoff", add_months("last_date", -DEFAULTS.holdout_months))


def first_forecast_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count metros by first forecast month. Any month before the latest indicates stale series."""
    state_df = (
        load_home_value_panel(spark, data_dir)
        .state()
        .where(size("changes") == DEFAULTS.memory)
    )
    return state_df.groupBy(next_month_end("last_date").alias("forecast_date")).agg(
        count("*").alias("metros")
    )


def benchmark_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted-lag benchmark's mean absolute error (MAE) on the full holdout set."""
    return _compute_holdout_error(spark, data_dir, "mae")


def benchmark_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted-lag benchmark's mean absolute percentage error on the full holdout set, as a fraction."""
    return _compute_holdout_error(spark, data_dir, "mape")


def zero_baseline_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MAE of predicting zero change on the full holdout set."""
    return _compute_holdout_error(spark, data_dir, "zero_mae")


def naive_baseline_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MAE of repeating the previous month's change on the full holdout set."""
    return _compute_holdout_error(spark, data_dir, "naive_mae")


def benchmark_forecast_rows(
    spark: SparkSession, data_dir: str, created_at: dt.datetime | None = None
) -> DataFrame:
    """Return the weighted-lag forecast as forecast table rows that share one creation timestamp."""
    return forecast_facts(
        forecast(load_home_value_panel(spark, data_dir), LinearScorer()),
        BENCHMARK_VERSION,
        created_at,
    )


def _read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ROSTER.name)


def _read_accepted_regions(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return get_accepted_regions(read_release_table(spark, data_dir, table_name))


def _read_matched_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    release_df = read_table(spark, data_dir, population.SOURCE)
    return population.matched_only(
        population.link_areas(release_df, _read_roster(spark, data_dir))
    )


def _read_raw_observations(
    spark: SparkSession, data_dir: str, *series_ids: str
) -> DataFrame:
    return read_table(spark, data_dir, "series_observations").where(
        col("series_id").isin(*series_ids)
    )


def _count_raw_values(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    raw_df = read_table(spark, data_dir, "series_observations")
    return raw_df.groupBy(col(column).alias("text")).agg(count("*").alias("row_count"))


def _compute_holdout_error(
    spark: SparkSession, data_dir: str, metric: str
) -> DataFrame:
    test_df = held_out(load_home_value_panel(spark, data_dir).features())
    return predict(LinearScorer(), test_df).agg(*errors("test_rows", metric))
