"""Housing market reports built from the observed data in the star schema's fact tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    grouping,
    inline,
    lead,
    lit,
    month,
    percentile_approx,
    struct,
    when,
)

from metropanel.forecasting import DEFAULTS
from metropanel.functions.dates import shift_month_end
from metropanel.functions.finance import mortgage_payment, relative_change
from metropanel.functions.metrics import QUANTILE_ACCURACY, correlation, slope
from metropanel.operators import series
from metropanel.operators.joins import collect_period_map, null_safe_join
from metropanel.operators.ordering import exact_medians, with_ranks
from metropanel.scratch import materialize
from metropanel.sources.tables import read_table, create_sandbox_warehouse
from metropanel.warehouse.schema import ALL_HOMES, all_homes

METRO_KEY = ("metro_id",)
SEGMENT_KEY = ("metro_id", "home_type")


def metro_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalized reporting table of all-homes values with metro, rent, population and macro columns."""
    rent_by_date = collect_period_map(
        read_table(spark, data_dir, "fact_rent"), "metro_id", "date", "rents"
    )
    population_by_year = collect_period_map(
        read_table(spark, data_dir, "fact_population"), "metro_id", "year", "years"
    )
    panel = (
        all_homes(_read_home_values(spark, data_dir))
        .join(read_table(spark, data_dir, "dim_metro"), "metro_id", "left")
        .join(rent_by_date, "metro_id", "left")
        .withColumn("rent", col("rents")[col("date")])
        .join(population_by_year, "metro_id", "left")
        .withColumn("year", col("years")[F.year("date")])
        .join(
            _broadcast_macro(read_table(spark, data_dir, "fact_macro")), "date", "left"
        )
        .select(
            "metro_id",
            "date",
            "region_name",
            "state",
            "zhvi_value",
            "rent.zori_value",
            "year.population",
            "year.net_migration",
            "mortgage_rate_30y",
            "home_price_index",
        )
    )
    return (
        create_sandbox_warehouse(spark, data_dir)
        .table("metro_month_panel")
        .replace(panel)
    )


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home value with its relative change from the previous row of the same metro and home type."""
    values = _read_home_values(spark, data_dir).select(
        *SEGMENT_KEY, "date", "zhvi_value"
    )
    return series.with_pct_change(values, SEGMENT_KEY, "zhvi_value")


def compound_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a base-100 growth index per series, so markets at different price levels are comparable."""
    return series.growth_index(
        _read_home_values(spark, data_dir), SEGMENT_KEY, "zhvi_value"
    )


def price_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown and its recovery date for each series."""
    return series.compute_max_drawdowns(
        _read_home_values(spark, data_dir), SEGMENT_KEY, "zhvi_value"
    )


def home_type_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean premium over the all-homes value, as a fraction, per metro, home type and year."""
    is_all_homes = col("home_type") == ALL_HOMES
    value = col("zhvi_value")
    values = _read_positive_values(spark, data_dir)
    market_values = all_homes(values).withColumnRenamed("zhvi_value", "market_value")
    return (
        values.where(~is_all_homes)
        .join(market_values, ["metro_id", "date"])
        .groupBy(*SEGMENT_KEY, F.year("date").alias("year"))
        .agg(
            count("*").alias("months"),
            avg(relative_change(value, "market_value")).alias("premium"),
        )
    )


def rent_versus_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rent with the home price and a 30-year mortgage payment (no down payment), per metro and month."""
    value = col("zhvi_value")
    rent = col("zori_value")
    payment = mortgage_payment(value, col("mortgage_rate_30y"))
    return (
        all_homes(_read_positive_values(spark, data_dir))
        .join(
            read_table(spark, data_dir, "fact_rent").where(rent > 0),
            ["metro_id", "date"],
        )
        .join(
            _broadcast_macro(read_table(spark, data_dir, "fact_macro")), "date", "left"
        )
        .select(
            "metro_id",
            "date",
            (value / (12 * rent)).alias("price_to_rent"),
            payment.alias("monthly_payment"),
            (payment / rent).alias("payment_to_rent"),
        )
    )


def yearly_growth_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank metros by year-over-year growth for each month, nationally and within their state."""
    growth = _compute_calendar_changes(
        all_homes(_read_positive_values(spark, data_dir)), METRO_KEY, 12, "growth"
    )
    with_state = growth.join(
        _read_metro_states(spark, data_dir), "metro_id", "left"
    ).select("metro_id", "date", "state", "growth")
    return with_ranks(
        materialize(with_state),
        "growth",
        {"national_rank": ["date"], "state_rank": ["date", "state"]},
    )


def state_weighted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average home values by state and nationally, weighting each metro by its latest population as of that year."""
    populations = read_table(spark, data_dir, "fact_population").where(
        col("population") > 0
    )
    weights = populations.join(
        _read_metro_states(spark, data_dir), "metro_id", "left"
    ).select(
        col("metro_id").alias("weighed_metro"),
        "state",
        "population",
        col("year").alias("from_year"),
        lead("year")
        .over(Window.partitionBy("metro_id").orderBy("year"))
        .alias("next_year"),
    )
    # A metro's effective ranges do not overlap, so each value joins to at most one weight.
    year = F.year("date")
    is_effective = (col("from_year") <= year) & (
        col("next_year").isNull() | (year < col("next_year"))
    )
    state_totals = (
        _read_positive_values(spark, data_dir)
        .join(weights, (col("metro_id") == col("weighed_metro")) & is_effective)
        .groupBy("state", "home_type", "date")
        .agg(
            count("*").alias("metros"),
            F.sum("population").alias("population"),
            F.sum(col("population") * col("zhvi_value")).alias("weighted_sum"),
        )
    )
    grouping_sets = [("state", "home_type", "date"), ("home_type", "date")]
    rolled_up = state_totals.groupingSets(
        grouping_sets, "state", "home_type", "date"
    ).agg(
        when(grouping("state") == 1, "nation").otherwise("state").alias("level"),
        F.sum("metros").alias("metros"),
        F.sum("population").alias("population"),
        (F.sum("weighted_sum") / F.sum("population")).alias("weighted_value"),
    )
    return rolled_up.select(
        "level", "state", "home_type", "date", "metros", "population", "weighted_value"
    )


def migration_lead_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each year's net migration rates with the following year's home value growth across metros."""
    year_end_values = all_homes(_read_positive_values(spark, data_dir)).where(
        month("date") == 12
    )
    growth = _compute_calendar_changes(
        year_end_values, METRO_KEY, 12, "growth"
    ).withColumn("year", F.year("date") - 1)
    populations = read_table(spark, data_dir, "fact_population").where(
        col("population") > 0
    )
    migration_rates = populations.dropna(subset="net_migration").withColumn(
        "inflow", col("net_migration") / col("population")
    )
    return (
        migration_rates.join(growth, ["metro_id", "year"])
        .groupBy("year")
        .agg(
            count("*").alias("metros"),
            correlation("inflow", "growth").alias("correlation"),
            slope("inflow", "growth").alias("slope"),
        )
    )


def national_index_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slope (beta) and correlation of each metro's monthly changes against national index changes."""
    index = read_table(spark, data_dir, "fact_macro").where(col("home_price_index") > 0)
    previous = index.select(
        shift_month_end("date", 1).alias("date"),
        col("home_price_index").alias("previous"),
    )
    index_changes = index.join(previous, "date").withColumn(
        "nation", relative_change("home_price_index", "previous")
    )
    return (
        _compute_calendar_changes(
            all_homes(_read_positive_values(spark, data_dir)), METRO_KEY, 1, "change"
        )
        .join(_broadcast_macro(index_changes), "date")
        .groupBy("metro_id")
        .agg(
            count("*").alias("months"),
            slope("nation", "change").alias("beta"),
            correlation("nation", "change").alias("correlation"),
        )
    )


def momentum_by_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of monthly changes per metro at each lag used by the model."""
    changes = series.get_non_null_changes(
        all_homes(_read_home_values(spark, data_dir)), METRO_KEY, "zhvi_value"
    )
    lag_structs = (
        struct(
            lit(lag).alias("lag_rows"),
            col(series.lag_column_name(lag)).alias("earlier"),
        )
        for lag in DEFAULTS.lags
    )
    return (
        series.with_lags(changes, METRO_KEY, DEFAULTS.lags)
        .select("metro_id", "pct_change", inline(array(*lag_structs)))
        .dropna(subset="earlier")
        .groupBy("metro_id", "lag_rows")
        .agg(
            count("*").alias("pairs"),
            correlation("earlier", "pct_change").alias("correlation"),
        )
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count increases and compute the mean and exact median change per state, home type and month of the year."""
    group_cols = ["state", "home_type", "month"]
    monthly = _compute_calendar_changes(
        _read_positive_values(spark, data_dir), SEGMENT_KEY, 1, "change"
    )
    with_state = monthly.join(
        _read_metro_states(spark, data_dir), "metro_id", "left"
    ).withColumn("month", month("date"))
    changes = materialize(with_state.select(*group_cols, "change"))
    stats = changes.groupBy(*group_cols).agg(
        count("*").alias("changes"),
        count_if(col("change") > 0).alias("rising"),
        avg("change").alias("mean_change"),
    )
    return null_safe_join(
        stats, exact_medians(changes, group_cols, "change", "median_change"), group_cols
    )


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of changes across metros, per home type and month."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = percentile_approx(
        "pct_change", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        series.get_non_null_changes(
            _read_home_values(spark, data_dir), SEGMENT_KEY, "zhvi_value"
        )
        .groupBy("home_type", "date")
        .agg(
            count("*").alias("changes"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles))
        )
    )


def _read_home_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_home_values")


def _read_positive_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_home_values(spark, data_dir).where(col("zhvi_value") > 0)


def _read_metro_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dim_metro").select("metro_id", "state")


def _broadcast_macro(macro_df: DataFrame) -> DataFrame:
    """Broadcast the macro table. It is keyed by month only, so it has twelve rows per year at any scale."""
    return broadcast(macro_df)


def _compute_calendar_changes(
    df: DataFrame, key_cols: tuple[str, ...], months: int, output_col: str
) -> DataFrame:
    """Add the relative change over exactly ``months`` months as ``output_col``, dropping rows where it is null."""
    previous_value = series.value_at_month_offset("zhvi_value", key_cols, -months)
    return df.withColumn(
        output_col, relative_change("zhvi_value", previous_value)
    ).dropna(subset=output_col)
