"""Pre-load reports that profile source releases and reconcile them with the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from metropanel.jobs.intake import unpivot_roster_regions
from metropanel.jobs.population import link_areas, metros_without_area
from metropanel.operators import reshape
from metropanel.sources.population import COUNTY, METRO_AREA, POPULATION_MEASURE
from metropanel.sources.releases import (
    REGION_COLUMNS,
    get_accepted_regions,
    read_release_table,
)
from metropanel.sources.tables import read_table
from metropanel.warehouse.schema import all_homes


def unpivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the home value and rent releases into one long staging table, keeping nulls and duplicates."""

    def unpivot_release(measure: str) -> DataFrame:
        long_df = reshape.unpivot_months(
            read_release_table(spark, data_dir, f"{measure}_release"),
            REGION_COLUMNS,
            "value",
        )
        return long_df.select(lit(measure).alias("measure"), "*")

    return unpivot_release("home_value").union(unpivot_release("rent"))


def roster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every region name in ``dim_metro`` or a release, and report where it is missing.

    Loads join on the exact name and silently drop unmatched rows, so a renamed region only shows up here.
    """

    def summarize_regions(release_name: str, prefix: str) -> DataFrame:
        named_regions = read_release_table(spark, data_dir, release_name).dropna(
            subset="region_name"
        )
        return named_regions.groupBy("region_name").agg(
            count_distinct("region_id").alias(f"{prefix}_regions"),
            F.min("size_rank").alias(f"{prefix}_rank"),
        )

    all_regions = (
        read_table(spark, data_dir, "dim_metro")
        .join(summarize_regions("home_value_release", "value"), "region_name", "full")
        .join(summarize_regions("rent_release", "rent"), "region_name", "full")
        .fillna(0, ["value_regions", "rent_regions"])
    )
    has_values = col("value_regions") > 0
    has_rent = col("rent_regions") > 0
    status = (
        when(col("metro_id").isNull(), "not_on_roster")
        .when(has_values & has_rent, "both")
        .when(has_values, "values_only")
        .when(has_rent, "rent_only")
        .otherwise("gone")
    )
    return all_regions.select(
        "region_name",
        "metro_id",
        "value_regions",
        "rent_regions",
        "value_rank",
        "rent_rank",
        status.alias("status"),
    )


def release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the home values the new release adds, withdraws or revises per month, and measure revision size."""
    regions = get_accepted_regions(
        read_release_table(spark, data_dir, "home_value_release")
    )
    released = unpivot_roster_regions(
        regions, read_table(spark, data_dir, "dim_metro"), "released"
    )
    stored = all_homes(read_table(spark, data_dir, "fact_home_values"))
    new, old = col("released"), col("zhvi_value")
    revision = when(new != old, try_divide(F.abs(new - old), F.abs(old)))
    return (
        released.join(stored, ["metro_id", "date"], "left")
        .groupBy("date")
        .agg(
            count_if(new.isNotNull() & old.isNull()).alias("added"),
            count_if(new.isNull() & old.isNotNull()).alias("withdrawn"),
            count_if(new != old).alias("revised"),
            count_if(new == old).alias("unchanged"),
            avg(revision).alias("mean_revision"),
            F.max(revision).alias("max_revision"),
        )
    )


def crosswalk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each metropolitan area in the population release maps to ``dim_metro``, plus unmatched metros."""
    release = read_table(spark, data_dir, "population_release")
    metros = read_table(spark, data_dir, "dim_metro")
    areas = link_areas(release, metros).select(
        "cbsa", "name", "derived_name", "metro_id", "status"
    )
    unmatched_metros = metros_without_area(release, metros).select(
        "metro_id", lit("no_area").alias("status")
    )
    return areas.unionByName(unmatched_metros, allowMissingColumns=True)


def county_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each metropolitan area's population with the sum of its county populations, per year."""
    release = read_table(spark, data_dir, "population_release")
    areas_and_counties = release.where(
        col("cbsa").isNotNull() & col("lsad").isin(METRO_AREA, COUNTY)
    ).distinct()
    is_area = col("lsad") == METRO_AREA
    population = col("population")
    totals = (
        reshape.unpivot_years(
            areas_and_counties, ["cbsa", "lsad"], [POPULATION_MEASURE]
        )
        .groupBy("cbsa", "year")
        .agg(
            count_if(is_area).alias("area_rows"),
            count_if(~is_area).alias("county_rows"),
            count_if(~is_area & population.isNull()).alias("missing_counties"),
            F.max(when(is_area, population)).alias("area_population"),
            F.sum(when(~is_area, population)).alias("county_population"),
        )
    )
    difference = col("area_population") - col("county_population")
    return totals.where(col("area_rows") > 0).withColumn("difference", difference)
