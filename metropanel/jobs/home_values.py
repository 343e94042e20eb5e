"""Home value jobs: the initial load, which also defines the metro roster, and the monthly refresh."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from metropanel.jobs.intake import accepted_release, unpivot_roster_regions
from metropanel.operators.ordering import with_row_numbers
from metropanel.sources.releases import REGION_COLUMNS
from metropanel.warehouse import LoadReport, Warehouse
from metropanel.warehouse.schema import ALL_HOMES, HOME_VALUES, ROSTER

SOURCE = "home_value_release"
ROSTER_SIZE = 50
SIZE_ORDER = ("size_rank", "region_id")

# Rosters up to this size use a top-k query numbered in a single task; larger ones use distributed row numbering.
LARGEST_TOP_K = 10_000


def get_largest_regions(
    regions: DataFrame, roster_size: int | None = ROSTER_SIZE
) -> DataFrame:
    """Return the ``roster_size`` largest regions (all ranked regions if None) with a 1-based ``place`` column.

    Rank 0 is the national aggregate. Ranks have gaps and ties, so this is not equivalent to filtering on rank.
    """
    ranked = get_ranked_regions(regions)
    if roster_size is not None and roster_size <= LARGEST_TOP_K:
        top_k = ranked.orderBy(*SIZE_ORDER).limit(roster_size)
        return top_k.select(
            row_number()
            .over(Window.orderBy(*SIZE_ORDER))
            .cast("bigint")
            .alias("place"),
            "*",
        )
    numbered = with_row_numbers(ranked, SIZE_ORDER, "place")
    return (
        numbered if roster_size is None else numbered.where(col("place") <= roster_size)
    )


def get_ranked_regions(regions: DataFrame) -> DataFrame:
    """Return the regions that have a size rank, excluding the national aggregate."""
    return regions.where(col("size_rank") > 0)


def build_roster(largest_regions: DataFrame) -> DataFrame:
    """Build roster rows for the regions. IDs are in size order, so the model can use them as a numeric feature."""
    return ROSTER.conform(
        largest_regions.withColumnsRenamed({"place": "metro_id", "state_name": "state"})
    )


def home_value_facts(regions: DataFrame, roster: DataFrame) -> DataFrame:
    """Build one fact row per roster region and month. Release values cover all home types combined."""
    monthly_values = unpivot_roster_regions(regions, roster, "zhvi_value")
    return monthly_values.select(
        "metro_id", "date", lit(ALL_HOMES).alias("home_type"), "zhvi_value"
    )


def load_home_values(
    warehouse: Warehouse, release_path: str, roster_size: int | None = ROSTER_SIZE
) -> list[LoadReport]:
    """Load the roster of the largest metros, then their home values, skipping any table that is not empty.

    Fact rows get their IDs from the stored roster. If a roster already exists, from an older load or a run
    interrupted between the two writes, only the largest regions that also appear in it are loaded.
    """
    roster_report = warehouse.skip_if_loaded(ROSTER)
    facts_report = warehouse.skip_if_loaded(HOME_VALUES)
    if roster_report and facts_report:
        return [roster_report, facts_report]
    with accepted_release(warehouse, release_path, SOURCE) as regions:
        largest_regions = get_largest_regions(
            regions.select(*REGION_COLUMNS), roster_size
        )
        roster_report = roster_report or warehouse.load_if_empty(
            ROSTER, build_roster(largest_regions)
        )
        facts = home_value_facts(
            regions.join(largest_regions, "region_name", "left_semi"),
            warehouse.read(ROSTER),
        )
        return [roster_report, warehouse.load_if_empty(HOME_VALUES, facts)]


def refresh_home_values(warehouse: Warehouse, release_path: str) -> DataFrame:
    """Merge a release's new months and revised history for the existing roster, ignoring rank changes.

    Returns the full table with each row's ``action``.
    """
    with accepted_release(warehouse, release_path, SOURCE) as regions:
        return warehouse.merge(
            HOME_VALUES, home_value_facts(regions, warehouse.read(ROSTER))
        )


def get_home_values_with_metro_names(warehouse: Warehouse) -> DataFrame:
    """Return the stored home values joined with each metro's name and state."""
    joined = warehouse.read(HOME_VALUES).join(warehouse.read(ROSTER), "metro_id")
    return joined.select(
        "metro_id", "region_name", "state", "date", "home_type", "zhvi_value"
    )
