"""Add new metros to the roster of a populated warehouse and backfill their facts, without changing existing rows."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, trim

from metropanel.files import HadoopFileSystem
from metropanel.jobs import home_values, population, rent
from metropanel.jobs.intake import accepted_release
from metropanel.scratch import staged
from metropanel.session import run_concurrently
from metropanel.sources.population import read_population, unpivot_yearly_measures
from metropanel.sources.releases import REGION_COLUMNS
from metropanel.warehouse import Warehouse
from metropanel.warehouse.log import RecordLog
from metropanel.warehouse.schema import HOME_VALUES, POPULATION, RENT, ROSTER, TableSpec

log = logging.getLogger(__name__)

# Fact tables backfilled for new metros, keyed by their column prefix in the report.
LOADED_FACTS = {"value": HOME_VALUES, "rent": RENT, "population": POPULATION}


def extend_roster(
    warehouse: Warehouse, home_values_path: str, rent_path: str, population_path: str
) -> DataFrame:
    """Add ranked regions missing from the roster, and load their home values, rents, population and area codes.

    New IDs continue from the current maximum, in size order. A name that differs from an existing one only in
    case or surrounding spaces is a likely duplicate and is quarantined with reason ``similar_name``. Returns
    the roster with each metro's fact counts and totals, and an ``is_new`` flag.

    The previous maximum ID is checkpointed before the roster is extended, so an interrupted run can be resumed.
    """
    checkpoint_log = RecordLog(
        HadoopFileSystem(warehouse.spark, warehouse.location),
        f"{warehouse.location}/_roster_extensions",
    )
    _, checkpoint = checkpoint_log.latest()
    is_resuming = checkpoint is not None and checkpoint["open"]
    last_id = (
        checkpoint["last_id"]
        if is_resuming
        else _get_max_metro_id(warehouse.read(ROSTER))
    )
    with (
        accepted_release(warehouse, home_values_path, home_values.SOURCE) as regions,
        staged(_validate_new_regions(warehouse, regions, last_id)) as new_metros,
    ):
        if is_resuming or not new_metros.isEmpty():
            log.info("Extending the roster beyond metro %d", last_id)
            checkpoint_log.append({"last_id": last_id, "open": True})
            _append_new_metros(
                warehouse, new_metros, last_id, regions, rent_path, population_path
            )
            checkpoint_log.append({"last_id": last_id, "open": False})
    return _with_fact_totals(
        warehouse,
        warehouse.read(ROSTER).withColumn("is_new", col("metro_id") > last_id),
    )


def _validate_new_regions(
    warehouse: Warehouse, regions: DataFrame, last_id: int
) -> DataFrame:
    """Return roster rows for new regions, quarantining any whose normalized name matches a metro up to ``last_id``."""
    roster = warehouse.read(ROSTER)
    normalized_name = lower(trim("region_name"))
    candidates = (
        home_values.get_ranked_regions(regions)
        .join(roster, "region_name", "left_anti")
        .select(*regions.columns)
    )
    existing_names = roster.where(col("metro_id") <= last_id).select(
        normalized_name.alias("taken")
    )
    duplicates, accepted = (
        candidates.join(existing_names, normalized_name == col("taken"), how)
        for how in ("left_semi", "left_anti")
    )
    warehouse.quarantine(
        home_values.SOURCE, duplicates.withColumn("reason", lit("similar_name"))
    )
    numbered = home_values.get_largest_regions(
        accepted.select(*REGION_COLUMNS), roster_size=None
    )
    return home_values.build_roster(
        numbered.withColumn("place", col("place") + _get_max_metro_id(roster))
    )


def _append_new_metros(
    warehouse: Warehouse,
    new_metros: DataFrame,
    last_id: int,
    regions: DataFrame,
    rent_path: str,
    population_path: str,
) -> None:
    """Append ``new_metros`` to the roster, then backfill each fact table's missing metros with IDs above ``last_id``.

    Appends are atomic, so a metro with any rows in a table is fully loaded there.
    """
    is_new = col("metro_id") > last_id
    metros = warehouse.read(ROSTER).where(is_new).unionByName(new_metros)

    def backfill_facts(
        spec: TableSpec, build_facts: Callable[[DataFrame], DataFrame]
    ) -> None:
        loaded_ids = warehouse.read(spec).where(is_new).select("metro_id").distinct()
        warehouse.append(
            spec, build_facts(metros.join(loaded_ids, "metro_id", "left_anti"))
        )

    with (
        accepted_release(warehouse, rent_path, rent.SOURCE) as rent_regions,
        population.matched_areas(
            warehouse, read_population(warehouse.spark, population_path), metros
        ) as areas,
    ):
        warehouse.append(ROSTER, population.with_area_codes(new_metros, areas))
        fact_builders = {
            HOME_VALUES: partial(home_values.home_value_facts, regions),
            RENT: partial(rent.rent_facts, rent_regions),
            POPULATION: lambda pending: unpivot_yearly_measures(
                areas.join(pending, "metro_id", "left_semi"), ["metro_id"]
            ),
        }
        run_concurrently(
            warehouse.spark,
            (partial(backfill_facts, *entry) for entry in fact_builders.items()),
        )


def _with_fact_totals(warehouse: Warehouse, roster: DataFrame) -> DataFrame:
    report = roster
    for prefix, spec in LOADED_FACTS.items():
        aggregates = count("*").alias(f"{prefix}_rows"), F.sum(spec.measure).alias(
            f"{prefix}_total"
        )
        report = report.join(
            warehouse.read(spec).groupBy("metro_id").agg(*aggregates),
            "metro_id",
            "left",
        )
    count_columns, total_columns = (
        [f"{prefix}_{suffix}" for prefix in LOADED_FACTS]
        for suffix in ("rows", "total")
    )
    return report.fillna(0, count_columns).select(
        *roster.columns, *count_columns, *total_columns
    )


def _get_max_metro_id(roster: DataFrame) -> int:
    return roster.agg(F.max("metro_id")).first()[0] or 0
