"""Incrementally load a home value release that arrives as multiple files over time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from metropanel.jobs.home_values import SOURCE, home_value_facts
from metropanel.jobs.updates import (
    KEY,
    PRECEDENCE_COLUMNS,
    get_home_values_with_lineage,
)
from metropanel.operators.merge import merge_rows
from metropanel.operators.skew import filter_by_values
from metropanel.scratch import staged
from metropanel.sources.releases import (
    get_accepted_regions,
    get_rejected_regions,
    find_ambiguous_names,
)
from metropanel.streaming.runner import start
from metropanel.warehouse.layout import Layout
from metropanel.warehouse.schema import HOME_VALUES, ROSTER
from metropanel.warehouse.store import STREAMS_DIR, Warehouse
from metropanel.warehouse.table import Table

FIRST_EDITION = "first"


def start_release_upserts(
    warehouse: Warehouse,
    release_df: DataFrame,
    edition: str = FIRST_EDITION,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Upsert home values for the roster's metros from a release's files as they arrive.

    A later file can reveal that two regions share a name, so all rows are retained and each batch's names
    are checked against them. On a conflict, both regions are quarantined and the metro is rolled back to
    its values from before this release. Each release needs a unique ``edition`` name.
    """
    history_table = warehouse.table(
        f"{STREAMS_DIR}/{SOURCE}_{edition}_rows", Layout(bucket_by="region_name")
    )
    undo_log = warehouse.table(
        f"{STREAMS_DIR}/{SOURCE}_{edition}_replaced", Layout(bucket_by="metro_id")
    )
    warehouse.create([HOME_VALUES])

    def process_batch(batch: DataFrame, _: int) -> None:
        new_df = history_table.append(batch)
        same_name_df = filter_by_values(
            history_table.read(near=new_df),
            "region_name",
            new_df.select("region_name").distinct(),
        )
        with staged(
            new_df.where(col("region_name").isNull()).unionByName(same_name_df)
        ) as candidates_df:
            warehouse.quarantine(SOURCE, get_rejected_regions(candidates_df))
            roster_df = warehouse.read(ROSTER)
            _upsert_with_undo_log(
                warehouse,
                home_value_facts(get_accepted_regions(candidates_df), roster_df),
                undo_log,
            )
            _roll_back_metros(
                warehouse,
                roster_df.join(
                    find_ambiguous_names(candidates_df), "region_name", "left_semi"
                ),
                undo_log,
            )

    return [start(release_df, warehouse, f"{SOURCE}_{edition}", process_batch, every)]


def _upsert_with_undo_log(
    warehouse: Warehouse, facts_df: DataFrame, undo_log: Table
) -> None:
    """Record the previous values in ``undo_log``, then upsert the facts into the home values table.

    Each metro is logged only once, so a duplicate row or replayed batch cannot record this release's values
    as the previous ones.
    """
    with staged(facts_df) as staged_df:
        existing_df = get_home_values_with_lineage(warehouse, near=staged_df).join(
            staged_df, KEY, "left_semi"
        )
        undo_df = staged_df.join(
            existing_df.select(
                *KEY, struct("zhvi_value", *PRECEDENCE_COLUMNS).alias("before")
            ),
            KEY,
            "left",
        )
        undo_log.create(undo_df.schema)
        undo_log.append(
            undo_df.join(
                undo_log.read(near=staged_df).select("metro_id").distinct(),
                "metro_id",
                "left_anti",
            )
        )
        warehouse.table(HOME_VALUES.name).rewrite(
            staged_df, lambda df: merge_rows(df, staged_df, KEY).drop("action")
        )


def _roll_back_metros(
    warehouse: Warehouse, metros_df: DataFrame, undo_log: Table
) -> None:
    """Roll back :func:`_upsert_with_undo_log` for the given metros.

    Rows that another load or update has since changed are skipped.
    """
    with staged(
        undo_log.read(near=metros_df).join(metros_df, "metro_id", "left_semi")
    ) as undo_df:
        if undo_df.isEmpty():
            return
        written_values = struct(
            "zhvi_value", *(f"before.{name}" for name in PRECEDENCE_COLUMNS)
        )
        joined_df = get_home_values_with_lineage(warehouse, near=undo_df).join(
            undo_df.select(*KEY, "before", written_values.alias("written")), KEY
        )
        unchanged_df = joined_df.where(
            struct("zhvi_value", *PRECEDENCE_COLUMNS) == col("written")
        )
        restored_df = unchanged_df.where(col("before").isNotNull()).select(
            *KEY, "before.*"
        )
        warehouse.table(HOME_VALUES.name).upsert(restored_df, KEY, clear=unchanged_df)
