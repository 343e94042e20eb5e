"""Streaming jobs for the economic data service: full responses, and individual observations with their revisions."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    col,
    collect_list,
    last_day,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from metropanel.jobs.macro import macro_months
from metropanel.operators.joins import null_safe_join
from metropanel.operators.merge import get_latest_per_key
from metropanel.operators.sizing import spread_by
from metropanel.operators.skew import compute_salt_factor
from metropanel.scratch import staged
from metropanel.sources import responses
from metropanel.sources.feeds import RESPONSES
from metropanel.sources.observations import filter_macro_series, parse_observations
from metropanel.streaming.runner import start
from metropanel.warehouse.layout import Layout
from metropanel.warehouse.schema import MACRO
from metropanel.warehouse.store import STREAMS_DIR, Warehouse
from metropanel.warehouse.table import Table

CURRENT_TABLE = "current_observations"
CURRENT_SCHEMA = "series_id string, date date, value double, response_id bigint"
MEANS_TABLE = "monthly_means"
MEANS_SCHEMA = "series_id string, date date, observations bigint, mean_value double, last_fetched_at timestamp_ntz"
MEANS_KEY = ("series_id", "date")
DELIVERY_ORDER = ("fetched_at", "value")
SERIES_LAYOUT = Layout(bucket_by="series_id")


def follow_responses(
    warehouse: Warehouse, delivered: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Keep each series in sync with its latest valid response, and quarantine invalid responses.

    Bodies are too large for the state store, so a small table tracks the last response applied to each series.
    """
    current_table = warehouse.table(CURRENT_TABLE, SERIES_LAYOUT)
    applied_table = warehouse.table(
        f"{STREAMS_DIR}/{CURRENT_TABLE}_responses", SERIES_LAYOUT
    )
    response_version = struct(*responses.RESPONSE_ORDER)
    current_table.create(StructType.fromDDL(CURRENT_SCHEMA))
    applied_table.create(
        delivered.select("series_id", response_version.alias("applied")).schema
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        with staged(
            responses.drop_superseded_responses(responses.parse_responses(batch)),
            warehouse.spark,
        ) as parsed_df:
            warehouse.quarantine(
                RESPONSES.name, responses.get_rejected_responses(parsed_df)
            )
            candidates_df = responses.get_valid_responses(parsed_df).join(
                applied_table.read(near=parsed_df), "series_id", "left"
            )
            newer_df = candidates_df.where(
                col("applied").isNull() | (response_version > col("applied"))
            )
            grouped = parse_observations(responses.flatten(newer_df)).groupBy(
                "series_id", "date"
            )
            observations_df = grouped.agg(
                avg("value").alias("value"), F.max("response_id").alias("response_id")
            )
            # Write order matters: after a failure between the two writes, the replay simply repeats the first.
            current_table.upsert(observations_df, ["series_id"], newer_df)
            applied_table.upsert(
                newer_df.select("series_id", response_version.alias("applied")),
                ["series_id"],
            )

    return [start(delivered, warehouse, CURRENT_TABLE, process_batch, every)]


def compute_monthly_means(winners: DataFrame) -> DataFrame:
    """Compute monthly means from rows deduplicated by series and date. Values are summed in date order."""
    daily_df = spread_by(winners, ["series_id"]).withColumn("month", last_day("date"))
    monthly_df = daily_df.groupBy("series_id", "month").agg(
        array_compact(sort_array(collect_list(struct("date", "value")))["value"]).alias(
            "values"
        ),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    total = aggregate("values", lit(0.0), lambda acc, value: acc + value)
    return monthly_df.select(
        "series_id",
        col("month").alias("date"),
        size("values").cast("bigint").alias("observations"),
        try_divide(total, size("values")).alias("mean_value"),
        "last_fetched_at",
    )


def track_monthly_means(
    warehouse: Warehouse, landed: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain a table of monthly means per series, using the most recently fetched value for each date.

    Revisions can arrive arbitrarily late, so those values must be retained indefinitely. They are stored in
    a table, because the state store would hold all of them on the executors.
    """
    latest_table = warehouse.table(
        f"{STREAMS_DIR}/{MEANS_TABLE}_winners", SERIES_LAYOUT
    )
    means_table = warehouse.table(MEANS_TABLE, SERIES_LAYOUT)
    means_table.create(StructType.fromDDL(MEANS_SCHEMA))

    def process_batch(batch: DataFrame, _: int) -> None:
        with _upsert_latest_observations(latest_table, batch) as series_ids_df:
            if series_ids_df.isEmpty():
                return
            means_df = compute_monthly_means(
                null_safe_join(
                    latest_table.read(near=series_ids_df),
                    series_ids_df,
                    ["series_id"],
                    "left_semi",
                )
            )
            means_table.rewrite(
                series_ids_df,
                lambda df: null_safe_join(
                    df, series_ids_df, ["series_id"], "left_anti"
                ).union(means_df),
            )

    return [
        start(
            _parse_deliveries(landed),
            warehouse,
            f"{MEANS_TABLE}_deliveries",
            process_batch,
            every,
        )
    ]


def track_macro(
    warehouse: Warehouse, landed: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain the macro table, publishing a month once both its rate and its index have arrived.

    One new rate observation can complete many pending months, so each batch realigns all months. There
    are only twelve per year for each of the two series.
    """
    latest_table = warehouse.table(f"{STREAMS_DIR}/{MACRO.name}_winners", SERIES_LAYOUT)

    def process_batch(batch: DataFrame, _: int) -> None:
        with _upsert_latest_observations(latest_table, batch):
            warehouse.table(MACRO.name).upsert(
                macro_months(compute_monthly_means(latest_table.read())), MACRO.key
            )

    return [
        start(
            _parse_deliveries(filter_macro_series(landed)),
            warehouse,
            f"{MACRO.name}_deliveries",
            process_batch,
            every,
        )
    ]


def _parse_deliveries(landed: DataFrame) -> DataFrame:
    return parse_observations(landed).select(*MEANS_KEY, *DELIVERY_ORDER)


@contextmanager
def _upsert_latest_observations(
    winners: Table, batch: DataFrame
) -> Iterator[DataFrame]:
    """Idempotently upsert the latest observation per series and date, and yield the batch's distinct series IDs."""
    with staged(batch, winners.spark) as staged_df:
        winners.keep_greatest(
            _preaggregate_hot_series(staged_df), MEANS_KEY, DELIVERY_ORDER
        )
        with staged(staged_df.select("series_id").distinct()) as series_ids_df:
            yield series_ids_df


def _preaggregate_hot_series(delivered: DataFrame) -> DataFrame:
    """Reduce skewed series to the latest row per date, bounding their size before each is shuffled to one task."""
    salt_factor = compute_salt_factor(delivered, ["series_id"])
    if salt_factor is None:
        return delivered
    return delivered.where(salt_factor == 1).union(
        get_latest_per_key(delivered.where(salt_factor > 1), MEANS_KEY, DELIVERY_ORDER)
    )
