"""Streaming jobs that apply individual home value updates and track their effect on forecasts."""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    last_day,
    lit,
    max_by,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from metropanel.forecasting.features import Panel
from metropanel.forecasting.recursion import forecast
from metropanel.forecasting.settings import ForecastSettings
from metropanel.jobs.updates import (
    merge_updates,
    get_latest_valid_updates,
    get_latest_updates,
)
from metropanel.scratch import staged
from metropanel.streaming.arrivals import deduplicate_stream
from metropanel.streaming.runner import start
from metropanel.warehouse.layout import Layout
from metropanel.warehouse.schema import (
    ALL_HOMES,
    FORECAST,
    HOME_VALUES,
    ROSTER,
    all_homes,
)
from metropanel.warehouse.store import STREAMS_DIR, Warehouse

ACTIVITY_TABLE = "update_activity_by_batch"
ACTIVITY_SCHEMA = (
    "batch bigint, published_date date, state string, updates bigint, late bigint, withdrawn bigint, "
    "last_received_at timestamp_ntz"
)
NEXT_MONTH_TABLE = "next_month_forecast"
ERRORS_TABLE = "forecast_errors"
ERRORS_SCHEMA = (
    "model_version string, forecast_date date, metros bigint, mae double, mape double"
)

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"

METRO_LAYOUT = Layout(bucket_by="metro_id")
FORECAST_DATE_LAYOUT = Layout(bucket_by="forecast_date")


def apply_updates(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert valid updates into the home values table as they arrive, and quarantine invalid ones.

    The stream is stateless because the table tracks the latest update for each key. Each micro-batch reads and
    rewrites only the buckets containing its metros.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staged(batch_df, warehouse.spark) as staged_df:
            merge_updates(warehouse, staged_df)

    return [start(updates, warehouse, "merge_updates", process_batch, every)]


def track_activity(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Count distinct updates, late arrivals and withdrawals by publication date and state.

    Counts are stored per batch to make replays idempotent; :func:`read_update_activity` sums them.
    """
    table = warehouse.table(ACTIVITY_TABLE, Layout(bucket_by="batch"))
    table.create(StructType.fromDDL(ACTIVITY_SCHEMA))
    metrics_df = updates.select(
        "update_id",
        col("published_at").cast("date").alias("published_date"),
        "metro_id",
        lit(1).alias("updates"),
        (col("received_at") - col("published_at") > expr(LATE_ARRIVAL_THRESHOLD))
        .cast("int")
        .alias("late"),
        col("zhvi_value").isNull().cast("int").alias("withdrawn"),
        col("received_at").alias("last_received_at"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to one row per metro and day so that a hot key cannot skew the roster join.
        enriched_df = _aggregate_activity(batch_df, "metro_id").join(
            warehouse.read(ROSTER), "metro_id", "left"
        )
        counts_df = _aggregate_activity(enriched_df, "state").withColumn(
            "batch", lit(batch_id).cast("bigint")
        )
        table.upsert(counts_df, ["batch", "published_date", "state"])

    return [
        start(
            deduplicate_stream(metrics_df, ["update_id"]),
            warehouse,
            ACTIVITY_TABLE,
            process_batch,
            every,
        )
    ]


def read_update_activity(warehouse: Warehouse) -> DataFrame:
    """Return the totals recorded by :func:`track_activity`, grouped by ``published_date`` and ``state``."""
    return _aggregate_activity(warehouse.table(ACTIVITY_TABLE).read(), "state")


def forecast_next_month(
    warehouse: Warehouse,
    updates: DataFrame,
    scorer: Transformer,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Incrementally refresh each metro's one-month forecast, reading only the buckets affected by each batch.

    Updates are overlaid on the stored home values without modifying them, so this job can run concurrently with
    :func:`apply_updates`. Metros without updates keep the forecast computed on the first run.
    """
    updates_table = warehouse.table(
        f"{STREAMS_DIR}/{NEXT_MONTH_TABLE}_updates", METRO_LAYOUT
    )
    forecasts_table = warehouse.table(NEXT_MONTH_TABLE, METRO_LAYOUT)

    def predict_next_month(history_df: DataFrame) -> DataFrame:
        forecast_df = forecast(
            Panel(history_df, "zhvi_value"), scorer, ForecastSettings(horizon=1)
        )
        predicted = col("predicted_value").alias("predicted_zhvi")
        return forecast_df.select(
            "metro_id", "last_date", "last_value", "forecast_date", predicted
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staged(batch_df, warehouse.spark) as changes_df:
            updates_table.upsert(all_homes(changes_df), ["metro_id", "date"])
            refresh_forecasts(changes_df)

    def refresh_forecasts(changes_df: DataFrame) -> None:
        affected_metros_df = changes_df.select("metro_id").distinct()
        existing_df = all_homes(
            warehouse.read(HOME_VALUES, near=changes_df)
        ).withColumn("is_update", lit(False))
        combined_df = existing_df.unionByName(
            updates_table.read(near=changes_df).withColumn("is_update", lit(True))
        )
        # There are at most two rows per metro and month. One shuffle serves both deduplication and the lag features.
        by_metro_df = combined_df.join(
            affected_metros_df, "metro_id", "left_semi"
        ).repartition("metro_id")
        history_df = by_metro_df.groupBy("metro_id", "date").agg(
            max_by("zhvi_value", "is_update").alias("zhvi_value")
        )
        # A withdrawal can leave too little history to forecast, so also clear the affected metros' old forecasts.
        forecasts_table.upsert(
            predict_next_month(history_df), ["metro_id"], affected_metros_df
        )

    if not forecasts_table.exists():
        forecasts_table.replace(
            predict_next_month(all_homes(warehouse.read(HOME_VALUES)))
        )
    monthly_df = updates.where(
        (col("home_type") == ALL_HOMES) & (col("date") == last_day("date"))
    )
    return [
        start(
            get_latest_valid_updates(monthly_df, warehouse.read(ROSTER)),
            warehouse,
            NEXT_MONTH_TABLE,
            process_batch,
            every,
        )
    ]


def track_forecast_errors(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Update monthly error metrics for each stored forecast version as actuals arrive, change or are withdrawn.

    Affected months are fully recomputed so that rounding errors cannot accumulate across batches. Forecasts
    and actuals are both bucketed by month, and only the affected buckets are read.
    """
    actuals_table = warehouse.table(
        f"{STREAMS_DIR}/{ERRORS_TABLE}_actuals", FORECAST_DATE_LAYOUT
    )
    errors_table = warehouse.table(ERRORS_TABLE)
    errors_table.create(StructType.fromDDL(ERRORS_SCHEMA))
    actual = col("zhvi_value")
    key_columns = ["metro_id", "forecast_date"]
    abs_error = F.abs(col("predicted_zhvi") - actual)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staged(
            all_homes(batch_df).withColumnRenamed("date", "forecast_date"),
            warehouse.spark,
        ) as changes_df:
            actuals_table.upsert(changes_df, key_columns)
            recompute_errors(changes_df.select("forecast_date").distinct())

    def recompute_errors(months_df: DataFrame) -> None:
        forecasts_df = warehouse.read(FORECAST, near=months_df).dropna(
            subset="predicted_zhvi"
        )
        # Safe to broadcast: the number of distinct dates is bounded by the calendar, not by data volume.
        predicted_df, actuals_df = (
            df.join(broadcast(months_df), "forecast_date", "left_semi")
            for df in (
                forecasts_df,
                actuals_table.read(near=months_df).where(actual > 0),
            )
        )
        metrics_df = (
            predicted_df.join(actuals_df, key_columns)
            .groupBy("model_version", "forecast_date")
            .agg(
                count("*").alias("metros"),
                avg(abs_error).alias("mae"),
                avg(abs_error / actual).alias("mape"),
            )
        )
        errors_table.upsert(metrics_df, ["forecast_date"], months_df)

    latest_updates_df = get_latest_updates(updates.where(col("home_type") == ALL_HOMES))
    return [start(latest_updates_df, warehouse, ERRORS_TABLE, process_batch, every)]


def _aggregate_activity(counts_df: DataFrame, group_column: str) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("updates", "late", "withdrawn"))
    return counts_df.groupBy("published_date", group_column).agg(
        *totals, F.max("last_received_at").alias("last_received_at")
    )
