"""Job orchestration for the initial warehouse build and the monthly refresh."""

import logging
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, when

from metropanel.files import HadoopFileSystem
from metropanel.forecasting.settings import DEFAULTS, ForecastSettings
from metropanel.jobs.forecast import MODEL_VERSION, add_forecast_version, load_forecast
from metropanel.jobs.home_values import (
    ROSTER_SIZE,
    load_home_values,
    refresh_home_values,
)
from metropanel.jobs.macro import load_macro, refresh_macro
from metropanel.jobs.population import load_population
from metropanel.jobs.rent import load_rent, refresh_rent
from metropanel.session import run_concurrently
from metropanel.sources.feeds import OBSERVATIONS
from metropanel.warehouse import Warehouse
from metropanel.warehouse.log import RecordLog
from metropanel.warehouse.schema import (
    FORECAST,
    HOME_VALUES,
    MACRO,
    RENT,
    STAR_SCHEMA,
    TableSpec,
)
from metropanel.warehouse.summary import summarize

log = logging.getLogger(__name__)

MONTHLY_TABLES = (HOME_VALUES, RENT, MACRO, FORECAST)


def build_warehouse(
    warehouse: Warehouse,
    home_values_path: str,
    rent_path: str,
    population_path: str,
    responses_path: str,
    roster_size: int | None = ROSTER_SIZE,
    settings: ForecastSettings = DEFAULTS,
    file_format: str | None = None,
) -> DataFrame:
    """Build the six warehouse tables from the source files and return one summary row per table.

    Non-empty tables are skipped, so rerunning an interrupted build completes it. ``file_format`` applies only to
    the response files.
    """
    warehouse.create()
    load_home_values(warehouse, home_values_path, roster_size)
    # Once the roster and home values are loaded, the remaining jobs are independent of each other.
    run_concurrently(
        warehouse.spark,
        [
            lambda: load_rent(warehouse, rent_path),
            lambda: load_population(warehouse, population_path),
            lambda: load_macro(warehouse, responses_path, file_format),
            lambda: load_forecast(warehouse, settings=settings),
        ],
    )
    return _build_deterministic_summary(warehouse, STAR_SCHEMA).drop("last_date")


def run_monthly_refresh(
    warehouse: Warehouse,
    home_values_path: str,
    rent_path: str,
    observations_path: str,
    model_version: str = MODEL_VERSION,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Refresh home values, rents and macro data, add a forecast version, and summarize the four tables.

    Progress is checkpointed in the warehouse. Rerunning an interrupted refresh with the same inputs skips the
    completed steps and reports the ``rows_before`` counts from the first attempt.
    """
    checkpoint = _RefreshCheckpoint(
        warehouse, [home_values_path, rent_path, observations_path, model_version]
    )

    def refresh_home_values_and_forecast() -> None:
        checkpoint.run(
            HOME_VALUES, lambda: refresh_home_values(warehouse, home_values_path)
        )
        checkpoint.run(
            FORECAST, lambda: add_forecast_version(warehouse, model_version, settings)
        )

    def refresh_rent_and_macro() -> None:
        checkpoint.run(RENT, lambda: refresh_rent(warehouse, rent_path))
        checkpoint.run(
            MACRO,
            lambda: refresh_macro(
                warehouse, OBSERVATIONS.read(warehouse.spark, observations_path)
            ),
        )

    run_concurrently(
        warehouse.spark, [refresh_home_values_and_forecast, refresh_rent_and_macro]
    )
    initial_counts = create_map(
        *(lit(item) for entry in checkpoint.rows_before.items() for item in entry)
    )
    return _build_deterministic_summary(warehouse, MONTHLY_TABLES).select(
        "table_name",
        initial_counts[col("table_name")].cast("bigint").alias("rows_before"),
        col("row_count").alias("rows_after"),
        "last_date",
        "filled",
        "total",
    )


class _RefreshCheckpoint:
    """Tracks monthly refresh progress. Resumes an incomplete run with the same ``inputs``, or starts a new one."""

    def __init__(self, warehouse: Warehouse, inputs: list[str]):
        self._journal = RecordLog(
            HadoopFileSystem(warehouse.spark, warehouse.location),
            f"{warehouse.location}/_monthly_refresh",
        )
        self._recording = threading.Lock()
        _, self._record = self._journal.latest()
        if self._record and self._record["inputs"] == inputs and self._record["open"]:
            log.info(
                "Resuming the monthly refresh of %s", ", ".join(self._record["open"])
            )
        else:
            row_counts = {
                spec.name: warehouse.table(spec.name).count() for spec in MONTHLY_TABLES
            }
            self._record = {
                "inputs": inputs,
                "rows_before": row_counts,
                "open": list(row_counts),
            }
            self._journal.append(self._record)
        self.rows_before = self._record["rows_before"]

    def run(self, spec: TableSpec, refresh: Callable[[], object]) -> None:
        """Refresh a table unless its step is already complete.

        A step interrupted before it is checkpointed runs again, which is safe because steps are idempotent.
        """
        if spec.name in self._record["open"]:
            refresh()
            with self._recording:
                self._record["open"].remove(spec.name)
                self._journal.append(self._record)


def _build_deterministic_summary(
    warehouse: Warehouse, specs: tuple[TableSpec, ...]
) -> DataFrame:
    """Summarize the tables, setting the forecast total to null because it can vary between runs on the same input."""
    summary = summarize({spec: warehouse.read(spec) for spec in specs})
    return summary.withColumn(
        "total", when(col("table_name") != FORECAST.name, col("total"))
    )
