"""Build training features and the initial forecast state from stored values.

The model is trained on monthly changes rather than levels: trees cannot extrapolate beyond their training range, and
changes stay within that range while levels drift out of it.
"""

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    lit,
    max_by,
    month,
    sort_array,
    struct,
    when,
)

from metropanel.forecasting.settings import DEFAULTS, ForecastSettings
from metropanel.operators.series import (
    get_non_null_changes,
    series_window,
    is_in_last_rows,
    with_pct_change,
    with_lags,
)
from metropanel.operators.sizing import spread_by
from metropanel.scratch import materialize, staged
from metropanel.warehouse.schema import all_homes


@dataclass(frozen=True)
class Panel:
    """Monthly time series to forecast. ``rows`` contains the ``key`` columns, ``date`` and the ``value`` column."""

    rows: DataFrame
    value: str
    key: tuple[str, ...] = ("metro_id",)

    @classmethod
    def of_all_homes(cls, home_values_df: DataFrame) -> "Panel":
        return cls(all_homes(home_values_df), "zhvi_value")

    def where(self, condition: Column) -> "Panel":
        return replace(self, rows=self.rows.where(condition))

    def changes(self) -> DataFrame:
        """Return the rows with a non-null percent change from the previous row."""
        return get_non_null_changes(
            spread_by(self.rows, self.key), self.key, self.value
        )

    def features(self, settings: ForecastSettings = DEFAULTS) -> DataFrame:
        """Return the rows whose percent change and lags are all non-null, adding the calendar ``month``."""
        return self._features(self._lagged(settings), settings)

    def state(self, settings: ForecastSettings = DEFAULTS) -> DataFrame:
        """Return each series' forecast state: recent ``changes`` (oldest first), ``last_date`` and ``last_value``.

        The state ends at the series' last non-null change, which may be earlier than its last value.
        """
        return self._state(self._lagged(settings))

    def ends(self, settings: ForecastSettings = DEFAULTS) -> "Panel":
        """Return a materialized panel with each series trimmed to the trailing rows needed to reproduce its state."""
        window = series_window(self.key)
        change_count = count("pct_change")
        total_count = change_count.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        running_count = change_count.over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        df = with_pct_change(
            spread_by(self.rows, self.key), self.key, self.value
        ).withColumn("_later", total_count - running_count)
        return replace(
            self,
            rows=materialize(
                df.where(col("_later") <= settings.memory).select(self.rows.columns)
            ),
        )

    @contextmanager
    def prepared(
        self, settings: ForecastSettings = DEFAULTS
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the features and state from a single shuffle. Only the state remains valid after the context exits."""
        with staged(self._lagged(settings)) as lagged_df:
            yield self._features(lagged_df, settings), materialize(
                self._state(lagged_df)
            )

    def _lagged(self, settings: ForecastSettings) -> DataFrame:
        lagged_df = with_lags(self.changes(), self.key, settings.lags)
        return lagged_df.withColumn(
            "_recent", is_in_last_rows(self.key, settings.memory)
        )

    def _features(self, lagged_df: DataFrame, settings: ForecastSettings) -> DataFrame:
        return (
            lagged_df.dropna(subset=settings.lag_columns)
            .drop("_recent")
            .withColumn("month", month("date"))
        )

    def _state(self, lagged_df: DataFrame) -> DataFrame:
        recent_df = lagged_df.where("_recent")
        return recent_df.groupBy(*self.key).agg(
            sort_array(collect_list(struct("date", "pct_change")))["pct_change"].alias(
                "changes"
            ),
            F.max("date").alias("last_date"),
            max_by(self.value, "date").alias("last_value"),
        )


def build_cutoff_df(features_df: DataFrame, holdout_months: int) -> DataFrame:
    """Return one ``cutoff`` row: the latest date of any series minus ``holdout_months``, not aligned to month end."""
    return features_df.agg(add_months(F.max("date"), -holdout_months).alias("cutoff"))


def find_cutoff(features_df: DataFrame, holdout_months: int) -> dt.date | None:
    """Return the cutoff date, or None if there are no feature rows."""
    return build_cutoff_df(features_df, holdout_months).first()["cutoff"]


def is_training_row(cutoff: dt.date | None) -> Column:
    """Return a predicate that matches rows dated on or before the cutoff."""
    return col("date") <= lit(cutoff).cast("date")


def with_train_test_split(
    features_df: DataFrame, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Add a ``cutoff`` column and a ``split`` column that labels each row ``train`` or ``test``.

    All series share one cutoff, so no training row is later than any test row.
    """
    with_cutoff_df = features_df.withColumn(
        "cutoff", build_cutoff_df(features_df, settings.holdout_months).scalar()
    )
    return with_cutoff_df.withColumn(
        "split", when(col("date") <= col("cutoff"), "train").otherwise("test")
    )


def held_out(
    features_df: DataFrame, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Return the test split: the rows dated after the cutoff."""
    return features_df.where(
        col("date") > build_cutoff_df(features_df, settings.holdout_months).scalar()
    )
