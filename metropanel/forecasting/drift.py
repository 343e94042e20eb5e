"""Feature drift between the training data and the holdout months.

Trees cannot extrapolate beyond their training range. The model assumes that monthly changes stay within that range
even when price levels do not, and this module checks that assumption.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    ln,
    try_divide,
)

from metropanel.forecasting.features import find_cutoff, is_training_row
from metropanel.forecasting.settings import DEFAULTS, ForecastSettings
from metropanel.operators.ordering import exact_quantiles
from metropanel.scratch import materialize

BINS = 10
# Lower bound on bin fractions, so that the logarithm is defined for empty bins.
MIN_BIN_FRACTION = 1e-4


def measure_drift(
    features_df: DataFrame,
    columns: Sequence[str],
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Compare the chronological train and test splits, with one row per ``feature`` in the non-null ``columns``.

    ``outside_rows`` counts test values below ``train_min`` or above ``train_max``. ``stability_index`` is the
    population stability index (PSI), binned at the exact training deciles: 0 means identical distributions, and
    values above 0.25 conventionally indicate a large shift. The result is empty if either split is empty.
    """
    materialized_df = materialize(features_df.select("date", *columns))
    split_df = materialized_df.withColumn(
        "trained",
        is_training_row(find_cutoff(materialized_df, settings.holdout_months)),
    )
    long_df = split_df.unpivot("trained", list(columns), "feature", "value")
    deciles_df = exact_quantiles(
        long_df.where("trained"), ["feature"], "value", BINS, "deciles"
    )

    value, is_train = col("value"), col("trained")
    train_min, *edges, train_max = (col("deciles")[i] for i in range(BINS + 1))
    bin_idx = sum((edge < value).cast("int") for edge in edges)
    # The broadcast table has one row per feature, and each task shuffles only one row per feature and bin.
    bin_counts_df = (
        long_df.join(broadcast(deciles_df), "feature")
        .groupBy(
            "feature",
            train_min.alias("train_min"),
            train_max.alias("train_max"),
            bin_idx.alias("bin"),
        )
        .agg(
            count_if(is_train).alias("train_rows"),
            count_if(~is_train).alias("test_rows"),
            count_if(~value.between(train_min, train_max)).alias("outside_rows"),
        )
    )
    train_fraction = col("before")
    test_fraction = col("after")
    return (
        bin_counts_df.withColumns(
            {"before": _bin_fraction("train_rows"), "after": _bin_fraction("test_rows")}
        )
        .groupBy("feature")
        .agg(
            F.sum("train_rows").alias("train_rows"),
            F.sum("test_rows").alias("test_rows"),
            F.min("train_min").alias("train_min"),
            F.max("train_max").alias("train_max"),
            F.sum("outside_rows").alias("outside_rows"),
            F.sum(
                (test_fraction - train_fraction) * ln(test_fraction / train_fraction)
            ).alias("stability_index"),
        )
        .where(col("test_rows") > 0)
    )


def _bin_fraction(count_col: str) -> Column:
    """Return the fraction of a feature's rows in each bin, clipped below at ``MIN_BIN_FRACTION``."""
    return greatest(
        try_divide(count_col, F.sum(count_col).over(Window.partitionBy("feature"))),
        lit(MIN_BIN_FRACTION),
    )
