"""As-of joins and SCD Type 2 histories that handle skewed keys and timestamps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from metropanel.functions.dates import epoch_seconds
from metropanel.operators.ordering import with_value_ranges
from metropanel.operators.sizing import estimate_shuffle_partitions
from metropanel.operators.skew import compute_salt_factor
from metropanel.scratch import materialize


def as_of_join_max(
    df: DataFrame, as_of: str, facts: DataFrame, known_at: str
) -> DataFrame:
    """Join each row to the greatest of the ``facts`` known at or before its ``as_of`` time, or nulls if there is none.

    Facts are compared column by column, left to right. Rows and facts are unioned into one timeline that is
    split into ranges. A running maximum resolves matches within a range, and one summary row per range carries
    the maximum forward to later ranges. No row is ever joined to more than one fact.
    """
    max_facts = facts.groupBy(col(known_at).alias(as_of)).agg(
        F.max(struct(*facts.columns)).alias("_fact")
    )
    timeline = materialize(df.unionByName(max_facts, allowMissingColumns=True))
    bucketed = with_value_ranges(timeline, epoch_seconds(as_of))

    # At most two rows per task, so the global window and the broadcast both stay small.
    summaries = bucketed.groupBy("_range", "_tied").agg(F.max("_fact").alias("_fact"))
    prior_max = F.max("_fact").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    )
    # A tied range covers a single timestamp, so its fact applies to all of its rows regardless of salt.
    carryover = summaries.select(
        "_range",
        greatest(prior_max, when(col("_tied"), col("_fact"))).alias("_carried"),
    )

    range_window = Window.partitionBy("_range", "_salt").orderBy(as_of)
    left_rows = bucketed.withColumn("_seen", F.max("_fact").over(range_window)).where(
        col("_fact").isNull()
    )
    joined = left_rows.join(broadcast(carryover), "_range").withColumn(
        "_known", greatest("_seen", "_carried")
    )
    return joined.select(*df.columns, "_known.*")


def build_scd2_history(
    observations: DataFrame, key: Sequence[str], observed_at: str, value: str
) -> DataFrame:
    """Build an SCD Type 2 history by collapsing each key's consecutive equal values, treating nulls as equal.

    For observations with the same timestamp, the greatest value is used. Returns the key, a 1-based ``version``,
    the value, ``valid_from`` and ``valid_to`` (null for the current version). The history of a key too large for
    one task is split into time ranges, which are collapsed independently and then merged.
    """

    def deduplicate_by_timestamp(df: DataFrame) -> DataFrame:
        return df.groupBy(*key, col(observed_at).alias("valid_from")).agg(
            F.max(value).alias(value)
        )

    def build_unsplit_history(df: DataFrame) -> DataFrame:
        num_partitions = estimate_shuffle_partitions(df)
        partitioned = (
            df.repartition(num_partitions, *key)
            if num_partitions
            else df.repartition(*key)
        )
        runs = _find_runs_within_blocks(
            deduplicate_by_timestamp(partitioned), key, value
        )
        return runs.select(*key, "version", value, "valid_from", "valid_to")

    salt_factor = compute_salt_factor(observations, key)
    if salt_factor is None:
        return build_unsplit_history(observations)
    hot_key_history = _merge_runs_across_ranges(
        materialize(deduplicate_by_timestamp(observations.where(salt_factor > 1))),
        key,
        value,
    )
    return build_unsplit_history(observations.where(salt_factor == 1)).unionByName(
        hot_key_history
    )


def _merge_runs_across_ranges(
    observations: DataFrame, key: Sequence[str], value: str
) -> DataFrame:
    block_key = [*key, "_range"]
    runs = _find_runs_within_blocks(
        with_value_ranges(observations, epoch_seconds("valid_from")), block_key, value
    )
    joined = runs.join(_compute_boundary_adjustments(runs, key, value), block_key)
    return joined.where((col("version") > 1) | ~col("_continues")).select(
        *key,
        (col("version") + col("_shift")).cast("int").alias("version"),
        value,
        "valid_from",
        coalesce("valid_to", "_next_change").alias("valid_to"),
    )


def _find_runs_within_blocks(
    observations: DataFrame, block_key: Sequence[str], value: str
) -> DataFrame:
    window = Window.partitionBy(*block_key).orderBy("valid_from")
    is_first = lag("valid_from").over(window).isNull()
    flagged = observations.withColumn(
        "_starts", is_first | ~col(value).eqNullSafe(lag(value).over(window))
    )
    return flagged.where("_starts").withColumns(
        {
            "version": row_number().over(window),
            "valid_to": lead("valid_from").over(window),
        }
    )


def _compute_boundary_adjustments(
    runs: DataFrame, key: Sequence[str], value: str
) -> DataFrame:
    """For each key and range, compute whether it continues the previous range's last run, its version
    offset, and the time of the first value change in any later range."""
    blocks = runs.groupBy(*key, "_range").agg(
        count("*").alias("runs"),
        min_by(value, "version").alias("opening"),
        max_by(value, "version").alias("closing"),
        F.min("valid_from").alias("first_start"),
        F.min("valid_to").alias("second_start"),
    )
    window = Window.partitionBy(*key).orderBy("_range")
    lookahead_window = (
        Window.partitionBy(*key)
        .orderBy(desc("_range"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_previous = lag("_range").over(window).isNotNull()
    flagged = blocks.withColumn(
        "_continues",
        has_previous & col("opening").eqNullSafe(lag("closing").over(window)),
    )
    new_run_count = col("runs") - col("_continues").cast("int")
    first_change = when(col("_continues"), col("second_start")).otherwise(
        col("first_start")
    )
    return flagged.select(
        *key,
        "_range",
        "_continues",
        (F.sum(new_run_count).over(window) - col("runs")).alias("_shift"),
        F.min(first_change).over(lookahead_window).alias("_next_change"),
    )
