"""Exact row numbers, ranks and quantiles over groups that are too large for one task.

A regular window sends an entire group to one task. These operators instead split the sort order into ranges of
similar size, process each range independently, and combine the results using offsets from per-range row counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    exists,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    rank,
    spark_partition_id,
    when,
    xxhash64,
)

from metropanel.operators.joins import null_safe_join
from metropanel.operators.ranges import Ranges
from metropanel.operators.skew import SPLITS_PER_TASK
from metropanel.scratch import checkpoint, materialize
from metropanel.session import MAX_TASKS, get_shuffle_partitions

# Identifies a block: a subset of a group's rows that is processed by one task.
BLOCK_KEY = ("_range", "_salt")


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add global row numbers starting at 1, sorted by ``order_by``, which must uniquely identify each row.

    The result is sorted in that order both within and across partitions.
    """
    sorted_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    ).sortWithinPartitions(*order_by)
    # Range boundaries are resampled on every evaluation, so checkpoint to keep them consistent across both passes.
    indexed = checkpoint(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    # One row per partition, so the global window and the broadcast both stay small.
    sizes = indexed.groupBy("_range").agg(
        count("*").alias("_size"), F.min("_place").alias("_first")
    )
    offset = _preceding_row_count(Window.orderBy("_range")) - col("_first") + 1
    offsets = broadcast(sizes.select("_range", offset.alias("_shift")))
    return indexed.join(offsets, "_range").select(
        (col("_place") + col("_shift")).alias(output_column), *df.columns
    )


def with_value_ranges(df: DataFrame, value: Column) -> DataFrame:
    """Assign each row to a range by its non-null ``value``. Pass a stored or materialized DataFrame.

    ``_range`` increases with the value. Boundaries are quantiles chosen so that each range holds a fraction of
    one task's rows; any value more frequent than that becomes a boundary. Each boundary value gets its own
    range, flagged ``_tied``, whose rows need no sorting and are further distributed by ``_salt``, a hash of
    the entire row. The quantiles are approximate, but they only affect partitioning.
    """
    num_splits = min(
        SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_TASKS
    )
    ranges = Ranges.of(df, value, num_splits)
    indexed = df.withColumn("_edge", ranges.number(value))
    range_index = col("_edge")
    is_tied = value.eqNullSafe(get(ranges.edges, range_index - 1))
    return indexed.select(
        *df.columns,
        (2 * range_index - is_tied.cast("int")).alias("_range"),
        is_tied.alias("_tied"),
        when(is_tied, pmod(xxhash64(*df.columns), lit(num_splits)))
        .otherwise(0)
        .alias("_salt"),
    )


def with_ranks(
    df: DataFrame, value: str, groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a rank column per entry in ``groupings``: 1 plus the count of group rows with a greater non-null ``value``.

    Each block is shuffled with one extra offset row holding the row count of all higher ranges. This avoids
    a join, and a grouping that refines the previous one needs no additional shuffle.
    ``df`` is scanned several times, so pass a stored or materialized DataFrame.
    """
    ranked = bucketed = with_value_ranges(df, col(value))
    for name, group_by in groupings.items():
        sizes = bucketed.groupBy(*group_by, *BLOCK_KEY).agg(count("*").alias("_size"))
        offset = _preceding_row_count(
            Window.partitionBy(*group_by).orderBy(desc("_range"))
        )
        ranked = ranked.unionByName(
            sizes.select(*group_by, *BLOCK_KEY, offset.alias(name)),
            allowMissingColumns=True,
        )
    for name, group_by in groupings.items():
        # Offset rows have a null value, so they sort last and do not affect the ranks.
        block_window = Window.partitionBy(*group_by, *BLOCK_KEY).orderBy(
            desc_nulls_last(value)
        )
        full_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = ranked.withColumn(
            name, F.max(name).over(full_window) + rank().over(block_window)
        )
    return ranked.where(col(value).isNotNull()).select(*df.columns, *groupings)


def exact_medians(
    df: DataFrame, group_by: Sequence[str], value: str, output_column: str
) -> DataFrame:
    """Compute the median of a non-null ``value`` per group, averaging the two middle values for an even count.

    ``df`` is scanned several times, so pass a stored or materialized DataFrame.
    """
    scaled_count = 2 * col("_reached")
    total = col("_total")
    lower = F.min(when(scaled_count >= total, col(value)))
    upper = F.min(when(scaled_count > total, col(value)))
    return (
        _get_quantile_candidates(df, group_by, value, [1], 2)
        .groupBy(*group_by)
        .agg(((lower + upper) / 2).alias(output_column))
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value: str,
    num_bins: int,
    output_column: str,
) -> DataFrame:
    """Compute a per-group array of the ``num_bins + 1`` quantiles that split a non-null ``value`` into equal-size bins.

    Element 0 is the minimum. Element k is the value at 1-based position ``ceil(k * row_count / num_bins)`` in ascending
    order, including duplicates. ``df`` is scanned several times, so pass a stored or materialized DataFrame.
    """
    indices = range(num_bins + 1)
    scaled_count = num_bins * col("_reached")
    quantiles = (
        F.min(when(scaled_count >= k * col("_total"), col(value))) for k in indices
    )
    return (
        _get_quantile_candidates(df, group_by, value, indices, num_bins)
        .groupBy(*group_by)
        .agg(array(*quantiles).alias(output_column))
    )


def _get_quantile_candidates(
    df: DataFrame,
    group_by: Sequence[str],
    value: str,
    indices: Sequence[int],
    num_bins: int,
) -> DataFrame:
    """Return distinct values near each ``k / num_bins`` quantile, with cumulative count ``_reached`` and group ``_total``.

    Per-range counts identify the ranges that contain a quantile, and only those are sorted.
    """
    bucketed = with_value_ranges(df.select(*group_by, value), col(value))
    sizes = bucketed.groupBy(*group_by, "_range", "_tied").agg(
        count("*").alias("_size"), F.min(value).alias(value)
    )
    group_window = Window.partitionBy(*group_by)
    range_stats = sizes.withColumns(
        {
            "_below": _preceding_row_count(group_window.orderBy("_range")),
            "_total": F.sum("_size").over(group_window),
        }
    )
    offset = col("_below")
    total = col("_total")
    is_tied = col("_tied")
    start = num_bins * offset
    end = num_bins * (offset + col("_size"))
    # Materializing gives Spark size statistics, so it can broadcast a small result instead of shuffling the input.
    candidate_ranges = materialize(
        range_stats.where(
            exists(lit(list(indices)), lambda k: (k * total).between(start, end))
        )
    )

    # A tied range has a single value, so its rows do not need to be counted again.
    range_columns = [*group_by, "_range", "_below", "_total"]
    candidate_rows = null_safe_join(
        bucketed.where(~is_tied),
        candidate_ranges.select(*range_columns),
        [*group_by, "_range"],
    )
    value_counts = candidate_rows.groupBy(*range_columns, value).agg(
        count("*").alias("_size")
    )
    candidates = value_counts.unionByName(candidate_ranges.where(is_tied).drop("_tied"))

    range_window = Window.partitionBy(*group_by, "_range").orderBy(value)
    return candidates.withColumn("_reached", offset + F.sum("_size").over(range_window))


def _preceding_row_count(window: WindowSpec) -> Column:
    """Sum ``_size`` over all ranges preceding the current row's range."""
    return coalesce(
        F.sum("_size").over(window.rangeBetween(Window.unboundedPreceding, -1)), lit(0)
    )
