"""Split an ordered corpus into contiguous shards of approximately equal size in bytes.

Rows are range-partitioned by sort key. Partition totals give each partition's offset, a running sum within the
partition gives each row's offset, and shard boundaries fall at equal byte intervals. Only DataFrame functions are
used, rows are shuffled once, and they stay evenly distributed across tasks even when there are few shards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    struct,
)

from metropanel.llm.columns import temp_column_name, utf8_bytes
from metropanel.operators.ranges import Ranges
from metropanel.operators.skew import SPLITS_PER_TASK
from metropanel.session import MAX_TASKS, get_shuffle_partitions

# Limits the size of the broadcast table that holds each shard's first row number.
MAX_SHARDS = 1_000_000


def stored_size(text: str = "text") -> Column:
    """Return the UTF-8 byte length of a text column (0 for null), plus one byte for the separator."""
    return octet_length(utf8_bytes(text)).cast("long") + 1


def with_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    order_by: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Add each row's zero-based ``shard``, zero-based ``slot`` in that shard, and ``byte_offset`` in the corpus.

    Rows are assigned by their byte midpoint, so a shard deviates from its target size by less than the largest row.
    A row larger than the target can leave shards empty. A null or negative ``size`` is treated as 0. Nulls sort
    first in ``order_by``. Ties are broken by ascending size, and rows that still tie are adjacent in arbitrary order.
    Append a text hash to ``order_by`` if many rows may tie, or prepend one to randomize the corpus order.

    The result is independent of input partitioning. ``df`` is scanned several times, so materialize it first.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be between 1 and {MAX_SHARDS}.")
    key_col, partition_col, offsets_col, row_number_col, first_row_col = (
        temp_column_name() for _ in range(5)
    )
    sort_fields = [
        (col(column) if isinstance(column, str) else column).alias(f"by_{i}")
        for i, column in enumerate(order_by)
    ]
    keyed = df.withColumn(
        key_col, struct(*sort_fields, greatest(size.cast("long"), lit(0)).alias("size"))
    )
    ranges = Ranges.of(
        keyed,
        col(key_col),
        min(SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_TASKS),
    )
    partitioned = keyed.withColumn(partition_col, ranges.number(col(key_col)))
    row_size = col(key_col)["size"]

    offsets = _compute_partition_offsets(
        partitioned.select(
            col(partition_col).alias("partition"), row_size.alias("size")
        )
    )
    running_window = (
        Window.partitionBy(partition_col)
        .orderBy(key_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = partitioned.join(
        broadcast(offsets.toDF(partition_col, offsets_col)), partition_col
    ).withColumns(
        {
            "byte_offset": col(offsets_col)["bytes"]
            + F.sum(row_size).over(running_window)
            - row_size,
            row_number_col: col(offsets_col)["rows"]
            + row_number().over(running_window),
        }
    )
    # Use a decimal because the byte offset times the shard count can overflow a long.
    twice_midpoint = (2 * col("byte_offset") + row_size).cast("decimal(20, 0)")
    shard_id = call_function(
        "div",
        twice_midpoint * num_shards,
        greatest(2 * col(offsets_col)["all_bytes"], lit(1)),
    )
    sharded = with_offsets.withColumn(
        "shard", least(shard_id, lit(num_shards - 1)).cast("int")
    )
    first_rows = sharded.groupBy("shard").agg(
        F.min(row_number_col).alias(first_row_col)
    )
    with_slots = sharded.join(broadcast(first_rows), "shard").withColumn(
        "slot", col(row_number_col) - col(first_row_col)
    )
    return with_slots.drop(
        key_col, partition_col, offsets_col, row_number_col, first_row_col
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. A shard may span many files, each sorted by ``slot``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_partition_offsets(sizes: DataFrame) -> DataFrame:
    """Return the ``bytes`` and ``rows`` before each partition. The global window has at most ``MAX_TASKS`` rows."""
    totals = sizes.groupBy("partition").agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    running_window = Window.orderBy("partition")
    offsets = [
        (F.sum(name).over(running_window) - col(name)).alias(name)
        for name in ("bytes", "rows")
    ]
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals.select(
        "partition",
        struct(*offsets, F.sum("bytes").over(full_window).alias("all_bytes")),
    )
