"""Hot key detection and joins that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    greatest,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    try_element_at,
    xxhash64,
)

from metropanel.session import get_broadcast_threshold, get_shuffle_partitions

# Rows are counted per hash bucket, so the size of the aggregate is independent of key cardinality.
BUCKETS_PER_TASK = 16
MIN_HOT_KEY_ROWS = 1_000
# Hash partitioning distributes splits unevenly; several splits per task balance the load.
SPLITS_PER_TASK = 4
# Per-key overhead in a broadcast hash table, excluding the key's own bytes.
BYTES_PER_ENTRY = 32


def compute_salt_factor(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return the number of salt values for each row's key (1 unless it is hot), or None if no key is hot.

    This scans the key columns once. A key that shares a hash bucket with a hot key is also salted,
    which adds a little overhead but does not affect results.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bucket = pmod(xxhash64(*key), lit(BUCKETS_PER_TASK * num_partitions)).cast("int")
    bucket_counts = df.groupBy(bucket.alias("slot")).count()
    stats = bucket_counts.agg(
        collect_list(struct("slot", "count")).alias("slots"),
        F.sum("count").alias("rows"),
    )
    threshold = greatest(col("rows") / num_partitions, lit(MIN_HOT_KEY_ROWS))
    hot_buckets = F.filter("slots", lambda entry: entry["count"] > threshold)
    factors = transform(
        hot_buckets,
        lambda entry: entry.withField(
            "count", ceil(SPLITS_PER_TASK * entry["count"] / threshold)
        ),
    )
    # There are fewer hot buckets than partitions, so they can be embedded in the plan as a single literal.
    factors_json = stats.select(to_json(factors)).first()[0]
    if factors_json == "[]":
        return None
    factor_by_bucket = map_from_entries(
        from_json(lit(factors_json), "array<struct<slot: int, count: int>>")
    )
    return coalesce(try_element_at(factor_by_bucket, bucket), lit(1))


def join_distinct(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Deduplicate ``df`` and join it (inner, left, semi or anti) to a ``lookup`` with unique keys.

    Duplicates are combined before the shuffle, and the distinct rows of a hot key are salted.
    Adaptive execution alone is not enough: it cannot split a skewed join whose other side is an aggregate.
    """
    return _join_salted(df.distinct(), lookup, key, how, compute_salt_factor(df, key))


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` (inner, left, semi or anti) to a ``lookup`` with few rows per key.

    The lookup is broadcast if it is within the session's threshold; otherwise hot keys are salted. Pass stored or
    materialized DataFrames: only those have a known size, and the key columns of ``df`` may be scanned twice.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(key), how)
    return _join_salted(df, lookup, key, how, compute_salt_factor(df, key))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the session's broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= get_broadcast_threshold(df.sparkSession)


def filter_by_values(
    df: DataFrame, column: str, allowed_values: DataFrame
) -> DataFrame:
    """Return the distinct rows whose ``column`` value is in ``allowed_values``, which must have no duplicates.

    Spark cannot predict an aggregate's output cardinality and would shuffle all rows to find out, so the values
    are measured first. They are broadcast if within the session's threshold; otherwise a skew-aware join is used.
    """
    values = allowed_values.select(column)
    size_bytes = (
        values.agg(
            F.sum(octet_length(col(column).cast("string")) + BYTES_PER_ENTRY)
        ).first()[0]
        or 0
    )
    if size_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(values), column, "left_semi").distinct()
    return join_distinct(df, values, [column], "left_semi")


def _join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    salt_factor: Column | None,
) -> DataFrame:
    if salt_factor is None:
        return df.join(lookup, list(key), how)
    salted = df.withColumn("_salt", pmod(F.hash(struct("*")), salt_factor))
    # Equal keys hash to the same bucket only if they have the same data type.
    cast_lookup = lookup.withColumns(
        {name: col(name).cast(df.schema[name].dataType) for name in key}
    )
    replicated_lookup = cast_lookup.withColumn(
        "_salt", explode(sequence(lit(0), salt_factor - 1))
    )
    return salted.join(replicated_lookup, [*key, "_salt"], how).drop("_salt")
