"""Deduplication, upserts and updates by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from metropanel.operators.sizing import estimate_shuffle_partitions


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key (nulls lowest), plus any extra aggregates.

    Using an aggregate instead of a window lets partial aggregation reduce a hot key to one row per task before
    the shuffle. In a streaming query, it keeps one row of state per key.
    """
    other_columns = [name for name in df.columns if name not in (*key, *order_by)]
    latest = df.groupBy(*key).agg(
        F.max(struct(*order_by, *other_columns)).alias("_latest"), *extra_aggs
    )
    output_columns = [
        name if name in key else col("_latest")[name].alias(name) for name in df.columns
    ]
    return latest.select(*output_columns, *latest.columns[len(key) + 1 :])


def merge_rows(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target``, including null values, and record each key's outcome in ``action``.

    Actions are ``inserted``, ``updated``, ``unchanged`` and ``kept`` (absent from the source). Columns that exist
    only in ``target`` keep their values.
    """
    value_columns = [name for name in source.columns if name not in key]
    target_only = [name for name in target.columns if name not in source.columns]
    old_df = target.select(*key, struct(*value_columns).alias("_old"), *target_only)
    new_df = source.select(*key, struct(*value_columns).alias("_new"))
    if num_partitions := estimate_shuffle_partitions(old_df, new_df):
        old_df = old_df.repartition(num_partitions, *key)
        new_df = new_df.repartition(num_partitions, *key)
    old, new = col("_old"), col("_new")
    action = (
        when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    joined = old_df.join(new_df, list(key), "full").withColumn("action", action)
    return joined.select(
        *key,
        *(coalesce(new, old)[name].alias(name) for name in value_columns),
        *target_only,
        "action",
    )


def update_matched(
    target: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Overwrite columns of matching ``target`` rows with the values from ``updates``, including nulls."""
    columns = [name for name in updates.columns if name not in key]
    new = col("_new")
    joined = target.join(
        updates.select(*key, struct(*columns).alias("_new")), list(key), "left"
    )
    updated = joined.withColumns(
        {name: when(new.isNull(), col(name)).otherwise(new[name]) for name in columns}
    )
    return updated.select(*target.columns)
