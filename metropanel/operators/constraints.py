"""Checks for not-null, unique and foreign key constraints, which Parquet tables do not enforce."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, when


def has_any_null(required_columns: Sequence[str]) -> Column:
    """Return whether any required column is null. Empty strings do not count as null."""
    return reduce(operator.or_, (col(name).isNull() for name in required_columns))


def find_incomplete_rows(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return rows with nulls in required columns, listing those columns in ``missing_columns``."""
    missing_columns = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in required_columns)
    )
    return df.where(has_any_null(required_columns)).withColumn(
        "missing_columns", missing_columns
    )


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their row count (``copies``) and any extra aggregates, skipping keys with nulls."""
    key_counts = (
        df.where(~has_any_null(key))
        .groupBy(*key)
        .agg(count("*").alias("copies"), *extra_aggs)
    )
    return key_counts.where(col("copies") > 1)


def find_orphan_keys(
    df: DataFrame, parent: DataFrame, column: str, *extra_aggs: Column
) -> DataFrame:
    """Return non-null ``column`` values missing from ``parent``, with their ``row_count`` and any extra aggregates.

    Aggregating before the join reduces each value to one row, so hot keys cannot skew the join.
    """
    key_counts = (
        df.where(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("row_count"), *extra_aggs)
    )
    return key_counts.join(parent.select(column), column, "left_anti")
