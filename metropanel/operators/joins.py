"""Join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, map_from_entries, struct


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that treats nulls as equal, as ``groupBy`` does."""
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def collect_period_map(
    df: DataFrame, key: str, period: str, output_column: str
) -> DataFrame:
    """Return one row per ``key``, with ``output_column`` mapping each month or year to the remaining columns.

    This lets tables of different grain join on the key alone, so each is shuffled once. Map size is bounded
    by the number of calendar periods.
    """
    measures = struct(*(column for column in df.columns if column not in (key, period)))
    return df.groupBy(key).agg(
        map_from_entries(collect_list(struct(period, measures))).alias(output_column)
    )
