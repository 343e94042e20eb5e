"""Constraint validation that runs before every write to the star schema is committed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from metropanel.operators.constraints import has_any_null, find_duplicate_keys
from metropanel.operators.sizing import spread_by
from metropanel.warehouse.schema import TableSpec


class ConstraintViolation(ValueError):
    """Raised when rows fail validation; nothing is written. ``problems`` counts offending keys by violation type."""

    def __init__(self, table: str, violations: dict[str, int]):
        summary = ", ".join(f"{kind}: {count}" for kind, count in violations.items())
        super().__init__(f"Refused rows for {table} ({summary}).")
        self.table = table
        self.problems = violations


def validate(spec: TableSpec, df: DataFrame, parent_df: DataFrame | None) -> None:
    """Raise :class:`ConstraintViolation` if ``df`` violates the table's constraints.

    Not-null, primary key and foreign key constraints are checked in a single pass over only those columns.
    """
    partitioned_df = spread_by(df, spec.key)
    key_stats_df = partitioned_df.groupBy(*spec.key).agg(
        F.count("*").alias("copies"), F.max(has_any_null(spec.required)).alias("gap")
    )
    foreign_key = list(spec.parent.key) if spec.parent else []
    counts_df = key_stats_df.groupBy(*foreign_key).agg(
        count_if("gap").alias("missing_value"),
        count_if(col("copies") > 1).alias("repeated_key"),
    )
    if spec.parent:
        joined_df = counts_df.join(
            parent_df.select(*foreign_key, lit(True).alias("known")),
            foreign_key,
            "left",
        )
        is_orphan = col("known").isNull() & ~has_any_null(foreign_key)
        counts_df = joined_df.select(
            "missing_value",
            "repeated_key",
            is_orphan.cast("int").alias("unknown_metro"),
        )
    duplicate_dfs = (
        find_duplicate_keys(df, [name]).select(lit(1).alias(f"repeated_{name}"))
        for name in spec.unique
    )
    violations_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        duplicate_dfs,
        counts_df,
    )
    totals = violations_df.agg(
        *(F.sum(name).alias(name) for name in violations_df.columns)
    ).first()
    if violations := {kind: count for kind, count in totals.asDict().items() if count}:
        raise ConstraintViolation(spec.name, violations)
