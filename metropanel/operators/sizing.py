"""Shuffle partition counts that scale with input size.

A session's shuffle partition count is fixed and adaptive execution can only lower it, so relying on it alone lets
each task's sort buffer or hash table grow with the data.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from metropanel.session import MAX_TASKS

# Narrow rows take roughly 50 times more space in a sort buffer or hash table than in Parquet.
FILE_BYTES_PER_TASK = 4 << 20


def estimate_input_bytes(*dfs: DataFrame) -> int:
    """Estimate total input size from plan statistics without running a job. Sources of unknown size are excluded."""
    default_size = (
        dfs[0].sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    plan_leaves = (
        df._jdf.queryExecution().optimizedPlan().collectLeaves() for df in dfs
    )
    sizes = (
        int(leaves.apply(i).stats().sizeInBytes())
        for leaves in plan_leaves
        for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < default_size)


def estimate_shuffle_partitions(*dfs: DataFrame) -> int | None:
    """Return a partition count that keeps shuffle tasks small, or None if default parallelism is sufficient."""
    num_partitions = min(
        math.ceil(estimate_input_bytes(*dfs) / FILE_BYTES_PER_TASK), MAX_TASKS
    )
    return (
        num_partitions
        if num_partitions > dfs[0].sparkSession.sparkContext.defaultParallelism
        else None
    )


def spread_by(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition large inputs to keep tasks small. A later window or aggregate by ``key`` needs no extra shuffle."""
    num_partitions = estimate_shuffle_partitions(rows)
    return rows.repartition(num_partitions, *key) if num_partitions else rows
