"""Connected components of a graph of any size, by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, tasks compute the components of their local edges. Every node takes as its leader the node with
the lowest priority value that any task connected it to, and the edges are rewritten between leaders. Priorities
are rehashed in every iteration, so even a long chain shrinks by a steady fraction and the number of iterations is
logarithmic.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from metropanel.operators.skew import join_lookup
from metropanel.scratch import materialize


def connected_components(edges: DataFrame, links_at_once: int = 250_000) -> DataFrame:
    """Map each ``node`` in the non-null long columns ``a`` and ``b`` to the ``leader`` of its connected component.

    A task processes at most ``links_at_once`` edges at a time. The leader is a node of the component; which one
    depends on how the edges are partitioned. High-degree nodes are pre-aggregated before shuffles and salted in joins.
    """
    leader_maps = []
    remaining_edges = materialize(edges.select("a", "b").distinct())
    find_leaders = partial(_find_local_leaders, links_at_once=links_at_once)
    while not remaining_edges.isEmpty():
        priorities = {
            f"{endpoint}_priority": xxhash64(endpoint, lit(len(leader_maps)))
            for endpoint in ("a", "b")
        }
        local_leaders = remaining_edges.withColumns(priorities).mapInArrow(
            find_leaders, "node long, leader long, priority long"
        )
        leader_maps.append(
            materialize(
                local_leaders.groupBy("node").agg(
                    min_by("leader", "priority").alias("leader")
                )
            )
        )
        contracted = _replace_with_leaders(
            _replace_with_leaders(remaining_edges, "a", leader_maps[-1]),
            "b",
            leader_maps[-1],
        )
        remaining_edges = materialize(contracted.where(col("a") != col("b")).distinct())

    if not leader_maps:
        return remaining_edges.select(col("a").alias("node"), col("b").alias("leader"))
    leaders = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        leaders = materialize(_replace_with_leaders(leader_map, "leader", leaders))
    return leaders


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components connected by the edges from ``a`` to ``b``, using a task-local union-find.

    Nodes are indices into ``roots``, which stores the smallest index in each node's component and is updated in place.
    """
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_local_leaders(
    batches: Iterator[pa.RecordBatch], links_at_once: int
) -> Iterator[pa.RecordBatch]:
    """For each batch of edges, map every node to the node with the lowest priority value in its local component."""
    for edges in _rebatch(batches, links_at_once):
        nodes, first_indices, inverse = np.unique(
            np.append(edges["a"], edges["b"]), return_index=True, return_inverse=True
        )
        priorities = np.append(edges["a_priority"], edges["b_priority"])[first_indices]
        order = priorities.argsort(kind="stable")
        roots = np.arange(len(nodes))
        union_components(roots, *order.argsort()[inverse].reshape(2, -1))
        leaders = order[roots]
        yield pa.record_batch(
            {
                "node": nodes[order],
                "leader": nodes[leaders],
                "priority": priorities[leaders],
            }
        )


def _rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while len(table) >= batch_size:
            yield table[:batch_size]
            table = table[batch_size:]
        buffer = table.to_batches() if len(table) else []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in a column with its leader, if it has one."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("next"))
    joined = join_lookup(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("next", column)).select(*df.columns)
