"""Gradient boosting for large datasets, reproducing ``GBTRegressor``'s thresholds and trees from packed columns.

MLlib caches several objects per row and checkpoints them during training, which exhausts first the heap and then the
disk. Here a cached row takes one byte per feature and eight for its residual. Each tree level is a single Spark
aggregation over all rows, with a fixed-size result.
"""

import math
import operator
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from metropanel.forecasting import blocks
from metropanel.forecasting.blocks import ResidualUpdate, Splits
from metropanel.forecasting.mllib import Tree
from metropanel.forecasting.settings import ForecastSettings

# Every pass incurs task startup overhead. Tasks stream their blocks, so only the cached data grows with row count.
FEWEST_ROWS_PER_TASK = 1_000_000
MAX_ROWS_PER_TASK = 16_000_000
# Above this many tasks, histograms are partially merged on the executors first.
MAX_HISTOGRAMS_PER_MERGE = 200
# Residuals are re-cached after this many trees. In between, each pass applies the pending trees on the fly.
TREES_PER_CACHE = 3
# Each cache derives from the previous one. After this many, rebuild from the labels to keep the RDD lineage short.
CACHES_PER_LINEAGE = 17


class PackedRows(NamedTuple):
    """Packed training blocks, with each feature's bin ``edges`` and the residuals' quantization step, ``unit``."""

    blocks: RDD
    edges: Sequence[np.ndarray]
    unit: float


def pack_rows(
    rows: DataFrame, edges: Sequence[np.ndarray], count: int, sum_squared_labels: float
) -> PackedRows:
    """Pack ``count`` rows of features and a label into blocks, and repartition the blocks evenly."""
    # Boosting never increases the squared error, so this square root bounds any residual sum. Scale it to 61 bits.
    unit = math.ldexp(1.0, math.frexp(math.sqrt(count * sum_squared_labels))[1] - 61)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        math.ceil(count / FEWEST_ROWS_PER_TASK),
        num_cores * math.ceil(count / (num_cores * MAX_ROWS_PER_TASK)),
    )
    numeric_df = rows.select(*(rows[name].cast("double") for name in rows.columns))
    packed_df = numeric_df.mapInArrow(
        partial(blocks.pack, edges, unit), "bins binary, residuals binary"
    )
    return PackedRows(packed_df.repartition(num_partitions).rdd, edges, unit)


def fit_boosted_trees(rows: PackedRows, settings: ForecastSettings) -> list[Tree]:
    """Fit the trees sequentially. As in MLlib, the first fits the labels and the rest fit twice the residuals."""
    residuals, trees = _Residuals(rows), []
    try:
        root_histogram = residuals.tally({}, [0])[0]
        for tree_idx in range(max(settings.trees, 1)):
            gradient_factor, weight = (
                (2.0, float(settings.learning_rate)) if tree_idx else (1.0, 1.0)
            )
            splits, gains, node_stats, leaf_counts = _grow_tree(
                root_histogram, residuals.tally, settings.max_depth
            )
            means, scale = [
                total / count for count, total in node_stats
            ], gradient_factor * rows.unit
            deltas = [round(weight * gradient_factor * mean) for mean in means]
            residuals.subtract((splits, deltas))
            # All rows in a leaf get the same update, so the leaf counts determine the next root histogram exactly.
            root_histogram[1] -= sum(
                deltas[leaf] * counts for leaf, counts in leaf_counts.items()
            )
            gains = {node: gain * scale**2 for node, gain in gains.items()}
            trees.append(
                Tree(
                    weight,
                    splits,
                    gains,
                    [count for count, _ in node_stats],
                    [mean * scale for mean in means],
                )
            )
    finally:
        residuals.release()
    return trees


class _Residuals:
    """Residuals of the current ensemble, cached on the executors."""

    def __init__(self, rows: PackedRows):
        self._labels = rows.blocks
        self._shape = len(rows.edges), max(map(len, rows.edges)) + 1
        self._depth = (
            1 if rows.blocks.getNumPartitions() <= MAX_HISTOGRAMS_PER_MERGE else 2
        )
        self._corrections, self._caches = [], []
        self._cache(self._labels, 0)

    def tally(
        self, splits: Splits, leaves: Sequence[int], with_sums: bool = True
    ) -> np.ndarray:
        """Aggregate a histogram of row counts and residual sums by feature and bin for each node in ``leaves``."""
        build_histograms = partial(
            blocks.tally,
            self._shape,
            self._corrections[self._applied :],
            splits,
            leaves,
            with_sums,
        )
        histograms = (
            self._caches[-1]
            .mapPartitions(build_histograms)
            .treeReduce(operator.add, self._depth)
        )
        self.release(keep=1)
        return histograms

    def subtract(self, update: ResidualUpdate) -> None:
        self._corrections.append(update)
        if len(self._corrections) % (TREES_PER_CACHE * CACHES_PER_LINEAGE) == 0:
            self._cache(self._labels, 0)
        elif len(self._corrections) % TREES_PER_CACHE == 0:
            self._cache(self._caches[-1], self._applied)

    def release(self, keep: int = 0) -> None:
        while len(self._caches) > keep:
            self._caches.pop(0).unpersist()

    def _cache(self, source_rdd: RDD, num_applied: int) -> None:
        updated_rdd = source_rdd.map(
            partial(blocks.corrected, self._shape[0], self._corrections[num_applied:])
        )
        # A serialized cache would be compressed, forcing every pass to decompress it again.
        self._caches.append(updated_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        self._applied = len(self._corrections)


def _grow_tree(
    root_histogram: np.ndarray, build_histograms: Callable, max_depth: int
) -> tuple[Splits, dict[int, float], list[list[int]], dict[int, np.ndarray]]:
    """Grow one tree and return its splits, gains, per-node count and sum, and per-leaf counts by feature and bin.

    Uses histogram subtraction: only the smaller sibling is aggregated, and the larger one is derived from the parent.
    The last level is not split further, so only its counts are computed.
    """
    level_histograms, leaf_counts = {0: root_histogram}, {0: root_histogram[0]}
    splits = {}
    gains = {}
    node_stats = [root_histogram[:, 0].sum(axis=1).tolist()]
    for remaining_levels in reversed(range(max_depth)):
        level_splits = []
        for node, histogram in level_histograms.items():
            if best_split := _find_best_split(histogram):
                gains[node], feature_idx, split_bin, child_stats = best_split
                splits[node] = feature_idx, split_bin, len(node_stats)
                node_stats += child_stats
                level_splits.append(
                    (
                        histogram,
                        *sorted(
                            (len(node_stats) - 2, len(node_stats) - 1),
                            key=node_stats.__getitem__,
                        ),
                    )
                )
                del leaf_counts[node]
        if not level_splits:
            break
        level_histograms, child_histograms = {}, build_histograms(
            splits,
            [smaller for _, smaller, _ in level_splits],
            with_sums=remaining_levels > 0,
        )
        for (parent_histogram, smaller, larger), histogram in zip(
            level_splits, child_histograms, strict=True
        ):
            level_histograms |= {
                smaller: histogram,
                larger: parent_histogram - histogram,
            }
        leaf_counts |= {node: counts for node, (counts, _) in level_histograms.items()}
    return splits, gains, node_stats, leaf_counts


def _find_best_split(
    histogram: np.ndarray,
) -> tuple[float, int, int, list[list[int]]] | None:
    """Find the first split with the largest variance reduction.

    Return its gain, feature index, bin and each child's count and sum, or None if no split reduces the variance.
    """
    left = histogram.cumsum(axis=2)
    total = left[:, :, -1:]
    right = total - left
    mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gains = (left[0] / total[0]) * (right[0] / total[0]) * mean_diff**2
    feature_idx, split_bin = map(int, np.unravel_index(gains.argmax(), gains.shape))
    if gains[feature_idx, split_bin] <= 0:
        return None
    return (
        float(gains[feature_idx, split_bin]),
        feature_idx,
        split_bin,
        [side[:, feature_idx, split_bin].tolist() for side in (left, right)],
    )
