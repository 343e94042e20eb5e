"""Executor-side operations on packed training rows.

A block is a pair of byte strings: the bin index for each feature and row, and the residual for each row. Residuals
are integers, so their sums are exact in any order. A tree's ``splits`` map each internal node to its feature index,
the last bin routed left, and its left child's id. The right child has the next id, and the root is node 0.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Roughly the number of rows that fit in a core's CPU cache while building histograms.
BLOCK_ROWS = 60_000

Block = tuple[bytes, bytes]
Splits = dict[int, tuple[int, int, int]]
# A tree's splits and the per-node values to subtract from the residuals.
ResidualUpdate = tuple[Splits, list[int]]


def pack(
    edges: Sequence[np.ndarray], unit: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack rows of features and a label into blocks. Initial residuals are the labels in multiples of ``unit``."""
    bin_dtype = np.min_scalar_type(max(map(len, edges)))
    for table in _coalesce_batches(batches):
        *inputs, labels = (column.to_numpy() for column in table.columns)
        if not all(np.isfinite(column).all() for column in (*inputs, labels)):
            raise ValueError(
                "Training rows must not hold null, NaN or infinite values."
            )
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, inputs, strict=True)],
            bin_dtype,
        )
        residuals = np.rint(labels / unit).astype(np.int64)
        yield pa.record_batch(
            {"bins": [bins.tobytes()], "residuals": [residuals.tobytes()]}
        )


def corrected(
    inputs: int, corrections: Sequence[ResidualUpdate], block: Block
) -> Block:
    """Return the block with the residual updates from additional trees applied."""
    return (
        block[0],
        _update_residuals(*_unpack_block(block, inputs), corrections).tobytes(),
    )


def tally(
    shape: tuple[int, int],
    corrections: Sequence[ResidualUpdate],
    splits: Splits,
    leaves: Sequence[int],
    with_sums: bool,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Build a histogram of row counts and updated residual sums by feature and bin for each node in ``leaves``.

    The sums are zero unless ``with_sums`` is true.
    """
    inputs, num_bins = shape
    leaf_slots = {leaf: slot for slot, leaf in enumerate(leaves)}
    node_slots = [
        leaf_slots.get(node, len(leaves)) for node in range(2 * len(splits) + 1)
    ]
    counts, sums = histograms = np.zeros((2, inputs, len(leaves) * num_bins), np.int64)
    for block in blocks:
        bins, residuals = _unpack_block(block, inputs)
        row_slots = np.broadcast_to(
            _get_leaf_values(bins, splits, node_slots), len(residuals)
        )
        row_indices = np.flatnonzero(row_slots < len(leaves))
        bins = bins.take(row_indices, axis=1)
        leaf_offsets = (
            row_slots.take(row_indices).astype(np.min_scalar_type(counts.shape[1]))
            * num_bins
        )
        if with_sums:
            residuals = _update_residuals(
                bins, residuals.take(row_indices), corrections
            )
        for feature_idx, feature_bins in enumerate(bins):
            flat_indices = (leaf_offsets + feature_bins).astype(np.intp)
            counts[feature_idx] += np.bincount(flat_indices, minlength=counts.shape[1])
            if with_sums:
                np.add.at(sums[feature_idx], flat_indices, residuals)
    yield histograms.reshape(2, inputs, len(leaves), num_bins).transpose(2, 0, 1, 3)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _unpack_block(block: Block, inputs: int) -> tuple[np.ndarray, np.ndarray]:
    residuals = np.frombuffer(block[1], np.int64)
    bin_bytes = len(block[0]) // (inputs * len(residuals))
    return np.frombuffer(block[0], f"u{bin_bytes}").reshape(inputs, -1), residuals


def _update_residuals(
    bins: np.ndarray, residuals: np.ndarray, corrections: Sequence[ResidualUpdate]
) -> np.ndarray:
    for splits, deltas in corrections:
        residuals = residuals - np.array(deltas, np.int64).take(
            _get_leaf_values(bins, splits, range(len(deltas)))
        )
    return residuals


def _get_leaf_values(
    bins: np.ndarray, splits: Splits, node_values: Sequence[int]
) -> np.ndarray:
    """Return the entry of ``node_values`` for each row's leaf."""
    return _evaluate_subtree(
        0, bins, splits, np.array(node_values, np.min_scalar_type(max(node_values)))
    )


def _evaluate_subtree(
    node: int, bins: np.ndarray, splits: Splits, node_values: np.ndarray
) -> np.ndarray:
    """Select each row's leaf value with branchless arithmetic, depth-first and in place for CPU cache locality."""
    if node not in splits:
        return node_values[node]
    feature_idx, split_bin, left_child = splits[node]
    left = _evaluate_subtree(left_child, bins, splits, node_values)
    right = _evaluate_subtree(left_child + 1, bins, splits, node_values)
    result = (
        (bins[feature_idx] > split_bin)
        .view(np.uint8)
        .astype(node_values.dtype, copy=False)
    )
    right ^= left
    result *= right
    result ^= left
    return result
