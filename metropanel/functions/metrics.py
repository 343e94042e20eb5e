"""Aggregates for error metrics, correlation and distinct counts. All use partial aggregation before the shuffle."""

import operator
import sys
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    hll_sketch_agg,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

MIN_PAIRS = 3
# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a rank error of at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 1000


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Return the MAE, in the same unit as the input values."""
    return avg(F.abs(actual - predicted))


def mean_relative_error(actual: Column, predicted: Column) -> Column:
    """Return MAPE as a fraction. The divisor is floored at machine epsilon, so a zero actual gives a huge result."""
    return avg(
        F.abs(actual - predicted) / greatest(F.abs(actual), lit(sys.float_info.epsilon))
    )


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation of two non-null columns; null for fewer than three rows or a constant column."""
    return when(
        _both_non_constant(x, y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def slope(x: str, y: str) -> Column:
    """Return the least-squares slope of ``y`` on ``x`` with an intercept; null whenever the correlation is null."""
    return when(_both_non_constant(x, y), try_divide(covar_pop(x, y), var_pop(x)))


def distinct_sketch(*columns: str) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct combinations of ``columns``, skipping any with a null."""
    all_non_null = reduce(operator.and_, (col(name).isNotNull() for name in columns))
    return hll_sketch_agg(when(all_non_null, xxhash64(*columns)), SKETCH_BITS)


def _both_non_constant(x: str, y: str) -> Column:
    """Check that there are at least ``MIN_PAIRS`` rows and that neither column is constant.

    Compares min and max, because the floating-point variance of a constant may not be exactly zero.
    """
    return (count(x) >= MIN_PAIRS) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
