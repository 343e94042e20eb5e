"""Means and covariances from mergeable Spark aggregates, and Mahalanobis distances as column expressions."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

ELLIPSOID_DDL = (
    "struct<center: array<double>, whitening: array<double>, log_determinant: double>"
)


class Ellipsoid(NamedTuple):
    """A center and a covariance, stored as its inverse Cholesky factor (row-major) so it is factored only once."""

    center: list[float]
    whitening: list[float]
    log_determinant: float

    @classmethod
    def of(cls, center: np.ndarray, covariance: np.ndarray) -> "Ellipsoid":
        factor = np.linalg.cholesky(covariance)
        return cls(
            center.tolist(),
            np.linalg.inv(factor).ravel().tolist(),
            2 * float(np.log(factor.diagonal()).sum()),
        )

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        whitening = np.reshape(self.whitening, (len(self.center), -1))
        return np.square((points - self.center) @ whitening.T).sum(axis=1)


def array_to_columns(array: Column, n_dims: int) -> list[Column]:
    """Split an array column into one column per dimension."""
    return [array[dim] for dim in range(n_dims)]


def squared_mahalanobis_distance(
    point: Sequence[Column], ellipsoid: Ellipsoid | Column
) -> Column:
    """Compute a point's squared Mahalanobis distance from an ellipsoid, given as a constant or a struct column."""
    n_dims = len(point)
    centered = [value - ellipsoid.center[dim] for dim, value in enumerate(point)]
    whitened = (
        reduce(
            operator.add,
            (
                centered[dim] * ellipsoid.whitening[row * n_dims + dim]
                for dim in range(row + 1)
            ),
        )
        for row in range(n_dims)
    )
    return reduce(operator.add, (F.pow(value, 2) for value in whitened))


def moment_sums(point: Sequence[Column]) -> Column:
    """Aggregate the point count, per-dimension sums and sums of pairwise products into one array."""
    pairs = combinations_with_replacement([lit(1.0), *point], 2)
    return F.array(*(F.sum(left * right) for left, right in pairs))


def mean_and_covariance(sums: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and population covariance from the output of :func:`moment_sums`."""
    size = int((2 * len(sums)) ** 0.5)
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = np.divide(sums, sums[0])
    moments = upper + np.triu(upper, 1).T
    mean = moments[0, 1:]
    return mean, moments[1:, 1:] - np.outer(mean, mean)
