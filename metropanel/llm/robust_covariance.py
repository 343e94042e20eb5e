"""Minimum covariance determinant (MCD) estimates for any number of populations of any size.

The estimate is the mean and covariance of the ``support`` fraction of a population with the smallest covariance
determinant. Following Rousseeuw and Van Driessen (1999), it is computed with concentration steps (C-steps): select
the points nearest to the current estimate and refit on them. Each population is first hash-partitioned into small
blocks, each fitted within a single task. The block estimate with the smallest determinant then initializes C-steps
over the whole population, which run as Spark aggregations. Both phases use every point, and neither requires a
population to fit in one task.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    flatten,
    floor,
    log2,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from metropanel.llm.columns import map_values
from metropanel.llm.gaussians import (
    ELLIPSOID_DDL,
    Ellipsoid,
    array_to_columns,
    mean_and_covariance,
    moment_sums,
    squared_mahalanobis_distance,
)
from metropanel.operators.skew import join_lookup
from metropanel.scratch import materialize

BLOCK_POINTS = 400
# Points are bucketed by distance into shells, so one aggregation yields both the nearest subset and its moments.
SHELLS_PER_DOUBLING = 16
# Convergence threshold: stop once a step no longer reduces the log-determinant by more than this.
TOLERANCE = 0.01


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the chi-squared quantile using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    return dof * NormalDist(1 - variance, math.sqrt(variance)).inv_cdf(probability) ** 3


def chi_squared_cdf(value: float, dof: int) -> float:
    """Return the approximate chi-squared CDF, the inverse of :func:`chi_squared_quantile`."""
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance)).cdf((value / dof) ** (1 / 3))


@dataclass(frozen=True)
class ConcentrationStep:
    """Regularized C-step. ``least_spreads`` are per-axis standard deviations, squared and added to the diagonal.

    Regularization keeps the covariance invertible when most points share a value on some axis. It also puts a
    lower bound on the determinant, which guarantees termination.
    """

    least_spreads: tuple[float, ...]
    support: float

    def __post_init__(self):
        if not 0.5 <= self.support < 1 or min(self.least_spreads) <= 0:
            raise ValueError(
                "The support must be at least 0.5 and below 1, and every spread positive."
            )

    def of_block(self, flat_points: np.ndarray) -> Ellipsoid:
        """Fit one block to convergence, starting from the per-axis medians and median absolute deviations."""
        points = flat_points.reshape(-1, len(self.least_spreads))
        center = np.median(points, axis=0)
        estimate = self._ellipsoid(
            center, np.diag(np.median(np.square(points - center), axis=0))
        )
        prev_log_det = math.inf
        while True:
            distance_order = np.argsort(
                estimate.squared_distances(points), kind="stable"
            )
            nearest = points[distance_order[: math.ceil(self.support * len(points))]]
            estimate = self._ellipsoid(
                nearest.mean(axis=0), np.cov(nearest.T, bias=True)
            )
            if estimate.log_determinant >= prev_log_det - TOLERANCE:
                return estimate
            prev_log_det = estimate.log_determinant

    def of_shells(self, shells: list[list[float]]) -> Ellipsoid:
        """Fit from the moment sums of the inner shells, prorating the shell at the support boundary."""
        sums = np.array(shells)
        counts = sums[:, 0]
        remaining_support = np.ceil(self.support * counts.sum()) - (
            counts.cumsum() - counts
        )
        return self._ellipsoid(
            *mean_and_covariance(np.clip(remaining_support / counts, 0, 1) @ sums)
        )

    def _ellipsoid(self, center: np.ndarray, covariance: np.ndarray) -> Ellipsoid:
        """Build an ellipsoid, scaling the covariance for consistency with normal data and then regularizing it."""
        dof = len(center)
        consistency_factor = self.support / chi_squared_cdf(
            chi_squared_quantile(self.support, dof), dof + 2
        )
        return Ellipsoid.of(
            center,
            consistency_factor * covariance + np.diag(np.square(self.least_spreads)),
        )


def compute_robust_estimates(
    points: DataFrame, c_step: ConcentrationStep, min_points: int
) -> DataFrame:
    """Return an ``estimate`` for each ``population`` with at least ``min_points`` distinct ``point`` values.

    Points are deduplicated so that copies of one document cannot make all the others look like outliers.
    """
    distinct_points = materialize(points.select("population", "point").distinct())
    sizes = materialize(
        distinct_points.groupBy("population").count().where(col("count") >= min_points)
    )
    active = materialize(
        _starts(join_lookup(distinct_points, sizes, ["population"]), c_step)
    )
    converged = active.limit(0)
    while not active.isEmpty():
        updated = materialize(
            _run_concentration_step(
                join_lookup(distinct_points, active, ["population"]), c_step
            )
        )
        improved = col("estimate.log_determinant") < col("before") - TOLERANCE
        converged = converged.unionByName(updated.where(~improved))
        active = updated.where(improved).withColumn(
            "before", col("estimate.log_determinant")
        )
    return converged.drop("before")


def _starts(points_with_counts: DataFrame, c_step: ConcentrationStep) -> DataFrame:
    block_id = pmod(xxhash64("point"), ceil(col("count") / BLOCK_POINTS))
    blocks = points_with_counts.groupBy("population", block_id).agg(
        flatten(sort_array(collect_list("point"))).alias("flat")
    )
    estimate = map_values(
        c_step.of_block,
        col("flat"),
        ELLIPSOID_DDL,
        lambda flat_points: flat_points.values.to_numpy(),
    )
    best_estimate = min_by(
        "estimate", struct("estimate.log_determinant", "estimate.center")
    )
    # A block's determinant is a valid baseline for the first step only if the block is the whole population.
    baseline_log_det = when(
        count("*") == 1, F.min("estimate.log_determinant")
    ).otherwise(math.inf)
    by_population = blocks.withColumn("estimate", estimate).groupBy("population")
    return by_population.agg(
        best_estimate.alias("estimate"), baseline_log_det.alias("before")
    )


def _run_concentration_step(
    points_with_estimates: DataFrame, c_step: ConcentrationStep
) -> DataFrame:
    point = array_to_columns(col("point"), len(c_step.least_spreads))
    shell = floor(
        SHELLS_PER_DOUBLING
        * log2(1 + squared_mahalanobis_distance(point, col("estimate")))
    )
    shells = points_with_estimates.groupBy(
        "population", "before", shell.alias("shell")
    ).agg(moment_sums(point).alias("sums"))
    sorted_sums = sort_array(collect_list(struct("shell", "sums")))["sums"]
    population_shells = shells.groupBy("population", "before").agg(
        sorted_sums.alias("shells")
    )
    estimate = map_values(c_step.of_shells, col("shells"), ELLIPSOID_DDL)
    return population_shells.select("population", "before", estimate.alias("estimate"))
