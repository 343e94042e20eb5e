"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) of document statistics.

Good and bad documents are each modelled as a normal distribution over the transformed statistics. Spark aggregates
the moments of all labelled documents, only two rows are collected to the driver, and scoring is a column expression.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, exp, lit

from metropanel.llm.columns import temp_column_name
from metropanel.llm.gaussians import (
    Ellipsoid,
    array_to_columns,
    mean_and_covariance,
    moment_sums,
    squared_mahalanobis_distance,
)
from metropanel.llm.statistics import text_counts, stabilize_variance
from metropanel.operators.skew import fits_broadcast

# Keeps the covariance invertible when a feature is constant across all training documents.
MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Prior log-odds of a good document and the two class distributions. If either is missing, only the prior is used."""

    prior_log_odds: float
    good: Ellipsoid | None = None
    bad: Ellipsoid | None = None

    def probability(self, features: list[Column]) -> Column:
        """Compute the posterior probability of the good class from the difference of the two log-densities."""
        log_odds = lit(self.prior_log_odds)
        if self.good and self.bad:
            good_deviance, bad_deviance = (
                squared_mahalanobis_distance(features, gaussian)
                + gaussian.log_determinant
                for gaussian in (self.good, self.bad)
            )
            log_odds += (bad_deviance - good_deviance) / 2
        return 1 / (1 + exp(-log_odds))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit the model on all documents labelled 1 (good) or 0 (bad) in ``labels``. No text is shuffled.

    Each class covariance is shrunk by ``pooling`` towards the pooled covariance, and then by ``shrinkage`` towards
    its own diagonal. Other labels and null ids are ignored, duplicate labels count once, and a document with both
    labels counts for both classes. Null text is treated as empty. The prior uses add-one smoothing, so with no
    labels every document scores 0.5.
    """
    valid_labels = labels.select(
        col(id_column).alias("id"), col(label).alias("label")
    ).where(col("label").isin(0, 1))
    texts = documents.select(col(id_column).alias("id"), col(text).alias("text"))
    if fits_broadcast(valid_labels):
        # Optimization only: skip computing statistics for unlabelled documents.
        texts = texts.join(broadcast(valid_labels), "id", "left_semi")
    examples = texts.select("id", text_counts("text").alias("counts")).join(
        valid_labels.distinct(), "id"
    )
    features = stabilize_variance(col("counts"))
    with_features = examples.withColumns(features)
    sums_by_label = dict(
        with_features.groupBy("label")
        .agg(moment_sums([col(name) for name in features]))
        .collect()
    )

    class_counts = [
        sums_by_label[class_label][0] if class_label in sums_by_label else 0
        for class_label in (1, 0)
    ]
    prior_log_odds = math.log((class_counts[0] + 1) / (class_counts[1] + 1))
    if not all(class_counts):
        return QualityModel(prior_log_odds)
    means, covariances = zip(
        *(mean_and_covariance(sums_by_label[class_label]) for class_label in (1, 0))
    )
    pooled_cov = np.average(covariances, axis=0, weights=class_counts)
    blended_covs = [(1 - pooling) * cov + pooling * pooled_cov for cov in covariances]
    shrunk_covs = [
        (1 - shrinkage) * cov + np.diag(shrinkage * cov.diagonal() + MIN_VARIANCE)
        for cov in blended_covs
    ]
    return QualityModel(prior_log_odds, *map(Ellipsoid.of, means, shrunk_covs))


def with_quality_score(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
    text: str = "text",
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``predicted`` (1 if the score is at least ``threshold``, else 0), without a shuffle.

    The score depends only on the text. Null text is treated as empty.
    """
    temp_name = temp_column_name()
    features = stabilize_variance(col(temp_name))
    with_features = documents.withColumn(temp_name, text_counts(text)).withColumn(
        temp_name, array(*features.values())
    )
    scored = with_features.withColumn(
        "score", model.probability(array_to_columns(col(temp_name), len(features)))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int")).drop(
        temp_name
    )
