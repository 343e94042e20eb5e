"""Unsupervised quality rules: reject documents whose statistics are outliers within their peer group.

Documents are grouped by language and source. Each group's center and covariance are minimum covariance determinant
(MCD) estimates, which are robust to outliers, and each document is scored by its Mahalanobis distance from them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    posexplode,
    sqrt,
    to_json,
)

from metropanel.llm.gaussians import array_to_columns, squared_mahalanobis_distance
from metropanel.llm.robust_covariance import (
    ConcentrationStep,
    chi_squared_quantile,
    compute_robust_estimates,
)
from metropanel.llm.statistics import text_counts, stabilize_variance
from metropanel.operators.skew import join_lookup
from metropanel.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Outlier detection features and their minimum standard deviations. Most prose has no symbols, digits or
# repetition, so without these floors a single address or quoted line would give an infinite distance.
MIN_STDDEVS = {
    "word_length": 0.05,
    "symbols": 0.03,
    "capitals": 0.05,
    "digits": 0.08,
    "punctuation": 0.03,
    "echoes": 0.05,
    "repeated_passages": 0.15,
    "repeated_lines": 0.15,
}


def apply_quality_rules(
    documents: DataFrame,
    group_columns: Sequence[str] = ("lang", "source"),
    confidence: float = 0.9999,
    support_fraction: float = 0.6,
    min_group_size: int = 50,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, its ``BASE_COUNTS``, ``base_failed``, ``kept`` and its Mahalanobis ``distance``.

    A text fails the base rules if it is null, has fewer than 10 words, or has more than 20% of its words in repeated
    passages. Such texts are excluded from estimation. Any other text is kept if its distance is within the
    ``confidence`` quantile for a normal population. The estimates tolerate an outlier fraction of up to
    ``1 - support_fraction``.

    Estimating a covariance requires at least ``min_group_size`` distinct documents. Smaller groups fall back to their
    language, then to the whole corpus; if that is also too small, the distance is null and only the base rules
    apply. A null language or source is treated as a regular group value. Duplicate rows are preserved and get the
    same result. The text is read once and never shuffled, and no other columns are read.
    """
    document_counts = documents.select(
        col(id_column).alias("id"),
        _population_hierarchy(group_columns).alias("populations"),
        text_counts(text).alias("counts"),
    )
    counts = col("counts")
    features = stabilize_variance(col("counts"))
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    with_features = materialize(document_counts).withColumns(
        {
            "base_failed": (counts["n_words"] < MIN_WORDS) | too_repetitive,
            "point": array(*(features[name] for name in MIN_STDDEVS)),
        }
    )
    concentration_step = ConcentrationStep(
        tuple(MIN_STDDEVS.values()), support_fraction
    )
    points = with_features.where(~col("base_failed")).select(
        explode("populations").alias("population"), "point"
    )
    estimates = materialize(
        _select_most_specific_estimates(
            with_features,
            compute_robust_estimates(points, concentration_step, min_group_size),
        )
    )

    distance = sqrt(
        squared_mahalanobis_distance(
            array_to_columns(col("point"), len(MIN_STDDEVS)), col("estimate")
        )
    )
    scored = join_lookup(with_features, estimates, ["populations"], "left").withColumn(
        "distance", distance
    )
    is_inlier = coalesce(
        col("distance") ** 2 <= chi_squared_quantile(confidence, len(MIN_STDDEVS)),
        lit(True),
    )
    return scored.select(
        col("id").alias(id_column),
        *(counts[name].alias(name) for name in BASE_COUNTS),
        "base_failed",
        (~col("base_failed") & is_inlier).alias("kept"),
        "distance",
    )


def _population_hierarchy(group_columns: Sequence[str]) -> Column:
    """Build a row's population keys, ordered from its most specific group to the whole corpus."""
    values = array(*(col(name).cast("string") for name in group_columns)).cast(
        "array<string>"
    )
    return array(
        *(
            to_json(F.slice(values, 1, depth))
            for depth in range(len(group_columns), -1, -1)
        )
    )


def _select_most_specific_estimates(
    documents: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Select the most specific estimate available in each group's population hierarchy."""
    groups = documents.select("populations").distinct()
    levels = groups.select(
        "populations", posexplode("populations").alias("width", "population")
    )
    candidates = join_lookup(levels, estimates, ["population"])
    return candidates.groupBy("populations").agg(
        min_by("estimate", "width").alias("estimate")
    )
