"""MLlib internals that packed boosting needs but the Python API does not expose: bin edges and model construction."""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from metropanel.forecasting.blocks import Splits


class Tree(NamedTuple):
    """A fitted tree and its ``weight`` in the ensemble. The other fields are indexed by node id."""

    weight: float
    splits: Splits
    gains: dict[int, float]
    counts: list[int]
    values: list[float]


def compute_bin_edges(
    estimator: GBTRegressor, assembler: VectorAssembler, df: DataFrame, count: int
) -> list[np.ndarray]:
    """Return each feature's candidate thresholds, as ``estimator`` would for these ``count`` rows in this order.

    MLlib derives the thresholds from a fixed-size sample, but vectorizes every row twice: once to count and once to
    sample. This function draws the same sample first, so that only the sampled rows are vectorized.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    spark_pkg = jvm.org.apache.spark
    random_forest = _get_scala_object(spark_pkg.ml.tree.impl, "RandomForest")
    build_metadata = partial(
        _build_tree_metadata,
        jvm,
        len(assembler.getInputCols()),
        min(estimator.getMaxBins(), count),
    )
    sample_fraction = random_forest.samplesFractionForFindSplits(
        build_metadata(count, float(count))
    )
    if sample_fraction < 1:
        seed = spark_pkg.util.random.XORShiftRandom(estimator.getSeed()).nextInt()
        sampled_rdd = df._jdf.javaRDD().sample(False, sample_fraction, seed)
        df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
        )
    extract_instances = _get_scala_object(
        spark_pkg.ml.util, "DatasetUtils"
    ).extractInstances
    instances = extract_instances(
        estimator._to_java(), assembler.transform(df)._jdf, jvm.scala.Option.empty()
    )
    # A count of 1 prevents MLlib from sampling again. It infers the number of zeros from the expected weight.
    feature_splits = random_forest.findSplits(
        instances, build_metadata(1, sample_fraction * count), estimator.getSeed()
    )
    return [
        np.array([split.threshold() for split in splits]) for splits in feature_splits
    ]


def to_mllib_model(
    spark: SparkSession,
    estimator: GBTRegressor,
    trees: Sequence[Tree],
    edges: Sequence[np.ndarray],
) -> GBTRegressionModel:
    """Convert the trees to a native MLlib model, which scores in the JVM and can be saved as usual.

    Node impurity (variance) is not computed and is set to NaN. Neither predictions nor feature importances use it.
    """
    spark_pkg = spark._jvm.org.apache.spark
    tree_pkg = spark_pkg.ml.tree
    regression_pkg = spark_pkg.ml.regression
    leaf_node_cls = tree_pkg.LeafNode
    internal_node_cls = tree_pkg.InternalNode
    split_cls = tree_pkg.ContinuousSplit
    calculator_cls = spark_pkg.mllib.tree.impurity.VarianceCalculator
    tree_model_cls = regression_pkg.DecisionTreeRegressionModel
    new_java_array = estimator._new_java_array
    java_double = spark._jvm.double

    def build_node(tree: Tree, node: int):
        count = tree.counts[node]
        value = tree.values[node]
        impurity_stats = calculator_cls(
            new_java_array([float(count), count * value, math.nan], java_double), count
        )
        if node not in tree.splits:
            return leaf_node_cls(value, math.nan, impurity_stats)
        feature_idx, split_bin, left_child = tree.splits[node]
        split = split_cls(feature_idx, float(edges[feature_idx][split_bin]))
        return internal_node_cls(
            value,
            math.nan,
            tree.gains[node],
            build_node(tree, left_child),
            build_node(tree, left_child + 1),
            split,
            impurity_stats,
        )

    java_trees = new_java_array(
        [
            tree_model_cls(estimator.uid, build_node(tree, 0), len(edges))
            for tree in trees
        ],
        tree_model_cls,
    )
    weights = new_java_array([tree.weight for tree in trees], java_double)
    return estimator._copyValues(
        GBTRegressionModel(
            regression_pkg.GBTRegressionModel(
                estimator.uid, java_trees, weights, len(edges)
            )
        )
    )


def _build_tree_metadata(jvm, inputs: int, bins: int, count: int, weight: float):
    """Build ``DecisionTreeMetadata`` for ``count`` rows of continuous features whose weights sum to ``weight``."""
    spark_pkg = jvm.org.apache.spark
    strategy = spark_pkg.mllib.tree.configuration.Strategy.defaultStrategy("Regression")
    categorical_features = strategy.categoricalFeaturesInfo()
    return spark_pkg.ml.tree.impl.DecisionTreeMetadata(
        inputs,
        count,
        weight,
        strategy.numClasses(),
        bins,
        categorical_features,
        categorical_features.keySet(),
        GBTRegressor._new_java_array([bins] * inputs, jvm.int),
        strategy.impurity(),
        strategy.quantileCalculationStrategy(),
        strategy.maxDepth(),
        strategy.minInstancesPerNode(),
        strategy.minWeightFractionPerNode(),
        strategy.minInfoGain(),
        1,
        inputs,
    )


def _get_scala_object(package, name: str):
    return getattr(getattr(package, f"{name}$"), "MODULE$")
